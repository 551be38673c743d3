"""Four-class ordinal classification with a binary MLlib GBT classifier, using the continuation-ratio model.

Each subject is expanded into the binary tasks "class > 0", "class > 1" and "class > 2", stopping at the first negative
label. One booster is trained on all three tasks, with the task index as an extra feature. Each class probability is a
product of conditional binary probabilities, so the four sum to 1, and a subject's binary log losses sum to exactly the
four-class log loss. That loss is therefore both the training objective and the early stopping metric for all classes.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
)

from actigrade.functions.columns import named
from actigrade.learning.dataset import MAX_UNPACKED_SLOTS, VECTOR
from actigrade.study import CLASSES, LABEL

BINARY_TASKS = CLASSES[:-1]
BINARY_TASK = "_question"

# Vector column with the binary task index in slot 0, followed by the subject's features.
BINARY_TASK_VECTOR = "_asked_vector"


def expand_to_binary_tasks(df: DataFrame) -> DataFrame:
    """Explode each subject into one row per applicable binary task, replacing the class with a 0/1 label."""
    last_task = least(col(LABEL).cast("int"), lit(BINARY_TASKS[-1]))
    tasks_df = df.withColumn(
        BINARY_TASK, explode(sequence(lit(BINARY_TASKS[0]), last_task))
    )
    return _with_binary_task_vector(tasks_df).withColumn(
        LABEL, (col(LABEL) > col(BINARY_TASK)).cast("double")
    )


def compute_log_loss_curve(
    booster: GBTClassificationModel, tasks_df: DataFrame
) -> list[float]:
    """Return the mean four-class log loss after each round. MLlib reports twice the mean loss per binary task row."""
    tasks_per_subject = tasks_df.agg(
        count("*") / count_if(col(BINARY_TASK) == BINARY_TASKS[0])
    ).first()[0]
    return [
        loss / 2 * tasks_per_subject for loss in booster.evaluateEachIteration(tasks_df)
    ]


def with_probabilities(
    booster: GBTClassificationModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Add the four class probabilities as `output_col`."""
    survival_prob = lit(1.0)
    probabilities = []
    task_prob_cols = [f"_above{task}" for task in BINARY_TASKS]
    use_dense = 0 < booster.numFeatures <= MAX_UNPACKED_SLOTS
    for task, prob_col in zip(BINARY_TASKS, task_prob_cols):
        scored_df = booster.transform(
            _with_binary_task_vector(df.withColumn(BINARY_TASK, lit(task)), use_dense)
        )
        df = scored_df.select(
            *map(named, df.columns),
            vector_to_array(booster.getProbabilityCol())[1].alias(prob_col),
        )
        probabilities.append(survival_prob * (1 - col(prob_col)))
        survival_prob = survival_prob * col(prob_col)
    return df.withColumn(output_col, array(*probabilities, survival_prob)).drop(
        *task_prob_cols
    )


def _with_binary_task_vector(df: DataFrame, use_dense: bool = False) -> DataFrame:
    if use_dense:
        values = concat(array(col(BINARY_TASK).cast("double")), vector_to_array(VECTOR))
        return df.withColumn(BINARY_TASK_VECTOR, array_to_vector(values))
    return VectorAssembler(
        inputCols=[BINARY_TASK, VECTOR], outputCol=BINARY_TASK_VECTOR
    ).transform(df)
