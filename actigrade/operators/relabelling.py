"""Equal-frequency binning of raw scores into classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, percentile_approx, when

from actigrade.functions.columns import require_columns, replace_nan_with_null
from actigrade.functions.ordinal import class_by_cuts, class_by_rank, count_limits_below
from actigrade.operators.ranking import with_rank, with_global_row_number
from actigrade.sources.tables import ROW_NO
from actigrade.study import CLASSES

SCORE_COLUMN = "sii_raw"
MAPPED_LABEL_COLUMN = "sii_mapped"


def relabel_by_rank(scores: DataFrame, tiebreaker: str = ROW_NO) -> DataFrame:
    """Add `sii_mapped`, the exact rank quartile by score, then `tiebreaker`. Missing scores get a null class."""
    require_columns(scores, [SCORE_COLUMN, tiebreaker], "the score table")
    score = col(SCORE_COLUMN)
    ranked_df, _ = with_global_row_number(
        replace_nan_with_null(scores), [score.asc_nulls_last(), tiebreaker], "_rank"
    )
    scored_count = ranked_df.filter(score.isNotNull()).count()
    quartile = class_by_rank(col("_rank"), scored_count)
    return ranked_df.withColumn(
        MAPPED_LABEL_COLUMN, when(score.isNotNull(), quartile)
    ).drop("_rank")


def relabel_by_quartiles(
    scores: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Add `sii_mapped` and its approximate quartile thresholds `cut_1..3`, without sorting or shuffling rows.

    Unlike `relabel_by_rank`, this keeps equal scores in the same class.
    """
    require_columns(scores, [SCORE_COLUMN], "the score table")
    probabilities = [label / len(CLASSES) for label in CLASSES[1:]]
    cleaned_df = replace_nan_with_null(scores)
    quartiles = cleaned_df.agg(
        percentile_approx(SCORE_COLUMN, probabilities, round(1 / relative_error))
    ).first()[0]
    cuts = quartiles or [None] * len(probabilities)
    return cleaned_df.withColumns(
        {
            MAPPED_LABEL_COLUMN: count_limits_below(col(SCORE_COLUMN), cuts),
            **{
                f"cut_{index}": lit(cut).cast("double")
                for index, cut in enumerate(cuts, 1)
            },
        }
    )


def compare_labellings(scores: DataFrame, tiebreaker: str = ROW_NO) -> DataFrame:
    """Compare class sizes and score ranges under the default cuts and equal-frequency binning, ranked largest first."""
    relabelled_df = relabel_by_rank(
        scores.select(tiebreaker, SCORE_COLUMN), tiebreaker
    ).filter(col(SCORE_COLUMN).isNotNull())
    labellings_df = relabelled_df.select(
        SCORE_COLUMN,
        class_by_cuts(col(SCORE_COLUMN)).alias("cuts"),
        col(MAPPED_LABEL_COLUMN).alias("equal_frequency"),
    )
    class_stats_df = (
        labellings_df.unpivot(SCORE_COLUMN, None, "labelling", "sii_class")
        .groupBy("labelling", "sii_class")
        .agg(
            count("*").alias("n"),
            F.min(SCORE_COLUMN).alias("score_min"),
            F.max(SCORE_COLUMN).alias("score_max"),
        )
    )
    return with_rank(class_stats_df, [desc("n"), "sii_class"], within=["labelling"])
