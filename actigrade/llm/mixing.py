"""Mix sources to target weights using weighted fair queueing.

Each source is a queue holding its shuffled documents once per epoch. A document's virtual finish time is its queue's
cumulative word count divided by the source's target. Sorting by that time interleaves the sources in proportion to
their targets, so every prefix of the mix has the right proportions. The mix is the prefix that fits the budget.

Both running totals use global range sorts of a few numbers per document, so no source is forced into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    isnan,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from actigrade.llm.frames import (
    ROW_ID,
    content_key,
    checkpoint_with_row_id,
    select_documents_by_key,
    salted_left_join,
    get_shuffle_partitions,
    with_running_total,
)
from actigrade.llm.texts import DOC_ID, TEXT, Texts, with_computed_text_columns
from actigrade.runtime import materialize

SOURCE = "source"


@dataclass(frozen=True)
class MixPlan:
    """`members` holds every document with its source's size and target; `schedule` holds the ordered mix entries."""

    members: DataFrame
    schedule: DataFrame

    def summary(self) -> DataFrame:
        """Return `doc_id, size, source_size, target, taken, source` per document; `taken` sums its scheduled words."""
        scheduled_words_df = self.schedule.groupBy(ROW_ID).agg(
            F.sum("size").alias("taken")
        )
        joined_df = self.members.join(scheduled_words_df, ROW_ID, "left").fillna(
            0, "taken"
        )
        return joined_df.select(
            f"key.{DOC_ID}", "size", "source_size", "target", "taken", f"key.{SOURCE}"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one document row per schedule entry, with `epoch` and `mix_start`, its word offset in the mix.

        Other columns are kept. Rows with the same id, source and text all take those columns from one such row.
        """
        entries_df = self.schedule.selectExpr(
            "key", "epoch", "mix_end - size AS mix_start"
        )
        return select_documents_by_key(docs, content_key(SOURCE), entries_df)

    def in_order(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `apply` globally sorted in mix order, with partitions balanced by word count.

        Partition ranges are derived from `mix_start`, which avoids the sampling pass of a range sort.
        """
        num_partitions = get_shuffle_partitions(docs)
        total_words = self.schedule.agg(F.max("mix_end")).first()[0] or 0
        partition_id = expr(f"int(mix_start DIV {total_words // num_partitions + 1})")
        return (
            self.apply(docs)
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("mix_start")
        )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute and checkpoint the word count (`size`) of each `doc_id, source, text` row, split on ASCII whitespace."""

    def count_words(texts: Texts) -> list[np.ndarray]:
        starts, _ = texts.runs(texts.in_word())
        return [np.diff(np.searchsorted(starts, texts.offsets))]

    sizes_df = with_computed_text_columns(
        docs.select(DOC_ID, SOURCE, TEXT), count_words, "size long"
    )
    # Wrap the source in a struct to make it a null-safe join key.
    return checkpoint_with_row_id(
        sizes_df.select(
            content_key(SOURCE).alias("key"), struct(SOURCE).alias("queue"), "size"
        )
    )


def assign_cyclic_weights(sizes_df: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source, weight`, assigning `cycle` round-robin to the sources sorted by code point, nulls last."""
    sources_df = sizes_df.select(f"queue.{SOURCE}").distinct()
    ranked_df = with_running_total(
        sources_df, [asc_nulls_last(SOURCE)], lit(1), "place"
    )
    return ranked_df.select(
        SOURCE,
        lit(list(map(float, cycle)))[(col("place") - 1) % len(cycle)].alias("weight"),
    )


def plan_mix(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> MixPlan:
    """Build a mix plan from the output of `compute_document_sizes` and a table of `source, weight`.

    The budget is `budget_share` times the total word count. It is allocated by weight, with each source capped at
    `max_epochs` times its size and the excess redistributed to the others. The mix never exceeds the budget, and a
    source falls short of its target by less than one of its documents, regardless of document length.

    Null is treated as a regular source. A source without a positive weight has target 0, and multiple weights for a
    source are summed. Null texts and texts without words have size 0 and are not scheduled. Duplicate rows and null
    ids count as separate documents. Ties in finish time are broken by source, so the same rows and seed give the
    same mix under any partitioning. Other columns are ignored, and empty input returns an empty mix.
    """
    targets_df = _compute_source_targets(sizes_df, weights_df, budget_share, max_epochs)
    epochs = ceil(coalesce(try_divide("target", "source_size"), lit(0)))
    queued_words = col("epochs") * col("source_size")
    queues_df = with_running_total(
        targets_df.withColumn("epochs", epochs), ["queue"], queued_words, "queue_end"
    )
    queues_df = queues_df.withColumn(
        "queue_start", col("queue_end") - queued_words
    ).drop("queue_end")
    members_df = materialize(salted_left_join(sizes_df, queues_df, "queue", ROW_ID))

    entries_df = members_df.filter("size > 0 AND epochs > 0").withColumn(
        "epoch", expr("explode(sequence(1, int(epochs)))")
    )
    sort_keys = ["queue", "epoch", xxhash64("key", "epoch", lit(seed)), "key", ROW_ID]
    cumulative_df = with_running_total(
        entries_df.drop("source_size", "epochs"), sort_keys, col("size"), "served"
    )
    finish_times_df = cumulative_df.selectExpr(
        "key", ROW_ID, "epoch", "size", "(served - queue_start) / target AS finish"
    )
    schedule_df = with_running_total(
        finish_times_df,
        ["finish", f"key.{SOURCE}", "key", "epoch", ROW_ID],
        col("size"),
        "mix_end",
    )
    budget = round(targets_df.agg(F.sum("target")).first()[0] or 0)
    return MixPlan(members_df, schedule_df.filter(col("mix_end") <= budget))


def _compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute `queue, source_size, target` by water-filling.

    `level`, the words per unit of weight, is raised until no further source reaches its cap.
    """
    weight = col("weight")
    cap = col("source_size") * max_epochs
    valid_weights_df = weights_df.filter((weight > 0) & ~isnan(weight))
    weight_sums_df = valid_weights_df.groupBy(struct(SOURCE).alias("queue")).agg(
        F.sum(weight.cast("double")).alias("weight")
    )
    sources_df = sizes_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources_df = materialize(
        sources_df.join(weight_sums_df, "queue", "left").fillna(0.0, "weight")
    )
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level > cap
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.select(
                "queue",
                "source_size",
                least(weight * level, cap.cast("double")).alias("target"),
            )
        level = max(
            level, (budget_share * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped
