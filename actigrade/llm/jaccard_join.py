"""Jaccard similarity self-join on the word shingles of documents, using R-trees of count vectors.

Shingles are hashed into buckets, and each text's bucket counts form a point. An R-tree finds candidate pairs whose
overlap bound (the sum of element-wise minima) meets the threshold, and these are verified against the actual shingles.

A single tree over the corpus would compare almost every pair of similar length, because the bounding boxes of unrelated
texts overlap. Texts are therefore first blocked into neighbourhoods connected by their rarest shingles, so that no
similar pair spans two neighbourhoods. Each neighbourhood has its own tree. Large ones are split into pages: Spark pairs
the pages by bounding box, and tasks traverse the subtrees. Pairs already in the same connected component are skipped,
so a large cluster of near-duplicates is processed in linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    max_by,
    nvl,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from actigrade.functions.columns import columns_except
from actigrade.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    reduce_to_star_forests,
)
from actigrade.llm.count_tree import CountTree, meets_jaccard_threshold
from actigrade.llm.frames import (
    ROW_ID,
    checkpoint_with_row_id,
    salted_left_join,
    with_running_total,
)
from actigrade.llm.shared_shingles import find_shared_shingles
from actigrade.llm.texts import (
    DOC_ID,
    TEXT,
    lengths_to_offsets,
    concat_ranges,
    encode_utf8,
)
from actigrade.runtime import materialize

DIGEST_BYTES = 16


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the join. Two texts match if their shingle sets have a Jaccard similarity of at least `percent`%.

    `groups` is the dimension of the count vectors, and `page_values` is the page capacity in shingles and counts.
    Both only affect performance, not results.
    """

    shingle_words: int = 5
    percent: int = 80
    groups: int = 256
    page_values: int = 1 << 18

    def __post_init__(self):
        if (
            min(self.shingle_words, self.percent, self.groups, self.page_values) < 1
            or self.percent > 100
        ):
            raise ValueError(
                f"Sizes must be positive, and the similarity at most 100 percent: {self}"
            )


class _PageMembers:
    """Task-local view of the `members` of one or two pages. Members with the same `component` are already connected."""

    def __init__(self, members: pa.StructArray, settings: JaccardSettings):
        components, sizes, shared, *_ = members.flatten()
        self.components = components.to_numpy().copy()
        self.sizes = sizes.to_numpy()
        self.percent = settings.percent
        self.shingles = shared.flatten().to_numpy()
        self.offsets = lengths_to_offsets(shared.value_lengths().to_numpy())
        row_indices = np.repeat(np.arange(len(members)), np.diff(self.offsets))
        num_buckets = settings.groups
        flat_counts = np.bincount(
            row_indices * num_buckets + self.shingles % num_buckets,
            minlength=len(members) * num_buckets,
        )
        self.counts = flat_counts.astype(np.int32).reshape(-1, num_buckets)

    def links(self, num_left: int) -> np.ndarray:
        """Return edges between components by comparing the first `num_left` members with the rest.

        If there are no other members, they are compared with each other.
        """
        components, edges = self.components, []
        for left_rows, right_rows in self._candidates(num_left, self._connected):
            unconnected = components[left_rows] != components[right_rows]
            for left, right in zip(
                left_rows[unconnected].tolist(), right_rows[unconnected].tolist()
            ):
                if components[left] != components[right] and self._similar(left, right):
                    edges.append((components[left], components[right]))
                    components[components == components[right]] = components[left]
        return np.array(edges, np.int64).reshape(-1, 2).T

    def _candidates(
        self, num_left: int, should_skip: Callable[..., bool]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sides = (
            rows
            for rows in np.split(np.arange(len(self.sizes)), [num_left])
            if len(rows)
        )
        trees = [CountTree(self.counts, self.sizes, rows) for rows in sides]
        return trees[0].candidates(trees[-1], self.percent, should_skip)

    def _connected(self, *sides: np.ndarray) -> bool:
        return not np.ptp(self.components[np.concatenate(sides)])

    def _similar(self, left: int, right: int) -> bool:
        shingle_sets = (
            self.shingles[self.offsets[row] : self.offsets[row + 1]]
            for row in (left, right)
        )
        overlap = len(np.intersect1d(*shingle_sets, assume_unique=True))
        return meets_jaccard_threshold(
            overlap, self.sizes[left] + self.sizes[right], self.percent
        )


class _EdgeCounter(_PageMembers):
    """Counts edges per page member. Each member is its own `component` and represents `copies` identical rows."""

    def __init__(self, members: pa.StructArray, settings: JaccardSettings):
        super().__init__(members, settings)
        self.copies = members.field("copies").to_numpy()
        self.partners = np.zeros(len(members), np.int64)
        self._common_by_box: dict[tuple[int, int], np.ndarray] = {}

    def count(self, num_left: int) -> pa.RecordBatch:
        """Return `node, partners`: each node's number of matching rows in the other page, or its own in a self-join."""
        for left_rows, right_rows in self._candidates(
            num_left, self._count_whole_boxes
        ):
            if len(left_rows):
                is_match = meets_jaccard_threshold(
                    self._overlaps(left_rows, right_rows),
                    self.sizes[left_rows] + self.sizes[right_rows],
                    self.percent,
                )
                np.add.at(
                    self.partners,
                    left_rows[is_match],
                    self.copies[right_rows[is_match]],
                )
                np.add.at(
                    self.partners,
                    right_rows[is_match],
                    self.copies[left_rows[is_match]],
                )
        return pa.record_batch(
            {"node": self.components, "partners": self.partners}
        ).filter(self.partners > 0)

    def _count_whole_boxes(self, left_rows: np.ndarray, right_rows: np.ndarray) -> bool:
        """Count all pairs between two boxes in bulk and return True if every pair is guaranteed to match.

        This holds when the shingles common to all their sets meet the threshold even for the largest set in each box.
        """
        min_overlap = len(
            np.intersect1d(
                self._common(left_rows), self._common(right_rows), assume_unique=True
            )
        )
        if not meets_jaccard_threshold(
            min_overlap,
            self.sizes[left_rows].max() + self.sizes[right_rows].max(),
            self.percent,
        ):
            return False
        self.partners[left_rows] += self.copies[right_rows].sum()
        self.partners[right_rows] += (
            -self.copies[right_rows]
            if left_rows[0] == right_rows[0]
            else self.copies[left_rows].sum()
        )
        return True

    def _common(self, rows: np.ndarray) -> np.ndarray:
        if (box_key := (rows[0], len(rows))) not in self._common_by_box:
            shingles, frequencies = np.unique(
                self._shingles_of(rows)[0], return_counts=True
            )
            self._common_by_box[box_key] = shingles[frequencies == len(rows)]
        return self._common_by_box[box_key]

    def _overlaps(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Compute exact intersection sizes for pairs from two leaves, using bitsets over those leaves' shingles."""
        rows, inverse = np.unique(
            np.concatenate([left_rows, right_rows]), return_inverse=True
        )
        shingles, row_indices = self._shingles_of(rows)
        unique_shingles, col_indices = np.unique(shingles, return_inverse=True)
        membership = np.zeros((len(rows), len(unique_shingles)), bool)
        membership[row_indices, col_indices] = True
        left_bits, right_bits = np.split(np.packbits(membership, axis=1)[inverse], 2)
        return np.bitwise_count(left_bits & right_bits).sum(axis=1, dtype=np.int64)

    def _shingles_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return self.shingles[concat_ranges(self.offsets[rows], lengths)], np.repeat(
            np.arange(len(rows)), lengths
        )


def find_similar_documents(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id, n_shingles, component_id, kept` for each `doc_id, text` row.

    A document's shingle set contains the 64-bit hashes of all distinct `shingle_words`-word n-grams in its full text,
    after ASCII lowercasing. A shorter text forms a single shingle. A null or wordless text has no shingles and matches
    nothing. The similarity threshold is inclusive. `component_id` is the smallest id in the connected component, or
    null if all its ids are null. Exactly one row with that id is marked `kept`, even if the row is repeated. Task
    memory grows only with the longest text. Other columns are ignored, and empty input produces an empty result.

    If `count_links` is set, `n_links` is appended: the exact number of other rows each row matches, including exact
    duplicates. Pairs are never emitted and identical texts add no cost. However, already connected pairs can't be
    skipped, so the cost of a cluster of distinct near-duplicates is quadratic in its page count, spread over all tasks.
    """
    digest = substring(unhex(sha2(encode_utf8(), 256)), 1, DIGEST_BYTES)
    texts = docs.select(DOC_ID, digest.alias("digest"), encode_utf8().alias(TEXT))
    doc_digests = checkpoint_with_row_id(
        texts.select(
            DOC_ID, "digest", (octet_length(TEXT) + DIGEST_BYTES).alias("n_bytes")
        )
    )
    total_bytes = doc_digests.agg(F.sum("n_bytes")).first()[0] or 0
    shingle_sets = checkpoint_with_row_id(
        find_shared_shingles(
            texts, total_bytes, settings.shingle_words, settings.percent
        )
    )
    shingle_sets = shingle_sets.withColumnRenamed(ROW_ID, "node")

    candidate_sets = shingle_sets.filter(size("rarest") > 0)
    neighbourhoods = _assign_neighbourhoods(candidate_sets, settings)
    roots = _find_components(neighbourhoods, candidate_sets, settings)
    sort_key = struct(col(DOC_ID).isNull().alias("lacks_id"), DOC_ID, "digest", ROW_ID)
    distinct_texts = (
        doc_digests.groupBy("digest")
        .agg(F.min(sort_key).alias("first"))
        .join(shingle_sets.drop("shared", "rarest"), "digest")
    )
    with_roots = materialize(
        distinct_texts.join(roots, "node", "left").withColumn(
            "root", nvl("root", "node")
        )
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    by_digest = salted_left_join(
        with_roots.drop("first"), representatives, "root", "node"
    ).select("digest", "size", "first")
    if count_links:
        by_digest = by_digest.join(
            _count_edges(neighbourhoods, candidate_sets, doc_digests, settings),
            "digest",
        )
    link_count_cols = (
        [expr("IF(size > 0, n_links, 0) AS n_links")] if count_links else []
    )
    representative = when(col("size") > 0, col("first")).otherwise(sort_key)
    return salted_left_join(doc_digests, by_digest, "digest", ROW_ID).select(
        DOC_ID,
        col("size").alias("n_shingles"),
        representative[DOC_ID].alias("component_id"),
        (representative[ROW_ID] == col(ROW_ID)).alias("kept"),
        *link_count_cols,
    )


def _count_edges(
    neighbourhoods: DataFrame,
    shingle_sets: DataFrame,
    doc_digests: DataFrame,
    settings: JaccardSettings,
) -> DataFrame:
    """Return `digest, n_links` per distinct text, counting its exact duplicates and all rows with a similar text."""

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _EdgeCounter(members, settings).count(num_left)
            for members, num_left in _iter_pair_members(batches)
        )

    digest_counts = materialize(
        doc_digests.groupBy("digest").agg(F.count("*").alias("copies"))
    )
    singletons = neighbourhoods.withColumns(
        {"component": col("node"), "in_core": lit(False)}
    )
    partial_counts = _build_candidate_page_pairs(
        singletons, shingle_sets.join(digest_counts, "digest"), settings
    ).mapInArrow(count_matches, "node long, partners long")
    node_totals = partial_counts.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    match_counts = shingle_sets.select("node", "digest").join(node_totals, "node")
    return digest_counts.join(match_counts, "digest", "left").selectExpr(
        "digest", "copies - 1 + nvl(partners, 0) AS n_links"
    )


def _find_components(
    neighbourhoods: DataFrame, shingle_sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return `node, root` for the connected components of the similarity graph.

    In a multi-page neighbourhood, each set is first hashed to two pages. Searching within those pages connects most of
    a near-duplicate cluster, called the core. Only the sets outside the core are then compared against all pages.
    """
    page_numbers = array(
        *(pmod(xxhash64("node", lit(seed)), col("pages")) for seed in range(2))
    )
    assignments = neighbourhoods.withColumn("component", col("node")).withColumn(
        "number", explode(array_distinct(page_numbers))
    )
    self_pairs = _build_pages(assignments, shingle_sets).selectExpr(
        "members AS ours", "slice(members, 1, 0) AS theirs"
    )
    roots = materialize(connected_components(_find_edges(self_pairs, settings)))

    multi_page_nodes = (
        neighbourhoods.filter("pages > 1")
        .join(roots, "node", "left")
        .withColumn("component", nvl("root", "node"))
    )
    weights = multi_page_nodes.groupBy("neighbourhood", "component").agg(
        F.sum("weight").alias("weight")
    )
    cores = weights.groupBy("neighbourhood").agg(
        max_by("component", "weight").alias("core"), expr("count(*) AS n")
    )
    cores = materialize(cores.filter("n > 1").drop("n"))
    if not cores.count():
        return roots
    unresolved = salted_left_join(
        multi_page_nodes, cores, "neighbourhood", "node"
    ).dropna(subset="core")
    page_pairs = _build_candidate_page_pairs(
        materialize(unresolved.withColumn("in_core", expr("component = core"))),
        shingle_sets,
        settings,
    )
    return connected_components(roots.union(_find_edges(page_pairs, settings)))


def _assign_neighbourhoods(
    shingle_sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Group sets that share one of their rarest shingles, returning `node, size, weight, neighbourhood, pages`."""
    postings = shingle_sets.select("node", explode("rarest").alias("shingle"))
    min_nodes = postings.groupBy("shingle").agg(F.min("node").alias("parent"))
    edges = (
        salted_left_join(postings, min_nodes, "shingle", "node")
        .filter("node != parent")
        .select("node", "parent")
    )
    roots = connected_components(materialize(edges.distinct()))
    members = roots.selectExpr(
        "explode(array(node, root)) AS node", "root AS neighbourhood"
    ).distinct()
    node_weights = shingle_sets.select(
        "node", "size", (size("shared") + settings.groups).alias("weight")
    )
    members = materialize(node_weights.join(members, "node"))
    page_counts = members.groupBy("neighbourhood").agg(
        ceil(F.sum("weight") / settings.page_values).alias("pages")
    )
    return materialize(salted_left_join(members, page_counts, "neighbourhood", "node"))


def _build_pages(assignments: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Group sets into `page, members` rows, given each node's `component`, `neighbourhood` and page `number`."""
    node_pages = assignments.select(
        "node", "component", struct("neighbourhood", "number").alias("page")
    )
    members = node_pages.join(shingle_sets.hint("merge"), "node")
    member = struct(
        "component", *columns_except(shingle_sets, "node", "digest", "rarest")
    )
    return members.groupBy("page").agg(collect_list(member).alias("members"))


def _build_candidate_page_pairs(
    nodes: DataFrame, shingle_sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Pair each non-core page with itself and later pages in its neighbourhood, pruning by bounding box.

    Pages form the top level of the trees and are filled in order of set size. Core pages come last and have odd numbers.
    """

    def compute_upper_corners(pages):
        return pa.array(
            [_PageMembers(page.values, settings).counts.max(axis=0) for page in pages],
            pa.list_(pa.int32()),
        )

    running_weights = with_running_total(
        nodes, ["neighbourhood", "in_core", "size", "node"], col("weight"), "filled"
    )
    assignments = running_weights.withColumn(
        "number", expr(f"2 * (filled DIV {settings.page_values}) + int(in_core)")
    )
    box = struct(
        arrow_udf(compute_upper_corners, "array<int>")("members").alias("corner"),
        array_max(transform("members.shared", size)).cast("long").alias("total"),
        array_min("members.size").alias("size"),
    )
    pages = materialize(_build_pages(assignments, shingle_sets).withColumn("box", box))
    last_pages = pages.groupBy("page.neighbourhood").agg(
        F.max("page.number").alias("last")
    )
    non_core_pages = pages.filter("page.number % 2 = 0").selectExpr(
        "page.*", "page AS our_page", "box AS our_box"
    )
    exploded = non_core_pages.join(last_pages, "neighbourhood").withColumn(
        "number", explode(sequence("number", "last"))
    )
    all_pairs = exploded.withColumn("page", struct("neighbourhood", "number")).join(
        pages.drop("members"), "page"
    )
    pairs = materialize(
        all_pairs.filter(
            _is_candidate_pair(col("our_box"), col("box"), settings)
        ).select("our_page", "page")
    )
    left_pages = salted_left_join(
        pairs,
        pages.selectExpr("page AS our_page", "members AS ours"),
        "our_page",
        "page",
    )
    right_pages = salted_left_join(
        pairs, pages.select("page", "members"), "page", "our_page"
    )
    joined = left_pages.join(right_pages.hint("merge"), ["our_page", "page"])
    return joined.selectExpr(
        "ours", "slice(members, 1, IF(page = our_page, 0, size(members))) AS theirs"
    )


def _is_candidate_pair(
    left_box: Column, right_box: Column, settings: JaccardSettings
) -> Column:
    minima = zip_with(
        left_box["corner"], right_box["corner"], lambda left, right: least(left, right)
    )
    minima_sum = aggregate(minima, lit(0).cast("long"), lambda acc, x: acc + x)
    return meets_jaccard_threshold(
        least(minima_sum, left_box["total"], right_box["total"]),
        left_box["size"] + right_box["size"],
        settings.percent,
    )


def _find_edges(page_pairs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Find and checkpoint the edges between the `ours` and `theirs` pages, or within `ours` if `theirs` is empty."""

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_to_star_forests(
            _PageMembers(members, settings).links(num_left)
            for members, num_left in _iter_pair_members(batches)
        )

    return materialize(page_pairs.mapInArrow(find_partition_edges, EDGE_SCHEMA))


def _iter_pair_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructArray, int]]:
    """Yield the concatenated members of each page pair and the number of members in the left page."""
    for batch in batches:
        for left_page, right_page in zip(batch["ours"], batch["theirs"]):
            yield pa.concat_arrays([left_page.values, right_page.values]), len(
                left_page
            )
