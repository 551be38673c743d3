"""Local and distributed connected components for graphs with integer node ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, nvl

from actigrade.llm.frames import salted_left_join
from actigrade.runtime import materialize

EDGE_SCHEMA = "node long, parent long"
LINKS_PER_FOREST = 1 << 19


def build_star_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def reduce_to_star_forests(parts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of edge arrays to star forests with the same components, using a bounded buffer."""
    buffer = [np.zeros((2, 0), np.int64)]
    num_buffered = 0
    for edges in parts:
        buffer.append(edges)
        num_buffered += edges.shape[1]
        if num_buffered > LINKS_PER_FOREST:
            forest = build_star_forest(np.hstack(buffer))
            if forest.shape[1] > LINKS_PER_FOREST // 2:
                yield pa.record_batch(list(forest), ["node", "parent"])
                forest = forest[:, :0]
            buffer, num_buffered = [forest], forest.shape[1]
    yield pa.record_batch(
        list(build_star_forest(np.hstack(buffer))), ["node", "parent"]
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `node, root` for every non-root node, where `root` is the smallest node in its component.

    `input_edges` has two columns and should be checkpointed. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star; the number of iterations is roughly logarithmic in the component size.
    Between iterations, each task applies path compression to its own edges. Each step is checkpointed and never
    increases the edge count, and the edges of high-degree nodes stay distributed across tasks.
    """
    num_partitions = max(
        input_edges.sparkSession.sparkContext.defaultParallelism,
        input_edges.count() // LINKS_PER_FOREST,
    )
    edges = materialize(_build_local_forests(input_edges, num_partitions))
    while not _is_star_forest(edges):
        edges = materialize(
            _build_local_forests(
                _small_star(materialize(_large_star(edges))), num_partitions
            )
        )
    return edges.distinct().withColumnRenamed("parent", "root")


def _build_local_forests(edges: DataFrame, num_partitions: int) -> DataFrame:
    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_to_star_forests(
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )

    return edges.coalesce(num_partitions).mapInArrow(compress_paths, EDGE_SCHEMA)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one, salting the join to handle high-degree nodes."""
    grandparents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("node", "parent")
    )
    return salted_left_join(edges, grandparents, "parent", "node").select(
        "node", nvl("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours (at most one per forest) to the smallest of them."""
    with_min_parent = edges.withColumn(
        "least", F.min("parent").over(Window.partitionBy("node"))
    )
    return with_min_parent.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single parent, treating each parent node as its own parent too."""
    node_parents = edges.selectExpr("explode(array(node, parent)) AS node", "parent")
    return (
        not node_parents.groupBy("node")
        .agg(expr("min(parent) != max(parent) AS torn"))
        .filter("torn")
        .count()
    )
