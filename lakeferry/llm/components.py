"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from lakeferry.llm.frames import map_batches
from lakeferry.operators.joins import lookup_join
from lakeferry.runtime import materialize

EDGE_SCHEMA = "node long, parent long"

_BATCHES_PER_CONTRACTION = 64


def compute_star_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Return a minimal edge set connecting each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (is_unmerged := root[left] != root[right]).any():
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    is_leaf = root != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]}


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` to its ``root``, the smallest node in its component.

    ``parent`` must be the smaller endpoint of each edge. Each iteration is materialized to shared
    storage and never increases the edge count. To limit skew, high-degree nodes only go through
    aggregations with a map-side combine and joins that Spark can split.
    """
    while True:
        edges = materialize(map_batches(edges.distinct(), _contract_edges, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges.groupBy("node").agg(F.min("parent").alias("root"))
        edges = _small_star(materialize(_large_star(edges)))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(batch_group)
        yield compute_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents_df = _find_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents_df, "parent").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return lookup_join(edges, _find_min_parents(edges), "node").selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one parent, treating each parent as its own parent."""
    assignments_df = edges.select(
        explode(array("node", "parent")).alias("node"), "parent"
    )
    conflicts_df = assignments_df.groupBy("node").agg(
        (F.min("parent") != F.max("parent")).alias("disputed")
    )
    return not conflicts_df.where("disputed").count()
