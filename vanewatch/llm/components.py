"""Distributed connected components, with each component labelled by its minimum node ID."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.llm.steps import stored

EDGE_SCHEMA = "id long, component long"


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``id`` and ``component`` for every node in an integer edge list, except each component's minimum node.

    In each iteration, tasks contract ``edges_per_task`` edges at a time into stars. A large-star and a small-star
    step (Kiveris et al., 2014) then merge stars across tasks, so even a path graph converges in a polylogarithmic
    number of iterations. A node's edges never need to fit in one task, and nothing is collected to the driver.
    """
    edges_df = stored(edges_df.toDF("id", "component"))
    while True:
        num_partitions = max(1, ceil(edges_df.count() / edges_per_task))
        stars_df = stored(
            edges_df.coalesce(num_partitions).mapInArrow(
                partial(_contract_edges, limit=edges_per_task), EDGE_SCHEMA
            )
        )
        if _has_converged(stars_df):
            return stars_df
        edges_df = stored(_small_star(stored(_large_star(stars_df))))


def _has_converged(stars_df: DataFrame) -> bool:
    """Return whether every node has exactly one label, treating each star centre as labelled with its own ID."""
    labels_df = stars_df.select(
        F.explode(F.array("id", "component")).alias("id"), "component"
    )
    return (
        labels_df.groupBy("id")
        .agg((F.min("component") < F.max("component")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    # Materialise, because Spark splits a skewed join partition only if the other side comes directly from a shuffle.
    return stored(edges_df.groupBy("id").agg(F.min("component").alias("least")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed(
        "id", "component"
    )
    joined_df = edges_df.join(min_neighbours_df, "component", "left")
    return joined_df.select(
        "id", F.coalesce("least", "component").alias("component")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("component") == F.col("least"), F.col("id")).otherwise(
        F.col("component")
    )
    joined_df = edges_df.join(_get_min_neighbours(edges_df), "id")
    return joined_df.select(
        node.alias("id"), F.col("least").alias("component")
    ).distinct()


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= limit:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Use union-find to connect each non-root node in ``edges`` directly to the minimum node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch({"id": nodes[is_leaf], "component": nodes[parent[is_leaf]]})
