"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass maps every node to the lowest-hash node among itself and its neighbours. This shrinks a
graph of any shape by a constant factor on average, so even long chains need only O(log n) passes.
Once few enough edges remain, a single task finishes with union-find.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cursus.operators.joins import lookup
from cursus.runtime.scratch import materialize, materialize_with_metrics

MAX_SINGLE_TASK_EDGES = 200_000


def connected_components(
    edges: DataFrame, max_single_task_edges: int = MAX_SINGLE_TASK_EDGES, seed: int = 0
) -> DataFrame:
    """Return ``(node, component)`` for each node connected to at least one other node.

    ``edges`` is a two-column edge list. Each component is identified by one of its nodes.
    """
    endpoints = edges.columns
    edges, metrics = materialize_with_metrics(
        edges.select(
            F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
        )
        .filter(F.col("node") != F.col("neighbour"))
        .distinct(),
        n_links=F.count("*"),
    )
    if metrics["n_links"] <= max_single_task_edges:
        return materialize(_union_find(edges))

    representatives = materialize(_find_min_hash_neighbours(edges, seed))
    half_contracted = lookup(edges, representatives, "node", spread="neighbour").select(
        F.col("host").alias("other_host"), F.col("neighbour").alias("node")
    )
    contracted = lookup(half_contracted, representatives, "node", spread="other_host")
    contracted_components = connected_components(
        contracted.select("host", "other_host"), max_single_task_edges, seed + 1
    ).withColumnRenamed("node", "host")
    return materialize(
        lookup(
            representatives, contracted_components, "host", "left", spread="node"
        ).select("node", F.coalesce("component", "host").alias("component"))
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node (``host``) among itself and its neighbours."""
    candidates = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("priority"),
            F.col(endpoint).alias("host"),
        )
        for endpoint in edges.columns
    ]
    return (
        edges.select(
            F.explode(F.array(*edges.columns)).alias("node"),
            F.least(*candidates).alias("bid"),
        )
        .groupBy("node")
        .agg(F.min("bid")["host"].alias("host"))
    )


def _union_find(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = node = parents[parents[node]]
            return node

        for batch in batches:
            node_type = batch.schema.field("node").type
            for node, neighbour in zip(*batch.to_pydict().values(), strict=True):
                low, high = sorted((find_root(node), find_root(neighbour)))
                parents[high] = low
        if parents:
            columns = {
                "node": list(parents),
                "component": [find_root(node) for node in parents],
            }
            yield pa.record_batch(
                {name: pa.array(v, node_type) for name, v in columns.items()}
            )

    return edges.coalesce(1).mapInArrow(
        label_components, edges.toDF("node", "component").schema
    )
