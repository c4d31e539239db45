"""Connected components for graphs whose edge list does not fit on a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.functions.batches import to_numbers
from tillrank.llm.tables import checkpoint
from tillrank.operators.skew import lookup_join

COMPONENTS_SCHEMA = "node bigint, component bigint"


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges to one edge from each node to its local component's minimum."""
    edge_arrays = [
        np.column_stack([to_numbers(column) for column in batch.columns])
        for batch in batches
    ]
    nodes, edges = np.unique(
        np.vstack([np.empty((0, 2), np.int64), *edge_arrays]), return_inverse=True
    )
    root = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    has_parent = nodes != nodes[root]
    yield pa.record_batch(
        {"node": nodes[has_parent], "component": nodes[root[has_parent]]}
    )


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` with ``component``, the smallest node it can reach. Roots are omitted.

    ``edges`` has two columns of integer node ids. Each task contracts a bounded partition of the
    edges into star graphs. Between passes, pointer jumping redirects every edge to its node's
    grandparent and the edges are repartitioned by node, until the stars converge across partitions.
    """
    edges = checkpoint(edges.toDF("node", "component"))
    num_partitions = 1 + edges.count() // links_per_task
    stars = checkpoint(
        edges.repartition(num_partitions).mapInArrow(_contract_edges, COMPONENTS_SCHEMA)
    )
    while num_partitions > 1:
        parents = (
            stars.groupBy("node").agg(F.min("component")).toDF("component", "above")
        )
        with_grandparents = checkpoint(lookup_join(stars, parents, "component"))
        ancestor_counts = with_grandparents.groupBy("node").agg(
            (F.count("*") + F.count("above")).alias("parents")
        )
        if ancestor_counts.filter(F.col("parents") > 1).isEmpty():
            break
        edges = with_grandparents.select("node", F.coalesce("above", "component"))
        stars = checkpoint(
            edges.repartition(num_partitions, "node").mapInArrow(
                _contract_edges, COMPONENTS_SCHEMA
            )
        )
    return stars
