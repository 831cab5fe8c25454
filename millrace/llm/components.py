"""Compute the connected components of an edge list without collecting it to the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, greatest, isnull, least

from millrace.llm.arrays import rebatch_by_group
from millrace.llm.salting import JoinSalter
from millrace.plans.workspace import Workspace

EDGE_SCHEMA = "node long, parent long"

_CONTRACTION_BATCH_BYTES = 8 << 20


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its component's root (the smallest node id), returned as ``parent``.

    ``edges`` has the same two columns and is undirected. Roots get no output row. Each iteration
    contracts edges locally within a task and then applies pointer jumping, so even long chains
    converge in a logarithmic number of iterations. To avoid skew on high-degree roots, edges are
    partitioned by their larger endpoint for contraction, and the grandparent join is salted.
    """
    edge_cols = "node", "parent"
    edges = edges.select(
        greatest(*edge_cols).alias("node"), least(*edge_cols).alias("parent")
    )
    while True:
        partitioned_df = edges.repartition("node").sortWithinPartitions("node")
        forest = workspace.save(
            partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA).distinct()
        )
        junctions, metrics = workspace.save_and_measure(
            _find_junction_nodes(forest),
            links="sum(children)",
            unsettled="count(grandparent)",
        )
        if not metrics["unsettled"]:
            return forest
        salter = JoinSalter(junctions, ["parent"], "children", metrics["links"])
        joined_df = salter.join(forest, junctions, "node")
        edges = joined_df.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def _find_junction_nodes(forest: DataFrame) -> DataFrame:
    """Find nodes that have children or multiple parents.

    Returns each node as ``parent``, its smallest parent as ``grandparent`` and its child count
    as ``children``.
    """
    parent_edges = forest.select("node", "parent").toDF("parent", "above")
    endpoints = parent_edges.unionByName(
        forest.select("parent"), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("parent").agg(
        F.min("above").alias("grandparent"),
        count("above").alias("parents"),
        count_if(isnull("above")).alias("children"),
    )
    return nodes.filter("children > 0 OR parents > 1").drop("parents")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "node", _CONTRACTION_BATCH_BYTES):
        nodes, endpoints = np.unique(np.concatenate(batch.columns), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(root, root[endpoints].max(0), root[endpoints].min(0))
            while not np.array_equal(root, next_root := root[root]):
                root = next_root
        is_child = nodes != nodes[root]
        yield pa.record_batch(
            {"node": nodes[is_child], "parent": nodes[root[is_child]]}
        )
