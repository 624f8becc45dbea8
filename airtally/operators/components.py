"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from airtally.operators.skew import size_aware_join
from airtally.workspace import intermediate_tables, materialize

EDGES_PER_TASK = 500_000


def connected_components(
    raw_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-isolated ``node`` of a two-column edge list with its ``component`` label.

    Each iteration hashes the nodes with a new seed, relabels each to the node with the lowest hash in its
    local component and drops self-loops. The graph shrinks by a constant factor on average, so the
    iteration count is logarithmic for any topology, and a node's edges never have to be gathered in one task.
    A local component is a set of nodes connected by the ``edges_per_task`` edges a task holds at a time.
    """
    with intermediate_tables(raw_edges.sparkSession, "contraction") as store:
        edges, mappings = store(_normalize_edges(raw_edges), "edges"), []
        for seed in count():
            mapping = store(
                _build_component_mapping(edges, seed, edges_per_task), "renaming"
            )
            relabelled_edges = _relabel_nodes(
                _relabel_nodes(edges, "a", mapping), "b", mapping
            )
            edges = store(_normalize_edges(relabelled_edges.select("a", "b")), "edges")
            if edges.isEmpty():
                break
            mappings.append(mapping)
        while mappings:
            mapping = _relabel_nodes(mappings.pop(), "component", mapping)
            mapping = store(mapping, "renaming") if mappings else mapping
        return materialize(mapping, "components")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _build_component_mapping(
    edges: DataFrame, seed: int, edges_per_task: int
) -> DataFrame:
    hashed_edges = edges.select(
        "a",
        "b",
        *(xxhash64(lit(seed), endpoint).alias(f"{endpoint}_lot") for endpoint in "ab"),
    )
    node_type = edges.schema["a"].dataType.simpleString()
    candidates = hashed_edges.coalesce(
        ceil(edges.count() / edges_per_task) or 1
    ).mapInPandas(
        lambda batches: _find_local_representatives(
            _coalesce_batches(batches, edges_per_task)
        ),
        f"node {node_type}, component {node_type}",
    )
    representative = F.min(struct(xxhash64(lit(seed), "component"), "component"))
    return candidates.groupBy("node").agg(
        representative["component"].alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(
        col("node").alias(column), col("component").alias("new_name")
    )
    joined = size_aware_join(df, labels, [column], "left")
    # Restore the column order, since the join moves the join key to the front.
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)


def _coalesce_batches(
    batches: Iterator[pd.DataFrame], target_rows: int
) -> Iterator[pd.DataFrame]:
    chunk, row_count = [], 0
    for batch in batches:
        chunk.append(batch)
        if (row_count := row_count + len(batch)) >= target_rows:
            yield pd.concat(chunk)
            chunk, row_count = [], 0
    if chunk:
        yield pd.concat(chunk)


def _find_local_representatives(
    chunks: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Within each chunk of edges, map every node to the node with the lowest hash in its component."""
    for edges in chunks:
        endpoints = pd.DataFrame(
            {"lot": np.r_[edges.a_lot, edges.b_lot], "node": np.r_[edges.a, edges.b]}
        )
        nodes = pd.Index(endpoints.drop_duplicates().sort_values(["lot", "node"]).node)
        a = nodes.get_indexer(edges.a)
        b = nodes.get_indexer(edges.b)
        parent = np.arange(len(nodes))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        yield pd.DataFrame({"node": nodes, "component": nodes[parent]})
