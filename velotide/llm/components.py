"""Connected components of near-duplicate graphs, where one component may contain a large share of all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.llm.batches import prepare_workers
from velotide.llm.frames import salted_join
from velotide.session import checkpoint, replace_checkpoint

MAX_EDGES_PER_TASK = 250_000


def find_connected_components(
    nodes: DataFrame, edges: DataFrame, max_task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label `nodes` (`node`, `first_id`) with their component's representative `root` and minimum id, `component_id`.

    `edges` (`a`, `b`) are contracted iteratively: each node merges into the neighbour with the lowest hash, which
    shrinks both chains and stars by a constant factor. Joins are salted and each iteration is checkpointed. Once at
    most `max_task_links` edges remain, a single task processes them; this limit does not affect the result.
    """
    prepare_workers(nodes.sparkSession)
    edges = checkpoint(_deduplicate_edges(edges))
    mappings = []
    while edges.count() > max_task_links:
        mappings.append(_find_min_hash_neighbours(edges, seed=len(mappings)))
        edges = replace_checkpoint(
            edges, _relabel_and_reverse_edges(edges, mappings[-1]).distinct()
        )
        edges = replace_checkpoint(
            edges, _deduplicate_edges(_relabel_and_reverse_edges(edges, mappings[-1]))
        )
    roots = edges.coalesce(1).mapInArrow(_find_local_components, "node long, root long")
    for mapping in reversed(mappings):
        joined = salted_join(
            mapping, roots.toDF("root", "later"), ["root"], "node", "left"
        )
        roots = replace_checkpoint(
            roots, joined.select("node", F.coalesce("later", "root").alias("root"))
        )

    connected_nodes = checkpoint(roots.join(nodes.select("node", "first_id"), "node"))
    component_ids = connected_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_nodes = salted_join(connected_nodes, component_ids, ["root"], "node").drop(
        "first_id"
    )
    singleton_defaults = {
        "root": F.coalesce("root", "node"),
        "component_id": F.coalesce("component_id", "first_id"),
    }
    return nodes.join(labelled_nodes, "node", "left").withColumns(singleton_defaults)


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Apply the edges `src`-`dst` to `roots` in place. `roots` maps each index to the smallest in its component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    root_expr = f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS root"
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", root_expr)
    return checkpoint(
        endpoints.groupBy("node").agg(
            F.expr(f"min_by(root, xxhash64(root, {seed})) AS root")
        )
    )


def _relabel_and_reverse_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each edge's `a` with its root from `mapping`, and swap the endpoints."""
    return salted_join(edges, mapping.toDF("a", "root"), ["a"], "b").selectExpr(
        "b AS a", "root AS b"
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = np.arange(len(nodes))
        union_roots(roots, *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
