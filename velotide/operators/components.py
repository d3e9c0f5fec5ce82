"""Connected components of an edge list. Each iteration is checkpointed to the shared directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.session import checkpoint, replace_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `vertex` that an edge (`a`, `b`) links to another vertex.

    A component is labelled with one of its vertices. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): every vertex merges into the neighbour with the lowest hash, so the graph shrinks
    by a constant factor per iteration, even for long chains, and the edge list never grows.
    """
    symmetric_edges = edges.filter("a <> b").selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    edges = checkpoint(symmetric_edges.distinct())
    mappings = []
    while not edges.isEmpty():
        seed = len(mappings)
        min_neighbours = edges.groupBy("a").agg(
            F.expr(f"min_by(b, xxhash64(b, {seed})) AS b")
        )
        mapping = min_neighbours.selectExpr(
            "a AS vertex",
            f"IF(xxhash64(b, {seed}) < xxhash64(a, {seed}), b, a) AS component",
        )
        mapping = checkpoint(_compose_vertex_mappings(mapping, mapping))
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = replace_checkpoint(
            edges,
            relabelled.selectExpr("new_a AS a", "new_b AS b")
            .filter("a <> b")
            .distinct(),
        )
        mappings.append(mapping)
    return reduce(
        lambda acc, mapping: _compose_vertex_mappings(mapping, acc),
        reversed(mappings),
        edges.toDF("vertex", "component"),
    )


def _compose_vertex_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two vertex-to-component mappings, applying `first` and then `second`."""
    joined = first.join(second.toDF("component", "renamed"), "component", "left")
    return joined.selectExpr("vertex", "coalesce(renamed, component) AS component")
