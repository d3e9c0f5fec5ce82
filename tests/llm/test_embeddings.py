import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_id,
    reference_component_roots,
    with_conflicting_columns,
)
from velotide.llm.embeddings import group_similar_vectors, compute_principal_axes
from velotide.llm.tiles import SimilarityLinks, Rotation, Tile
from velotide.session import setting


def create_vectors_df(spark, rows, element_type=pa.float32()):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(element_type), "label": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@pytest.mark.parametrize(
    "dimensions, decay, tile_values, tasks",
    [(70, 1.0, 10**6, "1"), (40, 0.7, 4000, "8")],
)
def test_links_and_components_match_brute_force_cosine_similarity(
    spark, dimensions, decay, tile_values, tasks
):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((30, dimensions))[
        np.minimum(rng.integers(45, size=1500), 29)
    ]
    matrix = (
        (centroids + 0.3 * rng.standard_normal(centroids.shape))
        * decay ** np.arange(dimensions)
    ).astype("f4")
    matrix[1300:] = matrix[7]
    labels = (rng.random(len(matrix)) < 0.1).astype(int)
    normalised = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    adjacency = (
        (normalised @ normalised.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalised), dtype=bool)
    )

    vectors_df = create_vectors_df(
        spark, zip(range(len(matrix)), matrix, labels)
    ).repartition(3)
    with setting(spark, "spark.sql.shuffle.partitions", tasks):
        results = sorted(
            group_similar_vectors(vectors_df, 0.93, "label", tile_values).collect()
        )
    roots = reference_component_roots(
        len(matrix), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert [row.n_links for row in results] == adjacency.sum(axis=1).tolist()
    assert [(row.component_id, row.kept) for row in results] == [
        (root, root == n) for n, root in enumerate(roots)
    ]


def test_invalid_vectors_and_null_labels_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 1),
        (23, [1.0, 0.0, 0.0], 0),
    ]
    rows += [
        (30, [1.0, 0.0], 0),
        (30, [1.0, 0.0], 0),
        (None, [1e300, 1.0], 0),
        (31, [1e-300, 0.0], 0),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, rows, pa.float64()),
        "kept",
        "n_links",
        "family",
        "digest",
        "node",
    )
    results = group_similar_vectors(vectors_df, 0.93, "label").collect()
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows[:-4]]
    expected_linked = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (None, 3, 30, False),
        (31, 3, 30, False),
    ]
    assert sorted(map(tuple, results), key=str) == sorted(
        expected_singletons + expected_linked, key=str
    )


def test_similarity_threshold_is_inclusive_for_high_dimensional_vectors(spark):
    padding = [0.0] * 1100
    rows = [
        (0, [*padding, 1.0, 0.0], 0),
        (1, [*padding, 4.0, 3.0], 1),
        (2, [*padding, 4.0, -3.0001], 2),
    ]
    results = collect_by_id(
        group_similar_vectors(create_vectors_df(spark, rows).coalesce(1), 0.8), "vec_id"
    )
    assert [results[n].n_links for n in range(3)] == [1, 1, 0]


def test_float32_prefilter_keeps_pairs_just_above_threshold(spark):
    """Vectors that fit in the first stage have no residual, which gives the tightest possible similarity bound."""
    rng, rows = np.random.default_rng(1), []
    for label in range(120):
        base, orthogonal = np.linalg.qr(rng.standard_normal((12, 2))).Q.T
        cosine = 0.93 + (1e-12 if label % 2 else -1e-12)
        rows += [
            (2 * label, base, label),
            (
                2 * label + 1,
                cosine * base + math.sqrt(1 - cosine**2) * orthogonal,
                label,
            ),
        ]
    results = sorted(
        group_similar_vectors(
            create_vectors_df(spark, rows, pa.float64()), 0.93, "label"
        ).collect()
    )
    assert [row.n_links for row in results] == [0, 0, 1, 1] * 60


def test_principal_axes_are_sorted_dominant_first(spark):
    rows = [(0, [0.0, 0.0, 2.0], 0), (1, [0.0, 0.0, -1.0], 0), (2, [9.0, 0.0, 0.0], 0)]
    _, axes = compute_principal_axes(create_vectors_df(spark, rows))
    assert np.abs(axes).argmax(axis=0).tolist() == [2, 0, 1]


def test_stored_tile_loads_trailing_dimensions_only_for_candidate_pairs(tmp_path):
    def make_tile(node, embedding):
        table = pa.table({"node": [node], "copies": [node], "embedding": [embedding]})
        return Tile.of(table, Rotation(np.eye(3), stage_width=1))

    make_tile(5, [1.0, 0.1, 0.0]).save(str(tmp_path / "tile"))
    links = SimilarityLinks({0: 1, 1: 1, 2: 1}, 0.9)
    with Tile.open(str(tmp_path / "tile")) as stored_tile:
        links.compare(0, stored_tile, 1, make_tile(6, [-1.0, 0.1, 0.0]))
        assert list(stored_tile) == ["heads"]
        links.compare(0, stored_tile, 2, make_tile(7, [1.0, 0.0, 0.1]))
        assert "rotated" in stored_tile and "given" not in stored_tile
    assert links.report().to_pydict() == {
        "node": [5, 7],
        "links": [7, 5],
        "root": [5, 5],
    }


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(create_vectors_df(spark, []), 0.93, "label").isEmpty()
