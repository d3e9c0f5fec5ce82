import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import with_conflicting_columns
from tests.llm.test_embeddings import create_vectors_df
from velotide.llm.cover_tree import CoverTree
from velotide.llm.vector_codes import (
    decode_vectors,
    encode_vectors,
    fit_codebooks,
    read_codebooks,
    with_group_errors,
    write_codebooks,
)


def plain_nearest(points, entries):
    squared_distances = np.square(points[:, None, :] - entries[None, :, :]).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def reference_kmeans(points, num_clusters, num_iterations):
    centroids = points[:num_clusters].copy()
    for _ in range(num_iterations):
        assignments, _ = plain_nearest(points, centroids)
        for index in set(assignments):
            centroids[index] = (
                points[assignments == index].sum(axis=0) // (assignments == index).sum()
            )
    return centroids


def make_clustered_points(size, dimensions, spread, noise, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-spread, spread + 1, (20, dimensions))
    return centres[np.arange(size) % 20] + rng.integers(
        -noise, noise + 1, (size, dimensions)
    )


@pytest.mark.parametrize(
    "size, dimensions, spread, noise",
    [
        (1, 3, 5, 0),
        (900, 1, 9, 3),
        (3000, 2, 4, 2),
        (3000, 16, 999, 9),
        (3000, 60, 0, 128),
        (900, 4, 2**28, 1),
    ],
    ids=[
        "one point",
        "a line",
        "many ties",
        "clusters",
        "no structure",
        "beyond floating point",
    ],
)
def test_cover_tree_assignments_and_totals_match_brute_force(
    size, dimensions, spread, noise
):
    points = make_clustered_points(size, dimensions, spread, noise)
    points[size // 2 :: 2] = points[0]
    centroids = np.vstack([points[:50], points[:3]])
    expected, _ = plain_nearest(points, centroids)
    for tree in (CoverTree(points), CoverTree(points, leaf_points=1)):
        assert tree.nearest(centroids).tolist() == expected.tolist()
        assert tree.totals(centroids).tolist() == [
            [*points[expected == index].sum(axis=0), (expected == index).sum()]
            for index in range(len(centroids))
        ]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(make_clustered_points(2000, 2, 500, 60), leaf_points=4)
    points = tree.points.astype(float)
    for parent_level, child_level in pairwise(tree.levels):
        for parent in np.flatnonzero(~parent_level.is_leaf):
            children = np.flatnonzero(child_level.parents == parent)
            max_child_radius = parent_level.radii[parent] / 1.3
            assert [*child_level.starts[children], parent_level.ends[parent]] == [
                parent_level.starts[parent],
                *child_level.ends[children],
            ]
            centres = points[child_level.starts[children]]
            sibling_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert (
                child_level.radii[children].max()
                <= max_child_radius + 1e-9
                < sibling_distances.min() + 2e-9
            )


def test_well_separated_clusters_are_assigned_as_whole_subtrees():
    points = make_clustered_points(10_000, 16, 1000, 10)
    num_ranges = sum(
        len(starts) for starts, _, _ in CoverTree(points).assign(points[:20])
    )
    assert num_ranges < 100


@pytest.mark.parametrize("partitions", [1, 5])
def test_codes_match_reference_kmeans_regardless_of_partitioning(spark, partitions):
    matrix = (make_clustered_points(1200, 12, 900, 400) / 1000).astype("f4")
    matrix[800:] = matrix[3]
    labels = [None if n % 3 == 0 else n % 5 for n in range(len(matrix))]
    vectors_df = create_vectors_df(
        spark, list(zip(range(len(matrix)), matrix, labels))[::-1]
    ).repartition(partitions)
    subvectors = np.split(
        np.floor(1024 * matrix.astype(float)).astype(np.int64), 4, axis=1
    )
    expected_codebooks = [reference_kmeans(points, 256, 4) for points in subvectors]
    expected_codes, errors = map(
        np.stack, zip(*map(plain_nearest, subvectors, expected_codebooks))
    )
    errors = errors.sum(axis=0)

    codebooks = fit_codebooks(vectors_df)
    assert np.array_equal(codebooks.entries, expected_codebooks)
    encoded_df = with_group_errors(
        encode_vectors(vectors_df, codebooks), "label", "label_error"
    )
    decoded_rows = decode_vectors(encoded_df, codebooks).orderBy("vec_id").collect()
    assert [list(row.code) for row in decoded_rows] == expected_codes.T.tolist()
    assert [row.error for row in decoded_rows] == errors.tolist()
    errors_by_label = {
        label: errors[[other == label for other in labels]].sum()
        for label in set(labels)
    }
    assert [row.label_error for row in decoded_rows] == [
        errors_by_label[label] for label in labels
    ]
    residuals = 1024 * np.array([row.decoded for row in decoded_rows]) - np.hstack(
        subvectors
    )
    assert np.square(residuals).sum(axis=1).tolist() == errors.tolist()


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (n, vector, 0)
        for n, vector in enumerate([None, [1.0, None], [math.nan], [1.0, -math.inf]])
    ]
    rows += [(None, [-0.5, 9.0, 1e300], None), (7, [2.0], 0), (7, [2.0], 0), (7, [], 1)]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, rows, pa.float64()),
        "code",
        "error",
        "total",
        "part",
        "label_error",
    )
    codebooks = fit_codebooks(vectors_df, parts=2, scale=1)
    clip_limit = math.isqrt(2**59 - 1)
    assert codebooks.entries.tolist() == [
        [[0, 0], [2, 0], [2, 0], [-1, 9]],
        [[0, 0], [0, 0], [0, 0], [clip_limit, 0]],
    ]
    encoded_df = with_group_errors(
        encode_vectors(vectors_df, codebooks), "label", "label_error"
    )
    assert encoded_df.columns == vectors_df.columns
    assert sorted(
        (row.code.hex(), row.vec_id, row.label_error, row.total)
        for row in encoded_df.collect()
    ) == [
        ("0000", 7, 0, "mine"),
        ("0100", 7, 0, "mine"),
        ("0100", 7, 0, "mine"),
        ("0303", None, 0, "mine"),
    ]
    assert (
        decode_vectors(spark.sql("SELECT CAST(NULL AS binary) AS code"), codebooks)
        .first()
        .decoded
        is None
    )


@pytest.mark.parametrize("size", [0, 40])
def test_codebooks_round_trip_exactly_and_cannot_be_overwritten(spark, tmp_path, size):
    vectors_df = create_vectors_df(
        spark,
        [
            (n, vector, 0)
            for n, vector in enumerate(
                (make_clustered_points(size, 7, 900, 400) / 1000).tolist()
            )
        ],
    )
    fitted = fit_codebooks(vectors_df, parts=3, entries=16, rounds=1, scale=100)
    write_codebooks(spark, fitted, tmp_path / "codebooks")
    loaded = read_codebooks(spark, tmp_path / "codebooks")
    assert loaded.grid == fitted.grid
    np.testing.assert_array_equal(loaded.entries, fitted.entries, strict=True)
    assert sorted(encode_vectors(vectors_df, loaded).collect()) == sorted(
        encode_vectors(vectors_df, fitted).collect()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_codebooks(spark, fitted, tmp_path / "codebooks")


def test_empty_input_yields_empty_codebooks_and_no_rows(spark):
    codebooks = fit_codebooks(create_vectors_df(spark, []))
    assert codebooks.entries.size == 0
    assert (
        encode_vectors(create_vectors_df(spark, [(1, None, 0)]), codebooks).collect()
        == []
    )
