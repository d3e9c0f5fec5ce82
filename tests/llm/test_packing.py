from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    WORD_VOCABULARY,
    create_documents_df,
    reference_token_ids,
    with_conflicting_columns,
)
from velotide.llm.bin_evolution import Island
from velotide.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_split,
    migrate_best_packings,
    pack_pieces,
)

# Best-fit decreasing packs these lengths into 22 bins of capacity 100; the optimum is 18.
HARD_LENGTHS = [51] * 12 + [27] * 12 + [26] * 12 + [23] * 24


def create_pieces_df(spark, lengths):
    table = pa.table(
        {"doc_id": range(len(lengths)), "piece": [0] * len(lengths), "length": lengths}
    )
    return spark.createDataFrame(table)


def count_sequences(packed_rows, capacity):
    end_offsets = defaultdict(int)
    for piece in sorted(
        packed_rows, key=lambda piece: (piece.offset, piece.length or 0)
    ):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length or 0
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_splits_only_long_documents_and_preserves_all_tokens(spark):
    texts = [
        None,
        "",
        "a " * 9,
        "b " * 10,
        " ".join("abcdefg"[n % 7] for n in range(5019)),
    ]
    expected_ids = [[*reference_token_ids(WORD_VOCABULARY, text), 1] for text in texts]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, partitions=1),
        "piece",
        "start",
        "length",
        "ids",
    )
    packed_df = pack_pieces(
        tokenize_and_split(docs, WORD_VOCABULARY, end_id=1, capacity=10), 10
    )
    assert sorted(tuple(row)[:5] for row in packed_df.collect()) == [
        (n, start // 10, start, len(ids[start : start + 10]), ids[start : start + 10])
        for n, ids in enumerate(expected_ids)
        for start in range(0, len(ids), 10)
    ]
    sequences = assemble_sequences(packed_df).collect()
    assert sorted(token for sequence in sequences for token in sequence.ids) == sorted(
        sum(expected_ids, [])
    )
    assert [
        (sorted(row.doc_ids), row.offsets) for row in sequences if len(row.ids) < 10
    ] == [([0, 1, 3], [0, 1, 2])]


def test_island_model_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    pieces_df = create_pieces_df(spark, HARD_LENGTHS)
    config = EvolutionConfig(children=300)
    assert (
        count_sequences(
            pack_pieces(
                pieces_df, 100, EvolutionConfig(population=1, children=0, epochs=1)
            ).collect(),
            100,
        )
        == 22
    )
    packed_rows = pack_pieces(pieces_df, 100, config).collect()
    assert count_sequences(packed_rows, 100) == 18
    assert sorted(
        pack_pieces(pieces_df.repartition(5), 100, config).collect()
    ) == sorted(packed_rows)


def test_island_bin_count_matches_exhaustive_search():
    def find_min_bins(lengths, free_space=()):
        if not lengths:
            return len(free_space)
        first, *rest = lengths
        placements = [
            (*free_space[:n], free - first, *free_space[n + 1 :])
            for n, free in enumerate(free_space)
            if free >= first
        ]
        return min(
            find_min_bins(rest, placement)
            for placement in [*placements, (*free_space, 100 - first)]
        )

    rng, num_improved = np.random.default_rng(0), 0
    for _ in range(60):
        lengths = rng.integers(20, 55, size=9)
        greedy, evolved = (
            Island(lengths, 100, rng).evolve([], *params)[0]
            for params in [(1, 0), (4, 300)]
        )
        assert len(evolved.fills) == find_min_bins(lengths.tolist())
        num_improved += len(evolved.fills) < len(greedy.fills)
    assert num_improved


def test_padding_overhead_is_within_one_percent_with_multiple_pools(spark):
    lengths = np.minimum(
        np.random.default_rng(0).lognormal(6.5, 0.9, 3000), 4096
    ).astype(int)
    packed_rows = pack_pieces(
        create_pieces_df(spark, lengths), 4096, EvolutionConfig(pool_pieces=700)
    ).collect()
    assert sorted(piece.doc_id for piece in packed_rows) == list(range(3000))
    assert count_sequences(packed_rows, 4096) <= 1.01 * lengths.sum() / 4096


def test_merges_partial_sequences_across_pools_regardless_of_partitioning(spark):
    # Without merging, each of the 20 pools fills 8 sequences and starts a ninth with its last piece.
    pieces_df = create_pieces_df(spark, [5] * 20 * 161)
    config = EvolutionConfig(pool_pieces=161, islands=2, epochs=1)
    packed_rows = pack_pieces(pieces_df, 100, config).collect()
    assert sorted(piece.doc_id for piece in packed_rows) == list(range(20 * 161))
    assert count_sequences(packed_rows, 100) == 161
    assert sorted(
        pack_pieces(pieces_df.repartition(5), 100, config).collect()
    ) == sorted(packed_rows)


def test_handles_pools_with_no_sequences_to_repack(spark):
    packed_rows = pack_pieces(
        create_pieces_df(spark, [10] * 8 + [0] * 24),
        10,
        EvolutionConfig(pool_pieces=16, epochs=1),
    ).collect()
    assert sorted(piece.doc_id for piece in packed_rows) == list(range(32))
    assert count_sequences(packed_rows, 10) <= 10


def test_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(None, 0, 5)] * 7 + [(1, 0, 5)] * 3 + [(2, None, None)]
    pieces_df = spark.createDataFrame(
        pa.table(list(zip(*rows)), names=["doc_id", "piece", "length"])
    )
    packed_rows = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "pool", "bins"), 10
    ).collect()
    assert Counter(tuple(piece)[:3] for piece in packed_rows) == Counter(rows)
    assert count_sequences(packed_rows, 10) == 5
    assert {(piece.pool, piece.row) for piece in packed_rows} == {("mine", "mine")}


def test_crossover_assigns_each_item_once_and_inherits_well_filled_donor_bin():
    rng = np.random.default_rng(1)
    lengths = rng.integers(15, 60, 300)
    island = Island(lengths, 100, rng)
    (receiver,), (donor,) = island.evolve([np.arange(300)], 1, 0), island.evolve(
        [], 1, 0
    )
    child = island.cross(receiver, donor)
    assert (
        child.bins.min() == 0
        and child.fills.max() <= 100
        and child.fills.sum() == lengths.sum()
    )
    well_filled_bins = np.flatnonzero(donor.fills >= np.median(donor.fills))
    assert any(
        len(set(child.bins[donor.bins == bin_id])) == 1 for bin_id in well_filled_bins
    )


def test_migration_copies_only_best_packing_to_next_island(spark):
    packings_df = spark.sql(
        """VALUES (0, 0, array(5), array(1)), (0, 0, NULL, array(2)), (0, 2, array(5), array(3))
        AS packings (pool, island, lengths, bins)"""
    )
    results = sorted(
        (row.island, *row.bins)
        for row in migrate_best_packings(packings_df, islands=3).collect()
    )
    assert results == [(0, 1), (0, 2), (0, 3), (1, 1), (2, 3)]


def test_piece_exceeding_capacity_raises():
    with pytest.raises(ValueError, match="between 0 and 10"):
        Island(np.array([11]), 10, np.random.default_rng(0))


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(create_pieces_df(spark, [1]).limit(0), 10).isEmpty()
