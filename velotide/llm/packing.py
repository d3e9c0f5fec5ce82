"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Pieces are randomly assigned to fixed-size pools, so each pool reflects the corpus's length distribution. Each pool
is packed by an island-model genetic algorithm, with every island evolving in its own task (see `bin_evolution`).
Between epochs, a shuffle migrates each island's best packing to the next island. The search uses only piece lengths.

Every pool is left with some unused capacity, so the emptiest sequences of several pools are merged into a new pool
and repacked, level by level, until one pool remains. Each level has an eighth as many pools as the previous one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.llm.batches import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    prepare_workers,
    sanitise_text,
)
from velotide.llm.bin_evolution import Island
from velotide.llm.frames import unique_column_name, numbered, get_shuffle_partitions
from velotide.llm.tokens import Digest, library_encoder, broadcast_vocabulary
from velotide.operators.ordering import running_total
from velotide.session import checkpoint

_PACKING_SCHEMA = "pool long, island int, lengths array<int>, bins array<int>, n_bins int, squares long"

# Number of pools merged into each next-level pool. Each contributes at most an equal share of that pool's pieces.
_POOL_MERGE_FACTOR = 8


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic search settings. Each island produces `children` offspring per epoch, stopping early at an optimum."""

    pool_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 24
    seed: int = 0


def tokenize_and_split(
    docs_df: DataFrame,
    vocab_path: str,
    end_id: int,
    capacity: int,
    digest_fn: Digest | None = None,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and split into pieces of `capacity` ids; the last may be shorter.

    Each piece has `doc_id`, a zero-based `piece` index, its `start` offset in the document, `length`, `ids`, and a
    `digest` if `digest_fn` is given. Null or empty text yields only `end_id`. Duplicate rows and null ids are processed
    normally, and other columns are ignored. Long texts are tokenized in windows, but all of a text's ids are held in
    memory at once. Empty input returns no pieces.
    """
    vocab_broadcast = broadcast_vocabulary(docs_df.sparkSession, vocab_path)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = flatten_lists(
                library_encoder(vocab_broadcast.value).encode(batch["text"], end_id)
            )
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            )
            piece_offsets = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(ids)
            )
            pieces = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": to_list_array(ids, piece_offsets),
            }
            yield pa.record_batch(
                pieces | ({"digest": digest_fn(pieces["ids"])} if digest_fn else {})
            )

    schema = "doc_id long, piece int, start long, length long, ids array<int>" + (
        ", digest long" if digest_fn else ""
    )
    return docs_df.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    ).mapInArrow(split_batches, schema)


def pack_pieces(
    pieces_df: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` in it, contiguous from 0.

    No sequence exceeds `capacity`, and the sequence count never exceeds that of best-fit decreasing on the pools.
    Every row is assigned, including duplicates and rows with a null id, and the result is independent of how
    `pieces_df` is partitioned. A null length is treated as 0; a length below 0 or above `capacity` raises an error.
    """
    prepare_workers(pieces_df.sparkSession)
    row_id_col = unique_column_name(pieces_df, "row")
    pieces_df = numbered(pieces_df.drop("sequence_id", "offset"), row_id_col)
    lengths_df = pieces_df.select(
        F.col(row_id_col).alias("row"),
        F.coalesce("length", F.lit(0)).cast("int").alias("length"),
        F.xxhash64("doc_id", "piece", "length").alias("draw"),
        F.lit(1).alias("one"),
    )
    ranked_df = running_total(lengths_df, ["draw", "row"], "one", "rank")
    pool_id = F.expr(f"(rank - 1) div {config.pool_pieces:d}").alias("pool")
    members = F.sort_array(F.collect_list(F.struct("rank", "row", "length"))).alias(
        "members"
    )
    pool_exprs = (
        "pool",
        "members.row",
        "members.length",
        "CAST(NULL AS array<int>) AS bins",
    )
    pools_df = checkpoint(
        ranked_df.groupBy(pool_id).agg(members).selectExpr(*pool_exprs)
    )

    finalized_dfs = []
    pool_offset = 0
    n_pools = pools_df.count()
    while n_pools > 1:
        assignments_df = checkpoint(
            _pack_pools(pools_df, pool_offset, capacity, config)
        )
        finalized_dfs.append(assignments_df.filter("NOT loose"))
        pools_df = checkpoint(_merge_pools(assignments_df.filter("loose"), config))
        pool_offset = pool_offset + n_pools
        n_pools = -(-n_pools // _POOL_MERGE_FACTOR)
    assignments_df = reduce(
        DataFrame.unionByName,
        finalized_dfs,
        _pack_pools(pools_df, pool_offset, capacity, config),
    )
    return pieces_df.join(
        assignments_df.selectExpr(
            f"row AS {row_id_col}", "sequence_id", "at AS offset"
        ),
        row_id_col,
    ).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    output_exprs = [
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    ]
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr("sequence_id", *output_exprs)
    )


def migrate_best_packings(packings_df: DataFrame, islands: int) -> DataFrame:
    """Copy each island's best packing (the only one with non-null `lengths`) to the next island in the ring."""
    target_islands = (
        f"IF(lengths IS NULL, array(island), array(island, (island + 1) % {islands:d}))"
    )
    return packings_df.selectExpr(
        "pool", f"explode({target_islands}) AS island", "lengths", "bins"
    )


def _pack_pools(
    pools_df: DataFrame, pool_offset: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Pack checkpointed pools. Each piece gets a `sequence_id`, an offset `at`, and a `loose` flag for repacking."""
    max_repack_items = config.pool_pieces // _POOL_MERGE_FACTOR

    def apply_per_pool(
        func: Callable[[np.ndarray, np.ndarray], np.ndarray], element_type: str
    ) -> Column:
        @F.arrow_udf(f"array<{element_type}>")
        def apply(lengths: pa.Array, bins: pa.Array) -> pa.Array:
            return pa.array(
                [
                    func(a.values.to_numpy(), b.values.to_numpy())
                    for a, b in zip(lengths, bins)
                ]
            )

        return apply("length", "bins")

    repack_mask = apply_per_pool(
        lambda lengths, bins: _mask_items_in_emptiest_bins(
            lengths, bins, capacity, max_repack_items
        ),
        "boolean",
    )
    packed_df = pools_df.drop("bins").join(
        _evolve_packings(pools_df, capacity, config), "pool"
    )
    packed_df = packed_df.withColumns(
        {"at": apply_per_pool(_compute_bin_offsets, "long"), "loose": repack_mask}
    )
    members_df = packed_df.selectExpr(
        "pool", "posexplode(arrays_zip(row, length, bins, at, loose)) AS (pos, member)"
    )
    sequence_id_expr = f"({pool_offset:d} + pool) * {config.pool_pieces:d} + member.bins AS sequence_id"
    return members_df.selectExpr("pool", "pos", "member.*", sequence_id_expr)


def _merge_pools(repack_df: DataFrame, config: EvolutionConfig) -> DataFrame:
    """Build the next level's pools. Pieces retain their `bins`, so repacking can never worsen the result."""
    bins = F.expr(
        f"int(pool % {_POOL_MERGE_FACTOR} * {config.pool_pieces:d} + bins) AS bins"
    )
    members = F.sort_array(
        F.collect_list(F.struct("pool", "pos", "row", "length", bins))
    ).alias("members")
    merged_df = repack_df.groupBy(
        F.expr(f"pool div {_POOL_MERGE_FACTOR} AS merged")
    ).agg(members)
    return merged_df.selectExpr(
        "merged AS pool", "members.row", "members.length", "members.bins"
    )


def _evolve_packings(
    pools_df: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run all epochs and return the best `bins` per `pool`. Island 0 is seeded with the pool's existing bins, if any."""
    islands = f"explode(sequence(0, {config.islands - 1:d})) AS island"
    packings_df = pools_df.selectExpr(
        "pool", islands, "length AS lengths", "IF(island = 0, bins, NULL) AS bins"
    )
    for epoch in range(config.epochs):
        population_df = (
            migrate_best_packings(packings_df, config.islands) if epoch else packings_df
        )
        partitioned_df = population_df.repartition(
            get_shuffle_partitions(pools_df.sparkSession), "pool", "island"
        )
        packings_df = partitioned_df.groupBy("pool", "island").applyInArrow(
            _make_epoch_evolver(epoch, capacity, config), _PACKING_SCHEMA
        )
    best_bins = F.min_by("bins", F.struct("n_bins", -F.col("squares"), "island"))
    return (
        packings_df.filter("lengths IS NOT NULL")
        .groupBy("pool")
        .agg(best_bins.alias("bins"))
    )


def _make_epoch_evolver(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    def evolve_island(table: pa.Table) -> pa.Table:
        pool_id = table["pool"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["lengths"].drop_null()[0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, pool_id, island_id, epoch]),
        )
        seed_packings = [bins.values.to_numpy() for bins in table["bins"].drop_null()]
        survivors = island.evolve(seed_packings, config.population, config.children)
        n_survivors = len(survivors)
        return pa.table(
            {
                "pool": np.full(n_survivors, pool_id),
                "island": np.full(n_survivors, island_id, np.int32),
                "lengths": pa.array([lengths] + [None] * (n_survivors - 1)),
                "bins": to_list_array(
                    np.concatenate([packing.bins for packing in survivors]),
                    len(lengths) * np.arange(n_survivors + 1),
                ),
                "n_bins": np.array(
                    [len(packing.fills) for packing in survivors], np.int32
                ),
                "squares": [packing.squares for packing in survivors],
            }
        )

    return evolve_island


def _mask_items_in_emptiest_bins(
    lengths: np.ndarray, bins: np.ndarray, capacity: int, max_items: int
) -> np.ndarray:
    """Return a mask of at most `max_items` items, selecting whole underfilled bins, emptiest first."""
    bin_loads = np.bincount(bins, lengths)
    item_counts = np.bincount(bins)
    order = np.argsort(bin_loads, kind="stable")
    order = order[(bin_loads[order] < capacity) & (item_counts[order] <= max_items)]
    return np.isin(bins, order[np.cumsum(item_counts[order]) <= max_items])


def _compute_bin_offsets(lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
    order = np.argsort(bins, kind="stable")
    starts = lengths_to_offsets(lengths[order])
    offsets = np.empty(len(order), np.int64)
    offsets[order] = starts[:-1] - starts[np.searchsorted(bins[order], bins[order])]
    return offsets
