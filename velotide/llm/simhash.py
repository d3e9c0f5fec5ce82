"""Near-duplicate text detection with SimHash, using a range join on per-segment bit counts.

Each fingerprint is split into segments, and the popcount of each segment is one coordinate on a grid. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. Two points are within range if and only if their half-range neighbourhoods
share a cell, which turns the range join into an equi-join on cells. Candidate pairs are then verified.
"""

from __future__ import annotations

import math
import re
from collections.abc import Buffer
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from velotide.llm.batches import prepare_workers, sanitise_text
from velotide.llm.components import find_connected_components
from velotide.llm.frames import unique_column_name, numbered, salted_join
from velotide.operators.crowds import broadcast_if_small
from velotide.session import checkpoint

HASH_SEED = 42
MAX_CELL_POINTS = 256

# Matches a chunk of text that ends on a word boundary and whose word count fits in 16 bits.
_WINDOW = re.compile(rb"(?s).{1,100000}\S*")
# Approximate number of pairs that can be verified in the time it takes to shuffle and sort one (point, cell) row.
_PAIRS_PER_VISIT = 20


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int | None = None,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (64 bits as a long) and `component_id` for each row of `docs`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`; `component_id` is the smallest
    `doc_id` in the connected component. `segments` (8, 16 or 32) and `max_cell_points` do not affect recall: more
    segments mean more cells to probe but fewer candidate pairs, and cells over the point limit are split across
    tasks. By default, `choose_segment_count` picks `segments` from the corpus size. Fingerprints are deduplicated
    before the search.

    Null texts and texts without words get fingerprint zero and are linked normally. Duplicate rows are preserved.
    Rows with a null `doc_id` are also linked, but a component containing only such rows has a null `component_id`.
    Other columns are ignored. Long texts are processed in full with bounded memory. Empty input returns no rows.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, max_distance, segments, max_cell_points
    ).drop("text_hash", "root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int | None = None,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest `doc_id` in each `group_near_duplicates` group.

    Rows are returned unchanged. Ties, including groups with only null ids, are broken by hashes of the text and
    the other columns. Texts are shuffled only if the set of rows to drop is too large to broadcast.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, segments, MAX_CELL_POINTS
    )
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    key_counts = checkpoint(
        grouped.groupBy(
            "root", "component_id", F.struct("doc_id", "text_hash").alias(key_col)
        ).count()
    )
    keys_to_keep = (
        key_counts.filter(f"{key_col}.doc_id <=> component_id")
        .groupBy("root")
        .agg(F.min(key_col).alias(key_col))
    )
    keys_to_drop = broadcast_if_small(
        checkpoint(key_counts.join(keys_to_keep, key_col, "left_anti").select(key_col))
    )
    duplicate_keys = checkpoint(key_counts.filter("count > 1").select(key_col))

    keyed_docs = docs.withColumn(
        key_col, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    retained = keyed_docs.join(keys_to_drop, key_col, "left_anti")
    if duplicate_keys.isEmpty():
        return retained.drop(key_col)
    # Only rows with the same id and text need to be shuffled for ranking.
    duplicate_keys = broadcast_if_small(duplicate_keys)
    tiebreak_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.to_json(F.struct("*").dropFields("text")))
    )
    ranked = retained.join(duplicate_keys, key_col, "left_semi").withColumn(
        rank_col, F.row_number().over(tiebreak_window)
    )
    return (
        retained.join(duplicate_keys, key_col, "left_anti")
        .unionByName(ranked.filter(F.col(rank_col) == 1).drop(rank_col))
        .drop(key_col)
    )


def fingerprint(text: Buffer, shingle_words: int = 3) -> int:
    """Compute the SimHash of `text`: the bits set in over half of its word shingles' XXH64 hashes, counting repeats.

    Words are split on ASCII whitespace and A-Z are lowercased. A text with fewer than `shingle_words` words forms
    a single shingle. The text is processed in chunks, so working memory depends only on its longest word.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _WINDOW.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_words))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return fingerprint(b" ".join(words), len(words))
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def choose_segment_count(n_fingerprints: int, max_distance: int = 2) -> int:
    """Return the segment count with the lower estimated cost: 16 up to about a billion distinct fingerprints, then 32.

    Chance collisions between unrelated fingerprints grow quadratically with corpus size. At the default distance,
    the finer grid doubles the number of cells to probe and makes collisions ten thousand times rarer.
    """

    def estimate_cost(segments: int) -> float:
        bits = 64 // segments
        radius = (max_distance + 1) // 2
        left_cells, right_cells = (
            len(_neighbour_cell_offsets(segments, bits + 1, steps))
            for steps in (radius, max_distance - radius)
        )
        collision_probability = (math.comb(2 * bits, bits) / 4**bits) ** segments
        return (
            (left_cells + right_cells) * _PAIRS_PER_VISIT
            + left_cells * right_cells * collision_probability * n_fingerprints
        )

    return min((16, 32), key=estimate_cost)


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    segments: int = 16,
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return the `fingerprint` pairs `a` < `b` with a Hamming distance of at most `max_distance`.

    `fingerprints` must be distinct and materialised. A pair appears once for each cell it matches on.
    """
    left, right = build_range_join_sides(
        fingerprints, max_distance, segments, max_cell_points
    )
    candidates = left.join(right.hint("merge"), ["cell", "share"])
    return candidates.filter(f"a < b AND bit_count(a ^ b) <= {max_distance:d}").select(
        "a", "b"
    )


def build_range_join_sides(
    fingerprints: DataFrame, max_distance: int, segments: int, max_cell_points: int
) -> tuple[DataFrame, DataFrame]:
    """Build the `a` and `b` sides of the range join, exploding each fingerprint to every `cell` within half the range.

    Skewed cells are salted with `share`: each `a` gets one salt value and each `b` is replicated to all of them. A
    salt bucket holds at most about twice `max_cell_points` `a` rows, including those from neighbouring cells.
    """
    if segments not in (8, 16, 32) or max_distance < 0:
        raise ValueError("segments must be 8, 16 or 32, and max_distance at least 0")
    radius = (max_distance + 1) // 2
    # A cell id encodes its coordinates as digits. Out-of-bounds offsets can only add candidate pairs.
    base = 64 // segments + 1
    points = fingerprints.select(
        "fingerprint", _home_cell(segments, base).alias("home")
    )

    def explode_cells(df: DataFrame, steps: int) -> DataFrame:
        offsets = F.expr(
            f"array({', '.join(f'{offset}L' for offset in _neighbour_cell_offsets(segments, base, steps))})"
        )
        return df.withColumn("move", F.explode(offsets)).withColumn(
            "cell", F.col("home") + F.col("move")
        )

    # Home cells at or below this size cannot overfill a cell even when combined, so they need not be counted.
    sparse_threshold = max_cell_points // len(
        _neighbour_cell_offsets(segments, base, radius)
    )
    dense_cells = explode_cells(
        points.groupBy("home").count().filter(F.col("count") > sparse_threshold), radius
    )
    salt_counts = dense_cells.groupBy("cell").agg(
        F.ceil(F.sum("count") / max_cell_points).cast("int").alias("shares")
    )
    salt_counts = broadcast_if_small(checkpoint(salt_counts.filter("shares > 1")))
    left, right = (
        explode_cells(points, steps).join(salt_counts, "cell", "left")
        for steps in (radius, max_distance - radius)
    )
    return (
        left.selectExpr(
            "fingerprint AS a",
            "cell",
            "pmod(hash(fingerprint), coalesce(shares, 1)) AS share",
        ),
        right.selectExpr(
            "fingerprint AS b",
            "cell",
            "explode(sequence(0, coalesce(shares, 1) - 1)) AS share",
        ),
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    segments: int | None,
    max_cell_points: int,
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_buffer(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = fingerprint_texts(sanitise_text("text")).alias("fingerprint")
    hashed_docs = numbered(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint_col)
    )
    distinct_fingerprints = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    if segments is None:
        segments = choose_segment_count(distinct_fingerprints.count(), max_distance)
    edges = find_near_pairs(
        distinct_fingerprints, max_distance, segments, max_cell_points
    )
    components = find_connected_components(
        distinct_fingerprints.withColumnRenamed("fingerprint", "node"), edges
    )
    grouped = salted_join(
        hashed_docs,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "row",
    )
    return grouped.select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def _home_cell(segments: int, base: int) -> Column:
    bits = 64 // segments
    popcounts = (
        f"bit_count(shiftright(fingerprint, {bits * axis}) & {2**bits - 1})"
        for axis in range(segments)
    )
    return F.expr(
        " + ".join(
            f"{popcount} * {base**axis}L" for axis, popcount in enumerate(popcounts)
        )
    )


def _neighbour_cell_offsets(segments: int, base: int, radius: int) -> list[int]:
    """Return the cell id offsets of all cells within Manhattan distance `radius`."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * base**axis
            for offset in offsets
            for axis in range(segments)
            for sign in (1, -1)
        }
    return sorted(offsets)
