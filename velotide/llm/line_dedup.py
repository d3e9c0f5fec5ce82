"""Cross-document line deduplication that finds duplicates without shuffling any text.

Lines are reduced to 128-bit hashes, which are range-partitioned and sorted with their document and position. Each
task streams its partition and keeps only the first document per hash. Partitioning on the full sort key avoids skew:
a line shared by a third of the corpus is spread evenly over a third of the tasks. The output is a bitmap per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.llm.batches import prepare_workers
from velotide.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    evaluate_once,
    lower_ascii,
    get_shuffle_partitions,
)
from velotide.session import checkpoint

MIN_KEY_LENGTH = 10

_WHITESPACE = " \t\n\v\f\r"
_WORD_BITS = 64
_KEEP_ALL_MASK = -1

_HASH_COLUMNS = ["high", "low"]
# Documents are ordered by id, with nulls last.
_DOCUMENT_KEY = ["nameless", "id"]

# Report kinds emitted by a task: a duplicate line; a line that is kept unless its hash started in an earlier partition;
# and the first line of the partition's last hash, which is needed to resolve duplicates in later partitions.
_REPEAT, _OPENING, _CLOSING = range(3)


def build_keep_bitmaps(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return `doc_id`, `text_hash` and a `keep` bitmap for each text in `docs` (`doc_id`, `text`) with lines to drop.

    Lines are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lower-cased. A key of
    at least `min_length` code points is kept only in the smallest `doc_id` that contains it, including repeats there.

    `keep` has a set bit for each retained line, in 64-bit words with the lowest bit first, and is run-length encoded:
    an element represents `skip` words of all ones followed by the word `bits`. Lines beyond its end are kept.

    Rows that share an id count as one document, so duplicate rows don't remove each other's lines. Rows with a null
    id also form one document, which sorts last. Null and empty texts are unaffected, and other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    lines = checkpoint(_hash_lines(docs, min_length))
    sort_columns = [*_HASH_COLUMNS, *_DOCUMENT_KEY, "text_hash", "pos"]
    sorted_lines = lines.repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    reports = checkpoint(
        sorted_lines.mapInArrow(
            _scan_sorted_partition, lines.withColumn("report", F.lit(0)).schema
        )
    )

    # Safe to broadcast: there is at most one `_CLOSING` row per partition.
    first_docs = (
        reports.filter(F.col("report") == _CLOSING)
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min(F.struct(*_DOCUMENT_KEY)).alias("owner"))
    )
    boundary_lines = reports.filter(F.col("report") == _OPENING).join(
        F.broadcast(first_docs), _HASH_COLUMNS
    )
    boundary_duplicates = boundary_lines.filter(
        F.col("owner") < F.struct(*_DOCUMENT_KEY)
    ).drop("owner")
    return _to_bitmaps(
        reports.filter(F.col("report") == _REPEAT).unionByName(boundary_duplicates)
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add `n_lines`, `n_dropped` and `kept_text`, the lines retained by `bitmaps`, joined by line feeds.

    A null or empty text counts as one empty line and is unchanged. Texts without a bitmap are also unchanged. A text
    with all its lines dropped becomes empty. The cost is linear in text length, and texts are shuffled only if the
    bitmaps are too large to broadcast. `bitmaps` should be materialised.
    """
    join_key = unique_column_name(docs, "key")
    bitmap_column = unique_column_name(docs, "keep")
    lookup = bitmaps.select(
        F.struct("doc_id", "text_hash").alias(join_key),
        F.col("keep").alias(bitmap_column),
    )
    keyed_docs = docs.withColumn(
        join_key, F.struct(F.col("doc_id").cast("long").alias("doc_id"), _text_hash())
    )
    joined = keyed_docs.join(
        broadcast_if_small(lookup, bitmap_column), join_key, "left"
    )

    n_dropped = F.aggregate(
        bitmap_column,
        F.lit(0),
        lambda acc, word: acc + F.bit_count(F.bitwise_not(word["bits"])),
    )
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    output_columns = {
        "n_lines": F.coalesce(n_newlines, F.lit(0)).cast("long") + 1,
        "n_dropped": F.coalesce(n_dropped, F.lit(0)).cast("long"),
        "kept_text": F.when(F.isnull(bitmap_column), F.col("text")).otherwise(
            _filter_lines_by_bitmap(F.col("text"), F.col(bitmap_column))
        ),
    }
    return joined.withColumns(output_columns).drop(join_key, bitmap_column)


def deduplicate_lines(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Deduplicate lines across `docs` with `build_keep_bitmaps` and `apply_bitmaps`. An empty table produces no rows."""
    return apply_bitmaps(docs, checkpoint(build_keep_bitmaps(docs, min_length)))


def _text_hash() -> Column:
    """Return a hash that distinguishes texts with the same id."""
    return F.xxhash64("text").alias("text_hash")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    document_key = [
        F.isnull("doc_id").alias("nameless"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
    ]
    texts = docs.select(*document_key, _text_hash(), "text")
    lines = texts.select(
        *_DOCUMENT_KEY,
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("pos", "key"),
    )
    eligible_lines = lines.withColumn("key", F.btrim("key", F.lit(_WHITESPACE))).filter(
        F.length("key") >= max(min_length, 1)
    )
    keys = eligible_lines.withColumn("key", lower_ascii(F.col("key")))
    return keys.withColumns(
        {name: F.xxhash64(F.lit(name), "key") for name in _HASH_COLUMNS}
    ).drop("key")


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a sorted partition's duplicate and boundary lines. Only the current hash's first line carries across batches."""
    carryover, first_hash = [], None
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        high, low, is_null_id, ids = (
            rows[name].to_numpy(zero_copy_only=False)
            for name in (*_HASH_COLUMNS, *_DOCUMENT_KEY)
        )
        first_hash = first_hash or (high[0], low[0])
        is_group_start = np.append(
            True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        )
        group_starts = np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
        is_duplicate = (ids != ids[group_starts]) | (
            is_null_id != is_null_id[group_starts]
        )
        is_opening = ~is_duplicate & (high == first_hash[0]) & (low == first_hash[1])
        is_opening[: len(carryover)] = False
        yield _with_report_kind(rows.filter(is_duplicate), _REPEAT)
        yield _with_report_kind(rows.filter(is_opening), _OPENING)
        carryover = [rows.take(group_starts[-1:])]
    yield from (_with_report_kind(line, _CLOSING) for line in carryover)


def _with_report_kind(lines: pa.RecordBatch, kind: int) -> pa.RecordBatch:
    return lines.append_column("report", pa.array(np.full(len(lines), kind, np.int32)))


def _to_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    bits = dropped_lines.selectExpr(
        "IF(nameless, NULL, id) AS doc_id",
        "text_hash",
        f"int(pos div {_WORD_BITS}) AS place",
        f"shiftleft(1L, pos % {_WORD_BITS}) AS bit",
    )
    words = bits.groupBy("doc_id", "text_hash", "place").agg(
        F.bitwise_not(F.bit_or("bit")).alias("bits")
    )
    words_by_doc = words.groupBy("doc_id", "text_hash").agg(
        F.expr("sort_array(collect_list(struct(place, bits))) AS words")
    )
    skip_expr = "word.place - coalesce(get(words, n - 1).place, -1) - 1"
    bitmap_expr = f"transform(words, (word, n) -> struct({skip_expr} AS skip, word.bits AS bits)) AS keep"
    return words_by_doc.selectExpr("doc_id", "text_hash", bitmap_expr)


def _filter_lines_by_bitmap(text: Column, bitmap: Column) -> Column:
    def decode_run(run: Column) -> Column:
        return F.array_append(
            F.array_repeat(F.lit(_KEEP_ALL_MASK).cast("long"), run["skip"]), run["bits"]
        )

    def filter_lines(words: Column) -> Column:
        def should_keep(_line: Column, pos: Column) -> Column:
            return ~F.bit_get(
                F.get(words, (pos / _WORD_BITS).cast("int")), pos % _WORD_BITS
            ).eqNullSafe(0)

        return F.array_join(F.filter(F.split(text, "\n"), should_keep), "\n")

    return evaluate_once(F.flatten(F.transform(bitmap, decode_run)), filter_lines)
