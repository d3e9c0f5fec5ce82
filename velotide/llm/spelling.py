"""Group rare spelling variants under frequent words at an edit distance of one code point.

A single edit leaves one half of a word intact, so each half serves as a blocking key for sharding. Each task searches
its shard's FM-index, matching that half exactly and the rest with one edit (see `fm_index`). No index holds the whole
vocabulary, and each word is shuffled four times regardless of vocabulary size. For hot keys, the range that may
contain the edit is bisected repeatedly until every group fits in a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.llm.batches import (
    prepare_workers,
    sanitise_text,
    iter_batch_ranges,
    to_python_strings,
    get_text_buffers,
)
from velotide.llm.fm_index import WordIndex
from velotide.llm.frames import lower_ascii, get_shuffle_partitions
from velotide.operators.crowds import broadcast_if_small
from velotide.session import checkpoint

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
SHARD_SYMBOLS = 200_000

# Expected number of sampled words for a shard-sized group, and the minimum sample needed to split a group.
_SAMPLES_PER_SHARD = 50
_MIN_HOT_KEY_SIZE = 8


def split_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTERS
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` matches of `letter_pattern`.

    A-Z are lowercased. Texts are never truncated, null or empty texts yield no words, and duplicate rows yield
    their words again.
    """
    matches = F.regexp_extract_all(
        "text",
        F.lit(f"(?<!{letter_pattern}){letter_pattern}{{{max(min_length, 1):d},}}+"),
        0,
    )
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lower_ascii(F.col("word"))
    )


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Return the count `n` of each `word` with at least `min_length` code points and `min_count` occurrences."""
    counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame, min_ratio: int = 10, shard_symbols: int = SHARD_SYMBOLS
) -> DataFrame:
    """Return `word`, `form`, `root`, `n`, `n_near` and `form_n` for each word in `vocabulary` (`word`, `n`).

    Two words are neighbours if they differ by one code point insertion, deletion or substitution; `n_near` counts a
    word's neighbours. The most frequent neighbour, with ties broken by code point order, is the word's `form` if its
    count, `form_n`, is at least `min_ratio` times the word's own. Otherwise both are null. `root` is the end of the
    `form` chain, or the word itself if it has no form. `shard_symbols` does not affect recall.

    Rows with a null or empty word, or without a positive count, are ignored. Counts of duplicate words are summed.
    Words may be of any length and script. Empty input returns no rows, and other columns are ignored.
    """
    if min_ratio < 2:
        raise ValueError(
            "min_ratio must be at least 2, or following forms might never end"
        )
    prepare_workers(vocabulary.sparkSession)
    valid_rows = vocabulary.select(
        sanitise_text("word").alias("word"), F.col("n").cast("long")
    ).filter("word <> '' AND n > 0")
    words = checkpoint(valid_rows.groupBy("word").agg(F.sum("n").alias("n")))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_symbols):
            if len(shard := _drop_singleton_groups(shard)):
                yield _search_shard(shard)

    partitioned = _assign_blocking_keys(words, shard_symbols).repartition(
        get_shuffle_partitions(words.sparkSession), "key"
    )
    matches = partitioned.sortWithinPartitions("key").mapInArrow(
        search_partition, "word string, n_near long, near string, near_n long"
    )
    best_match = F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias("best")
    neighbours = matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best_match
    )
    meets_ratio = f"best.near_n div {min_ratio:d} >= n"
    words_with_forms = words.join(neighbours, "word", "left").selectExpr(
        "word",
        f"IF({meets_ratio}, best.near, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"IF({meets_ratio}, best.near_n, NULL) AS form_n",
    )
    return _with_roots(checkpoint(words_with_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _assign_blocking_keys(words: DataFrame, shard_symbols: int) -> DataFrame:
    """Replicate words so that those matching outside positions `low` to `high`, at length `size`, share a `key`.

    Each word is keyed at its own length and at length + 1, where it represents the result of a deletion.
    """
    sized_words = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS size"
    )
    keyed_words = _bisect_key_ranges(
        sized_words.selectExpr("*", "0 AS low", "size AS high")
    )
    finished_parts = []
    while (hot_keys := _find_hot_keys(keyed_words, shard_symbols)) is not None:
        finished_parts.append(keyed_words.join(hot_keys, "key", "left_anti"))
        keyed_words = checkpoint(
            _bisect_key_ranges(keyed_words.join(hot_keys, "key", "left_semi"))
        )
    return reduce(DataFrame.unionByName, finished_parts, keyed_words)


def _bisect_key_ranges(word_ranges: DataFrame) -> DataFrame:
    midpoint = "int((low + high) div 2)"
    halves = word_ranges.selectExpr(
        "word",
        "n",
        "size",
        f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
    )
    key = F.expr("xxhash64(size, low, high, left(word, low), right(word, size - high))")
    return halves.filter("low < high").withColumn("key", key)


def _find_hot_keys(keyed_words: DataFrame, shard_symbols: int) -> DataFrame | None:
    """Return splittable keys that exceed the shard size based on a length-weighted sample, or None if none do."""
    weight = max(shard_symbols // _SAMPLES_PER_SHARD, 1)
    sample = keyed_words.filter(
        f"high - low > 1 AND pmod(hash(word), {weight}) < length(word)"
    )
    sizes = sample.groupBy("key").agg(
        F.expr(f"sum(greatest(size, {weight})) AS symbols"), F.count("*").alias("drawn")
    )
    hot_keys = sizes.filter(
        f"symbols > {shard_symbols:d} AND drawn >= {_MIN_HOT_KEY_SIZE}"
    ).select("key")
    return None if hot_keys.isEmpty() else broadcast_if_small(checkpoint(hot_keys))


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_symbols: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key` into shards of about `shard_symbols` each, without splitting a key's group."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = rows["key"].to_numpy()
        bounds = np.concatenate(
            ([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)])
        )
        ranges = iter_batch_ranges(
            get_text_buffers(rows["word"])[1][bounds], shard_symbols, shard_symbols
        )
        *full_shards, last_shard = (
            rows[bounds[start] : bounds[end]] for start, end in ranges
        )
        yield from full_shards
        pending = [last_shard]
    yield from pending


def _drop_singleton_groups(shard: pa.RecordBatch) -> pa.RecordBatch:
    keys = shard["key"].to_numpy()
    same_as_next = keys[1:] == keys[:-1]
    return shard.filter(np.append(same_as_next, False) | np.append(False, same_as_next))


def _search_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Return each matched word's neighbour count and most frequent neighbour, aggregating pairs within the task."""
    words = shard["word"].unique().sort()
    word_ids = pc.index_in(shard["word"], words).to_numpy().astype(np.int64)
    counts = np.zeros(len(words), np.int64)
    counts[word_ids] = shard["n"].to_numpy()
    ids_by_rank = np.argsort(-counts, kind="stable")
    ranks = np.argsort(ids_by_rank)

    is_query = shard["size"].to_numpy() == pc.utf8_length(shard["word"]).to_numpy()
    lows, highs = (shard[name].to_numpy()[is_query] for name in ("low", "high"))
    n_near = np.zeros(len(words), np.int64)
    best_ranks = np.full(len(words), len(words) - 1)
    for query_ids, match_ids in WordIndex(to_python_strings(words)).search(
        word_ids[is_query], lows, highs
    ):
        for src, dst in ((query_ids, match_ids), (match_ids, query_ids)):
            np.add.at(n_near, src, 1)
            np.minimum.at(best_ranks, src, ranks[dst])
    best_ids = ids_by_rank[best_ranks]
    columns = {
        "word": words,
        "n_near": n_near,
        "near": words.take(best_ids),
        "near_n": counts[best_ids],
    }
    return pa.record_batch(columns).filter(n_near > 0)


def _with_roots(words: DataFrame) -> DataFrame:
    """Add `root` to materialised `words`, first resolving the few intermediate forms that have a form themselves.

    Counts grow geometrically along a chain, so recursion is shallow. To avoid skew, joins are keyed on a form, which
    only its neighbours can share, and never on a root, which any number of words can share.
    """
    forms = words.filter("form IS NOT NULL").select("word", "form")
    intermediate_forms = checkpoint(
        forms.join(forms.selectExpr("form AS word").distinct(), "word", "left_semi")
    )
    if intermediate_forms.isEmpty():
        return words.withColumn("root", F.coalesce("form", "word"))
    form_roots = _with_roots(intermediate_forms).selectExpr("word AS step", "root")
    joined = words.withColumn("step", F.coalesce("form", "word")).join(
        form_roots, "step", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "step")).drop("step")
