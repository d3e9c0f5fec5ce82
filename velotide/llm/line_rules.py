"""Quality rules based on per-document text statistics and per-host boilerplate lines. No Python runs on the executors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    evaluate_once,
    numbered,
    restore_columns,
    salted_join,
    stash_columns,
    expand_struct,
)
from velotide.session import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
# PEM header and footer lines, which downstream secret scanning needs to detect a key.
_PEM_MARKER_PATTERN = r"-----(?:BEGIN|END) [A-Z ]{1,50}-----"


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and for rejecting documents with too little text left.

    A line is removed if it occurs in more than `max_documents` of its host's documents. On a smaller host, more than
    `max_share` of them is enough, provided that is at least `min_documents`. A document is `depleted` if it had lines
    removed and retains fewer than `min_words_left` words, or less than `min_share_left` of its original words.
    """

    max_documents: int = 100
    max_share: float = 0.01
    min_documents: int = 5
    min_words_left: int = 20
    min_share_left: float = 0.3


def apply_quality_rules(
    docs: DataFrame,
    host_column: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Add text statistics, the text without boilerplate, and quality flags to `docs` (`doc_id`, `text`, `host_column`).

    Words are separated by ASCII whitespace, and lines by line feeds. The statistics describe the original text:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of #*$%&|<>);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs more than once;
    - `base_failed`: there are fewer than 50 words, or more than half of them are in repeated trigrams.

    Lines are compared across a host's documents ignoring case, whitespace, punctuation and numeric values. Lines without
    a letter have no other content, so their words are compared verbatim. `clean_text` omits the lines that exceed
    `limits`, counted in `n_lines_removed` and `n_words_removed`. PEM BEGIN and END lines are always kept, or secret
    scanning would miss the rest of the key. A document is `kept` unless it is `base_failed` or `depleted`.

    Rows with the same text count as one document, so exact duplicates aren't treated as boilerplate and deduplication can
    still keep one. Null hosts form their own group. A null or empty text has no words, is left unchanged, and fails.
    Ids are only used to join lines back to their rows, and may be null or duplicated. Texts are evaluated in full
    regardless of length, and an empty table produces no rows.
    """
    join_key = unique_column_name(docs, "key")
    removed_column = unique_column_name(docs, "removed")
    document_key = F.struct(
        "doc_id", F.xxhash64(_host_hash(host_column), "text").alias("page")
    )
    lines = numbered(
        _hash_lines(
            docs.select(
                document_key.alias("key"), _host_hash(host_column).alias("host"), "text"
            )
        )
    )
    boilerplate = salted_join(
        lines, _find_frequent_lines(lines, limits), ["line"], "row"
    )
    removed_lines = (
        boilerplate.groupBy("key")
        .agg(F.collect_set(F.struct("pos", "words")))
        .toDF(join_key, removed_column)
    )

    rows = expand_struct(
        docs.withColumn(join_key, document_key),
        _compute_text_counts(F.coalesce("text", F.lit(""))),
    )
    rows = rows.join(
        broadcast_if_small(checkpoint(removed_lines), removed_column), join_key, "left"
    )
    n_words_removed = F.coalesce(
        F.aggregate(
            F.col(removed_column)["words"],
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        ),
        F.lit(0),
    )
    n_words_left = F.col("n_words") - n_words_removed
    depleted = (n_words_removed > 0) & (
        (n_words_left < limits.min_words_left)
        | (n_words_left < limits.min_share_left * F.col("n_words"))
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    output_columns = {
        "base_failed": base_failed,
        "n_lines_removed": F.coalesce(F.array_size(removed_column), F.lit(0)).cast(
            "long"
        ),
        "n_words_removed": n_words_removed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
        "clean_text": F.when(F.isnull(removed_column), F.col("text")).otherwise(
            _remove_lines(F.col(removed_column)["pos"])
        ),
    }
    return rows.withColumns(output_columns).drop(join_key, removed_column)


def filter_by_quality_rules(
    docs: DataFrame,
    host_column: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with their original columns and boilerplate removed from `text`."""
    annotated = apply_quality_rules(
        stash_columns(docs, doc_id="doc_id", text="text", host=host_column),
        "host",
        limits,
    )
    return restore_columns(annotated.filter("kept"), docs, text="clean_text")


def _host_hash(host_column: str) -> Column:
    return F.xxhash64(F.isnull(host_column), host_column)


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one narrow row per non-blank line, except PEM markers. `line` hashes the host and the normalised line."""
    lines = docs.select(
        "key", "host", F.posexplode(F.split("text", "\n")).alias("pos", "text")
    )
    text = F.col("text")
    stripped = F.regexp_replace(
        F.regexp_replace(F.lower(text), r"[\p{P}\p{Z}\s]+", ""), "[0-9]+", "0"
    )
    normalised = F.when(text.rlike(r"\p{L}"), stripped).otherwise(
        F.array_join(_extract_words(text), " ")
    )
    line_columns = [
        F.xxhash64("host", normalised).alias("line"),
        F.array_size(_extract_words(text)).alias("words"),
    ]
    is_pem_marker = text.contains("-----") & text.rlike(_PEM_MARKER_PATTERN)
    return lines.filter(text.rlike(_WORD_PATTERN) & ~is_pem_marker).select(
        "key", "host", "pos", *line_columns
    )


def _find_frequent_lines(lines: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("key.page").alias("documents")
    )
    candidates = checkpoint(
        line_counts.filter(
            F.col("documents") >= min(limits.min_documents, limits.max_documents + 1)
        )
    )
    host_counts = lines.groupBy("host").agg(
        F.count_distinct("key.page").alias("host_documents")
    )
    threshold = F.least(
        F.lit(limits.max_documents), limits.max_share * F.col("host_documents")
    )
    return checkpoint(
        salted_join(candidates, host_counts, ["host"], "line")
        .filter(F.col("documents") > threshold)
        .select("line")
    )


def _remove_lines(positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda pos: lines[pos]), "\n"
        )

    return evaluate_once(F.split("text", "\n"), join_remaining_lines)


def _compute_text_counts(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def build_counts_struct(words: Column) -> Column:
        counts = {
            "n_words": F.array_size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                lines,
                lambda lines: F.array_size(lines)
                - F.array_size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return evaluate_once(_extract_words(text), build_counts_struct)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Sorting by hash makes duplicates adjacent, in O(n log n) with no shuffle."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(ngram_hash.alias("hash"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                F.get(ngrams, index - 1)["hash"], F.get(ngrams, index + 1)["hash"]
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        positions = F.transform(
            starts,
            lambda start: F.array(*(start + offset for offset in range(_WINDOW_WORDS))),
        )
        return F.array_size(F.array_distinct(F.flatten(positions)))

    last_start = F.array_size(words) - _WINDOW_WORDS
    return F.when(last_start < 1, 0).otherwise(
        evaluate_once(
            F.sort_array(F.transform(F.sequence(F.lit(0), last_start), hash_ngram)),
            count_covered_words,
        )
    )
