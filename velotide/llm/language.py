"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's reference text, which a suffix
automaton finds in one step per byte. Fewer phrases mean lower cross-entropy. The cost of a phrase is the number of
bits needed to encode its position in the reference, so languages with little labelled text are not penalised.
"""

from __future__ import annotations

import math
import string
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    prepare_workers,
    sanitise_text,
    get_text_buffers,
    iter_text_slices,
    iter_text_windows,
)
from velotide.llm.frames import restore_columns, stash_columns, expand_struct

UNDETERMINED = "und"

_PASSAGE_BYTES = 256
# Block size for parsing, which is vectorised across thousands of blocks. It doesn't affect the result.
_BLOCK_BYTES = 256
# Fixed cost of a phrase, in addition to encoding its position in the reference.
_PHRASE_BITS = 8

# ASCII non-letters carry little language signal and are mapped to spaces. This also frees zero for padding.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
)
_PAD, _UNSEEN = 0, 1

# Minimum size in bytes of the held-out quarter of a reference, which is used to calibrate coverage.
_MIN_HELD_OUT = 1024


class TextBlocks(NamedTuple):
    """Normalised texts as zero-padded blocks, one per column of `data`. `firsts` indexes each text's first block."""

    data: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, block_size: int = _BLOCK_BYTES
    ) -> TextBlocks:
        """Split the texts delimited by `offsets` in `data` into blocks."""
        lengths = np.diff(offsets)
        block_offsets = lengths_to_offsets(lengths // block_size + 1)
        block_lengths = np.full(block_offsets[-1], block_size, np.int16)
        block_lengths[block_offsets[1:] - 1] = lengths % block_size
        blocks = np.zeros((len(block_lengths), block_size), np.uint8)
        blocks[np.arange(block_size, dtype=np.int16) < block_lengths[:, None]] = data
        return cls(blocks.T.copy(), block_offsets[:-1])


@dataclass(frozen=True)
class SuffixAutomaton:
    """A table-driven suffix automaton of a reference text. A byte that can't extend the match starts a new phrase.

    Only the reference is serialised, and each worker builds the transition table lazily. Each reference byte adds at
    most two rows of 160 entries, and about 200 bytes of table for Latin scripts.
    """

    reference: bytes

    def __reduce__(self) -> tuple:
        return SuffixAutomaton, (self.reference,)

    @property
    def phrase_bits(self) -> float:
        """The cost of encoding one phrase, in bits."""
        return math.log2(len(self.reference) + 1) + _PHRASE_BITS

    @cached_property
    def columns(self) -> bytes:
        """The mapping from byte value to transition table column."""
        byte_to_column = {
            byte: column
            for column, byte in enumerate(sorted(set(self.reference)), _UNSEEN + 1)
        }
        return bytes(
            byte_to_column.get(byte, _UNSEEN if byte else _PAD) for byte in range(256)
        )

    @cached_property
    def table(self) -> np.ndarray:
        """The transition table, one row per state. An entry is twice the next row's offset, plus one if a phrase starts."""
        edges = _build_suffix_automaton(self.reference.translate(self.columns))
        width = max(self.columns) + 1
        restart_row = [
            int(column != _PAD) + 2 * width * edges[0].get(column, 0)
            for column in range(width)
        ]
        table = np.tile(np.array(restart_row, np.int32), len(edges))
        for state in range(1, len(edges)):
            for column, target in (edges[state] | {_PAD: state}).items():
                table[state * width + column] = 2 * width * target
        return table

    def count_phrases(
        self, blocks: TextBlocks, state: int = 0
    ) -> tuple[np.ndarray, int]:
        """Return the number of phrases starting in each text, and the final state. The first text resumes from `state`.

        All blocks are parsed speculatively from the start state, then reparsed from the previous block's end state until
        the two parses converge, usually within a word or two. If they never converge, the following blocks also had the
        wrong entry state, and are reparsed sequentially until one ends in the state that was assumed.
        """
        columns = np.frombuffer(
            blocks.data.tobytes().translate(self.columns), np.uint8
        ).reshape(blocks.data.shape)
        counts, end_states = np.zeros((2, columns.shape[1]), np.int32)
        for column in columns:
            end_states = self.table.take(end_states + column)
            counts += end_states & 1
            end_states >>= 1

        is_continuation = np.ones(len(end_states) + 1, bool)
        is_continuation[[*blocks.firsts, -1]] = False
        entry_states = np.append(state, end_states[:-1] * is_continuation[1:-1])
        for block in (
            self._reparse_until_met(columns, entry_states, counts, end_states) + 1
        ):
            while (
                is_continuation[block] and entry_states[block] != end_states[block - 1]
            ):
                entry_states[block] = end_states[block - 1]
                counts[block], end_states[block] = self._walk(
                    columns[:, block].tolist(), int(entry_states[block])
                )
                block += 1
        return np.add.reduceat(counts, blocks.firsts, dtype=np.int64), int(
            end_states[-1]
        )

    def coverage_limit(self, strictness: float) -> float:
        """Return a coverage threshold, interpolated by `strictness` from foreign text (0) to held-out text (1).

        The reversed held-out text is a proxy for foreign text: it has the same letters, in an order that the
        language doesn't use. Returns 0 if the reference is too short to calibrate.
        """
        size = len(self.reference) // 4
        if size < _MIN_HELD_OUT:
            return 0.0
        held_out = np.frombuffer(self.reference, np.uint8, size)
        blocks = TextBlocks.of(np.append(held_out, held_out[::-1]), size * np.arange(3))
        held_out_coverage, foreign_coverage = (
            1 - SuffixAutomaton(self.reference[size:]).count_phrases(blocks)[0] / size
        )
        return float(
            foreign_coverage + strictness * (held_out_coverage - foreign_coverage)
        )

    def _reparse_until_met(
        self,
        columns: np.ndarray,
        entry_states: np.ndarray,
        counts: np.ndarray,
        end_states: np.ndarray,
    ) -> np.ndarray:
        """Reparse from `entry_states`, updating `counts` and `end_states` in place. Return the unconverged blocks."""
        unconverged = np.flatnonzero(entry_states)
        states = np.stack([entry_states[unconverged], np.zeros_like(unconverged)])
        for column in columns:
            if not len(unconverged):
                break
            states = self.table.take(states + column[unconverged])
            counts[unconverged] += (states[0] & 1) - (states[1] & 1)
            states >>= 1
            unconverged = unconverged[states[0] != states[1]]
            states = states[:, states[0] != states[1]]
        end_states[unconverged] = states[0]
        return unconverged

    def _walk(self, columns: list[int], state: int) -> tuple[int, int]:
        table, phrase_count = memoryview(self.table), 0
        for column in columns:
            state, starts_phrase = divmod(table[state + column], 2)
            phrase_count += starts_phrase
        return phrase_count, state


def train_language_models(
    labelled: DataFrame,
    max_language_bytes: int = 48_000,
    max_total_bytes: int = 256_000,
) -> dict[str, SuffixAutomaton]:
    """Build an automaton for each `lang` in `labelled` (`text`, `lang`) from a sample of its distinct passages.

    Reference text is capped at `max_language_bytes` per language and `max_total_bytes` overall, which bounds the
    data collected and broadcast. Passages are sampled by hash, so duplicates and row order don't affect the result.
    Rows with a null or `und` label and passages without a letter are ignored, and an empty table produces no
    models. Raises `ValueError` if `max_total_bytes` can't hold one 256-byte passage for each label.
    """
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("binary"))
    starts = F.explode(
        F.sequence(F.lit(1), F.length("text") + 1, F.lit(_PASSAGE_BYTES))
    ).alias("start")
    passage = F.make_valid_utf8(
        F.substring("text", F.col("start"), _PASSAGE_BYTES).cast("string")
    )
    passages = (
        rows.filter(F.col("lang") != UNDETERMINED)
        .select("*", starts)
        .select("lang", passage.alias("passage"))
    )
    passages = passages.filter(F.col("passage").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("passage") / 2**62 + 2
    )

    max_languages = max_total_bytes // _PASSAGE_BYTES
    passage_counts = dict(
        passages.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(passage_counts) > max_languages:
        raise ValueError(
            f"max_total_bytes leaves room for only {max_languages} languages, and lang has more values"
        )
    if not passage_counts:
        return {}
    sample_size = max(
        1,
        min(max_language_bytes, max_total_bytes // len(passage_counts))
        // _PASSAGE_BYTES,
    )
    # `draw` is uniform between 0 and 4. Pre-filter on it so only a small multiple of the sample size is ranked.
    thresholds = F.create_map(
        *(
            F.lit(x)
            for lang, count in passage_counts.items()
            for x in (lang, 8 * (sample_size + 32) / count)
        )
    )
    candidates = passages.filter(F.col("draw") < thresholds[F.col("lang")]).distinct()
    ranked = candidates.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("lang").orderBy("draw", "passage")),
    )
    sample = (
        ranked.filter(F.col("rank") <= sample_size)
        .select("rank", "lang", "passage")
        .collect()
    )

    def build_reference(lang: str) -> bytes:
        joined = " ".join(row.passage for row in sorted(sample) if row.lang == lang)
        return normalise_texts(
            pa.array([joined.replace("\N{REPLACEMENT CHARACTER}", " ")])
        )[0].tobytes()

    return {
        lang: SuffixAutomaton(build_reference(lang)) for lang in sorted(passage_counts)
    }


def identify_language(
    docs: DataFrame, models: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Add `lang_pred`, the language with the lowest parse cost for the whole `text`, with its `score` and `coverage`.

    `score` is the predicted language's normalised weight, where a language's weight halves with each extra phrase.
    `coverage` is the fraction of bytes that continue a phrase, which is low for text unlike any known language.
    Both range from 0 to 1. Ties resolve to the first label in sort order. If the text is null or has no letter, or
    `models` is empty, the result is `und` with zeros. Long texts are parsed window by window, in constant memory
    and with the same result. Duplicate rows get the same prediction, and an empty table produces no rows.
    """
    prepare_workers(docs.sparkSession)
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(models.items()))
    )

    @F.arrow_udf("lang_pred string, score double, coverage double")
    def cross_parse(texts: pa.Array) -> pa.Array:
        return identify_texts(texts, broadcast_models.value)

    return expand_struct(docs, cross_parse(sanitise_text("text")))


def filter_by_language(
    docs: DataFrame,
    models: Mapping[str, SuffixAutomaton],
    target_languages: Collection[str] | None = None,
    fill: str | None = None,
    min_coverage: float = 0.4,
    strictness: float = 0.4,
) -> DataFrame:
    """Return the rows of `docs` whose text is in one of `target_languages`, by default any language in `models`.

    The closest language is always predicted, so a text must also reach both that model's `coverage_limit` at
    `strictness` and `min_coverage`. Rows are unchanged, except that nulls in the column `fill` are filled with the
    prediction. If `models` is empty, no language can be ruled out, and only texts without a letter are dropped.
    """
    if unknown := set(target_languages or ()) - models.keys():
        raise ValueError(f"no labelled text has taught {sorted(unknown)}")
    if not models:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    languages = models.keys() if target_languages is None else set(target_languages)
    thresholds = {
        lang: max(models[lang].coverage_limit(strictness), min_coverage)
        for lang in languages
    }
    threshold_map = F.create_map(
        *(F.lit(x) for item in thresholds.items() for x in item)
    ).cast("map<string, double>")
    predictions = identify_language(
        stash_columns(docs, text="text", label=fill or F.lit(None)), models
    )
    filtered = predictions.filter(
        F.col("coverage") >= threshold_map[F.col("lang_pred")]
    )
    overrides = {fill: "label"} if fill else {}
    return restore_columns(
        filtered.withColumn("label", F.coalesce("label", "lang_pred")),
        docs,
        **overrides,
    )


def identify_texts(
    texts: pa.Array,
    models: Mapping[str, SuffixAutomaton],
    window_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Compute the `identify_language` predictions for one Arrow batch."""
    return pa.concat_arrays(
        [
            _identify_slice(text_slice, models, window_bytes)
            for text_slice in iter_text_slices(texts, window_bytes)
        ]
    )


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case `texts` and collapse each run of ASCII non-letters to one space. Return the bytes and offsets."""
    data, offsets = get_text_buffers(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    extra_spaces = np.setdiff1d(
        np.flatnonzero((data[1:] == 32) & (data[:-1] == 32)) + 1, offsets
    )
    return np.delete(data, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


def _identify_slice(
    texts: pa.Array, models: Mapping[str, SuffixAutomaton], window_bytes: int
) -> pa.Array:
    automata = models or {UNDETERMINED: SuffixAutomaton(b"")}
    phrase_counts = np.zeros((len(automata), len(texts)), np.int64)
    states = [0] * len(automata)
    lengths, has_letter, after_space = 0, False, False
    for window in iter_text_windows(
        texts, window_bytes, lambda data: np.flatnonzero(data >> 6 != 0b10)
    ):
        data, offsets = normalise_texts(window)
        if after_space and data[0] == 32:
            data, offsets = data[1:], offsets - [0, 1]
        after_space = not len(data) or data[-1] == 32
        blocks = TextBlocks.of(data, offsets)
        for i, automaton in enumerate(automata.values()):
            counts, states[i] = automaton.count_phrases(blocks, states[i])
            phrase_counts[i] += counts
        lengths += np.diff(offsets)
        has_letter |= pc.match_substring_regex(window, r"\pL").to_numpy(
            zero_copy_only=False
        )

    phrase_bits = np.array([[automaton.phrase_bits] for automaton in automata.values()])
    costs = phrase_counts * (phrase_bits / phrase_bits.max())
    best = costs.argmin(axis=0)
    is_identified = has_letter & bool(models)
    fields = {
        "lang_pred": pa.array([*automata, UNDETERMINED]).take(
            np.where(is_identified, best, len(automata))
        ),
        "score": is_identified / np.exp2(costs.min(axis=0) - costs).sum(axis=0),
        "coverage": is_identified
        * (1 - phrase_counts[best, np.arange(len(texts))] / np.maximum(lengths, 1)),
    }
    return pa.record_batch(fields).to_struct_array()


def _build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton of `reference` and return each state's transitions (Blumer et al., 1985)."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(transitions: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(edges) - 1

    for symbol in reference:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            suffix_links[target] = suffix_links[last] = clone = add_state(
                dict(edges[target]), suffix_links[target], max_lengths[state] + 1
            )
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges
