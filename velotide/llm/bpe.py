"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

Further input can change only the last few tokens of a word, and the merge list bounds how many
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder therefore buffers that many
symbols and emits everything before them, so memory use is independent of word length. The `tokenizers` library
is used only to normalise and pre-tokenise text, so that Unicode handling matches; merging is implemented here.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from tokenizers import Tokenizer

from velotide.llm.batches import (
    sanitise_text,
    to_python_strings,
    get_text_buffers,
    iter_text_slices,
)
from velotide.llm.frames import expand_struct
from velotide.llm.tokens import (
    IDS,
    TEXT_BYTES_AT_ONCE,
    ChunkEncoder,
    broadcast_vocabulary,
    splits_between_words,
)

# Reduces one text's stream of (id block, decoded text) pairs to a tuple of column values.
SummaryFunction = Callable[[Iterable[tuple[pa.Array, str]]], tuple]

# One normalisation window, extended over any marks and Hangul jamo that may compose with its last character.
_WINDOW_PATTERN = regex.compile(
    r"(?s).{1,128}[\p{M}\p{Hangul_Syllable_Type=V}\p{Hangul_Syllable_Type=T}]*"
)
# Exceeds the number of characters the pre-tokeniser patterns inspect to find a word's boundary or type.
_SPLIT_CONTEXT = 4
_ID_BLOCK_SIZE = 8192
_EMPTY_IDS = pa.array([], pa.int32())

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def encode(docs: DataFrame, vocab_path: str) -> DataFrame:
    """Add an `ids` column by encoding the full `text` with the byte-level BPE vocabulary at `vocab_path`.

    The ids match the `tokenizers` library without added special tokens, truncation or padding. Special tokens that
    appear literally in the text map to their ids. Null or empty text has no ids. Other vocabulary types are rejected.
    Long texts are encoded in windows, so only the output grows with their length. Empty input returns no rows.
    """
    StreamingEncoder(Path(vocab_path).read_text(encoding="utf-8"))
    definition = broadcast_vocabulary(docs.sparkSession, vocab_path)

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return _get_chunk_encoder(definition.value).encode(texts)

    return docs.withColumn("ids", encode_texts(sanitise_text("text")))


def decode(rows: DataFrame, vocab_path: str) -> DataFrame:
    """Add a `decoded` column by decoding `ids`, matching the `tokenizers` library with special tokens included.

    If the vocabulary has no decoder, tokens are joined with spaces. Invalid UTF-8 is replaced with U+FFFD.
    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    definition = broadcast_vocabulary(rows.sparkSession, vocab_path)

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_lists(definition.value, id_lists)

    return rows.withColumn("decoded", decode_ids("ids"))


def round_trip(docs: DataFrame, vocab_path: str) -> DataFrame:
    """Add `ids` and `decoded` in one pass. Chaining `encode` and `decode` would make Spark encode each text twice."""
    return stream_round_trips(
        docs, vocab_path, _concat_blocks, "ids array<int>, decoded string"
    )


def stream_round_trips(
    docs: DataFrame, vocab_path: str, summary: SummaryFunction, schema: str
) -> DataFrame:
    """Encode and decode each text, and add the columns computed by `summary`, declared in the DDL string `schema`.

    `summary` receives each block as soon as it is final, so only the text itself needs memory proportional to its
    length. Null and empty texts have no ids, duplicate rows are encoded identically, and empty input returns no rows.
    """
    StreamingEncoder(Path(vocab_path).read_text(encoding="utf-8"))
    definition = broadcast_vocabulary(docs.sparkSession, vocab_path)
    dtype = to_arrow_type(DataType.fromDDL(schema))

    @F.arrow_udf(schema)
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        return pa.array(list(summarise_texts(texts, definition.value, summary)), dtype)

    return expand_struct(docs, encode_and_decode(sanitise_text("text")))


def summarise_texts(
    texts: pa.Array, definition: str, summary: SummaryFunction
) -> Iterator[tuple]:
    """Yield the summary of each text in one `stream_round_trips` batch. `definition` is the vocabulary JSON."""
    encoder = _get_chunk_encoder(definition)
    decoder = _get_decoder(definition)
    for part in iter_text_slices(texts, TEXT_BYTES_AT_ONCE):
        streams = (
            [_stream_ids(part, definition)]
            if len(part) == 1
            else ([ids.values] for ids in encoder.encode(part))
        )
        yield from (summary(decoder.follow(blocks)) for blocks in streams)


def compute_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of trailing symbols of an incomplete word that further input can affect.

    Consider applying the merges in order to the word with and without its continuation. The results agree up to a
    boundary, which starts at the last symbol and shifts only when a merge joins the tokens on either side of it, by
    the length of the left token. `max_shift` holds how far it can have shifted while a given token is to its right.
    """
    max_shift: Counter[str] = Counter()
    used_tokens = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(
                f"the merge list uses {left + right!r} before it has finished making it"
            )
        used_tokens.update((left, right))
        max_shift[left] = max(max_shift[left], max_shift[right] + len(left))
        max_shift[left + right] = max(max_shift[left + right], max_shift[left])
    return 1 + max(max_shift.values(), default=0)


class StreamingEncoder:
    """Encodes text to token ids from left to right, buffering at most one text window and twice the lookahead."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.spec = spec = json.loads(tokenizer.to_str())
        model = spec.pop("model")
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if (
            model["type"] != "BPE"
            or any(model[option] for option in unsupported)
            or not splits_between_words(spec)
        ):
            raise ValueError("only plain byte-level BPE vocabularies can be streamed")
        merges = [tuple(pair) for pair in model["merges"]]
        self.lookahead = compute_lookahead(merges)
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._ids = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._normalise = (
            tokenizer.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode(self, text: str) -> Iterator[int]:
        """Yield each token id of `text` as soon as further input cannot change it."""
        start = 0
        while special_match := self._special.search(text, start):
            yield from self._merge_stream(
                self._word_parts(text, start, special_match.start())
            )
            yield self._special_ids[special_match[0]]
            start = special_match.end()
        yield from self._merge_stream(self._word_parts(text, start, len(text)))

    def _word_parts(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[str, bool]]:
        """Normalise and pre-tokenise `text[start:end]`, yielding (byte symbols, end-of-word flag) pairs."""
        buffer = ""
        for window in _WINDOW_PATTERN.finditer(text, start, end):
            pending = buffer + self._normalise(window[0])
            buffer = ""
            stable_end = len(pending) - (0 if window.end() == end else _SPLIT_CONTEXT)
            for symbols, (word_start, word_end) in self._split(pending):
                if word_end > stable_end:
                    resume_at = max(word_start, stable_end - _SPLIT_CONTEXT)
                    yield symbols[: len(pending[word_start:resume_at].encode())], False
                    buffer = pending[resume_at:]
                    break
                yield symbols, True

    def _merge_stream(self, parts: Iterable[tuple[str, bool]]) -> Iterator[int]:
        buffer = ""
        for symbols, ends_word in parts:
            buffer += symbols
            if ends_word:
                yield from map(
                    self._ids.__getitem__,
                    self._merge([*buffer[:-1], buffer[-1] + self._word_end]),
                )
                buffer = ""
            elif len(buffer) >= 2 * self.lookahead:
                n_emitted = 0
                for token in self._merge(list(buffer)):
                    if n_emitted + len(token) > len(buffer) - self.lookahead:
                        break
                    yield self._ids[token]
                    n_emitted += len(token)
                buffer = buffer[n_emitted:]

    def _merge(self, tokens: list[str]) -> list[str]:
        """Apply the merges to single symbols, lowest rank first and from left to right."""
        get_rank, no_merge = self._ranks.get, sys.maxsize
        ranks = [*map(get_rank, pairwise(tokens), repeat(no_merge)), no_merge]
        while (min_rank := min(ranks)) < no_merge:
            index = ranks.index(min_rank)
            tokens[index] += tokens.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(
                    (tokens[index - 1], tokens[index]), no_merge
                )
            if index + 1 < len(tokens):
                ranks[index] = get_rank((tokens[index], tokens[index + 1]), no_merge)
        return tokens


class StreamingDecoder:
    """Decodes token ids incrementally, buffering only the bytes of an incomplete UTF-8 character."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["decoder"] is not None and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                "only vocabularies with a byte-level decoder, or none, can be decoded"
            )
        self._separator = b"" if spec["decoder"] else b" "
        token_to_id = spec["model"]["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._unknown = max(token_to_id.values()) + 1
        token_bytes = [b""] * (self._unknown + 1)
        for token, token_id in token_to_id.items():
            is_byte_level = spec["decoder"] and all(
                symbol in _CHAR_TO_BYTE for symbol in token
            )
            token_bytes[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_level
                else self._separator + token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())

    def decode(self, ids: pa.Array, at_once: int = _ID_BLOCK_SIZE) -> Iterator[str]:
        """Decode `ids` in batches of `at_once`, yielding the characters completed by each batch."""
        return (text for _, text in self.follow([ids], at_once))

    def follow(
        self, blocks: Iterable[pa.Array], at_once: int = _ID_BLOCK_SIZE
    ) -> Iterator[tuple[pa.Array, str]]:
        """Decode consecutive `blocks` in batches of up to `at_once` ids, yielding (ids, completed characters) pairs."""
        incomplete, skip_bytes = b"", len(self._separator)
        for ids in (
            block[start : start + at_once]
            for block in blocks
            for start in range(0, len(block), at_once)
        ):
            values = (ids.fill_null(-1) if ids.null_count else ids).to_numpy()
            text = ""
            lookup_ids = np.where(
                (values >= 0) & (values < self._unknown), values, self._unknown
            )
            if data := get_text_buffers(self._spellings.take(lookup_ids))[0].tobytes():
                data = incomplete + data[skip_bytes:]
                skip_bytes = 0
                text, consumed = codecs.utf_8_decode(data, "replace", False)
                incomplete = data[consumed:]
            yield ids, text
        yield _EMPTY_IDS, incomplete.decode(errors="replace")


def _stream_ids(text: pa.Array, definition: str) -> Iterator[pa.Array]:
    """Yield one text's ids in blocks. Long windows with no split point fall back to the streaming encoder."""
    encoder = _get_chunk_encoder(definition)
    for window in encoder.windows(text):
        if window.nbytes <= 2 * TEXT_BYTES_AT_ONCE:
            yield encoder.encode(window).values
        else:
            ids = _get_streaming_encoder(definition).encode(window[0].as_py())
            yield from (
                pa.array(block, pa.int32()) for block in batched(ids, _ID_BLOCK_SIZE)
            )


def _concat_blocks(steps: Iterable[tuple[pa.Array, str]]) -> tuple[np.ndarray, str]:
    blocks, texts = zip(*steps)
    return pa.concat_arrays(blocks).to_numpy(), "".join(texts)


def _decode_lists(definition: str, id_lists: pa.Array) -> pa.Array:
    decoder = _get_decoder(definition)
    return pa.array(
        [
            "".join(decoder.decode(ids.values)) if ids.is_valid else ""
            for ids in id_lists
        ],
        pa.string(),
    )


@lru_cache(maxsize=1)
def _get_streaming_encoder(definition: str) -> StreamingEncoder:
    return StreamingEncoder(definition)


@lru_cache(maxsize=1)
def _get_chunk_encoder(definition: str) -> ChunkEncoder:
    streaming_encoder = _get_streaming_encoder(definition)

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        return pa.array(
            (
                list(streaming_encoder.encode(chunk))
                for chunk in to_python_strings(chunks)
            ),
            IDS,
        )

    return ChunkEncoder(streaming_encoder.spec, encode_chunks)


@lru_cache(maxsize=1)
def _get_decoder(definition: str) -> StreamingDecoder:
    return StreamingDecoder(definition)
