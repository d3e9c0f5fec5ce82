"""Batch tokenization using a vocabulary file from the `tokenizers` library.

Words repeat often, so each batch is split into chunks at boundaries that no token can cross, and only the
chunks missing from the worker's cache are encoded.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from velotide.llm.batches import (
    IS_SPACE,
    to_list_array,
    flatten_lists,
    prepare_workers,
    to_python_strings,
    get_text_buffers,
    iter_text_slices,
    iter_text_windows,
)

# Reduces each list of token ids to a long. Operators apply it in the tokenizing worker to avoid a second worker.
Digest = Callable[[pa.Array], pa.Array]

IDS = pa.list_(pa.int32())
TEXT_BYTES_AT_ONCE = 1 << 20

# Per-worker cache of encoded chunks.
_CACHE_SCHEMA = pa.schema({"chunk": pa.string(), "ids": IDS})
_MEMO_BYTES = 48 << 20
_CHUNKS_PER_BATCH = 64
_ONE_SPACE = pa.scalar(" ")

# Normalizer and pre-tokenizer steps of a vocabulary that drops whitespace and uses end-of-word markers instead.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_CHARACTER_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}]

# Whether a byte value can be the second-to-last byte of a non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_SPACE, _MARK = 1, 2


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `directory` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file so that executors don't need a local copy."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def crc32_of_ids(lists: pa.Array) -> pa.Array:
    """Return the unsigned CRC-32 of each id list, encoded as little-endian 32-bit integers. Usable as a `Digest`."""
    values, offsets = flatten_lists(lists)
    return pa.array(
        [
            zlib.crc32(values[start:end].astype("<u4"))
            for start, end in pairwise(offsets)
        ],
        pa.int64(),
    )


def sha256_of_round_trip(steps: Iterable[tuple[pa.Array, str]]) -> tuple[int, str, str]:
    """Return the token count and SHA-256 digests of the ids (as space-separated decimals) and text in `steps`."""
    count, ids_hash, text_hash = 0, sha256(), sha256()
    for ids, text in steps:
        if len(ids):
            ids_hash.update(b" " if count else b"")
            ids_hash.update(
                pc.binary_join(
                    to_list_array(ids.cast(pa.string()), [0, len(ids)]), _ONE_SPACE
                )[0].as_buffer()
            )
        text_hash.update(text.encode())
        count += len(ids)
    return count, ids_hash.hexdigest(), text_hash.hexdigest()


def splits_between_words(spec: dict) -> bool:
    """Return whether `spec` describes a byte-level tokenizer whose tokens never extend past the end of a word."""
    normalizers = _get_stage_steps(spec["normalizer"], "normalizers")
    pre_tokenizers = _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")
    if (
        not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
    ):
        return False
    for token in spec["added_tokens"]:
        is_context_sensitive = any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        if is_context_sensitive or any(map(str.isspace, token["content"])):
            return False
    if (
        pre_tokenizers[:-1] == [_WORD_PRE_TOKENIZER]
        and not pre_tokenizers[-1]["use_regex"]
    ):
        return all(
            step in [*_CHARACTER_NORMALIZERS, _WHITESPACE_NORMALIZER]
            for step in normalizers
        )
    return (
        len(pre_tokenizers) == 1
        and pre_tokenizers[0]["use_regex"]
        and all(step in _CHARACTER_NORMALIZERS for step in normalizers)
    )


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return [] if stage is None else stage.get(key, [stage])


class ChunkEncoder:
    """Caching batch encoder for the tokenizer `spec` that calls `encode_chunks` on cache misses.

    Texts are split at the start of each whitespace run, and between an ASCII letter and punctuation. If those
    boundaries aren't known to be safe for the tokenizer, texts are encoded unsplit.
    """

    def __init__(self, spec: dict, encode_chunks: Callable[[pa.Array], pa.Array]):
        self._encode_chunks = encode_chunks
        self._splits = splits_between_words(spec)
        punctuation = set(string.punctuation).difference(
            *(token["content"] for token in spec["added_tokens"])
        )
        self._kinds = bytes(
            _SPACE if IS_SPACE[byte] else _MARK if chr(byte) in punctuation else 0
            for byte in range(256)
        )
        self._memo = pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Return a list of token ids per text, with `end_id` appended if given."""
        encoded_slices = [
            self._encode_slice(text_slice, end_id)
            for text_slice in iter_text_slices(texts, TEXT_BYTES_AT_ONCE)
        ]
        # Arrow's allocator would otherwise retain the working memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(encoded_slices or [pa.array([], IDS)])

    def windows(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Split one slice into windows at safe token boundaries, using `iter_text_windows`."""
        return (
            iter_text_windows(texts, TEXT_BYTES_AT_ONCE, self._boundaries)
            if self._splits
            else iter([texts])
        )

    def _encode_slice(self, texts: pa.Array, end_id: int | None) -> pa.Array:
        *leading_windows, last_window = self.windows(texts)
        if not leading_windows:
            return self._encode_window(last_window, end_id)
        encoded_windows = [
            *(self._encode_window(window, None) for window in leading_windows),
            self._encode_window(last_window, end_id),
        ]
        ids = pa.concat_arrays([encoded.values for encoded in encoded_windows])
        return to_list_array(ids, [0, len(ids)])

    def _encode_window(self, texts: pa.Array, end_id: int | None) -> pa.Array:
        data, offsets = get_text_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._splits:
            is_boundary[self._boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        chunks = chunks.dictionary_encode()
        ids, chunk_offsets = flatten_lists(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        offsets = chunk_offsets[np.searchsorted(boundaries, offsets)]
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def _boundaries(self, data: np.ndarray) -> np.ndarray:
        byte_classes = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        candidates = np.flatnonzero(byte_classes[2:] > 0) + 2
        prev_byte = data[candidates - 1]
        second_prev_byte = data[candidates - 2]
        after_space = (
            IS_SPACE[prev_byte]
            | (prev_byte > 127) & _IS_UNICODE_SPACE_BYTE[second_prev_byte]
        )
        return candidates[
            np.where(
                byte_classes[candidates] == _SPACE, ~after_space, _IS_LETTER[prev_byte]
            )
        ]

    def _look_up(self, unique_chunks: pa.Array) -> pa.Array:
        # Use the cache as the probe side so that Arrow builds its hash table on the smaller side.
        match_indices = pc.index_in(self._memo["chunk"], value_set=unique_chunks)
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[match_indices.drop_null()] = pc.indices_nonzero(
            match_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._memo) + np.arange(len(cache_misses))

        chunks = unique_chunks.take(cache_misses)
        self._memo = pa.concat_batches(
            [
                self._memo,
                pa.record_batch([chunks, self._encode_chunks(chunks)], _CACHE_SCHEMA),
            ]
        )
        token_ids = self._memo["ids"].take(cache_indices)
        while self._memo.nbytes > _MEMO_BYTES:
            # Frequent chunks tend to be cached early, so evict the newer half.
            self._memo = self._memo[: len(self._memo) // 2]
        return token_ids


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> ChunkEncoder:
    """Build an encoder from the contents of a vocabulary file. It is cached per worker and reused across tasks."""
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    spec = json.loads(tokenizer.to_str())
    del spec["model"]
    if not splits_between_words(spec) or any(
        "0" in token["content"] for token in spec["added_tokens"]
    ):
        return ChunkEncoder(
            spec, lambda chunks: _encode_each(tokenizer, to_python_strings(chunks))
        )
    return ChunkEncoder(spec, partial(_encode_joined, tokenizer))


def _encode_each(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.Array:
    return pa.array(
        (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ),
        IDS,
    )


def _encode_joined(tokenizer: Tokenizer, chunks: pa.Array) -> pa.Array:
    """Encode chunks in batches, delimited by a digit that always forms its own token.

    This amortizes the per-call overhead, which is comparable to encoding one word. Chunks that contain digits,
    or whose last character could merge with one, are encoded individually.
    """
    is_joinable = pc.match_substring_regex(chunks, r"^\PN*[\pL\pP]$").to_numpy(
        zero_copy_only=False
    )
    texts = (
        "0".join((*batch, ""))
        for batch in batched(
            to_python_strings(chunks.filter(is_joinable)), _CHUNKS_PER_BATCH
        )
    )
    ids, _ = flatten_lists(_encode_each(tokenizer, texts))
    delimiter_indices = np.flatnonzero(
        ids == tokenizer.encode("0", add_special_tokens=False).ids[0]
    )
    batched_ids = to_list_array(
        np.delete(ids, delimiter_indices),
        np.append(0, delimiter_indices - np.arange(len(delimiter_indices))),
    )
    unbatched_ids = _encode_each(
        tokenizer, to_python_strings(chunks.filter(~is_joinable))
    )
    return pa.concat_arrays([unbatched_ids, batched_ids]).take(
        np.argsort(np.argsort(is_joinable, kind="stable"))
    )
