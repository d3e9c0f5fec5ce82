"""Classify document quality with k-nearest neighbours in a latent semantic analysis (LSA) space.

Each text has three equally weighted feature groups: words, character-shape trigrams (case, digits,
punctuation), and the distance to the previous occurrence of each word or word trigram. The TF-IDF vectors are
projected onto the top singular vectors of the labelled examples.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.llm.batches import (
    IS_SPACE,
    to_list_array,
    prepare_workers,
    sanitise_text,
    get_text_buffers,
    iter_text_slices,
)
from velotide.llm.frames import bounded_sample, expand_struct
from velotide.session import checkpoint

# Index ranges of the word, shape and repeat-distance features in the hashed term vector.
_WORDS = slice(0, 512)
_SHAPES = slice(512, 1024)
_ECHOES = slice(1024, 1056)
_NUM_TERMS = _ECHOES.stop
_REPEAT_DISTANCE_BUCKETS = 16
# Repeats at this distance or greater all fall into the last bucket.
_FAR_REPEAT_DISTANCE = 1 << (_REPEAT_DISTANCE_BUCKETS - 2)

_DOCUMENTS_PER_BATCH = 256
_SLICE_BYTES = 1 << 20
_HASHES_AT_ONCE = 1 << 21
# Similarities within this tolerance are treated as ties.
_EPSILON = 1e-9

_NORMALIZE_TABLE = bytes(
    32 if IS_SPACE[byte] else byte for byte in bytes(range(256)).lower()
)
# Each character class and punctuation mark has its own shape code. All other bytes are treated as lowercase letters.
_CHAR_CLASSES = [
    " \t\v\f\r",
    "\n",
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
_CHAR_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


def _murmur3_mix(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finalizer to 32-bit values."""
    values = (values ^ values >> 16) * np.uint32(0x85EBCA6B)
    values = (values ^ values >> 13) * np.uint32(0xC2B2AE35)
    return values ^ values >> 16


# A word's hash is the sum of its adjacent byte-pair hashes. A pair of spaces hashes to zero.
_PAIR_HASH = _murmur3_mix(np.arange(1 << 16, dtype=np.uint32) ^ np.uint32(0x2020))
_SHAPE_TERM = (_PAIR_HASH % (_SHAPES.stop - _SHAPES.start) + _SHAPES.start).astype(
    np.int32
)


@dataclass(frozen=True)
class QualityModel:
    """Fitted IDF weights, LSA components (one per column), and unit-length example embeddings with their labels."""

    idf: np.ndarray
    directions: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Project rows of term counts to unit-length LSA vectors. Text with no words maps to the zero vector."""
        return _l2_normalize(_compute_tfidf(counts, self.idf) @ self.directions)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the cosine-weighted mean label of each vector's nearest examples, or 0.5 if none is similar."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.examples.T
        kth = max(len(self.labels) - neighbours, 0)
        similarities *= similarities > np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth, None] - _EPSILON, _EPSILON
        )
        weight_sums = similarities.sum(axis=1)
        return np.divide(
            similarities @ self.labels,
            weight_sums,
            out=np.full(len(weight_sums), 0.5),
            where=weight_sums > 0,
        ).round(9)


def fit_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 4096,
    n_components: int = 64,
) -> QualityModel:
    """Fit the model on the `docs` (`doc_id`, `text`) labelled 0 or 1 in `labels_df` (`doc_id`, `quality`).

    Document frequencies are computed over all of `docs`. At most `max_examples` labelled documents are sampled by
    hash, which bounds the data collected and later broadcast. Null labels, out-of-range labels and labels for
    unknown ids are ignored. Conflicting labels for the same id are averaged.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    valid_labels_df = labels_df.selectExpr(
        "doc_id", "try_cast(quality AS double) AS label"
    ).filter("label IN (0, 1)")
    valid_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels_df = F.broadcast(bounded_sample(valid_labels_df, max_examples))

    @F.arrow_udf("array<int>")
    def count_terms_udf(batch: pa.Array) -> pa.Array:
        counts = np.vstack([block.astype(np.int32) for block in count_terms(batch)])
        return to_list_array(counts.ravel(), _NUM_TERMS * np.arange(len(counts) + 1))

    counts_df = checkpoint(
        texts.join(sampled_labels_df, "doc_id").select(
            "doc_id", "label", count_terms_udf("text").alias("counts")
        )
    )
    sample = bounded_sample(counts_df, max_examples).toArrow()
    idf = _compute_idf(texts)
    tfidf = _compute_tfidf(
        sample["counts"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_TERMS),
        idf,
    )
    eigenvalues, components = np.linalg.eigh(tfidf.T @ tfidf)
    components = components[:, eigenvalues > _EPSILON][:, -n_components:].copy()
    return QualityModel(
        idf, components, _l2_normalize(tfidf @ components), sample["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add `score`, the weighted vote of the `neighbours` examples nearest the full `text`, and `predicted` (score >= 0.5).

    Each text is compared with every example, one block at a time. Examples tied with the last neighbour are included.
    Null, empty or blank text scores 0. Any other text scores 0.5 if there are no examples or none is similar. Long
    texts are processed in windows to bound memory, with identical results. Duplicate rows get the same score,
    and empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, predicted int")
    def predict_quality_udf(texts: pa.Array) -> pa.Array:
        local_model = model_broadcast.value
        block_scores = [
            local_model.vote(local_model.embed(counts), neighbours) * counts.any(axis=1)
            for counts in count_terms(texts)
        ]
        scores = np.concatenate(block_scores)
        return pa.record_batch(
            {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}
        ).to_struct_array()

    return expand_struct(docs, predict_quality_udf(sanitise_text("text")))


def count_terms(
    texts: pa.Array, window_bytes: int = _SLICE_BYTES
) -> Iterator[np.ndarray]:
    """Yield blocks of hashed term counts, one row per text. Text with no words gets an all-zero row."""
    for text_slice in iter_text_slices(texts, window_bytes, _DOCUMENTS_PER_BATCH):
        data, _ = get_text_buffers(text_slice)
        counts = (
            _count_terms_in_batch(text_slice)
            if len(data) <= window_bytes
            else _count_terms_in_windows(data, window_bytes)[None]
        )
        yield counts * counts[:, _WORDS].any(axis=1, keepdims=True)


def _count_terms_in_batch(texts: pa.Array) -> np.ndarray:
    # Pad each text with two spaces on both sides so its terms don't depend on adjacent texts in the batch.
    data, offsets = get_text_buffers(pc.binary_join_element_wise("", texts, "  "))
    data = data.tobytes() + b"  "
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.int32) * _NUM_TERMS, np.diff(offsets)
    )
    word_starts, pair_hashes = _hash_byte_pairs(data)
    word_hashes = np.add.reduceat(pair_hashes, word_starts, dtype=np.uint32)
    word_row_offsets = row_offsets[word_starts]
    same_doc = word_row_offsets[:-2] == word_row_offsets[2:]
    term_indices = [
        word_row_offsets + word_hashes % _WORDS.stop,
        row_offsets + _hash_shape_trigrams(data),
        _bucket_repeat_distances(word_hashes, word_row_offsets) + _ECHOES.start,
        _bucket_repeat_distances(
            _hash_word_trigrams(word_hashes)[same_doc], word_row_offsets[2:][same_doc]
        )
        + _ECHOES.start
        + _REPEAT_DISTANCE_BUCKETS,
    ]
    return sum(
        np.bincount(indices, minlength=len(texts) * _NUM_TERMS)
        for indices in term_indices
    ).reshape(len(texts), _NUM_TERMS)


def _count_terms_in_windows(text: np.ndarray, window_bytes: int) -> np.ndarray:
    """Count the terms of one long text in windows. A word that spans a boundary carries its partial hash forward."""

    def iter_windows() -> Iterator[bytes]:
        overlap = b"  "
        for start in range(0, len(text), window_bytes):
            yield (window := overlap + text[start : start + window_bytes].tobytes())
            overlap = window[-2:]
        yield overlap + b"  "

    def iter_word_hashes() -> Iterator[np.ndarray]:
        partial_hash = np.zeros(0, np.uint32)
        for window in iter_windows():
            word_starts, pair_hashes = _hash_byte_pairs(window[:-1])
            partial_hash += pair_hashes[
                : word_starts[0] if len(word_starts) else None
            ].sum(dtype=np.uint32)
            hashes = np.append(
                partial_hash, np.add.reduceat(pair_hashes, word_starts, dtype=np.uint32)
            )
            yield hashes[:-1]
            partial_hash = hashes[-1:]
        yield partial_hash

    def iter_trigram_hashes() -> Iterator[np.ndarray]:
        hashes = np.zeros(0, np.uint32)
        for block in iter_word_hashes():
            yield _hash_word_trigrams(hashes := np.append(hashes[-2:], block))

    bincount = partial(np.bincount, minlength=_NUM_TERMS)
    counts = sum(
        bincount(_hash_shape_trigrams(window)) for window in iter_windows()
    ) + sum(bincount(block % _WORDS.stop) for block in iter_word_hashes())
    counts[_ECHOES] = np.append(
        _count_repeat_distances(iter_word_hashes),
        _count_repeat_distances(iter_trigram_hashes),
    )
    return counts


def _hash_shape_trigrams(data: bytes) -> np.ndarray:
    shapes = np.frombuffer(data.translate(_CHAR_CLASS_TABLE), np.uint8).astype(
        np.uint16
    )
    return _SHAPE_TERM.take(
        (shapes[:-2] * (len(_CHAR_CLASSES) + 1) + shapes[1:-1])
        * (len(_CHAR_CLASSES) + 1)
        + shapes[2:]
    )


def _hash_byte_pairs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the adjacent byte pairs that start a word, and the hashes of all pairs."""
    normalized = np.frombuffer(data.translate(_NORMALIZE_TABLE), np.uint8)
    word_starts = np.flatnonzero((normalized[:-1] == 32) & (normalized[1:] != 32))
    return word_starts, _PAIR_HASH.take(
        normalized[:-1].astype(np.uint16) << 8 | normalized[1:]
    )


def _hash_word_trigrams(word_hashes: np.ndarray) -> np.ndarray:
    return (
        _murmur3_mix(_murmur3_mix(word_hashes[:-2]) + word_hashes[1:-1])
        + word_hashes[2:]
    )


def _count_repeat_distances(
    iter_blocks: Callable[[], Iterator[np.ndarray]],
) -> np.ndarray:
    """Return the `_bucket_repeat_distances` histogram for one text. Each `iter_blocks` call must replay its hashes.

    Short-distance buckets need only a sliding window of recent hashes. Hashes with no match in the window are either
    first occurrences or distant repeats. The distinct count, computed one hash partition per pass, separates the two.
    """

    def compute_histogram(hashes: np.ndarray) -> np.ndarray:
        return np.bincount(
            _bucket_repeat_distances(hashes, np.zeros(len(hashes), np.int32)),
            minlength=_REPEAT_DISTANCE_BUCKETS,
        )

    counts = np.zeros(_REPEAT_DISTANCE_BUCKETS, np.int64)
    recent_hashes = np.zeros(0, np.uint32)
    for block in iter_blocks():
        counts += compute_histogram(
            combined := np.append(recent_hashes, block)
        ) - compute_histogram(recent_hashes)
        recent_hashes = combined[-_FAR_REPEAT_DISTANCE:]
    n_partitions = int(counts[0]) // _HASHES_AT_ONCE + 1
    n_distinct = 0
    for partition in range(n_partitions):
        n_distinct += len(
            _deduplicate_hashes(
                np.concatenate(
                    [
                        _deduplicate_hashes(block[block % n_partitions == partition])
                        for block in iter_blocks()
                    ]
                )
            )
        )
    counts[0], counts[-1] = n_distinct, counts[-1] + counts[0] - n_distinct
    return counts


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return distinct `hashes`, sorting the input in place. `np.unique`'s hash table would use several times the memory."""
    hashes.sort()
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _bucket_repeat_distances(hashes: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
    """Return each hash's row offset plus the bit length of the distance to its previous occurrence in that row (0 if none)."""
    sorted_keys = np.sort(
        hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    positions = sorted_keys.astype(np.uint32)
    hashes = sorted_keys >> 32
    term_indices = row_offsets[positions]
    repeat_indices = np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (term_indices[1:] == term_indices[:-1])
    )
    term_indices[repeat_indices + 1] += np.minimum(
        np.frexp(positions[repeat_indices + 1] - positions[repeat_indices])[1],
        _REPEAT_DISTANCE_BUCKETS - 1,
    )
    return term_indices


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra final entry holds the total document count.
        totals = np.zeros(_NUM_TERMS + 1, np.int64)
        for batch in batches:
            for counts in count_terms(batch["text"]):
                totals += np.append(np.count_nonzero(counts, axis=0), len(counts))
        yield pa.record_batch({"term": np.arange(_NUM_TERMS + 1), "documents": totals})

    partial_counts_df = texts.select("text").mapInArrow(
        count_doc_freqs, "term long, documents long"
    )
    doc_freqs = np.zeros(_NUM_TERMS + 1)
    for term, count in partial_counts_df.groupBy("term").sum("documents").collect():
        doc_freqs[term] = count
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    tfidf = np.sqrt(counts) * idf
    return np.hstack(
        [
            _l2_normalize(tfidf[:, feature_group])
            for feature_group in (_WORDS, _SHAPES, _ECHOES)
        ]
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), _EPSILON)
