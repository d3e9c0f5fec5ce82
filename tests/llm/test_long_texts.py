"""One very long text gives the same results as a short one would, in about the same working memory."""

import random
import tracemalloc
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    BYTE_VOCABULARY,
    EDGE_CASE_TEXTS,
    WORD_VOCABULARY,
    reference_token_ids,
    prose,
    tokenizer,
)
from velotide.llm import bpe, quality, tokens
from velotide.llm.language import SuffixAutomaton, identify_texts
from velotide.llm.simhash import fingerprint

MB = 1 << 20

# Kept for good, as a buffer must not outlive the pool that it came from.
memory_pools = []


def compute_digests(texts, vocabulary):
    return list(
        bpe.summarise_texts(
            texts, Path(vocabulary).read_text(), tokens.sha256_of_round_trip
        )
    )


# What the tasks of each query do with a batch of texts.
TASKS = {
    "quality": lambda texts: list(quality.count_terms(texts)),
    "bpe": lambda texts: compute_digests(texts, WORD_VOCABULARY),
    "language": lambda texts: identify_texts(
        texts, {"aa": SuffixAutomaton(prose(0, 500).encode())}
    ),
    "simhash": lambda texts: fingerprint(texts[0].as_buffer()),
}


@pytest.fixture(scope="module")
def long_text():
    return " ".join(random.Random(0).choices(prose("long", 5000).split(), k=4 * MB))[
        : 20 * MB
    ]


def measure_peak_bytes(task, texts):
    """The most that Python and NumPy have held at once, plus the most that Arrow has."""
    usual = pa.default_memory_pool()
    memory_pools.append(pa.proxy_memory_pool(usual))
    pa.set_memory_pool(memory_pools[-1])
    tracemalloc.start()
    try:
        task(texts)
        return tracemalloc.get_traced_memory()[1] + memory_pools[-1].max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(usual)


@pytest.mark.parametrize("name", TASKS)
def test_ten_times_the_text_takes_about_the_same_working_memory(long_text, name):
    short = pa.array([long_text[: 2 * MB]])
    long = pa.array([long_text])
    TASKS[name](short)
    for_short = measure_peak_bytes(TASKS[name], short)
    for_long = measure_peak_bytes(TASKS[name], long)
    assert for_long < min(for_short + 10 * MB, 50 * MB)


@pytest.mark.parametrize("window_bytes", [1, 2, 7, 30_000])
def test_term_counts_do_not_depend_on_the_windows(monkeypatch, window_bytes):
    monkeypatch.setattr(quality, "_HASHES_AT_ONCE", 20_000)
    far_echoes = prose(0, 20_000) + prose(1, 16_000) + prose(0, 20_000) + "x" * 70_000
    texts = pa.array(
        [
            *filter(None, EDGE_CASE_TEXTS),
            far_echoes if window_bytes > 7 else prose(0, 40) * 2,
        ]
    )
    whole, windowed = (
        np.vstack(list(quality.count_terms(texts, size))) for size in (MB, window_bytes)
    )
    assert np.array_equal(whole, windowed)


@pytest.mark.parametrize(
    "vocabulary", [WORD_VOCABULARY, BYTE_VOCABULARY], ids=["word", "byte"]
)
def test_ids_and_digests_do_not_depend_on_the_windows(monkeypatch, vocabulary):
    for module in (tokens, bpe):
        monkeypatch.setattr(module, "TEXT_BYTES_AT_ONCE", 23)
    odd = list(filter(None, EDGE_CASE_TEXTS))
    texts = [
        "",
        *odd,
        "".join(random.Random(0).choices(odd, k=200)),
        f"a {'日本語' * 3000} b {'ab' * 3000}",
    ]
    ids = [reference_token_ids(vocabulary, text) for text in texts]
    decoded = tokenizer(vocabulary).decode_batch(ids, skip_special_tokens=False)
    assert compute_digests(pa.array(texts), vocabulary) == [
        (
            len(some),
            sha256(" ".join(map(str, some)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for some, text in zip(ids, decoded)
    ]
    encoder = tokens.library_encoder(Path(vocabulary).read_text())
    assert encoder.encode(pa.array(texts), end_id=1).to_pylist() == [
        [*some, 1] for some in ids
    ]
