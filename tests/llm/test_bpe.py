import json
import random
import tracemalloc
from collections import deque
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    BYTE_VOCABULARY,
    EDGE_CASE_TEXTS,
    WORD_VOCABULARY,
    collect_by_id,
    create_documents_df,
    reference_token_ids,
    prose,
    tokenizer,
    with_conflicting_columns,
)
from velotide.llm import bpe, tokens
from velotide.llm.packing import tokenize_and_split
from velotide.llm.tokens import library_encoder

parametrize_vocabularies = pytest.mark.parametrize(
    "vocabulary", [WORD_VOCABULARY, BYTE_VOCABULARY], ids=["word", "byte"]
)

FRAGMENTS = [
    *"aZé1.!'| \n\t\xa0\u2003\u0301\u0323\u1112\u1161😀",
    "'s",
    "'re",
    "the",
    "<|endoftext|>",
    "ing" * 45,
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=150
).map("".join)


@cache
def machines(vocabulary):
    tokenizer_json = Path(vocabulary).read_text(encoding="utf-8")
    return (
        bpe.StreamingEncoder(tokenizer_json),
        bpe.StreamingDecoder(tokenizer_json),
        library_encoder(tokenizer_json),
    )


def write_modified_vocabulary(vocabulary, output_dir, **overrides):
    path = output_dir / "vocabulary.json"
    path.write_text(
        json.dumps(json.loads(Path(vocabulary).read_text(encoding="utf-8")) | overrides)
    )
    return str(path)


@parametrize_vocabularies
def test_encode_and_decode_match_reference_tokenizer(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 30_000, "bb"),
        prose(1, 3000).replace(" ", ""),
        "twice",
        "twice",
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, partitions=1), "ids", "decoded"
    )
    streamed = collect_by_id(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    assert collect_by_id(bpe.round_trip(docs, vocabulary)) == streamed
    chunked = collect_by_id(
        tokenize_and_split(docs, vocabulary, end_id=7, capacity=10**9)
    )
    for n, text in enumerate(texts):
        ids = reference_token_ids(vocabulary, text)
        assert (streamed[n].ids, chunked[n].ids) == (ids, [*ids, 7])
        assert streamed[n].decoded == tokenizer(vocabulary).decode(
            ids, skip_special_tokens=False
        )


@parametrize_vocabularies
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(edge_case_texts, max_size=4))
def test_chunk_and_window_boundaries_do_not_change_tokens(vocabulary, texts):
    streaming_encoder, _, chunk_encoder = machines(vocabulary)
    expected = [reference_token_ids(vocabulary, text) for text in texts]
    assert [list(streaming_encoder.encode(text)) for text in texts] == expected
    assert chunk_encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@parametrize_vocabularies
def test_streaming_encoder_handles_long_character_runs(vocabulary):
    rng = random.Random(0)
    runs = [
        "a" * 1001,
        " " * 700 + "x",
        "=" * 999 + "'s",
        "é" * 600,
        "0" * 500,
        "a" + "\u0301\u0323" * 200,
    ]
    runs += ["".join(rng.choices(FRAGMENTS, k=400)) for _ in range(40)]
    for text in runs + ["".join(rng.choices("etaoinshr", k=3000)) for _ in range(5)]:
        assert list(machines(vocabulary)[0].encode(text)) == reference_token_ids(
            vocabulary, text
        )


def test_chunk_cache_eviction_does_not_change_tokens(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 2_000)
    _, _, chunk_encoder = machines(BYTE_VOCABULARY)
    for text in (prose(seed, 300) for seed in range(5)):
        assert chunk_encoder.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(BYTE_VOCABULARY, text)
        ]


def test_peak_memory_does_not_grow_with_word_length():
    def measure_peak_bytes(word):
        tracemalloc.start()
        deque(streaming_encoder.encode(word), maxlen=0)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    streaming_encoder = machines(WORD_VOCABULARY)[0]
    assert measure_peak_bytes("together" * 3000) < 1.5 * measure_peak_bytes(
        "together" * 150
    )


def test_lookahead_covers_chained_merges():
    def apply_merges(word):
        spaced = f" {'  '.join(word)} "
        for left, right in merges:
            spaced = spaced.replace(f" {left}  {right} ", f" {left}{right} ")
        return spaced.split()

    merges = [("c", "d"), ("b", "c"), ("a", "b"), ("a", "a")]
    assert (apply_merges("aabc"), apply_merges("aabcd")) == (
        ["aa", "bc"],
        ["a", "ab", "cd"],
    )
    assert bpe.compute_lookahead(merges) == 5
    for word in map("".join, product("abcd", repeat=7)):
        first_token = apply_merges(word[:6])[0]
        assert len(first_token) > 6 - 5 or apply_merges(word)[0] == first_token
    with pytest.raises(ValueError, match="before it has finished"):
        bpe.compute_lookahead([("ab", "c"), ("a", "b")])


@parametrize_vocabularies
def test_incremental_decoding_handles_split_and_invalid_characters(vocabulary):
    rng = random.Random(1)
    random_sequences = [
        rng.choices([*range(256), 49407, 60_000], k=40) for _ in range(50)
    ]
    for ids in [reference_token_ids(vocabulary, "😀日本é"), *random_sequences]:
        decoded = "".join(machines(vocabulary)[1].decode(pa.array(ids), at_once=1))
        assert decoded == tokenizer(vocabulary).decode(ids, skip_special_tokens=False)


def test_null_and_unknown_ids_are_skipped(spark):
    ids_df = spark.sql(
        "SELECT explode(array(array(NULL, -3, 64, 99999, 65), NULL, array())) AS ids"
    )
    assert [row.decoded for row in bpe.decode(ids_df, WORD_VOCABULARY).collect()] == [
        "a b",
        "",
        "",
    ]


def test_unsupported_tokenizer_falls_back_to_whole_texts_or_raises(spark, tmp_path):
    vocabulary = write_modified_vocabulary(
        BYTE_VOCABULARY, tmp_path, normalizer={"type": "Prepend", "prepend": "x"}
    )
    docs = create_documents_df(spark, ["one two, three"], partitions=1)
    assert tokenize_and_split(docs, vocabulary, 7, 100).first().ids == [
        *reference_token_ids(vocabulary, "one two, three"),
        7,
    ]
    with pytest.raises(ValueError, match="can be streamed"):
        bpe.encode(docs, vocabulary)


def test_handles_invalid_utf8_and_empty_input(spark):
    # The text is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert bpe.encode(invalid_df, BYTE_VOCABULARY).first().ids == reference_token_ids(
        BYTE_VOCABULARY, "a\ufffdb"
    )
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), BYTE_VOCABULARY), BYTE_VOCABULARY
        ).collect()
        == []
    )
