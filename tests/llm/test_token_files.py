from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pytest

from tests.llm.support import (
    BYTE_VOCABULARY,
    EDGE_CASE_TEXTS,
    doc,
    create_documents_df,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)
from velotide.llm.token_files import read_token_files, write_token_files


def test_token_files_round_trip_through_memmap_and_spark(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(40)), "long " * 1_100_000]
    expected = [[*reference_token_ids(BYTE_VOCABULARY, text), 2] for text in texts]
    doc_ids = [(n - 9) * 2**40 for n in range(len(texts))]
    start_offsets = list(accumulate(map(len, expected), initial=0))[:-1]
    output_dir = tmp_path / "a corpus"
    index_df = write_token_files(
        create_documents_df(spark, list(map(doc, doc_ids, texts))),
        output_dir,
        BYTE_VOCABULARY,
        2,
        shards=4,
    )

    shards = sorted(index_df.collect())
    memmaps = {
        extension: [
            np.memmap(output_dir / f"{shard.name}.{extension}", dtype, "r")
            for shard in shards
        ]
        for extension, dtype in {
            "tokens": "<u2",
            "offsets": "<u8",
            "docs": "<i8",
        }.items()
    }
    assert len(shards) == 4
    assert np.concatenate(memmaps["tokens"]).tolist() == list(chain(*expected))
    assert np.concatenate(memmaps["docs"]).tolist() == doc_ids
    assert [
        shard.token_base + offset
        for shard, offsets in zip(shards, memmaps["offsets"])
        for offset in offsets[:-1]
    ] == start_offsets
    assert [start_offsets[shard.doc_base] for shard in shards] == [
        shard.token_base for shard in shards
    ]

    (output_dir / "shard-000000-lost.tokens").write_bytes(b"left by a lost task")
    assert sorted(map(tuple, read_token_files(spark, output_dir).collect())) == list(
        zip(doc_ids, start_offsets, expected)
    )


def test_preserves_duplicate_rows_and_sorts_null_ids_last(spark, tmp_path):
    rows = [
        doc(None, "no id"),
        doc(3, "b"),
        doc(3, "b"),
        doc(3, "another"),
        doc(None, None),
        doc(1, "a"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "ids", "start", "tie"
    )
    assert (
        write_token_files(docs, tmp_path, BYTE_VOCABULARY, 70_000, shards=2)
        .first()
        .dtype
        == "<u4"
    )
    stored_rows = read_token_files(spark, tmp_path).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [1, 3, 3, 3, None, None]
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == Counter(
        (row["doc_id"], *reference_token_ids(BYTE_VOCABULARY, row["text"]), 70_000)
        for row in rows
    )


def test_empty_corpus_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    assert write_token_files(
        create_documents_df(spark, []), tmp_path, BYTE_VOCABULARY, 2
    ).isEmpty()
    assert read_token_files(spark, tmp_path).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, ["a"]), tmp_path, BYTE_VOCABULARY, 2
        )
