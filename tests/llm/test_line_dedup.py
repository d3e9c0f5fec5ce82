import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    doc,
    create_documents_df,
    with_conflicting_columns,
)
from velotide.llm import frames
from velotide.llm.line_dedup import deduplicate_lines, build_keep_bitmaps
from velotide.session import setting


def reference_dedup(rows):
    def line_key(line):
        return line.encode().strip().lower().decode()

    def rank(row):
        return row["doc_id"] is None, row["doc_id"] or 0

    first_seen, results = {}, []
    for row in sorted(rows, key=rank):
        lines = (row["text"] or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(line_key(line)) < 10
            or first_seen.setdefault(line_key(line), rank(row)) == rank(row)
        ]
        results.append(
            (
                row["doc_id"],
                len(lines),
                len(lines) - len(kept_lines),
                row["text"] and "\n".join(kept_lines),
            )
        )
    return Counter(results)


def outcome(df):
    return Counter(
        map(tuple, df.select("doc_id", "n_lines", "n_dropped", "kept_text").collect())
    )


@pytest.mark.parametrize(
    "ranges, batch, broadcast_words", [("1", "10000", 10**6), ("23", "7", 0)]
)
def test_dedup_matches_reference_across_partition_and_batch_boundaries(
    spark, monkeypatch, ranges, batch, broadcast_words
):
    rng = random.Random(0)
    lines = ["the very common line"] * 150 + [f"shared line {n}" for n in range(300)]
    lines += [
        "",
        "too short",
        "ten points",
        "éééééééé😀",
        "ÉCOLE normale",
        "école NORMALE",
        "\xa0ten points",
    ] * 5

    def make_line():
        return (
            rng.choice(["", " \t", "\v\f"])
            + rng.choice([str, str.title])(rng.choice(lines))
            + rng.choice("\r ")
        )

    rows = [
        doc(n, "\n".join(make_line() for _ in range(rng.randrange(12))))
        for n in rng.sample(range(-99, 999), 300)
    ]
    rows += [
        doc(doc_id, "\n".join(make_line() for _ in range(900)))
        for doc_id in (-100, 2**62, 2**62 + 1)
    ]
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_words)
    with (
        setting(spark, "spark.sql.shuffle.partitions", ranges),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch),
    ):
        assert outcome(
            deduplicate_lines(create_documents_df(spark, rows))
        ) == reference_dedup(rows)


def test_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = [f"line number {n}" for n in range(200_000)]
    docs = create_documents_df(
        spark, [f"{lines[1]}\n{lines[63]}\n{lines[128_002]}", "\n".join(lines)]
    )
    (bitmap,) = build_keep_bitmaps(docs).collect()
    assert (bitmap.doc_id, list(map(tuple, bitmap.keep))) == (
        1,
        [(0, 2**63 - 3), (1999, ~4)],
    )
    del lines[128_002], lines[63], lines[1]
    assert collect_by_id(deduplicate_lines(docs))[1].kept_text == "\n".join(lines)


def test_handles_edge_case_texts_duplicate_ids_and_conflicting_columns(spark):
    rows = [doc(n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2, 1)]
    rows += [doc(0, "a line that is shared")] * 2 + [
        doc(0, "first\na line that is shared")
    ]
    rows += [
        doc(50, "a line that is shared\nsecond"),
        doc(50, "third\na line that is shared"),
    ] * 2
    rows += [
        doc(None, "a line that is shared"),
        doc(None, "only without an id"),
        doc(None, "ONLY without an id"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows),
        "keep",
        "n_lines",
        "text_hash",
        "pos",
        "id",
        "report",
    )
    result_df = deduplicate_lines(docs)
    assert outcome(result_df) == reference_dedup(rows)
    assert result_df.columns == [*docs.columns, "n_dropped", "kept_text"]
    assert {row.keep for row in result_df.collect()} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []
