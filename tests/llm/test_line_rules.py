import random
import re
import unicodedata
from collections import Counter, defaultdict

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    doc,
    create_documents_df,
    prose,
    uses_python_workers,
    with_conflicting_columns,
    words_of,
)
from velotide.llm.line_rules import (
    BoilerplateThresholds,
    apply_quality_rules,
    filter_by_quality_rules,
)


def reference_counts(text):
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def make_distinct_words(count):
    return " ".join(f"w{n}" for n in range(count))


def test_counts_match_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a a a",
            "a a a a",
            "ab c d a bc d",
            make_distinct_words(49),
            make_distinct_words(50),
        ),
        *(f"{'x ' * repeats}{make_distinct_words(30)}" for repeats in (30, 31)),
        *(" ".join(rng.choices("abcdef\n", k=size)) for size in range(0, 200, 7)),
        prose(0, 60_000) + "\nagain" * 40_000,
    ]
    result_df = apply_quality_rules(create_documents_df(spark, texts))
    assert not uses_python_workers(result_df)
    for doc_id, row in collect_by_id(result_df).items():
        expected = reference_counts(texts[doc_id])
        assert {name: row[name] for name in expected} == expected
        assert not (row.base_failed and row.kept)


def test_clean_text_and_kept_flag_match_reference(spark):
    def line_key(line):
        if not any(map(str.isalpha, line)):
            return " ".join(words_of(line))
        normalised = "".join(
            c
            for c in line.lower()
            if unicodedata.category(c)[0] not in "PZ" and not c.isspace()
        )
        return re.sub("[0-9]+", "0", normalised)

    rng = random.Random(1)
    shared_lines = [
        "",
        "Page 1 of 20",
        "page 7, OF 9",
        "***",
        " *** ",
        "---",
        "42",
        "3.14159",
        "1984",
        "12:30",
    ]
    shared_lines += [prose(n, 15) for n in range(12)]

    def make_text(n):
        return "\n".join(
            [prose(f"own {n}", rng.choice([5, 25, 60])), *rng.sample(shared_lines, 6)]
        )

    rows = [
        doc(n, make_text(n), source=rng.choice(["large"] * 4 + ["small", None]))
        for n in range(90)
    ]
    texts_by_key = defaultdict(set)
    for row in rows:
        for line in filter(words_of, row["text"].split("\n")):
            texts_by_key[row["source"], line_key(line)].add(row["text"])

    results = collect_by_id(apply_quality_rules(create_documents_df(spark, rows)))
    for row in rows:
        clean_text = "\n".join(
            line
            for line in row["text"].split("\n")
            if len(texts_by_key[row["source"], line_key(line)]) < 5
        )
        has_enough_words = len(words_of(clean_text)) >= max(
            20, 0.3 * len(words_of(row["text"]))
        )
        should_keep = (
            has_enough_words and not reference_counts(row["text"])["base_failed"]
        )
        assert (results[row["doc_id"]].clean_text, results[row["doc_id"]].kept) == (
            clean_text,
            should_keep,
        )
    assert any(row.depleted and not row.base_failed for row in results.values())


def test_boilerplate_is_removed_per_source(spark):
    footers = ["Copyright 2019, all rights", "copyright  2024 - ALL rights!"]
    rows = [
        doc(n, f"{footers[n % 2]}\n{prose(n)}\n\n{footers[0]}", source="a")
        for n in range(5)
    ]
    rows += [
        doc(10 + n, f"{prose(10 + n)}\n{footers[0]}\n{footers[0]}", source="b")
        for n in range(4)
    ]
    rows += [
        doc(20 + n, f"{prose(20 + n)}\n{footers[0]}", source=None) for n in range(5)
    ]
    results = collect_by_id(apply_quality_rules(create_documents_df(spark, rows)))
    texts = [results[n].clean_text for n in (0, 1, 10, 20)]
    assert texts == [prose(0) + "\n", prose(1) + "\n", rows[5]["text"], prose(20)]
    assert (results[0].n_lines_removed, results[0].n_words_removed) == (2, 8)
    assert all(row.kept for row in results.values())


def test_boilerplate_in_large_source_must_exceed_relative_or_absolute_threshold(spark):
    line_counts = {"in ten": 10, "in eleven": 11, "in fifteen": 15}
    texts = [
        "\n".join(
            [prose(n), *(line for line, count in line_counts.items() if n < count)]
        )
        for n in range(50)
    ]

    def get_clean_text(**limits):
        return collect_by_id(
            apply_quality_rules(
                create_documents_df(spark, texts),
                limits=BoilerplateThresholds(**limits),
            )
        )[0].clean_text

    assert get_clean_text(max_share=0.2) == prose(0) + "\nin ten"
    assert (
        get_clean_text(max_share=1, max_documents=11)
        == prose(0) + "\nin ten\nin eleven"
    )


def test_drops_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    template = prose("template", 70)
    rows = [
        doc(n, f"{template}\n{prose(n, num_words)}")
        for n, num_words in enumerate([5, 19, 29, 30, 200])
    ]
    rows += [doc(10 + n, prose("copied")) for n in range(300)]
    results = collect_by_id(apply_quality_rules(create_documents_df(spark, rows)))
    assert [results[n].kept for n in range(5)] == [False, False, False, True, True]
    assert all(
        results[10 + n].kept and results[10 + n].clean_text == prose("copied")
        for n in range(300)
    )


def test_preserves_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        doc(doc_id, f"{prose(n)}\nMenu")
        for n, doc_id in enumerate([None, None, 1, 1, 2])
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[-1], doc(3, None)]),
        "kept",
        "n_words",
        "host",
        "line",
    )
    filtered_df = filter_by_quality_rules(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(
        (row.text, row.kept, row.key) for row in filtered_df.collect()
    ) == sorted((prose(n), "mine", "mine") for n in (0, 1, 2, 3, 4, 4))
    assert sorted(
        row.n_words_removed for row in apply_quality_rules(docs).collect()
    ) == [0, 1, 1, 1, 1, 1, 1]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).isEmpty()
