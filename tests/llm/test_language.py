import pickle
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    doc,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from velotide.llm.batches import lengths_to_offsets
from velotide.llm.language import (
    SuffixAutomaton,
    TextBlocks,
    identify_language,
    identify_texts,
    filter_by_language,
    train_language_models,
    normalise_texts,
)

# Imbalanced training data: one language has many documents, mostly duplicates, while another has only one.
LABELLED_DOCS = [
    *(doc(n, prose(min(n, 150), lang="aa"), "aa") for n in range(600)),
    *(doc(n, prose(n, lang="bb"), "bb") for n in range(1)),
    *(doc(n, prose(n, lang="cc"), "cc") for n in range(20)),
    *(
        doc(None, text, lang)
        for text, lang in [
            (None, "dd"),
            ("123", "dd"),
            ("words", None),
            ("words", "und"),
        ]
    ),
]


@pytest.fixture(scope="module")
def languages(spark):
    return train_language_models(create_documents_df(spark, LABELLED_DOCS))


def reference_phrases(text, reference):
    phrase_count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@pytest.mark.parametrize("block_bytes", [1, 7, 256])
def test_automaton_phrase_counts_match_greedy_longest_match_parse(block_bytes):
    rng = random.Random(0)
    for size in (0, 1, 5, 40, 3000):
        reference = bytes(rng.choices(b"abc", k=size))
        texts = [
            bytes(rng.choices(b"abcd", [9, 9, 9, 1], k=length))
            for length in (*range(40), 256, 512, 6000)
        ]
        texts += [reference * 2, b"a" * 4000, b"abc" * 1000]
        blocks = TextBlocks.of(
            np.frombuffer(b"".join(texts), np.uint8),
            lengths_to_offsets([*map(len, texts)]),
            block_bytes,
        )
        assert SuffixAutomaton(reference).count_phrases(blocks)[0].tolist() == [
            reference_phrases(t, reference) for t in texts
        ]


@pytest.mark.parametrize("window_bytes", [61, 1000, 10**6])
def test_coverage_matches_full_text_parse_for_any_window_size(window_bytes):
    def normalise(text):
        return normalise_texts(pa.array([text]))[0].tobytes()

    reference = normalise(prose(0, 400, "bb"))
    text = f"{prose(1, 300, 'bb').upper()} {'1, ' * 100} {prose(0, 300, 'bb')}"
    (result,) = identify_texts(
        pa.array([text]), {"bb": SuffixAutomaton(reference)}, window_bytes
    ).to_pylist()
    assert result["coverage"] == 1 - reference_phrases(
        normalise(text), reference
    ) / len(normalise(text))


def test_pickled_automaton_excludes_transition_table():
    automaton = SuffixAutomaton(prose(0, 2000).encode())
    table = automaton.table
    pickled = pickle.dumps(automaton)
    assert len(pickled) < len(automaton.reference) + 200 < table.nbytes / 10
    assert np.array_equal(pickle.loads(pickled).table, table)


def test_texts_are_normalised_independently():
    data, offsets = normalise_texts(pa.array(["Ä,  b1 ", "", "..c"]))
    assert (data.tobytes().decode(), offsets.tolist()) == ("ä b  c", [0, 5, 5, 7])


def test_classifies_unseen_texts_despite_imbalanced_training_data(spark, languages):
    assert list(languages) == ["aa", "bb", "cc"]
    rows = [
        doc(n, prose(f"new {n}", 8, lang).upper(), source=lang)
        for n in range(50)
        for lang in SYLLABLES
    ]
    predictions = identify_language(
        create_documents_df(spark, rows), languages
    ).collect()
    assert sum(row.lang_pred == row.source for row in predictions) >= 0.98 * len(rows)


def test_long_text_is_classified_without_truncation(spark, languages):
    text = prose(0, 20_000, "aa") + prose(0, 1000, "cc") * 250
    assert (
        identify_language(create_documents_df(spark, [text]), languages)
        .first()
        .lang_pred
        == "cc"
    )


def test_only_texts_without_letters_are_undetermined(spark, languages):
    texts = [*EDGE_CASE_TEXTS, "12 ½ — 😀", "ª"]
    for n, row in collect_by_id(
        identify_language(
            with_conflicting_columns(create_documents_df(spark, texts), "score"),
            languages,
        )
    ).items():
        assert (
            (row.lang_pred != "und")
            == any(map(str.isalpha, texts[n] or ""))
            == (row.score > 0)
        )
        assert 0 <= row.score <= 1 and 0 <= row.coverage <= 1


def test_ties_resolve_to_first_label_alphabetically(spark):
    model = SuffixAutomaton(b"same text")
    assert tuple(
        identify_language(
            create_documents_df(spark, ["same"]), {"y": model, "x": model}
        ).first()
    )[-3:] == ("x", 0.5, 0.75)


def test_reference_text_is_bounded_and_independent_of_row_order(spark):
    first, second = (
        train_language_models(
            create_documents_df(spark, LABELLED_DOCS[::step], 2 + step), 1024
        )
        for step in (1, -1)
    )
    assert all(
        np.array_equal(first[lang].table, second[lang].table) for lang in SYLLABLES
    )
    assert 17.5 < first["aa"].phrase_bits < 18.01


def test_filter_drops_unknown_scripts_and_leaves_other_rows_unchanged(spark, languages):
    rows = [
        doc(1, prose("x")),
        doc(1, prose("x")),
        doc(None, prose("y", lang="bb")),
        doc(2, "ελληνικά"),
        doc(3, None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "lang_pred", "coverage"
    )
    filtered_df = filter_by_language(docs, languages)
    assert sorted(filtered_df.collect(), key=str) == sorted(
        docs.filter("doc_id IS NULL OR doc_id = 1").collect(), key=str
    )
    assert filter_by_language(docs, {}).count() == 4


def test_filter_drops_untrained_language_in_known_script_and_keeps_requested_languages(
    spark, languages
):
    finnish = "Sininen raitiovaunu kulkee satamasta torille, kun aurinko nousee ja kalastajat palaavat saaristosta."
    rows = [
        doc(0, finnish),
        doc(1, prose("x")),
        doc(2, prose("x", lang="cc")),
        doc(3, prose("y"), "own label"),
    ]
    docs = create_documents_df(spark, rows)
    assert (
        identify_language(docs.filter("doc_id = 0"), {"aa": languages["aa"]})
        .first()
        .coverage
        > 0.4
    )

    def run_filter(*wanted):
        filtered_df = filter_by_language(
            docs,
            {lang: languages[lang] for lang in ("aa", "cc")},
            wanted or None,
            "lang",
        )
        return dict(filtered_df.select("doc_id", "lang").collect())

    assert (run_filter(), run_filter("cc")) == (
        {1: "aa", 2: "cc", 3: "own label"},
        {2: "cc"},
    )
    with pytest.raises(ValueError, match="fi"):
        run_filter("fi")


def test_language_count_is_limited_only_by_max_total_bytes(spark):
    labelled_df = create_documents_df(
        spark, [doc(n, "words", str(n)) for n in range(5)]
    )
    assert len(train_language_models(labelled_df, max_total_bytes=5 * 256)) == 5
    with pytest.raises(ValueError, match="room for only 4"):
        train_language_models(labelled_df, max_total_bytes=4 * 256)


def test_empty_input_returns_no_models_or_predictions(spark, languages):
    assert train_language_models(create_documents_df(spark, [])) == {}
    assert (
        identify_language(create_documents_df(spark, ["words"]), {}).first().lang_pred
        == "und"
    )
    assert identify_language(create_documents_df(spark, []), languages).collect() == []
