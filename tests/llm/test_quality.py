import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    doc,
    create_documents_df,
    prose,
    with_conflicting_columns,
    words_of,
)
from velotide.llm.quality import (
    QualityModel,
    count_terms,
    fit_quality_model,
    score_quality,
)


def text(n):
    """Return clean text for odd n, and text corrupted in one of three ways for even n."""
    words = prose(n, 60 + n % 90, ["aa", "bb"][n // 6 % 2]).split(" ")
    corrupted_variants = [
        [f"{word}$$" for word in words],
        words[:7] * 12,
        [word.upper() for word in words],
    ]
    return " ".join(words if n % 2 else corrupted_variants[n // 2 % 3])


def labels(spark, pairs):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, pair)) for pair in pairs], schema)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        create_documents_df(spark, map(text, range(300))),
        labels(spark, ((n, n % 2) for n in range(200))),
        150,
    )


def test_model_fit_on_bounded_sample_classifies_held_out_documents(spark, model):
    assert model.examples.shape == (150, 64)
    scored = score_quality(
        create_documents_df(spark, [doc(n, text(n)) for n in range(200, 400)]), model
    ).collect()
    assert sum(row.predicted == row.doc_id % 2 for row in scored) >= 196


def test_batched_scores_match_per_document_knn_vote(spark, model):
    mixed_texts = [f"{text(2 * n + 1)} {text(2 * n)[: 3 * n]}" for n in range(300)]
    texts = [*EDGE_CASE_TEXTS, *mixed_texts, text(1) + " ALL CAPS" * 200_000]
    scored = collect_by_id(
        score_quality(
            with_conflicting_columns(
                create_documents_df(spark, texts, 1), "score", "predicted"
            ),
            model,
            neighbours=7,
        )
    )
    for n, doc_text in enumerate(texts):
        vector = model.embed(next(count_terms(pa.array([doc_text or ""]))))[0]
        nearest = sorted(zip(model.examples @ vector, model.labels))[-7:]
        weighted_votes = sum(cosine * label for cosine, label in nearest)
        expected = (
            weighted_votes / sum(cosine for cosine, _ in nearest)
            if words_of(doc_text)
            else 0
        )
        assert (scored[n].score, scored[n].predicted) == (
            pytest.approx(expected),
            expected >= 0.5,
        )
    assert any(0.1 < row.score < 0.9 for row in scored.values())
    assert scored[len(texts) - 1].predicted == 0


def test_vote_includes_tied_neighbours_and_excludes_negative_similarity():
    examples = np.array([[0.6, 0.8], [0.6, -0.8], [0.6, 0.8], [0.0, 1.0]])
    model = QualityModel(
        np.ones(1), np.ones(1), examples, np.array([1.0, 0.0, 1.0, 0.0])
    )
    assert model.vote(np.array([[1.0, 0.0], [-1.0, 0.0]]), 1) == pytest.approx(
        [2 / 3, 0.5]
    )


def test_ignores_invalid_labels_and_averages_conflicting_labels(spark):
    docs = create_documents_df(
        spark,
        [
            doc(1, "one text"),
            doc(1, "one text"),
            doc(2, "b"),
            doc(None, "c"),
            doc(4, None),
        ],
    )
    labels_df = labels(
        spark,
        [(1, 1), (1, 0), (1, 0), (1, 0), (2, None), (2, 7), (None, 1), (9, 1), (4, 1)],
    )
    model = fit_quality_model(
        with_conflicting_columns(docs, "label", "quality"),
        with_conflicting_columns(labels_df, "text"),
    )
    assert sorted(model.labels) == [0.25, 1]
    assert [
        row.score for row in score_quality(docs, model).filter("doc_id = 1").collect()
    ] == [0.25, 0.25]


def test_empty_input_yields_neutral_model_and_no_rows(spark):
    model = fit_quality_model(create_documents_df(spark, []), labels(spark, []))
    assert sorted(
        row.score
        for row in score_quality(
            create_documents_df(spark, ["words", ""]), model
        ).collect()
    ) == [0, 0.5]
    assert score_quality(create_documents_df(spark, []), model).collect() == []
