from urllib.parse import urlsplit

import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from xxhash import xxh64_intdigest

from tests.llm.support import uses_python_workers, with_conflicting_columns
from velotide.llm.queries import URL_RULES
from velotide.llm.starter_labels import generate_labelled_urls
from velotide.llm.urls import Rule, UrlModel, classify_urls, fit_url_model

BLOCK_ALL_MODEL = UrlModel((0.0,), 5.0)


def create_urls_df(spark, urls):
    return spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/A?x=/#y": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://org/": ("org", "/", "org/", "allow"),
        "http://a.org?to=http://b.com/fr/": ("a.org", "", None, "block"),
        "http://a.com:80/fr/": ("a.com:80", "/fr/", None, "block"),
        "://É.com/fr/a\nb#c": ("É.com", "/fr/a\nb", "com/fr/", "allow"),
        "http://a.org/"
        + "long/" * 50_000: ("a.org", "/" + "long/" * 50_000, "org/", "allow"),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, "block")),
    }
    classified_df = classify_urls(
        with_conflicting_columns(
            create_urls_df(spark, [*expected, None]), "host", "verdict"
        ),
        BLOCK_ALL_MODEL,
        URL_RULES,
    )
    assert not uses_python_workers(classified_df)
    assert classified_df.count() == len(expected) + 1
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in classified_df.collect()
    } == expected


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        Rule("block", "c", "/ab"),
        Rule("allow", "b.c", "/"),
        Rule("allow", "d"),
        Rule("block", "d"),
    ]
    classified_df = classify_urls(
        create_urls_df(spark, ["s://b.c/ab", "s://d/"]), BLOCK_ALL_MODEL, rules
    )
    assert [row.verdict for row in classified_df.collect()] == ["allow", "block"]


def test_model_classifies_held_out_urls(spark):
    labelled_df = generate_labelled_urls(spark)
    model = fit_url_model(labelled_df.filter("hash(url) % 4 <> 0"))
    held_out = classify_urls(labelled_df.filter("hash(url) % 4 = 0"), model).collect()
    assert sum(
        (row.verdict == "block") == row.blocked for row in held_out
    ) >= 0.95 * len(held_out)
    # These sites are fictitious.
    expected = {
        "https://lucky-casino.test/": "block",
        "https://quiet-harbour.test/about": "allow",
        None: "allow",
    }
    assert {
        row.url: row.verdict
        for row in classify_urls(create_urls_df(spark, list(expected)), model).collect()
    } == expected


def test_block_score_matches_fitted_model_probability_on_reference_ngrams(
    spark, monkeypatch
):
    def hash_reference_ngrams(url):
        url_parts = [f".{urlsplit(url).hostname}.", urlsplit(url).path.lower()]
        ngrams = {
            part[start : start + n]
            for part in url_parts
            for n in (3, 4, 5)
            for start in range(len(part) - n + 1)
        }
        return [
            (xxh64_intdigest(ngram.encode(), 42) + 2**63) % 2**64 - 2**63
            for ngram in ngrams
        ]

    original_fit, models = LogisticRegression.fit, []
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[0],
    )
    classified_rows = classify_urls(
        generate_labelled_urls(spark, 300),
        fit_url_model(generate_labelled_urls(spark, 200), buckets=512),
    ).collect()
    ngrams_df = spark.createDataFrame(
        pa.table({"grams": [hash_reference_ngrams(row.url) for row in classified_rows]})
    )
    features_df = HashingTF(
        numFeatures=512, binary=True, inputCol="grams", outputCol="features"
    ).transform(ngrams_df)
    expected = [
        row.probability[1] for row in models[0].transform(features_df).collect()
    ]
    assert [row.block_score for row in classified_rows] == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize(
    "rows, verdict",
    [("false", "allow"), ("blocked", "block"), ("NOT blocked", "allow")],
)
def test_model_is_constant_with_fewer_than_two_classes(spark, rows, verdict):
    invalid_df = spark.sql("VALUES (NULL, true), (NULL, false), ('http://a/', NULL)")
    model = fit_url_model(
        generate_labelled_urls(spark, 9).filter(rows).union(invalid_df)
    )
    assert (
        classify_urls(create_urls_df(spark, ["http://a/b"]), model).first().verdict
        == verdict
    )
    assert classify_urls(create_urls_df(spark, []), model, URL_RULES).collect() == []
