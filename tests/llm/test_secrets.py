"""Tests for secret detection and redaction. All credentials are synthetic."""

import re
from itertools import pairwise

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    doc,
    create_documents_df,
    prose,
    uses_python_workers,
    with_conflicting_columns,
)
from velotide.llm import secrets
from velotide.llm.secrets import (
    SecretForest,
    fit_secret_forest,
    redact_secrets,
    scan_secrets,
)
from velotide.llm.starter_labels import generate_labelled_findings

HEX_TOKEN = "9f2c41d07be35a68c1e4" * 2
ALPHANUMERIC_TOKEN = "q7ZkP2xV9mTb4LwR8cNd3HsY6gJf1AeU5oKi"
PEM_MARKER_TEMPLATE = "-----{} PRIVATE KEY-----"


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_labelled_findings(spark))


def test_reports_credential_offsets_and_redacts_values(spark, forest):
    cases = [
        ('é😀 token = "', HEX_TOKEN, '" then'),
        ("export API_KEY=", ALPHANUMERIC_TOKEN, "\nnext"),
        ("password: ", "Tromblik42!", " and"),
        ("postgres://app:", "x9Lq2vTz7w", "@db/main"),
        ("use ", "AKIA" + ALPHANUMERIC_TOKEN[:16].upper(), " today"),
        ("", "ghp_" + ALPHANUMERIC_TOKEN, ""),
        (
            "Authorization: Bearer ",
            f"eyJ{ALPHANUMERIC_TOKEN}.eyJ{ALPHANUMERIC_TOKEN}.{ALPHANUMERIC_TOKEN}",
            ".",
        ),
        (
            "see\n",
            f"{PEM_MARKER_TEMPLATE.format('BEGIN')}\n{ALPHANUMERIC_TOKEN}\n{PEM_MARKER_TEMPLATE.format('END')}",
            "\n",
        ),
        (
            f"commit {HEX_TOKEN} set secret={ALPHANUMERIC_TOKEN[:3]} and\nsecret=",
            HEX_TOKEN,
            "",
        ),
    ]
    scanned_df = scan_secrets(create_documents_df(spark, map("".join, cases)), forest)
    assert not uses_python_workers(scanned_df)
    for n, row in collect_by_id(scanned_df).items():
        prefix, value, suffix = cases[n]
        assert row.redacted == f"{prefix}[SECRET]{suffix}"
        assert [(secret.start, secret.length) for secret in row.secrets] == [
            (len(prefix), len(value))
        ]


def test_redacts_values_and_preserves_long_variable_names(spark, forest):
    names = "POSTGRES_PASSWORD MYSQL_ROOT_PASSWORD DJANGO_SECRET_KEY TWILIO_AUTH_TOKEN AWS_SECRET_ACCESS_KEY".split()
    values = [
        HEX_TOKEN,
        HEX_TOKEN[3:35],
        ALPHANUMERIC_TOKEN,
        "Tromblik42!",
        "Winterfeld2019",
        "Sandokar7",
    ]
    templates = [[f"export {name}={{0}}"] for name in names]
    templates += [
        [line_format.replace("NAME", name) for name in names]
        for line_format in ("NAME={0}", '  NAME: "{0}"')
    ]
    cases = [("\n".join(lines), value) for lines in templates for value in values]
    rows_by_id = collect_by_id(
        scan_secrets(
            create_documents_df(
                spark, [template.format(value) for template, value in cases]
            ),
            forest,
        )
    )
    assert [rows_by_id[n].redacted for n in range(len(cases))] == [
        template.format("[SECRET]") for template, _ in cases
    ]


def test_candidate_features_use_original_surrounding_text(spark):
    text = f"é LONG_SERVICE_NAME_TOKEN={HEX_TOKEN} commit {ALPHANUMERIC_TOKEN}, db://a:pass@b://c:word@example key=UserName7 sample"
    row = (
        create_documents_df(spark, [text])
        .select(secrets._extract_candidates(F.col("text"), F.lit("")).alias("found"))
        .first()
        .found
    )
    spans = [re.search(re.escape(value), text).span() for value in row["values"]]
    expected_features = (
        secrets._build_features(
            *map(F.lit, (text[start:end], text[:start], text[end:], ""))
        )
        for start, end in spans
    )
    assert len(spans) == 6 and row.features == list(
        spark.range(1).select(*expected_features).first()
    )
    for value, (length, class_transitions, *_) in zip(row["values"], row.features):
        char_classes = [(c.islower(), c.isupper(), c.isdigit()) for c in value]
        assert (length, class_transitions) == (
            len(value),
            sum(a != b for a, b in pairwise(char_classes)) / len(value),
        )


def test_case_expressions_match_fitted_tree_predictions(spark, monkeypatch):
    original_fit = RandomForestClassifier.fit
    models = []
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[0],
    )
    forest = fit_secret_forest(generate_labelled_findings(spark, 300), trees=5)
    findings_df = generate_labelled_findings(spark, 80, seed=2).withColumn(
        "text", F.concat("before", "value", "after")
    )
    features = secrets._extract_candidates(F.col("text"), F.col("path"))[
        "features"
    ].alias("features")
    rows = (
        scan_secrets(findings_df, forest, "path", threshold=0)
        .select("secrets.score", features)
        .collect()
    )
    trees = models[0].trees
    expected_scores = [
        sum(tree.predict(Vectors.dense(vector)) for tree in trees) / 5
        for row in rows
        for vector in row.features
    ]
    assert [score for row in rows for score in row.score] == expected_scores and len(
        set(expected_scores)
    ) > 2


def test_forest_filters_false_positives_by_content_context_and_path(spark, forest):
    texts = [
        f"commit {HEX_TOKEN}",
        f"sha256: {ALPHANUMERIC_TOKEN}",
        "paid with 4012888888881881",
        "call getUserAccountManager2 first",
    ]
    texts += [
        'api_key = "YOUR_API_KEY_HERE"',
        "password: ${DB_PASSWORD}",
        "DONAUDAMPFSCHIFFFAHRT!!",
        "token=[SECRET]",
    ]
    texts += [
        "raise FolderNotEmptyError",
        "def _setUnitsPerInch():",
        "key = id(self)",
        "token = self.reader.next()",
    ]
    rows = [
        *texts,
        doc(20, ALPHANUMERIC_TOKEN, source="yarn.lock"),
        doc(21, f'token = "{HEX_TOKEN}"', source="tests/test_api.py"),
    ]
    for row in scan_secrets(
        create_documents_df(spark, rows), forest, path="source"
    ).collect():
        assert (row.n_candidates, row.secrets, row.redacted) == (1, [], row.text)


def test_forest_classifies_held_out_findings(spark, forest):
    findings_df = generate_labelled_findings(spark, 600, seed=1).withColumn(
        "text", F.concat("before", "value", "after")
    )
    scanned = scan_secrets(findings_df, forest, path="path").collect()
    assert sum(bool(row.secrets) == row.is_secret for row in scanned) >= 0.95 * len(
        scanned
    )


def test_clean_and_edge_case_rows_are_unchanged(spark, forest):
    rows = [
        *EDGE_CASE_TEXTS,
        doc(None, prose(0)),
        doc(None, prose(0)),
        "a" * 200_000,
        "-" * 50_000,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "redacted", "secrets", "path", "features"
    )
    assert sorted(redact_secrets(docs, forest, "source").collect(), key=str) == sorted(
        docs.collect(), key=str
    )
    chained_assignments_df = with_conflicting_columns(
        create_documents_df(spark, ["key=" * 20_000]), "features"
    )
    assert scan_secrets(chained_assignments_df, forest).first().n_candidates == 1


def test_detects_every_secret_in_very_long_text(spark):
    line = f'token = "{HEX_TOKEN}"\n'
    row = scan_secrets(
        create_documents_df(spark, [line * 20_000]), SecretForest(("1", "0"))
    ).first()
    assert [secret.start for secret in row.secrets] == list(
        range(9, 20_000 * len(line), len(line))
    )
    assert row.redacted == 'token = "[SECRET]"\n' * 20_000


def test_untrained_forest_redacts_by_default_and_empty_input_yields_no_rows(spark):
    forest = fit_secret_forest(
        generate_labelled_findings(spark, 4).withColumn("is_secret", F.lit(None))
    )
    assert (
        scan_secrets(create_documents_df(spark, [f"commit {HEX_TOKEN}"]), forest)
        .first()
        .redacted
        == "commit [SECRET]"
    )
    assert scan_secrets(create_documents_df(spark, []), forest).collect() == []
