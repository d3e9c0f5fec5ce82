"""Detect and redact credentials: a broad regex finds candidates, and a random forest filters out false positives.

The forest is trained with MLlib on labelled findings. Its trees are then compiled to CASE expressions, so a scan is
a single SQL projection over the texts, with no shuffle or Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.llm.frames import (
    bounded_sample,
    unique_column_name,
    evaluate_once,
    restore_columns,
    stash_columns,
    expand_struct,
)
from velotide.session import checkpoint

PLACEHOLDER = "[SECRET]"

_CONTEXT_CHARACTERS = 40
# Candidates are at least four characters long, so at most this many fit in a context window.
_NEIGHBOURS = _CONTEXT_CHARACTERS // 4
_CANDIDATE = "|".join(
    [
        # A private key block, including its BEGIN and END markers.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,10}-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,50}-----",
        # A value assigned to a sensitive name, or the password in a URL.
        r"""(?<=[:= "'])(?<=[:=] ?["']?)(?:(?<=(?i:pass(?:word|wd)?|pwd|secret|token|key)["']? ?[:=] ?["']?)"""
        r"""[^\s"'=](?=[^\s"',;]{5})[^\s"',;]*(?<!\.)|(?<=://[\w.-]{1,32}:)[^\s/@]{4,}+(?=@))""",
        # A long token with a digit or uppercase letter after its first character, plus any dot-separated segments.
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]+?[0-9A-Z])[\w+/-]++(?:\.[\w-]{16,}+)*+={0,2}",
    ]
)

# Keywords before a candidate that indicate either a credential or a harmless identifier.
_SENSITIVE_WORDS = r"(?i)(?:pass(?:word|wd)?|pwd|secret|token|key|credential|auth|bearer|login)\w*\W+(?:\w+\W+)?$"
_HARMLESS_WORDS = (
    r"(?i)(?:commit|revision|sha\d*|md5|checksum|digest|hash|integrity|etag|uuid|guid|(?<![a-z])id|order|invoice"
    r"|version|base64|fingerprint)\W+(?:\w+\W+)?$"
)
_DISCLAIMERS = r"(?i)\b(?:example|sample|placeholder|dummy|fake)\b(?![.]\w)"
# Credential prefixes used by well-known services.
_KNOWN_PREFIXES = r"^(?:-----BEGIN|AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|sk-|hf_|npm_|eyJ)"
# Words commonly found in identifiers and placeholders.
_DICTIONARY = """
    abstract access account admin application api array auth base build cache change class client code config
    connection content context controller create data default delete demo document dummy environ env error event
    example factory false file filter format from function get handler here image index insert interface item key
    library list local main manager message model module name none null number object option package page password
    placeholder private process project provider public redacted release replace report request required resource
    response result sample secret server service session setting source static string system table test text token
    true type update user util value version view with your xxx
""".split()
# Path patterns by file category: tests and documentation, generated files, and configuration.
_PATH_KINDS = {
    "sample_path": r"(?i)(?<![a-z])(?:tests?|specs?|fixtures?|examples?|samples?|mocks?)(?![a-z])",
    "generated_path": r"(?i)(?:\.lock|-lock\.\w+|\.sum|\.min\.js|\.map|\.svg)$",
    "settings_path": r"(?i)(?:\.env|config|settings|credentials|secrets|\.properties|\.ini|\.ya?ml)",
}


@dataclass(frozen=True)
class SecretForest:
    """A random forest with one SQL expression per tree over the `features` array, returning 1 for a secret, else 0."""

    trees: tuple[str, ...]


def fit_secret_forest(
    findings_df: DataFrame,
    max_examples: int = 100_000,
    trees: int = 25,
    max_depth: int = 9,
) -> SecretForest:
    """Train the random forest on at most `max_examples` distinct labelled findings, sampled by hash.

    Each finding has a `value`, the text `before` and `after` it, a file `path`, and `is_secret`. Null strings are treated
    as empty, and unlabelled rows are ignored. With no labelled rows, every candidate is classified as a secret.
    """
    text_cols = [
        F.coalesce(name, F.lit("")).alias(name)
        for name in ("value", "before", "after", "path")
    ]
    train_df = findings_df.select(
        *text_cols, F.col("is_secret").cast("boolean").cast("double").alias("label")
    ).dropna()
    features = _build_features(
        F.col("value"), F.col("before"), F.col("after"), F.col("path")
    )
    train_df = checkpoint(
        bounded_sample(train_df, max_examples).select(
            "label", features.alias("features")
        )
    )
    positive_rate = train_df.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return SecretForest(("0" if positive_rate == 0 else "1",))
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=0
    )
    model = classifier.fit(
        train_df.withColumn("features", array_to_vector("features")).coalesce(1)
    )
    return SecretForest(
        tuple(
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in model.trees
        )
    )


def scan_secrets(
    docs_df: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan the full `text` and add the detected `secrets`, the candidate count `n_candidates`, and the `redacted` text.

    Each secret has a `start` (zero-based code point offset), a `length` and a `score`, the fraction of trees that
    voted for it, which is at least `threshold`. Redaction replaces each secret with `[SECRET]` and leaves the rest
    unchanged. `path` names an optional file path column. A null path is treated as empty; null text has no candidates
    and stays null. Texts are never truncated, duplicate rows get the same result, and empty input returns
    no rows.
    """
    text = F.coalesce("text", F.lit(""))
    file_path = F.coalesce(path or F.lit(None), F.lit(""))
    candidates_col = unique_column_name(docs_df, "found")
    candidates_df = docs_df.withColumn(
        candidates_col, F.explode(F.array(_extract_candidates(text, file_path)))
    )
    score_sql = f"({' + '.join(forest.trees)}) / {len(forest.trees)}"
    scores = F.expr(f"transform({candidates_col}.features, features -> {score_sql})")
    values = F.col(candidates_col)["values"]
    gaps = F.col(candidates_col)["gaps"]

    def build_result(scores: Column) -> Column:
        end_offsets = _prefix_sums(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )

        def build_span(end: Column, i: Column) -> Column:
            length = F.length(values[i])
            return F.struct(
                (end - length).alias("start"),
                length.alias("length"),
                scores[i].alias("score"),
            )

        def redact_candidate(value: Column, i: Column) -> Column:
            return F.concat(
                F.when(scores[i] >= threshold, PLACEHOLDER).otherwise(value),
                gaps[i + 1],
            )

        redacted = F.concat_ws("", gaps[0], F.transform(values, redact_candidate))
        return F.struct(
            F.array_size(values).alias("n_candidates"),
            F.filter(
                F.transform(end_offsets, build_span),
                lambda span: span["score"] >= threshold,
            ).alias("secrets"),
            F.when(F.array_max(scores) >= threshold, redacted)
            .otherwise(F.col("text"))
            .alias("redacted"),
        )

    return expand_struct(candidates_df, evaluate_once(scores, build_result)).drop(
        candidates_col
    )


def redact_secrets(
    docs_df: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Redact `text` using `scan_secrets`, preserving all rows and columns of `docs_df`."""
    scanned_df = scan_secrets(
        stash_columns(docs_df, text="text", path=path or F.lit("")),
        forest,
        "path",
        threshold,
    )
    return restore_columns(scanned_df, docs_df, text="redacted")


def _extract_candidates(text: Column, path: Column) -> Column:
    """Return a struct of the candidate `values` in `text`, the `gaps` before, between and after them, and their `features`.

    A long name can itself be a candidate, so a value's context must span adjacent candidates. It is built from the
    edges of nearby values and gaps, because taking a substring of a long text would scan every preceding character.
    """
    context_width = F.lit(_CONTEXT_CHARACTERS)

    def build_candidates(values: Column) -> Column:
        def build_struct(gaps: Column) -> Column:
            def extract_features(value: Column, i: Column) -> Column:
                def get_left_context(j: Column) -> Column:
                    return F.concat_ws(
                        "",
                        F.right(F.get(values, j - 1), context_width),
                        F.right(gaps[j], context_width),
                    )

                def get_right_context(j: Column) -> Column:
                    return F.concat_ws(
                        "",
                        F.left(gaps[j], context_width),
                        F.left(F.get(values, j), context_width),
                    )

                before = F.transform(
                    F.sequence(F.greatest(i - _NEIGHBOURS, F.lit(0)), i),
                    get_left_context,
                )
                after = F.transform(
                    F.sequence(
                        i + 1, F.least(i + 1 + _NEIGHBOURS, F.array_size(values))
                    ),
                    get_right_context,
                )
                context = F.array(F.concat_ws("", before), F.concat_ws("", after))
                return evaluate_once(
                    context, lambda ctx: _build_features(value, ctx[0], ctx[1], path)
                )

            return F.struct(
                values.alias("values"),
                gaps.alias("gaps"),
                F.transform(values, extract_features).alias("features"),
            )

        return evaluate_once(
            F.when(F.array_size(values) > 0, F.split(text, _CANDIDATE)), build_struct
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(_CANDIDATE), 0), build_candidates
    )


def _build_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    before = F.right(before, F.lit(_CONTEXT_CHARACTERS))
    after = F.left(after, F.lit(_CONTEXT_CHARACTERS))
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_pattern = "(?i)" + "|".join(sorted(_DICTIONARY, key=len, reverse=True))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = {
        "length": length,
        "class_transitions": match_rate(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[\W_](?=[^\W_])"
        ),
        "digit_transitions": match_rate(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "case_transitions": match_rate(r"[a-z](?=[A-Z])"),
        "vowel_transitions": match_rate(
            r"(?i)[b-df-hj-np-tv-z](?=[aeiou])|[aeiou](?=[b-df-hj-np-tv-z])"
        ),
        "small_letter_runs": match_rate(r"[a-z](?=[a-z]{2})"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate(r"[0-9]"),
        "separators": match_rate(r"[-_/.]"),
        "dotted": value.rlike(r"^[A-Za-z_]+\.[A-Za-z_]"),
        "template": value.rlike(r"[<>{}()\[\]]"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(value, dictionary_pattern, "")) / length,
        "known_prefix": value.rlike(_KNOWN_PREFIXES),
        **{category: path.rlike(pattern) for category, pattern in _PATH_KINDS.items()},
        "sensitive_neighbour": before.rlike(_SENSITIVE_WORDS)
        | after.startswith("@") & before.endswith(":"),
        "harmless_neighbour": before.rlike(_HARMLESS_WORDS),
        "assigned": before.rlike(r"""[:=]\s*["']?$"""),
        "in_address": before.rlike(r"://[^\s?]*\.$") | after.rlike(r"^\.\w"),
        "disclaimed": F.concat_ws(" ", before, after).rlike(_DISCLAIMERS),
    }
    return F.array(*(feature.cast("double") for feature in features.values()))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan in O(n log n); appending one element at a time would be O(n^2)."""

    def add_shifted(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.array_size(values) + 1).cast("int")),
            values,
            add_shifted,
        )

    return evaluate_once(values, scan)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Consume one subtree from MLlib's `toDebugString` output and return it as a SQL expression."""
    line = next(lines).strip()
    if leaf_match := re.fullmatch(r"Predict: (\d)\.0", line):
        return leaf_match[1]
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"CASE WHEN features[{feature_index}] <= {threshold}D THEN {left_sql} ELSE {right_sql} END"
