"""URL classification: explicit rules first, then logistic regression on hashed character n-grams of host and path.

MLlib fits the weights on a small labelled table. Inference is a single SQL projection, with no shuffle or Python UDF.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.llm.frames import bounded_sample, evaluate_once, expand_struct
from velotide.session import checkpoint

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression coefficients.

    The log odds of blocking a URL are `intercept` plus the weights of its distinct n-gram hash buckets.
    """

    weights: tuple[float, ...]
    intercept: float


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = 100_000,
    buckets: int = 1 << 16,
    reg_param: float = 0.0005,
) -> UrlModel:
    """Fit the model on at most `max_examples` distinct rows of `labelled_df` (`url`, `blocked`), sampled by hash.

    Rows with a null in either column are ignored. If only one class is present, the model always predicts it; with
    no examples, it allows everything.
    """
    train_df = labelled_df.select(
        "url", F.col("blocked").cast("boolean").cast("double").alias("label")
    ).dropna()
    ngrams = evaluate_once(_split(F.col("url")), _hash_ngrams).alias("grams")
    train_df = checkpoint(
        bounded_sample(train_df, max_examples).select("label", ngrams)
    )
    positive_rate = train_df.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return UrlModel((0.0,), math.inf if positive_rate else -math.inf)
    hashing_tf = HashingTF(
        numFeatures=buckets, binary=True, inputCol="grams", outputCol="features"
    )
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
    )
    model = estimator.fit(hashing_tf.transform(train_df))
    return UrlModel(
        tuple(model.coefficients.toArray().round(6).tolist()), model.intercept
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the matching `rule`, the model's `block_score` and a `verdict`.

    The host runs from the first `://` to a `/`, `?` or `#`, with A-Z lower-cased; the path continues to a `?` or `#`.
    Both are empty if the URL is null or has no `://`, and the model scores it as usual. If several rules match,
    the longest takes precedence, then the one with the longer host, then a block rule. `rule` holds its host and path.
    If none matches, `rule` is null and the URL is blocked when its score is at least `threshold`. URLs are never
    truncated, so time and memory grow with their length. Duplicate rows get the same result, and empty input
    returns no rows.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    weights = F.from_json(
        F.lit(json.dumps(model.weights, separators=(",", ":"))), "array<double>"
    )
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )

    def match_and_score(parts: Column) -> Column:
        # Reproduce the bucket indices that MLlib's HashingTF assigns to terms of type long.
        buckets = F.transform(
            _hash_ngrams(parts),
            lambda ngram: F.pmod(F.hash(ngram), F.lit(len(model.weights))),
        )
        log_odds = F.aggregate(
            F.array_distinct(buckets),
            F.lit(model.intercept),
            lambda acc, bucket: acc + weights[bucket],
        )
        no_rule = F.lit(None).cast("struct<name: string, verdict: string>")
        matched_rule = F.coalesce(
            *(_match_rule(rule, parts) for rule in ranked_rules), no_rule
        )
        return parts.withField("fitting", matched_rule).withField(
            "score", 1 / (1 + F.exp(-log_odds))
        )

    def build_result(scored: Column) -> Column:
        model_verdict = F.when(scored["score"] >= threshold, BLOCK).otherwise(ALLOW)
        return F.struct(
            scored["host"].alias("host"),
            scored["path"].alias("path"),
            scored["fitting"]["name"].alias("rule"),
            F.coalesce(scored["fitting"]["verdict"], model_verdict).alias("verdict"),
            scored["score"].alias("block_score"),
        )

    return expand_struct(
        pages,
        evaluate_once(
            evaluate_once(_split(F.col("url")), match_and_score), build_result
        ),
    )


def _split(url: Column) -> Column:
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    return F.struct(
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    )


def _hash_ngrams(parts: Column) -> Column:
    """Hash each n-gram of the dot-padded host and of the path to a long. Both share one feature space."""
    texts = [F.concat(F.lit("."), parts["host"], F.lit(".")), F.lower(parts["path"])]
    ngrams = (
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
        for text in texts
        for n in GRAM_LENGTHS
    )
    return F.transform(F.concat(*ngrams), lambda ngram: F.xxhash64(ngram))


def _match_rule(rule: Rule, parts: Column) -> Column:
    host_matches = F.concat(F.lit("."), parts["host"]).endswith(f".{rule.host.lower()}")
    result = F.struct(
        F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict")
    )
    return F.when(host_matches & parts["path"].startswith(rule.path), result)
