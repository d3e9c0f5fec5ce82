"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the `documents` schema. `run`
checkpoints each stage's output as Parquet in shared storage, so losing an executor never recomputes an earlier stage.

Every stage processes texts in full, without truncation, and returns an empty DataFrame for empty input. All but the
last pass extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.files import FileSystem
from velotide.llm import language, line_rules, packing, queries, secrets, simhash
from velotide.llm.starter_labels import generate_labelled_findings
from velotide.session import new_scratch_path, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, and drop documents that are null, short, repetitive or mostly boilerplate.

    Duplicate rows count as one document and are kept or dropped together. Lines surrounding a secret key are
    preserved so that `redact_secrets` can detect it.
    """
    return _with_char_count(line_rules.filter_by_quality_rules(docs))


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Train language models on the labels in `docs` and filter to the `wanted` languages (default: all trained).

    Unlabelled documents are filtered the same way and assigned the predicted language. If no document is labelled,
    only null texts and texts without letters are dropped. Duplicate rows are kept or dropped together.
    """
    return language.filter_by_language(
        docs, language.train_language_models(docs), wanted, fill="lang"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates. Texts without words form a single group.

    Duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All rows are kept, including duplicates, and null texts stay null."""
    forest = secrets.fit_secret_forest(generate_labelled_findings(spark))
    return _with_char_count(secrets.redact_secrets(docs, forest, path="source"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a packed sequence.

    A null text yields only the end token. Duplicate rows are packed separately, and extra columns are dropped.
    """
    return packing.pack_pieces(
        queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input returns an empty DataFrame.

    Each checkpoint is deleted once the next one is written, so at most two are stored at a time.
    """
    docs = queries.read(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        with scratch_scope(spark):
            result_df, output_path = stage(spark, docs, sf_dir), new_scratch_path(
                spark, name
            )
            result_df.write.parquet(output_path)
        if previous_path:
            FileSystem(spark, previous_path).discard(previous_path)
        docs = spark.read.schema(result_df.schema).parquet(output_path)
        previous_path = output_path
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
