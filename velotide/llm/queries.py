"""Entry points that run each corpus operator on a folder of Parquet `documents`, `labels`, `pages` and `embeddings`.

Models are trained on two thirds of the documents, leaving the rows flagged `held_out` for evaluation. Token
ids are reported as digests, which are sufficient to compare runs or tokenizers.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.llm import (
    bpe,
    embeddings,
    language,
    line_dedup,
    line_rules,
    packing,
    quality,
    secrets,
    simhash,
    token_files,
    urls,
    vector_codes,
)
from velotide.llm.starter_labels import (
    generate_labelled_findings,
    generate_labelled_urls,
)
from velotide.llm.tokens import crc32_of_ids, sha256_of_round_trip, vocabulary_path
from velotide.session import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
FILE_END_ID = 2
PACKED_END_ID = 1
SEQUENCE_TOKENS = 4096
MIN_COSINE = 0.93
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the Parquet table `table_name` from `folder`."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def held_out() -> Column:
    """Flag rows whose `doc_id` is in the third held out from training. Null ids are not held out."""
    return F.expr("crc32(CAST(doc_id AS string)) % 3 <=> 1").alias("held_out")


def build_training_pieces(
    docs_df: DataFrame, vocab_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces that fit a training sequence, each with its token `ids` and their checksum."""
    vocab_path = vocabulary_path(WORD_VOCABULARY, vocab_dir)
    pieces_df = packing.tokenize_and_split(
        docs_df, vocab_path, PACKED_END_ID, SEQUENCE_TOKENS, crc32_of_ids
    )
    return pieces_df.withColumnRenamed("digest", "ids_crc32")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is to be labelled high quality, based on its nearest labelled neighbours."""
    docs_df = read(spark, folder, "documents")
    model = quality.fit_quality_model(
        docs_df, read(spark, folder, "labels").filter(~held_out())
    )
    return quality.score_quality(docs_df, model).select(
        "doc_id", held_out(), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to a model trained on the starter labels."""
    classified_df = urls.classify_urls(
        read(spark, folder, "pages"),
        urls.fit_url_model(generate_labelled_urls(spark)),
        URL_RULES,
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the one to keep from each group."""
    return embeddings.group_similar_vectors(
        read(spark, folder, "embeddings"), MIN_COSINE, within="label"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected credentials and redacted text, using `source` as the file path."""
    forest = secrets.fit_secret_forest(generate_labelled_findings(spark))
    scanned_df = secrets.scan_secrets(
        read(spark, folder, "documents"), forest, path="source"
    )
    return scanned_df.select(
        "doc_id",
        "n_candidates",
        F.array_size("secrets").alias("n_secrets"),
        "secrets",
        "redacted",
    )


def bpe_round_trips(
    spark: SparkSession, folder: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs_df = read(spark, folder, "documents")
    vocab_path = vocabulary_path(WORD_VOCABULARY, vocab_dir)
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return bpe.stream_round_trips(
        docs_df.select("doc_id", "text"), vocab_path, sha256_of_round_trip, schema
    ).drop("text")


def token_file_contents(
    spark: SparkSession, folder: str, vocab_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files in the shared folder, then read them back and summarize each document."""
    corpus_path = new_scratch_path(spark, "tokens")
    vocab_path = vocabulary_path(BYTE_VOCABULARY, vocab_dir)
    token_files.write_token_files(
        read(spark, folder, "documents"), corpus_path, vocab_path, FILE_END_ID
    )
    return token_files.read_token_files(spark, corpus_path, crc32_of_ids).selectExpr(
        "doc_id", "start", "bigint(array_size(ids)) AS n_tokens", "digest AS ids_crc32"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs_df = read(spark, folder, "documents")
    predictions_df = language.identify_language(
        docs_df, language.train_language_models(docs_df.filter(~held_out()))
    )
    return predictions_df.select("doc_id", held_out(), "lang_pred", "score", "coverage")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the first document in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(
        read(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(
    spark: SparkSession, folder: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces_df = build_training_pieces(read(spark, folder, "documents"), vocab_dir)
    return packing.pack_pieces(pieces_df.drop("ids"), SEQUENCE_TOKENS)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol, repetition and removed-boilerplate counts, and whether it is kept."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts_df = line_rules.apply_quality_rules(read(spark, folder, "documents"))
    return verdicts_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "n_lines_removed",
        "n_words_removed",
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's four-byte hex code, its quantization error, its label's total error, and a codebook digest."""
    vectors_df = read(spark, folder, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors_df)
    codes_df = vector_codes.encode_vectors(vectors_df, codebooks).select(
        "vec_id", "label", "code", "error"
    )
    digest = sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return vector_codes.with_group_errors(codes_df, "label", "label_error").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's line count, the number of lines seen in earlier documents, and a digest of the rest."""
    return line_dedup.deduplicate_lines(read(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(kept_text, ''), 256) AS kept_sha256",
    )
