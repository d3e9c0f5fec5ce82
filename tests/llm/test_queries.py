import random
from base64 import b64encode
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

import corpus_pipeline
from tests.llm.support import (
    BYTE_VOCABULARY,
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    WORD_VOCABULARY,
    collect_by_id,
    crc32,
    doc,
    create_documents_df,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)
from velotide.files import FileSystem
from velotide.llm import queries, queries_sql
from velotide.llm.frames import salted_join
from velotide.session import checkpoint, setting, get_shared_dir


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(sample):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query, sql, table",
    [
        (queries.quality_rule_verdicts, queries_sql.QUALITY_RULE_VERDICTS, "documents"),
        (queries.embedding_groups, queries_sql.EMBEDDING_GROUPS, "embeddings"),
        (queries.compressed_vectors, queries_sql.COMPRESSED_VECTORS, "embeddings"),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES, "documents"),
    ],
    ids=["rules", "embeddings", "codes", "lines"],
)
def test_query_matches_reference_sql(spark, data_dir, tmp_path, query, sql, table):
    connection = duckdb.connect()
    connection.sql(f"CREATE TABLE {table} AS FROM '{data_dir}/sf0.01/{table}.parquet'")
    if table == "embeddings":
        shift_expr = "list_transform(embedding, lambda x: x + vec_id / 5000)"
        connection.sql(
            f"INSERT INTO embeddings SELECT -1 - vec_id, {shift_expr}, label FROM embeddings"
        )
    connection.sql(f"COPY {table} TO '{tmp_path}/{table}.parquet'")
    assert Counter(map(tuple, query(spark, tmp_path).collect())) == Counter(
        connection.sql(sql).fetchall()
    )


def test_quality_and_language_classifiers_are_accurate_on_held_out_documents(
    spark, data_dir
):
    input_dir = data_dir / "sf0.01"
    for query, table, match_expr in [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.language_predictions, "documents", "lang_pred = lang"),
    ]:
        predictions_df = (
            query(spark, input_dir)
            .filter("held_out")
            .join(queries.read(spark, input_dir, table), "doc_id")
        )
        row_count, accuracy = predictions_df.selectExpr(
            "count(*)", f"avg(int({match_expr}))"
        ).first()
        assert row_count > 100 and accuracy >= 0.95


def test_token_digests_match_reference_tokenizer(spark, sample, texts):
    encoded = collect_by_id(queries.bpe_round_trips(spark, sample))
    stored = collect_by_id(queries.token_file_contents(spark, sample))
    piece_checksums = {
        (row.doc_id, row.start): row.ids_crc32
        for row in queries.packed_pieces(spark, sample).collect()
    }
    for doc_id, text in texts.items():
        token_ids = reference_token_ids(WORD_VOCABULARY, text)
        assert (
            encoded[doc_id].ids_sha256
            == sha256(" ".join(map(str, token_ids)).encode()).hexdigest()
        )
        assert stored[doc_id].ids_crc32 == crc32(
            [*reference_token_ids(BYTE_VOCABULARY, text), 2]
        )
        for start in range(0, len(token_ids) + 1, 4096):
            assert piece_checksums.pop((doc_id, start)) == crc32(
                [*token_ids, 1][start : start + 4096]
            )
    assert not piece_checksums


def test_fingerprints_are_sixteen_hex_digits(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist([doc(1, None), doc(2, "B")], DOCUMENTS),
        tmp_path / "documents.parquet",
    )
    assert sorted(map(tuple, queries.simhash_groups(spark, tmp_path).collect())) == [
        (1, "0" * 16, 1),
        (2, xxh64_hexdigest(b"b", 42), 2),
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The token is synthetic test data.
    secret_template = prose("leak") + ' token = "{}"'
    clean_texts = {n: prose(n, 80 + 500 * n, ["aa", "bb"][n % 2]) for n in range(6)}
    rows = [
        doc(n, f"Home | About\n{text}", ["aa", "bb"][n % 2], "site")
        for n, text in clean_texts.items()
    ]
    rows += [
        doc(10, "too short"),
        doc(11, None),
        doc(12, "again and " * 60),
        doc(13, prose(13, lang="cc")),
    ]
    rows += [
        doc(14, clean_texts[2].upper()),
        doc(15, clean_texts[5] + " more"),
        rows[0],
        doc(16, secret_template.format("5e1b7c09" * 5)),
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS), tmp_path / "documents.parquet"
    )

    scratch_dir = f"{get_shared_dir(spark)}/velotide"
    existing_names = FileSystem(spark, scratch_dir).names(scratch_dir)

    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, tmp_path).orderBy("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(piece.ids)
    expected = clean_texts | {16: secret_template.format("[SECRET]")}
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(WORD_VOCABULARY, text), 1]
        for doc_id, text in expected.items()
    }
    leftover_prefixes = {
        name.split("-")[0]
        for name in FileSystem(spark, scratch_dir).names(scratch_dir)
        if name not in existing_names
    }
    assert leftover_prefixes - {"library"} == {"best_fit_packing"}
    assert (tmp_path / "documents.parquet").exists()


def test_private_keys_are_fully_redacted_when_pem_markers_repeat_within_host(spark):
    # The keys are random bytes generated for this test.
    def make_private_key(n):
        lines = [
            b64encode(
                random.Random(f"{n} {line_index}").randbytes(
                    48 if line_index < 8 else 7
                )
            ).decode()
            for line_index in range(9)
        ]
        return "\n".join([pem_marker.format("BEGIN"), *lines, pem_marker.format("END")])

    pem_marker = "-----{} RSA PRIVATE KEY-----"
    docs = create_documents_df(
        spark,
        [
            doc(n, f"Menu\n{prose(n, 600)}\n{make_private_key(n)}", "aa", "site")
            for n in range(12)
        ],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, ""))
    assert dict(docs.select("doc_id", "text").collect()) == {
        n: f"{prose(n, 600)}\n[SECRET]" for n in range(12)
    }


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, name, stage
):
    rows = [
        *EDGE_CASE_TEXTS,
        dict.fromkeys(DOCUMENTS.names),
        *[doc(None, prose(1), "aa")] * 2,
        doc(99, prose(2, 30_000)),
    ]
    docs = checkpoint(
        with_conflicting_columns(
            create_documents_df(spark, rows),
            "kept",
            "score",
            "fingerprint",
            "redacted",
            "ids",
            "length",
        )
    )
    result_df = stage(spark, docs, "")
    assert {None, 99} <= {row.doc_id for row in result_df.collect()}
    assert result_df.dtypes == docs.dtypes or stage is corpus_pipeline.STAGES[-1][1]
    assert stage(spark, checkpoint(docs.limit(0)), "").collect() == []


def test_salted_join_spreads_skewed_key_across_partitions(spark, uncoalesced):
    skewed_df = spark.range(3000).selectExpr("id", "IF(id < 2900, 0, id) AS key")
    lookup_df = spark.range(2950).selectExpr("id AS key", "-id AS value")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined = (
            salted_join(skewed_df, lookup_df, ["key"], "id", "left")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in joined) == list(range(3000))
    assert all(row.value == (-row.key if row.id < 2950 else None) for row in joined)
    assert max(Counter(row.task for row in joined).values()) < 1500
