"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

Documents are sorted by `doc_id` and stored in shards, each made up of three headerless little-endian files:

    <name>.tokens    concatenated token ids, as uint16 if the vocabulary fits and uint32 otherwise
    <name>.offsets   uint64: each document's start offset in the shard, followed by the final end offset
    <name>.docs      int64: each document's id; documents with a null id come last and have no entry

The Parquet table `index` lists the shards in order, each with its `token_base` and `doc_base`: the cumulative counts
of all earlier shards. Each task attempt writes under a unique name and the index is written last, so a complete
index marks a complete corpus. Files missing from the index are orphans left by lost tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velotide.files import FileSystem
from velotide.llm.batches import (
    to_list_array,
    flatten_lists,
    prepare_workers,
    sanitise_text,
    iter_batch_ranges,
    iter_text_slices,
)
from velotide.llm.frames import get_shuffle_partitions
from velotide.llm.storage import to_absolute_uri, resolve_filesystem, open_memory_mapped
from velotide.llm.tokens import (
    TEXT_BYTES_AT_ONCE,
    Digest,
    library_encoder,
    broadcast_vocabulary,
)
from velotide.operators.ordering import running_total
from velotide.session import checkpoint

_SHARD_SCHEMA = "shard int, name string, dtype string, n_docs long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    vocabulary_path: str,
    eos_id: int,
    shards: int | None = None,
) -> DataFrame:
    """Write each row of `docs` (`doc_id`, `text`) to `corpus_dir` as token ids followed by `eos_id`; return the index.

    `corpus_dir` must be new or empty, and a path or URI that Arrow can open on every executor. At most `shards` shards
    are written, by default one per shuffle partition. Texts are shuffled once and tokenized during the write.

    A null or empty text produces only `eos_id`. Rows with duplicate ids are all written, ordered by text hash, and
    null ids come last. Empty input produces an empty index. Other columns are ignored. A long text is tokenized in
    chunks, but all of its token ids are held in memory at once.
    """
    spark = docs.sparkSession
    corpus_dir = to_absolute_uri(corpus_dir)
    if FileSystem(spark, corpus_dir).names(corpus_dir):
        raise FileExistsError(f"{corpus_dir} is not empty")
    if not 0 <= eos_id < 2**31:
        raise ValueError("end_id must be a token id")
    dtype = (
        "<u2"
        if max(eos_id, *Tokenizer.from_file(vocabulary_path).get_vocab().values())
        < 2**16
        else "<u4"
    )
    vocabulary_broadcast = broadcast_vocabulary(spark, vocabulary_path)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
        n_docs = 0
        n_tokens = 0
        encoder = library_encoder(vocabulary_broadcast.value)
        filesystem, path = resolve_filesystem(f"{corpus_dir}/{name}")
        with (
            filesystem.open_output_stream(f"{path}.tokens") as tokens_file,
            filesystem.open_output_stream(f"{path}.offsets") as offsets_file,
            filesystem.open_output_stream(f"{path}.docs") as docs_file,
        ):
            offsets_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], batches):
                docs_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
                for texts in iter_text_slices(batch["text"], TEXT_BYTES_AT_ONCE):
                    token_ids, offsets = flatten_lists(encoder.encode(texts, eos_id))
                    tokens_file.write(token_ids.astype(dtype))
                    offsets_file.write((n_tokens + offsets[1:]).astype("<u8"))
                    n_docs, n_tokens = n_docs + len(texts), n_tokens + len(token_ids)
        index_entry = {
            "shard": np.int32(shard_id),
            "name": name,
            "dtype": dtype,
            "n_docs": n_docs,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([index_entry])

    FileSystem(spark, corpus_dir).make_folder(corpus_dir)
    prepared_docs = docs.select(
        F.col("doc_id").cast("long"),
        sanitise_text("text").alias("text"),
        F.xxhash64("text").alias("tie"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("tie")]
    sorted_docs = prepared_docs.repartitionByRange(
        shards or get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    index = checkpoint(sorted_docs.mapInArrow(write_shard, _SHARD_SCHEMA))
    for count_col, base_col in (("n_docs", "doc_base"), ("n_tokens", "token_base")):
        index = running_total(index, ["shard"], count_col, base_col).withColumn(
            base_col, F.col(base_col) - F.col(count_col)
        )
    index.write.parquet(f"{corpus_dir}/index")
    return read_index(spark, corpus_dir)


def read_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the index of the corpus in `corpus_dir`, with one row per shard."""
    return spark.read.schema(
        f"{_SHARD_SCHEMA}, doc_base long, token_base long"
    ).parquet(f"{to_absolute_uri(corpus_dir)}/index")


def read_token_files(
    spark: SparkSession, corpus_dir: str, digest: Digest | None = None
) -> DataFrame:
    """Read one row per document in `corpus_dir`: `doc_id`, `start` (global token offset), `ids` and optional `digest`."""
    prepare_workers(spark)
    corpus_dir = to_absolute_uri(corpus_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            for docs in _read_shard(
                f"{corpus_dir}/{shard['name']}",
                np.dtype(shard["dtype"]),
                shard["token_base"],
            ):
                yield (
                    docs.append_column("digest", digest(docs["ids"]))
                    if digest
                    else docs
                )

    shards = read_index(spark, corpus_dir).repartitionById(
        get_shuffle_partitions(spark), "shard"
    )
    schema = "doc_id long, start long, ids array<int>" + (
        ", digest long" if digest else ""
    )
    return shards.mapInArrow(read_shards, schema)


def _read_shard(
    path_prefix: str, dtype: np.dtype, token_base: int
) -> Iterator[pa.RecordBatch]:
    with (
        open_memory_mapped(f"{path_prefix}.tokens") as tokens_file,
        open_memory_mapped(f"{path_prefix}.offsets") as offsets_file,
        open_memory_mapped(f"{path_prefix}.docs") as docs_file,
    ):
        offsets = np.frombuffer(offsets_file.read_buffer(), "<i8")
        doc_ids = np.frombuffer(docs_file.read_buffer(), "<i8")
        for start, end in iter_batch_ranges(offsets, _TOKENS_PER_BATCH):
            bounds, batch_doc_ids = offsets[start : end + 1], doc_ids[start:end]
            token_ids = np.frombuffer(
                tokens_file.read_buffer((bounds[-1] - bounds[0]) * dtype.itemsize),
                dtype,
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays(
                        [
                            pa.array(batch_doc_ids),
                            pa.nulls(end - start - len(batch_doc_ids), pa.int64()),
                        ]
                    ),
                    "start": token_base + bounds[:-1],
                    "ids": to_list_array(
                        token_ids.astype(np.int32), bounds - bounds[0]
                    ),
                }
            )
