"""Product quantization of vectors to one byte per subvector, using Lloyd's algorithm on cover trees.

Each task builds trees over its own partition once. Each iteration then broadcasts the codebooks and collects one sum
and one count per centroid, so vectors are never shuffled. All arithmetic is on integers, so the result is
deterministic across partitionings and task retries.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.llm.batches import to_list_array, prepare_workers, get_text_buffers
from velotide.llm.cover_tree import CoverTree
from velotide.llm.frames import restore_columns, stash_columns, expand_struct
from velotide.operators.lookups import lookup_join
from velotide.session import checkpoint

# Limits the data broadcast and collected per iteration to 64 MB.
MAX_CODEBOOK_VALUES = 1 << 23

_VALUES_PER_BATCH = 1 << 20
_CODEBOOK_SCHEMA = "part int, width int, scale long, entries array<array<long>>"


@dataclass(frozen=True)
class QuantizationGrid:
    """Splits a vector into `parts` subvectors of `width` integers, mapping each component x to floor(`scale` * x).

    Shorter vectors are zero-padded, and longer ones raise an error. Components are clipped so that a squared
    distance fits in 63 bits: for 64 dimensions at scale 1024, to about +/-185,000.
    """

    parts: int
    width: int
    scale: int

    def blocks(self, embeddings: pa.Array) -> Iterator[np.ndarray]:
        """Yield quantized `embeddings` in blocks of bounded size, each with shape (parts, vectors, width)."""
        dimensions = self.parts * self.width
        limit = math.isqrt((2**63 - 1) // (4 * dimensions))
        batch_size = max(_VALUES_PER_BATCH // dimensions, 1)
        for start in range(0, len(embeddings), batch_size):
            batch = embeddings[start : start + batch_size]
            lengths = batch.value_lengths().to_numpy()
            if lengths.max() > dimensions:
                raise ValueError(
                    f"a vector has {lengths.max()} components, but the codebooks cover {dimensions}"
                )
            values = np.clip(
                batch.flatten().to_numpy().astype(np.float64), -limit, limit
            )
            block = np.zeros((len(batch), dimensions), np.int64)
            block[np.arange(dimensions) < lengths[:, None]] = np.clip(
                np.floor(self.scale * values), -limit, limit
            )
            yield block.reshape(len(batch), self.parts, self.width).swapaxes(0, 1)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids on `grid`, stored in `entries` with shape (parts, centroids, width)."""

    grid: QuantizationGrid
    entries: np.ndarray


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Fit a codebook for each of the `parts` equal-width subspaces, using all `vectors` (`vec_id`, `embedding`).

    Centroids are initialized from the `entries` vectors with the smallest ids, or all if there are fewer. Duplicate
    ids are ordered by embedding, and null ids sort last. Each iteration updates every centroid to the mean of its
    assigned subvectors, rounded down. Ties go to the lower index, and a centroid with no assignments is unchanged.

    Vectors that are null or contain a null or non-finite component are ignored, and rows are not deduplicated. The
    `QuantizationGrid` is just wide enough for the longest vector. Empty input returns empty codebooks.
    """
    if not 1 <= entries <= 256 or min(parts, scale, rounds + 1) < 1:
        raise ValueError(
            "entries must be from 1 to 256, parts and scale at least 1, and rounds at least 0"
        )
    prepare_workers(vectors.sparkSession)
    valid_df = _filter_valid_vectors(vectors.select("vec_id", "embedding"))
    grid = QuantizationGrid(
        parts,
        math.ceil(
            (valid_df.agg(F.max(F.array_size("embedding"))).first()[0] or 1) / parts
        ),
        scale,
    )
    if entries * parts * grid.width > MAX_CODEBOOK_VALUES:
        raise ValueError(
            f"{entries} entries of {parts * grid.width} components are too large to broadcast"
        )
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    if not len(seeds):
        return Codebooks(grid, np.zeros((parts, 0, grid.width), np.int64))
    centroids = np.concatenate(
        list(grid.blocks(seeds["embedding"].combine_chunks())), axis=1
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in grid.blocks(batch["embedding"]):
                yield pa.record_batch(
                    {
                        "part": range(parts),
                        "tree": [pickle.dumps(CoverTree(points)) for points in block],
                    }
                )

    # Persisting preserves lineage, so the trees can be recomputed if an executor is lost.
    trees_df = (
        valid_df.select("embedding")
        .mapInArrow(build_trees, "part long, tree binary")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        for _ in range(rounds):
            centroids = _update_centroids(trees_df, centroids)
    finally:
        trees_df.unpersist()
    return Codebooks(grid, centroids)


def write_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write `codebooks` to Parquet, one row per subspace, so that later jobs can encode and decode with them.

    `path` must not exist, because overwriting codebooks would invalidate the codes produced with them.
    """
    grid = codebooks.grid
    rows = [
        (part, grid.width, grid.scale, entries)
        for part, entries in enumerate(codebooks.entries.tolist())
    ]
    spark.createDataFrame(rows, _CODEBOOK_SCHEMA).repartition(1).write.parquet(
        str(path)
    )


def read_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Read the codebooks that `write_codebooks` wrote to `path`."""
    rows = sorted(spark.read.schema(_CODEBOOK_SCHEMA).parquet(str(path)).collect())
    grid = QuantizationGrid(len(rows), rows[0].width, rows[0].scale)
    return Codebooks(
        grid,
        np.array([row.entries for row in rows], np.int64).reshape(
            grid.parts, -1, grid.width
        ),
    )


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `code`, the one-byte index of each subvector's nearest centroid, and the squared `error` in grid units.

    Rows whose `embedding` is null or contains a null or non-finite component are dropped. An empty embedding is
    treated as a zero vector. Ties go to the lower index. Duplicate rows are kept, and empty input returns no rows.
    """
    prepare_workers(vectors.sparkSession)
    codebooks_bc = vectors.sparkSession.sparkContext.broadcast(codebooks)

    @F.arrow_udf("code binary, error long")
    def encode(embeddings: pa.Array) -> pa.Array:
        local_codebooks = codebooks_bc.value
        return pa.concat_arrays(
            [
                _encode_block(block, local_codebooks.entries)
                for block in local_codebooks.grid.blocks(embeddings)
            ]
        )

    return expand_struct(_filter_valid_vectors(vectors), encode("embedding"))


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `decoded`, the vector reconstructed from each `code`, or null if the code is null."""
    prepare_workers(codes.sparkSession)
    codebooks_bc = codes.sparkSession.sparkContext.broadcast(codebooks)

    @F.arrow_udf("array<double>")
    def decode(batch: pa.Array) -> pa.Array:
        grid = codebooks_bc.value.grid
        entries = codebooks_bc.value.entries
        indices, offsets = get_text_buffers(batch.cast(pa.binary()).fill_null(b""))
        centroids = entries[np.arange(grid.parts), indices.reshape(-1, grid.parts)]
        return to_list_array(centroids.ravel() / grid.scale, offsets * grid.width)

    return codes.withColumn("decoded", F.when(F.isnotnull("code"), decode("code")))


def with_group_errors(codes: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add `output_col`, the sum of `error` per `group_col`, or null on overflow. Null keys form one group."""
    keyed_df = checkpoint(
        stash_columns(
            codes, key=F.struct(F.col(group_col).alias("value")), error="error"
        )
    )
    totals_df = keyed_df.groupBy("key").agg(F.try_sum("error").alias("total"))
    return restore_columns(
        lookup_join(keyed_df, totals_df, ["key"]),
        codes.withColumn(output_col, F.lit(0)),
        **{output_col: "total"},
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    )


def _update_centroids(trees_df: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm."""
    centroids_bc = trees_df.sparkSession.sparkContext.broadcast(entries)
    shape = (*entries.shape[:2], entries.shape[2] + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            for part, tree in zip(batch["part"].to_pylist(), batch["tree"]):
                totals[part] += pickle.loads(tree.as_buffer()).totals(
                    centroids_bc.value[part]
                )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
        )

    partial_totals_df = trees_df.mapInArrow(
        aggregate_partition, "cell long, total long"
    )
    merged_totals = (
        partial_totals_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    centroids_bc.unpersist()
    totals = np.zeros(shape, np.int64)
    totals.flat[merged_totals["cell"].to_numpy()] = merged_totals["total"].to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), entries)


def _encode_block(block: np.ndarray, entries: np.ndarray) -> pa.Array:
    indices = np.stack(
        [
            CoverTree(points).nearest(codebook)
            for points, codebook in zip(block, entries)
        ]
    )
    residuals = block - np.take_along_axis(entries, indices[:, :, None], axis=1)
    packed = pa.py_buffer(indices.T.astype(np.uint8).tobytes())
    codes = pa.Array.from_buffers(
        pa.binary(len(block)), block.shape[1], [None, packed]
    ).cast(pa.binary())
    return pa.record_batch(
        {"code": codes, "error": np.square(residuals).sum(axis=(0, 2))}
    ).to_struct_array()
