"""Near-duplicate vector detection by exact cosine similarity, comparing tiles along the principal axes.

Rotating unit vectors onto their principal axes preserves cosine similarity and concentrates it in the leading
dimensions, so most pairs can be pruned early (see `tiles`). Tiles are also ordered along the first axis, and only
those close enough on it are compared. Each vector is shuffled only to its own tile: tiles are written once to the
shared directory, and the tasks that compare them receive only their file names.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.files import FileSystem
from velotide.llm.batches import to_list_array, prepare_workers
from velotide.llm.components import find_connected_components
from velotide.llm.frames import numbered, salted_join, get_shuffle_partitions
from velotide.llm.storage import to_absolute_uri
from velotide.llm.tiles import (
    BLOCK_VECTORS,
    BOUND_TOLERANCE,
    SimilarityLinks,
    Rotation,
    Tile,
    normalize_rows,
)
from velotide.session import checkpoint, replace_checkpoint, new_scratch_path

MAX_TILE_VALUES = 1 << 20

# Only this many components are rotated, which caps the broadcast axes at 8 MB. The rest keep their order.
_MAX_AXES = 1024
# Minimum number of dimensions per stage. The pruning bound is checked after each stage.
_MIN_STAGE_DIMENSIONS = 16
# Unrelated vectors can be pruned once 1 - threshold of their energy is summed. The first stage covers this multiple.
_FIRST_STAGE_MARGIN = 2.5
_SLAB_WIDTH = 1 / 64
# Approximate size limit for a band of consecutive tiles. A work unit compares two bands and reports each vector once.
_MAX_BAND_VECTORS = 1 << 18

_LINKS_SCHEMA = "node long, links long, root long"
_TILE_SCHEMA = "family long, band long, last_band long, tile long, last_tile long, size long, name string"


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float,
    within: str | None = None,
    max_tile_values: int = MAX_TILE_VALUES,
) -> DataFrame:
    """Group `vectors` (`vec_id`, `embedding`), returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    Two rows are linked if their double-precision cosine similarity is at least `threshold` and they match on the
    `within` column, if given. `n_links` counts a row's direct links, `component_id` is the smallest id in its
    connected component, and `kept` is true if that is its own id. No link is missed. Identical vectors are compared
    once. Each task holds two tiles of up to about `max_tile_values` values, and emits counts and groups, not pairs.
    The shared directory must be accessible to Arrow on every executor.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, nor do rows with a
    null `within`. Vectors of different lengths are never linked. Duplicate rows are linked to each other. A row with
    a null id is linked as usual, but never supplies a component id and is never kept. Other columns are ignored, and
    empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    prepare_workers(vectors.sparkSession)
    label = F.col(within) if within else F.lit(0)
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = label.isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    # Exact duplicates are identified by a 128-bit hash.
    digest = F.struct(*(F.xxhash64(F.lit(seed), label, "embedding") for seed in (1, 2)))
    blocking_key = F.struct(
        label.alias("label"), F.array_size("embedding").alias("length")
    )
    rows = numbered(
        vectors.select(
            "vec_id",
            "embedding",
            blocking_key.alias("family"),
            F.when(is_valid, digest).alias("digest"),
        )
    )
    by_vector = rows.filter("digest IS NOT NULL").groupBy(
        "digest", "family", "embedding"
    )
    nodes = checkpoint(
        by_vector.agg(
            F.min("row").alias("node"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )

    links = _find_links(nodes, threshold, max_tile_values)
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = find_connected_components(
        nodes.drop("family", "embedding"), links.selectExpr("node AS a", "root AS b")
    )
    results = components.join(degrees, "node", "left").selectExpr(
        "digest", "component_id", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    joined = salted_join(
        rows.select("vec_id", "digest", "row"), results, ["digest"], "row", "left"
    )
    joined = joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return joined.withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))


def compute_principal_axes(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues (descending) and column eigenvectors of the unit embeddings' second-moment matrix."""
    n_dims = min(
        vectors.agg(F.max(F.array_size("embedding"))).first()[0] or 1, _MAX_AXES
    )

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_dims, n_dims))
        for batch in batches:
            truncated = _normalise_and_truncate(batch["embedding"], n_dims)
            total += truncated.T @ truncated
        yield pa.record_batch(
            {
                "moments": to_list_array(
                    total[np.tril_indices(n_dims)], [0, math.comb(n_dims + 1, 2)]
                )
            }
        )

    entries = (
        vectors.select("embedding")
        .mapInArrow(sum_moments, "moments array<double>")
        .select(F.posexplode("moments"))
    )
    sums = (
        entries.groupBy("pos").agg(F.sum("col").alias("total")).toArrow().sort_by("pos")
    )
    lower_triangle = np.zeros((n_dims, n_dims))
    lower_triangle[np.tril_indices(n_dims)] = (
        sums["total"].to_numpy() if len(sums) else 0
    )
    eigenvalues, axes = np.linalg.eigh(lower_triangle)
    return eigenvalues[::-1], axes[:, ::-1].copy()


def _find_links(nodes: DataFrame, threshold: float, max_tile_values: int) -> DataFrame:
    """Return a checkpointed row per work unit and linked `node`, with its `links` count and local component `root`."""
    spark = nodes.sparkSession
    n_partitions = get_shuffle_partitions(nodes.sparkSession)
    eigenvalues, axes = compute_principal_axes(nodes)
    stage_dims = 1 + np.searchsorted(
        eigenvalues.cumsum(), _FIRST_STAGE_MARGIN * (1 - threshold) * eigenvalues.sum()
    )
    rotation = spark.sparkContext.broadcast(
        Rotation(axes, max(int(stage_dims), _MIN_STAGE_DIMENSIONS))
    )
    tile_dir = to_absolute_uri(new_scratch_path(spark, "tiles"))

    def link_within_tile(rows: pa.Table) -> pa.Table:
        tile = Tile.of(rows, rotation.value)
        links = SimilarityLinks({0: len(rows)}, threshold)
        links.compare(0, tile, 0, tile)
        metadata = {
            col: [pc.max(rows[col]).as_py()]
            for col in ("family", "band", "last_band", "tile", "last_tile")
        }
        # Each task attempt writes its own file. The only tile of a `family` has no other to compare, so needs no file.
        file_name = f"{uuid.uuid4().hex}.npz"
        n_files = int(len(rows) < rows["family_size"][0].as_py())
        if n_files:
            tile.save(f"{tile_dir}/{file_name}")
        entry = pa.table(metadata | {"size": [len(rows)], "name": [file_name]})[
            :n_files
        ]
        return pa.concat_tables([links.report(), entry], promote_options="default")

    def link_across_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_tiles, right_tiles in zip(batch["own"], batch["others"]):
                yield from _link_bands(
                    tile_dir, left_tiles.as_py(), right_tiles.as_py(), threshold
                ).to_batches()

    FileSystem(spark, tile_dir).make_folder(tile_dir)
    try:
        bucketed = _assign_slabs(nodes, rotation)
        tiled = _assign_tiles(
            bucketed, len(axes), threshold, max_tile_values
        ).repartition(n_partitions, "family", "tile")
        per_tile = tiled.groupBy("family", "tile").applyInArrow(
            link_within_tile, f"{_LINKS_SCHEMA}, {_TILE_SCHEMA}"
        )
        per_tile = replace_checkpoint(bucketed, per_tile)
        cross_tile = (
            _build_band_pairs(per_tile.filter("name IS NOT NULL"))
            .repartition(n_partitions)
            .mapInArrow(link_across_tiles, _LINKS_SCHEMA)
        )
        return checkpoint(cross_tile).unionByName(
            per_tile.filter("name IS NULL").select(cross_tile.columns)
        )
    finally:
        FileSystem(spark, tile_dir).discard(tile_dir)


def _assign_slabs(nodes: DataFrame, rotation: Broadcast) -> DataFrame:
    """Add `slab`, each vector's bucket along the first axis (at most 129 per `family`), and checkpoint the result."""

    @F.arrow_udf("int")
    def compute_slab(embeddings: pa.Array) -> pa.Array:
        first_axis = rotation.value.axes[:, 0]
        return pa.array(
            np.floor(
                _normalise_and_truncate(embeddings, len(first_axis))
                @ first_axis
                / _SLAB_WIDTH
            ).astype(np.int32)
        )

    return checkpoint(
        nodes.select(
            "family",
            "node",
            "copies",
            "embedding",
            compute_slab("embedding").alias("slab"),
        )
    )


def _assign_tiles(
    bucketed: DataFrame, n_axes: int, threshold: float, max_tile_values: int
) -> DataFrame:
    """Assign each vector a `tile` and `band`, plus the last tile and band that could contain a match.

    Cumulative counts within a `family` give each slab a range of positions. Tiles are also position ranges, so one
    slab can span many tiles. Tiles and bands are as large as memory allows while each `family` still uses every task.
    """
    max_slab_distance = math.ceil(
        math.sqrt(2 - 2 * threshold + BOUND_TOLERANCE) / _SLAB_WIDTH
    )
    family_window = Window.partitionBy("family")
    slab_window = family_window.orderBy("slab")
    running_counts = {
        name: F.coalesce(
            F.sum("n").over(
                slab_window.rangeBetween(Window.unboundedPreceding, frame_end)
            ),
            F.lit(0),
        )
        for name, frame_end in {"start": -1, "reach_end": max_slab_distance}.items()
    }
    total = F.sum("n").over(family_window)
    target_size = F.greatest(
        total / math.sqrt(2 * get_shuffle_partitions(bucketed.sparkSession)),
        F.lit(BLOCK_VECTORS),
    )
    tile_size = F.ceil(
        F.least(
            target_size, max_tile_values / F.greatest("family.length", F.lit(n_axes))
        )
    )
    sizes = {
        "family_size": total,
        "size": tile_size,
        "band_tiles": F.ceil(
            F.least(target_size, F.lit(_MAX_BAND_VECTORS)) / tile_size
        ),
    }
    slabs = bucketed.groupBy("family", "slab").agg(
        F.count("*").alias("n"), F.min("node").alias("first_node")
    )
    slabs = slabs.withColumns(
        {
            **running_counts,
            **sizes,
            "first_node": F.min("first_node").over(family_window),
        }
    )
    return salted_join(bucketed, slabs, ["family", "slab"], "node").selectExpr(
        *("first_node AS family", "family_size", "node", "copies", "embedding"),
        "(start + pmod(xxhash64(node), n)) div size AS tile",
        "(reach_end - 1) div size AS last_tile",
        "tile div band_tiles AS band",
        "last_tile div band_tiles AS last_band",
    )


def _build_band_pairs(tiles: DataFrame) -> DataFrame:
    """Pair each band with itself and every later band in range, returning their tile lists as `own` and `others`."""
    tile_list = F.sort_array(
        F.collect_list(F.struct("tile", "last_tile", "size", "name"))
    ).alias("tiles")
    bands = tiles.groupBy("family", "band").agg(
        tile_list, F.max("last_band").alias("last_band")
    )
    left_bands = bands.selectExpr(
        "family", "tiles AS own", "explode(sequence(band, last_band)) AS band"
    )
    right_bands = bands.selectExpr("family", "band", "tiles AS others")
    return left_bands.join(right_bands, ["family", "band"]).select("own", "others")


def _link_bands(
    tile_dir: str, left_tiles: list[dict], right_tiles: list[dict], threshold: float
) -> pa.Table:
    """Compare each of `left_tiles` with the later `right_tiles` in its range, opening only two tiles at a time."""
    links = SimilarityLinks(
        {entry["tile"]: entry["size"] for entry in left_tiles + right_tiles}, threshold
    )
    for left_entry in left_tiles:
        with Tile.open(f"{tile_dir}/{left_entry['name']}") as left:
            for right_entry in right_tiles:
                if left_entry["tile"] < right_entry["tile"] <= left_entry["last_tile"]:
                    with Tile.open(f"{tile_dir}/{right_entry['name']}") as right:
                        links.compare(
                            left_entry["tile"], left, right_entry["tile"], right
                        )
    return links.report()


def _normalise_and_truncate(embeddings: pa.Array, n_dims: int) -> np.ndarray:
    """Normalise each vector to unit length, then truncate or zero-pad it to `n_dims` dimensions."""
    lengths = embeddings.value_lengths().to_numpy()
    truncated = np.zeros((len(embeddings), n_dims))
    for length in np.unique(lengths):
        matrix = (
            embeddings.filter(lengths == length)
            .flatten()
            .to_numpy()
            .reshape(-1, length)
        )
        truncated[lengths == length, :length] = normalize_rows(matrix)[:, :n_dims]
    return truncated
