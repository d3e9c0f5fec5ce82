"""The landing area, where fetchers write raw payloads as JSON Lines.

    <root>/station_snapshots/**   {"poll_id": 1, "fetched_at": 1730762405, "body": "..."}
    <root>/geocode_responses/**   {"response_id": 1, "station_id": 72, "fetched_at": ..., "body": "..."}
    <root>/weather_responses/**   {"response_id": 1, "zip": "07302", "fetched_at": ..., "body": "..."}

Files must appear atomically: write to a name that starts with `_` or `.`, then rename. Each file ending in
`.gz` is read as gzip by a single task.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from velotide.files import FileSystem, escape_glob_path
from velotide.schemas import Feed, to_ddl

_CORRUPT_RECORD_COLUMN = "raw_line"
_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_FILE_METADATA_EXPR = """struct(
    _metadata.file_path AS path, _metadata.file_size AS bytes, unix_millis(_metadata.file_modification_time) AS modified
) AS file"""


class Landing:
    """A landing area. `files_per_batch` limits the number of files per load batch or streaming micro-batch."""

    def __init__(
        self, spark: SparkSession, root: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files_per_batch = files_per_batch

    def folder(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}"

    def read(self, feed: Feed) -> DataFrame:
        """Read all landed payloads for `feed`. The result is empty if the feed's directory doesn't exist yet."""
        return _extract_envelopes(self._lines(feed, self._folders(feed)), feed)

    def files(self, feed: Feed) -> DataFrame:
        """List the feed's non-empty files as `file` structs (path, size, modification time) without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        return reader.load(self._folders(feed)).selectExpr(_FILE_METADATA_EXPR)

    def read_files(self, feed: Feed, paths: Iterable[str]) -> DataFrame:
        """Read the payloads at `paths`, as listed by `files`, with a `file` metadata column."""
        return _extract_envelopes(
            self._lines(feed, [escape_glob_path(unquote(path)) for path in paths]),
            feed,
            _FILE_METADATA_EXPR,
        )

    def watch(self, feed: Feed) -> DataFrame:
        """Read the payloads for `feed` as a stream."""
        FileSystem(self.spark, self.root).make_folder(self.folder(feed))
        reader = self.spark.readStream.schema(_build_line_schema(feed)).options(
            **_READ_OPTIONS
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return _extract_envelopes(reader.json(self.folder(feed)), feed)

    def deliver(self, feed: Feed, payloads_df: DataFrame, **options: str | int) -> None:
        """Append `payloads_df` to the landing area as new files. `options` are passed to Spark's JSON writer."""
        payloads_df.select(*feed.envelope).write.mode("append").options(**options).json(
            self.folder(feed)
        )

    def _folders(self, feed: Feed) -> list[str]:
        fs = FileSystem(self.spark, self.root)
        if not fs.exists(self.root):
            raise FileNotFoundError(f"no landing area at {self.root}")
        return [self.folder(feed)] if fs.exists(self.folder(feed)) else []

    def _lines(self, feed: Feed, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(_build_line_schema(feed))
            .options(**_READ_OPTIONS)
            .json(paths)
        )


def _build_line_schema(feed: Feed) -> str:
    return to_ddl({**feed.envelope, _CORRUPT_RECORD_COLUMN: "string"})


def _extract_envelopes(lines_df: DataFrame, feed: Feed, *extra_exprs: str) -> DataFrame:
    """Select the envelope columns from parsed JSON lines.

    A corrupt record, or one missing its ID or fetch time, must not fail the load or be silently dropped. It
    becomes an unparseable payload with a negative ID and `fetched_at` of 0, which the load then quarantines.
    """
    is_valid_expr = f"{_CORRUPT_RECORD_COLUMN} IS NULL AND {feed.payload_id} IS NOT NULL AND fetched_at IS NOT NULL"
    raw_text_expr = f"coalesce({_CORRUPT_RECORD_COLUMN}, to_json(struct({', '.join(feed.envelope)})))"
    fallback_exprs = {
        feed.payload_id: f"xxhash64({raw_text_expr}) | shiftleft(1L, 63)",
        "fetched_at": "0",
        "body": f"concat('damaged line: ', {raw_text_expr})",
    }
    envelope_exprs = (
        f"IF({is_valid_expr}, {name}, {fallback_exprs.get(name, name)}) AS {name}"
        for name in feed.envelope
    )
    return lines_df.selectExpr(*envelope_exprs, *extra_exprs)
