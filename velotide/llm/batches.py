"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from velotide.files import FileSystem
from velotide.session import new_scratch_path

BATCH_BYTES = 6 << 20
SLICE_BYTES = 2 << 20

_PROBE_BYTES = 4096
_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lookup table for ASCII whitespace, indexed by byte value.
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers so it need not be installed there, and limit the Arrow batch size.

    The batch size is a session setting read at execution time, so it is left set. An existing value is preserved.
    """
    if spark.conf.get(_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_CONFIG_KEY, BATCH_BYTES)
    context = spark.sparkContext
    if context in _prepared_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, files("velotide"), "velotide")
    path = f"{new_scratch_path(spark, 'library')}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    context.addPyFile(path)
    _prepared_contexts.add(context)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def sanitise_text(text_col: str) -> Column:
    """Cast `text_col` to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def iter_batch_ranges(
    offsets: np.ndarray, max_elements: int, max_rows: int = 10_000
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) row ranges of at most `max_elements` elements. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        max_end = (
            int(
                np.searchsorted(
                    offsets, int(offsets[start]) + max_elements, side="right"
                )
            )
            - 1
        )
        end = min(max(max_end, start + 1), start + max_rows)
        yield start, end
        start = end


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 10_000
) -> Iterator[pa.Array]:
    """Yield slices of at most `max_bytes`. An oversized text gets its own slice, for the caller to window."""
    for start, end in iter_batch_ranges(
        get_text_buffers(texts)[1], max_bytes, max_rows
    ):
        yield texts[start:end].cast(pa.string())


def iter_text_windows(
    texts: pa.Array, window_bytes: int, find_splits: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.Array]:
    """Yield a slice from `iter_text_slices` unchanged, or as consecutive zero-copy windows if it is oversized.

    Each window ends at the first split point after `window_bytes`. `find_splits` returns the valid split points in
    a byte range.
    """
    data, start = get_text_buffers(texts)[0], 0
    if len(data) <= window_bytes:
        yield texts
        return
    while start < len(data):
        probes = range(start + window_bytes, len(data), _PROBE_BYTES)
        end = next(
            (
                probe + int(pos)
                for probe in probes
                for pos in find_splits(data[probe:][:_PROBE_BYTES])
            ),
            len(data),
        )
        yield pa.StringArray.from_buffers(
            1, pa.py_buffer(np.int32([0, end - start])), pa.py_buffer(data[start:end])
        )
        start = end


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes of `texts`, and the offsets delimiting each text."""
    _, offsets, data = texts.buffers()
    dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_strings(texts: pa.Array) -> np.ndarray:
    """Convert `texts` to an array of Python strings. This is several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of `lists` and the offsets delimiting each list. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets. This is the inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
