"""Arrow filesystem helpers for accessing shared storage from Spark tasks."""

from __future__ import annotations

import os
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs


def to_absolute_uri(path: str) -> str:
    """Convert `path` to an absolute URI that is independent of the working directory."""
    path = str(path).rstrip("/")
    return path if urlsplit(path).scheme else f"file://{os.path.abspath(path)}"


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow filesystem and path."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        parts._replace(scheme="s3").geturl() if parts.scheme == "s3a" else uri
    )


def open_memory_mapped(uri: str) -> pa.NativeFile:
    """Memory-map a local file, or fall back to on-demand range reads for object stores."""
    filesystem, path = resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
