"""Helpers for reading query inputs from an export."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from velotide.operators.crowds import session_sized_for
from velotide.plans.payloads import distinct_payloads
from velotide.schemas import Feed, TableSpec
from velotide.session import default_settings
from velotide.sources.export import Export
from velotide.sources.warehouse import Warehouse


def table(spark: SparkSession, folder: str, source: TableSpec | Feed) -> DataFrame:
    """Read a stored table, or all deliveries of a feed, from the export in `folder`."""
    return Export(spark, folder).read(source)


def tables(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    """Read multiple stored tables from the export."""
    return [table(spark, folder, spec) for spec in specs]


def read_tables_for_sort(
    spark: SparkSession, folder: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read tables in a session sized for sorting them, so larger inputs get more tasks rather than larger tasks."""
    return tables(session_sized_for(*tables(spark, folder, *specs)), folder, *specs)


def read_payloads(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read and deduplicate the exported payloads of `feed`."""
    return distinct_payloads(table(spark, folder, feed), feed)


@contextmanager
def trial(
    spark: SparkSession, folder: str, *starting_with: TableSpec
) -> Iterator[tuple[Export, Warehouse]]:
    """Yield the export and a draft warehouse for dry-running a job.

    The draft remains readable after the context exits, but landed files are deleted.
    """
    export = Export(spark, folder)
    try:
        with default_settings(spark):
            yield export, export.draft(*starting_with)
    finally:
        export.discard_copies()
