from datetime import timedelta
from itertools import count, islice
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    TEST_DAY,
    time_at,
    list_parquet_files,
    make_reading,
    collect_sorted,
    station,
    crash_at_each_rename,
    append_rows,
)
from velotide.jobs import upkeep
from velotide.jobs.retention import expire_old_readings
from velotide.jobs.upkeep import merge_small_files
from velotide.reports.storage import reclaimable_space
from velotide.schemas import AVAILABILITY, DOCKS, STATIONS
from velotide.sources.readings import read_readings_stream
from velotide.sources.warehouse import Table
from velotide.streaming.availability import stream_availability
from velotide.streaming.runner import for_each_batch

NOW = time_at("04:00", days=3)


def write_reading_files(warehouse, *row_counts_by_day):
    """Write one file of readings per row count, an hour apart, using one list of counts for each consecutive day."""
    ids = count(1)
    for hour in range(max(map(len, row_counts_by_day))):
        row_counts = {
            day: day_counts[hour]
            for day, day_counts in enumerate(row_counts_by_day)
            if hour < len(day_counts)
        }
        timestamps = [
            TEST_DAY + timedelta(days=day, hours=hour)
            for day, row_count in row_counts.items()
            for _ in range(row_count)
        ]
        append_rows(
            warehouse,
            DOCKS,
            [
                make_reading(id, 1, timestamp)
                for id, timestamp in zip(islice(ids, len(timestamps)), timestamps)
            ],
        )


def test_compaction_balances_closed_partitions_and_rerun_reads_no_data(
    warehouse, monkeypatch
):
    write_reading_files(warehouse, [1, 17, 2, 3], [40, 2], [10, 8], [1, 1])
    table_dir = Path(warehouse.table(DOCKS).path)
    expected_rows = collect_sorted(warehouse.table(DOCKS).read())
    files_before = list_parquet_files(table_dir)
    assert [
        row[2:]
        for row in collect_sorted(merge_small_files(warehouse, NOW, target_rows=10))
    ] == [
        (True, 23, 4, 3, 7, 8),
        (True, 42, 2, 2, 21, 21),
        (True, 18, 2, 2, 8, 10),
        (False, 2, 2, 2, 1, 1),
    ]
    files_after = list_parquet_files(table_dir)
    assert {path.parent.name for path in files_before & files_after} == {
        "dt=2019-05-09",
        "dt=2019-05-10",
    }
    assert collect_sorted(warehouse.table(DOCKS).read()) == expected_rows
    assert warehouse.table(DOCKS).highest_id() == len(expected_rows)
    timestamps_by_file = [
        pq.read_table(path)["created_at"].to_pylist()
        for path in (table_dir / "dt=2019-05-07").glob("*.parquet")
    ]
    assert sum(sorted(timestamps_by_file), []) == sorted(sum(timestamps_by_file, []))

    monkeypatch.delattr(Table, "read_files")
    assert (
        merge_small_files(warehouse, NOW, target_rows=10)
        .filter("files_before <> files_after")
        .isEmpty()
    )
    assert list_parquet_files(table_dir) == files_after


def test_compaction_keeps_original_files_if_validation_fails(warehouse, monkeypatch):
    write_reading_files(warehouse, [2, 2])
    files_before = list_parquet_files(warehouse.root)
    original_join = upkeep.lookup_join
    monkeypatch.setattr(
        upkeep,
        "lookup_join",
        lambda *args: original_join(*args).replace("In Service", "in service"),
    )
    with pytest.raises(RuntimeError, match="would change docks on 2019-05-07"):
        merge_small_files(warehouse, NOW)
    assert list_parquet_files(warehouse.root) == files_before


def test_compaction_crash_never_loses_or_duplicates_rows(warehouse):
    write_reading_files(warehouse, [1, 2, 3], [2, 1])
    for _ in crash_at_each_rename(
        lambda: merge_small_files(warehouse, NOW, target_rows=3)
    ):
        assert collect_sorted(warehouse.read(DOCKS), "id") == [
            (id,) for id in range(1, 10)
        ]
    assert collect_sorted(warehouse.read(DOCKS), "id") == [(id,) for id in range(1, 10)]
    assert len(list_parquet_files(warehouse.table(DOCKS).path)) == 3


@pytest.fixture
def resume(spark, warehouse):
    """Return a function that runs a named stream over the stored readings and returns the newly processed IDs."""

    def run(stream_name, process_ids=lambda ids: ids):
        processed_ids = []

        def record_batch(batch_df):
            processed_ids.extend(process_ids([row.id for row in batch_df.collect()]))

        for_each_batch(
            read_readings_stream(spark, f"{warehouse.root}/docks"),
            record_batch,
            warehouse,
            stream_name,
            None,
        ).awaitTermination()
        return sorted(processed_ids)

    return run


def test_restarted_stream_processes_readings_exactly_once_after_compaction(
    warehouse, resume
):
    write_reading_files(warehouse, [1, 1])
    assert resume("stopped") == [1, 2]
    append_rows(warehouse, DOCKS, [make_reading(3, 1, TEST_DAY)])
    assert merge_small_files(warehouse, NOW).first().files_after == 1
    append_rows(warehouse, DOCKS, [make_reading(4, 1, TEST_DAY)])
    assert resume("stopped") == [3, 4]
    assert merge_small_files(warehouse, NOW).first().files_after == 1
    assert (resume("stopped"), resume("new")) == ([], [1, 2, 3, 4])


def test_compaction_skips_only_partitions_with_uncommitted_batches(warehouse, resume):
    write_reading_files(warehouse, [1, 1], [1])
    resume("killed")
    append_rows(warehouse, DOCKS, [make_reading(4, 1, time_at("10:00", days=1))])
    with pytest.raises(StreamingQueryException):
        resume("killed", lambda ids: 1 / 0)
    assert collect_sorted(merge_small_files(warehouse, NOW), "files_after") == [
        (1,),
        (2,),
    ]
    assert resume("killed") == [4]
    assert collect_sorted(merge_small_files(warehouse, NOW), "files_after") == [
        (1,),
        (1,),
    ]


def test_directory_is_safe_to_clear_once_all_streams_have_processed_its_files(
    warehouse, resume, monkeypatch
):
    def collect_report():
        return collect_sorted(
            reclaimable_space(warehouse),
            "folder",
            "files",
            "safe_to_clear",
            "awaited_by",
        )

    first_dir, second_dir = (f"_superseded/docks/dt=2019-05-0{day}" for day in (7, 8))
    write_reading_files(warehouse, [1, 1], [1])
    resume("behind")
    assert collect_report() == []
    append_rows(warehouse, DOCKS, [make_reading(4, 1, time_at("10:00", days=1))])
    resume("ahead")
    merge_small_files(warehouse, NOW)
    assert collect_report() == [
        (first_dir, 2, True, []),
        (second_dir, 2, False, ["behind"]),
    ]
    with pytest.raises(StreamingQueryException):
        resume("behind", lambda ids: 1 / 0)
    assert collect_report()[1] == (second_dir, 2, False, ["behind"])
    assert resume("behind") == [4]

    monkeypatch.setattr("velotide.sources.warehouse._THIS_RUN", "later")
    append_rows(warehouse, STATIONS, [station(1)])
    expire_old_readings(warehouse, NOW, reading_days=2)
    assert collect_report() == [
        ("_expired/docks/dt=2019-05-07", 3, True, []),
        (second_dir, 2, True, []),
    ]
    for folder, size_bytes in collect_sorted(
        reclaimable_space(warehouse), "folder", "bytes"
    ):
        assert size_bytes == sum(
            path.stat().st_size
            for path in Path(warehouse.root, folder).rglob("*.parquet")
        )


def test_stream_resumes_from_compacted_state_table(spark, warehouse):
    append_rows(warehouse, STATIONS, [station(1)])
    for id, bikes in enumerate([7, 2, 9]):
        if id == 2:
            report_df = merge_small_files(warehouse, NOW, bookkeeping=True)
            assert ("reading_groups", 2, 1) in collect_sorted(
                report_df, "table_name", "files_before", "files_after"
            )
        append_rows(warehouse, DOCKS, [make_reading(id, 1, time_at("10:00"), bikes)])
        stream_availability(
            read_readings_stream(spark, f"{warehouse.root}/docks"), warehouse
        ).awaitTermination()
    assert collect_sorted(warehouse.read(AVAILABILITY), "available_bikes") == [(2,)]
