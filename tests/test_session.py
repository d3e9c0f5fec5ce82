from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import collect_sorted
from velotide.queries.inputs import trial
from velotide.schemas import SNAPSHOTS
from velotide.session import (
    build_session,
    checkpoint,
    default_settings,
    replace_checkpoint,
    run_concurrently,
    scratch_scope,
    setting,
    get_shared_dir,
)


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_checkpoints_are_written_to_shared_dir(spark):
    assert get_input_dir(checkpoint(spark.range(3))).is_relative_to(
        urlparse(get_shared_dir(spark)).path
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_build_session_preserves_existing_config(spark):
    assert (
        build_session().conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    )
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_default_settings_respect_overrides_and_revert_on_exit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1m")
    original_conf = session.conf.getAll
    with default_settings(session):
        assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
        assert session.conf.get("spark.sql.files.openCostInBytes") == "1m"
    assert session.conf.getAll == original_conf


def test_trial_removes_landing_files_and_keeps_tables(spark, data_dir):
    with trial(spark, data_dir / "sf0.001") as (export, warehouse):
        landing = export.land(SNAPSHOTS)
        published_df = warehouse.publish("polls", landing.read(SNAPSHOTS))
    assert not Path(urlparse(landing.root).path).exists()
    assert collect_sorted(published_df) == collect_sorted(export.read(SNAPSHOTS))


def test_scratch_scope_removes_only_its_own_checkpoints(spark):
    outer_df = checkpoint(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = [
            checkpoint(spark.range(3)),
            *run_concurrently(spark, lambda: checkpoint(spark.range(3))),
        ]
    assert outer_df.count() == 3
    assert not any(get_input_dir(df).exists() for df in scoped_dfs)


def test_replace_checkpoint_removes_previous_checkpoint_but_not_source(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    source_df = spark.read.parquet(str(tmp_path / "input"))
    first_df = replace_checkpoint(source_df, source_df.selectExpr("id + 1 AS id"))
    second_df = replace_checkpoint(first_df, first_df.selectExpr("id + 1 AS id"))
    assert [get_input_dir(df).exists() for df in (source_df, first_df, second_df)] == [
        True,
        False,
        True,
    ]
    assert collect_sorted(second_df) == [(2,), (3,), (4,)]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_setting_is_restored_on_exit(spark):
    original_value = spark.conf.get("spark.sql.shuffle.partitions")
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_value
