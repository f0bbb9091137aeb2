"""Workspace tables: overwrites, failed writes, reopening and backfills."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bunchwatch.session import default_settings, get_shared_dir
from bunchwatch.sources.workspace import Workspace
from tests.builders import make_df

MONDAY, TUESDAY, WEDNESDAY = (dt.date(2024, 4, day) for day in (8, 9, 10))


def read_and_verify_table(workspace, table_name, *columns):
    """Return a table's sorted rows, asserting that workspace and catalog reads match."""
    rows = sorted(workspace.load(table_name).select(*columns).collect())
    catalog_df = workspace.spark.table(workspace.sql_name(table_name))
    assert sorted(catalog_df.select(*columns).collect()) == rows
    return rows


def test_table_can_be_overwritten_by_query_that_reads_it(spark, workspace):
    original_df = workspace.save("numbers", spark.range(2))
    workspace.save(
        "numbers", spark.sql("SELECT id, id + 1 AS next FROM under_test.numbers")
    )
    assert read_and_verify_table(workspace, "numbers", "id", "next") == [(0, 1), (1, 2)]
    assert original_df.count() == 2


def test_failed_write_leaves_table_unchanged(spark, workspace):
    workspace.save("numbers", spark.range(2))
    failing_df = spark.range(100).select(
        F.expr("if(id = 99, raise_error('lost'), id) AS id")
    )
    with pytest.raises(PySparkException, match="lost"):
        workspace.save("numbers", failing_df)
    assert read_and_verify_table(workspace, "numbers", "id") == [(0,), (1,)]
    workspace.save("numbers", spark.range(1))
    assert read_and_verify_table(workspace, "numbers", "id") == [(0,)]
    assert len(workspace.superseded("numbers")) == 2


def test_workspace_reopens_without_catalog(spark, workspace):
    workspace.save("numbers", spark.range(3))
    assert Workspace(spark, workspace.location).load("numbers").count() == 3
    assert not Workspace(spark).has("numbers")

    workspace.save_days("daily", make_df(spark, [(MONDAY, 1)], "day date, n int"))
    workspace.save_view("ids", "numbers", "id")
    Workspace(spark, workspace.location, "elsewhere").attach()
    row_counts = [
        spark.table(f"elsewhere.{name}").count() for name in ("numbers", "daily", "ids")
    ]
    assert row_counts == [3, 1, 3]


def test_dropped_table_is_not_restored_on_reopen(spark, workspace):
    workspace.save("numbers", spark.range(3))
    workspace.save_days("daily", make_df(spark, [(MONDAY, 1)], "day date, n int"))
    workspace.drop("numbers", "daily", "never_made")

    reopened = Workspace(spark, workspace.location, "under_test")
    reopened.attach()
    assert not reopened.has("numbers") and not spark.catalog.tableExists(
        "under_test.numbers"
    )
    assert len(reopened.superseded("numbers")) == 1
    reopened.save_days(
        "daily", make_df(spark, [(TUESDAY, 2)], "day date, n int"), [TUESDAY]
    )
    assert read_and_verify_table(reopened, "daily", "day", "n") == [(TUESDAY, 2)]


def test_table_stays_readable_during_concurrent_overwrites(spark, workspace):
    def overwrite_table(times):
        for _ in range(times):
            workspace.save("numbers", spark.range(3))

    overwrite_table(1)
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(overwrite_table, 15)
        while not write_future.done():
            assert spark.sql("SELECT count(*) FROM under_test.numbers").first()[0] == 3
    write_future.result()


def test_retention_limits_versions_but_keeps_active_partitions(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path), "under_test", keep_editions=1)
    for size, day in enumerate([MONDAY, TUESDAY, TUESDAY, TUESDAY]):
        workspace.save("numbers", spark.range(size))
        workspace.save_days(
            "daily", make_df(spark, [(day, size)], "day date, n int"), [day]
        )
    assert [
        len(list(tmp_path.glob(f"tables/{name}/*"))) for name in ("numbers", "daily")
    ] == [1, 2]
    assert read_and_verify_table(workspace, "daily", "day", "n") == [
        (MONDAY, 0),
        (TUESDAY, 3),
    ]


def test_scratch_workspace_uses_separate_database(spark, tmp_path):
    Workspace(spark, str(tmp_path)).save("numbers", spark.range(3))
    Workspace(spark).save("numbers", spark.range(1))
    assert spark.table("bunchwatch.numbers").count() == 3
    assert spark.table("bunchwatch_scratch.numbers").count() == 1


def test_day_partitions_are_overwritten_independently(spark, workspace):
    def save_partitions(rows, days=None):
        return workspace.save_days(
            "daily", make_df(spark, rows, "day date, n int"), days
        )

    first_files = set(
        save_partitions([(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)]).inputFiles()
    )
    second_files = set(
        save_partitions([(TUESDAY, 20)], [TUESDAY, WEDNESDAY]).inputFiles()
    )
    assert read_and_verify_table(workspace, "daily", "day", "n") == [
        (MONDAY, 1),
        (TUESDAY, 20),
    ]
    assert [Path(file).parent.name for file in first_files & second_files] == [
        f"day={MONDAY}"
    ]
    superseded_partitions = [
        folder.partition("/daily/")[2] for folder in workspace.superseded("daily")
    ]
    assert superseded_partitions == [
        f"edition=00000001/day={day}" for day in (TUESDAY, WEDNESDAY)
    ]

    save_partitions([(WEDNESDAY, 30)])
    assert read_and_verify_table(workspace, "daily", "day", "n") == [(WEDNESDAY, 30)]
    save_partitions([])
    assert read_and_verify_table(workspace, "daily", "day", "n") == []


def test_discard_superseded_only_deletes_versions_from_current_run(spark, workspace):
    previous_run_df = Workspace(spark, workspace.location).save(
        "numbers", spark.range(1)
    )
    current_run_files = [
        workspace.save("numbers", spark.range(size)).inputFiles()[0] for size in (2, 3)
    ]
    workspace.discard_superseded("numbers", keep=1)
    assert [
        Path(file.removeprefix("file://")).exists() for file in current_run_files
    ] == [False, True]
    assert previous_run_df.count() == 1


def test_save_does_not_drop_managed_table_with_same_name(spark, workspace):
    workspace.save("numbers", spark.range(1))
    spark.range(5).write.saveAsTable("under_test.someone_elses")
    with pytest.raises(ValueError, match="not a workspace table"):
        workspace.save("someone_elses", spark.range(1))
    assert spark.table("under_test.someone_elses").count() == 5


def test_rejects_path_traversal_in_table_name(spark, workspace):
    with pytest.raises(ValueError, match="Not a valid"):
        workspace.save("../outside", spark.range(1))


def test_location_can_contain_spaces_and_quotes(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "the depot's 100%"), "under_test")
    workspace.save_days("daily", make_df(spark, [(MONDAY, 1)], "day date, n int"))
    assert read_and_verify_table(workspace, "daily", "n") == [(1,)]


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_preserve_user_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
