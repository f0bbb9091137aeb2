"""Tests for the command-line interface."""

import shutil

import pytest

from bunchwatch import cli
from bunchwatch.plans import all_jobs
from bunchwatch.plans.headways import STOP_HEADWAYS_SQL
from bunchwatch.plans.hotspots import TOP_HOTSPOTS_SQL
from bunchwatch.sources.messages import FEEDS, decode_reports
from bunchwatch.sources.tables import read_records
from bunchwatch.sources.workspace import Workspace
from tests.compare import assert_matches_sql


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_jobs())


def test_run_populates_workspace_and_writes_output(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    workspace_dir = str(tmp_path / "workspace")
    output_dir = str(tmp_path / "result")
    path_args = [
        "--data",
        sample_dir,
        "--workspace",
        workspace_dir,
        "--output",
        output_dir,
    ]
    cli.main(["run", "top_hotspots", *path_args])
    assert_matches_sql(spark.read.parquet(output_dir), TOP_HOTSPOTS_SQL, sample_dir)
    assert Workspace(spark, workspace_dir).has("top_collision_places")


def test_rejects_option_unsupported_by_job():
    with pytest.raises(SystemExit, match="no use for --day"):
        cli.main(["run", "top_hotspots", "--data", "anywhere", "--day", "2024-04-01"])


def test_jobs_run_on_snapshot_of_ingested_feeds(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = tmp_path / "data"
    workspace_dir = str(tmp_path / "workspace")
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns("*_reports.parquet")
    )
    cli.main(
        ["run", "feed_ingest", "--data", str(data_dir), "--workspace", workspace_dir]
    )
    cli.main(["freeze", "--workspace", workspace_dir])
    sql_by_job = {"top_hotspots": TOP_HOTSPOTS_SQL, "stop_headways": STOP_HEADWAYS_SQL}
    for job in sql_by_job:
        path_args = [
            "--data",
            str(data_dir),
            "--snapshots",
            workspace_dir,
            "--output",
            str(tmp_path / job),
        ]
        cli.main(["run", job, *path_args])

    for feed in FEEDS:
        decoded_df = decode_reports(read_records(spark, awkward_dir, feed))
        decoded_df.write.parquet(str(data_dir / f"{feed}_reports.parquet"))
    for job, reference_sql in sql_by_job.items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / job)), reference_sql, data_dir
        )


def test_dropped_tables_are_listed_for_retention(spark, workspace, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    workspace.save("numbers", spark.range(1))
    cli.main(
        [
            "drop",
            "numbers",
            "--workspace",
            workspace.location,
            "--database",
            "under_test",
        ]
    )
    cli.main(["superseded", "--workspace", workspace.location])
    assert (
        capsys.readouterr().out
        == f"{workspace.location}/tables/numbers/edition=00000001\n"
    )
