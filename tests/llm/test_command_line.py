"""Test the CLI for the corpus jobs."""

from bunchwatch.llm import __main__ as command_line
from bunchwatch.llm.quality_rules import RULES


def test_job_writes_parquet_output(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    output = str(tmp_path / "result")
    command_line.main(
        ["rule_ablations", "--data", str(data_root / "sf0.001"), "--output", output]
    )
    rows = spark.read.parquet(output).collect()
    assert {row.rule for row in rows} == set(RULES)
    assert all(row.kept <= row.kept_without <= row.kept + row.failed for row in rows)
