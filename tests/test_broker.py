"""Tests for the Kafka subscription, using a fake source with dummy servers and credentials."""

import datetime as dt
import json

import pytest
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from bunchwatch import plans
from bunchwatch.cli import main
from bunchwatch.sources.broker import KafkaConfig, read_kafka_stream
from bunchwatch.sources.workspace import Workspace

CREDENTIALS = {"username": "made-up-user", "password": 'made-up"pass\\word'}
BROKER = KafkaConfig(
    ["one.invalid:9096", "two.invalid:9096"],
    **CREDENTIALS,
    options={"minPartitions": "8"}
)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session whose fake Kafka source emits the subscribed topic as each record's value."""

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, topic):
            self.topic = topic

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"offset": 2}), {"offset": 2}

        def readBetweenOffsets(self, start, end):
            timestamp = dt.datetime(2024, 4, 10, tzinfo=dt.UTC)
            value = self.topic.encode()
            offsets = range(start["offset"], end["offset"])
            return iter(
                [
                    (b"L1", value, partition, offset, timestamp)
                    for offset in offsets
                    for partition in (0, 1)
                ]
            )

    class FakeKafkaSource(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset long, timestamp timestamp"

        def simpleStreamReader(self, schema):
            return FakeKafkaReader(self.options["subscribe"])

    spark.dataSource.register(FakeKafkaSource)
    monkeypatch.setattr(
        "bunchwatch.sources.broker.SOURCE_FORMAT", FakeKafkaSource.name()
    )
    return spark


def test_source_options_use_scram_over_tls_and_escape_credentials():
    assert BROKER.source_options("regional") == {
        "minPartitions": "8",
        "kafka.bootstrap.servers": "one.invalid:9096,two.invalid:9096",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "SCRAM-SHA-512",
        "kafka.sasl.jaas.config": "org.apache.kafka.common.security.scram.ScramLoginModule"
        r' required username="made-up-user" password="made-up\"pass\\word";',
        "subscribe": "regbuses",
    }


def test_credentials_do_not_leak_into_repr_or_query_plan(session, capsys):
    read_kafka_stream(session, BROKER, "city").explain(extended=True)
    assert "made-up" not in capsys.readouterr().out + repr(BROKER)


def test_both_topics_are_archived_with_unique_record_ids(session, tmp_path):
    workspace = Workspace(session, str(tmp_path))
    summary = plans.feed_broker_subscription(session, "unused", workspace, BROKER)
    assert sorted(summary.select("feed", "topic", "origin", "records").collect()) == [
        ("city", "buses", "broker", 4),
        ("regional", "regbuses", "broker", 4),
    ]
    archived_rows = workspace.load("regional_records").collect()
    assert len({row.record_id for row in archived_rows}) == 4
    assert {(row.route_key, bytes(row.value)) for row in archived_rows} == {
        ("L1", b"regbuses")
    }
    file_contents = [
        path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    ]
    assert not any(b"made-up" in content for content in file_contents)


def test_rejects_invalid_broker_config_without_leaking_credentials(tmp_path, capsys):
    config_path = tmp_path / "broker.json"
    config_path.write_text(json.dumps({"servers": "one.invalid:9096", **CREDENTIALS}))
    with pytest.raises(SystemExit):
        main(["follow", "--workspace", str(tmp_path), "--broker", str(config_path)])
    stderr = capsys.readouterr().err
    assert "servers must be" in stderr
    assert "made-up" not in stderr
