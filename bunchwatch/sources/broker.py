"""Kafka subscriptions over SASL_SSL with SCRAM-SHA-512.

Needs Spark's Kafka connector (``org.apache.spark:spark-sql-kafka-0-10_2.13``) on the class path.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunchwatch.sources.messages import CITY, REGIONAL

# Default Kafka topic for each feed.
DEFAULT_TOPICS = {CITY: "buses", REGIONAL: "regbuses"}

SOURCE_FORMAT = "kafka"

_LOGIN_MODULE = "org.apache.kafka.common.security.scram.ScramLoginModule"
_REDACTION_SETTING = "spark.sql.redaction.options.regex"
_LOGIN_OPTION_PATTERN = r"(?i)sasl\.jaas\.config"

# Number of low bits of a record ID that hold the Kafka partition. The high bits hold the offset.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class KafkaConfig:
    """Kafka connection settings. Credentials are excluded from ``repr`` to keep them out of logs.

    ``options`` holds extra options for Spark's Kafka source, such as ``startingOffsets``,
    ``maxOffsetsPerTrigger`` or ``minPartitions``, which splits a hot topic partition.
    """

    servers: Sequence[str]
    username: str = field(repr=False)
    password: str = field(repr=False)
    topics: Mapping[str, str] = field(default_factory=DEFAULT_TOPICS.copy)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if isinstance(self.servers, str) or not self.servers:
            raise ValueError("servers must be a non-empty list of host:port addresses")
        if not self.username or not self.password:
            raise ValueError("The broker needs a user name and a password")

    def source_options(self, feed: str) -> dict[str, str]:
        """Return the Kafka source options for a feed. The result contains credentials."""
        credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
        return {
            **self.options,
            "kafka.bootstrap.servers": ",".join(self.servers),
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "SCRAM-SHA-512",
            "kafka.sasl.jaas.config": f"{_LOGIN_MODULE} required {credentials};",
            "subscribe": self.topics[feed],
        }


def read_kafka_stream(spark: SparkSession, config: KafkaConfig, feed: str) -> DataFrame:
    """Stream a feed's raw records from Kafka, with the same columns as a recorded feed.

    Also configures the session to redact the credentials whenever it prints source options.
    """
    redaction_regex = spark.conf.get(_REDACTION_SETTING)
    if _LOGIN_OPTION_PATTERN not in redaction_regex:
        spark.conf.set(_REDACTION_SETTING, f"{redaction_regex}|{_LOGIN_OPTION_PATTERN}")
    kafka_df = (
        spark.readStream.format(SOURCE_FORMAT)
        .options(**config.source_options(feed))
        .load()
    )
    return kafka_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "record_id"
        ),
        F.col("key").cast("string").alias("route_key"),
        F.col("timestamp").alias("received_at"),
        "value",
    )


def _quote_jaas_value(text: str) -> str:
    escapes = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}
    return '"' + text.translate(str.maketrans(escapes)) + '"'
