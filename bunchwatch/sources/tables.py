"""Readers for a data directory: two recorded feeds, two snapshots and two stop catalog versions.

Each table is a Parquet file or directory named ``<name>.parquet``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunchwatch.sources.files import FileSystem, escape_glob
from bunchwatch.sources.messages import FEEDS, RECORD_SCHEMA, REPORT_SCHEMA

STOP_GROUPS_SCHEMA = (
    "group_no long, full_name string, stops array<struct<gtfs_ids:array<string>>>"
)
STOP_FILES_SCHEMA = "file_name string, content string"

# Compressed input bytes per core in each micro-batch while a stream processes its backlog.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


@dataclass(frozen=True)
class DataDirOverlay:
    """A data directory with per-table path overrides in ``paths``."""

    folder: str
    paths: Mapping[str, str]


DataDir = str | DataDirOverlay


def table_path(data_dir: DataDir, name: str) -> str:
    """Resolve the path of table ``name`` in a data directory."""
    if isinstance(data_dir, DataDirOverlay):
        return data_dir.paths.get(name) or table_path(data_dir.folder, name)
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def get_table_versions(
    spark: SparkSession, data_dir: DataDir, *names: str
) -> list[str]:
    """Return a fingerprint for each table that identifies it and changes when it is modified."""
    paths = [table_path(data_dir, name) for name in names]
    return [FileSystem(spark, path).version(path) for path in paths]


def read_snapshot(spark: SparkSession, data_dir: DataDir, feed: str) -> DataFrame:
    """Read the decoded, nested reports from a feed's snapshot."""
    return spark.read.schema(REPORT_SCHEMA).parquet(
        table_path(data_dir, f"{feed}_reports")
    )


def read_records(spark: SparkSession, data_dir: DataDir, feed: str) -> DataFrame:
    """Read the raw records of a recorded feed."""
    records_df = spark.read.schema(RECORD_SCHEMA).parquet(
        table_path(data_dir, f"{feed}_feed")
    )
    return _repartition_for_decoding(records_df, records_df.rdd.getNumPartitions())


def stream_records(spark: SparkSession, data_dir: DataDir, feed: str) -> DataFrame:
    """Stream the raw records of a recorded feed, with no ordering guarantee."""
    path = table_path(data_dir, f"{feed}_feed")
    parent_dir, _, basename = path.rpartition("/")
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # The file stream source only accepts a single file if its path is a glob pattern.
    records_df = (
        spark.readStream.schema(RECORD_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{escape_glob(parent_dir)}/{{{basename}}}")
    )
    num_partitions = (
        spark.read.schema(RECORD_SCHEMA).parquet(path).rdd.getNumPartitions()
    )
    return _repartition_for_decoding(records_df, num_partitions)


def read_stop_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the preloaded stop catalog, with one row per group of stops that share a name."""
    return spark.read.schema(STOP_GROUPS_SCHEMA).parquet(
        table_path(data_dir, "stop_groups")
    )


def read_stop_downloads(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the downloaded stop catalog, with one row of raw JSON text per file."""
    return spark.read.schema(STOP_FILES_SCHEMA).parquet(
        table_path(data_dir, "stop_files")
    )


def union_feeds(build_df: Callable[[str], DataFrame]) -> DataFrame:
    """Union the city and regional DataFrames, adding a ``feed`` column to identify the source."""
    feed_dfs = [build_df(feed).select(F.lit(feed).alias("feed"), "*") for feed in FEEDS]
    return reduce(DataFrame.unionByName, feed_dfs)


def _repartition_for_decoding(records_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition the records if there are too few input partitions to decode on all cores."""
    num_cores = records_df.sparkSession.sparkContext.defaultParallelism
    return (
        records_df.repartition(num_cores, "record_id")
        if 2 * num_partitions <= num_cores
        else records_df
    )
