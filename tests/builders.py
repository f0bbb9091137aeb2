"""Builders for small test inputs. All messages are synthetic."""

import datetime as dt
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bunchwatch.sources.messages import RECORD_SCHEMA, REPORT_SCHEMA
from bunchwatch.transit.observations import FIELD_PATHS

NOON = dt.datetime(2024, 4, 10, 12, tzinfo=dt.UTC)

_STOPS = pa.list_(pa.struct([("gtfs_ids", pa.list_(pa.string()))]))
_SCHEMAS = {
    "city_feed": to_arrow_schema(RECORD_SCHEMA),
    "regional_feed": to_arrow_schema(RECORD_SCHEMA),
    "city_reports": to_arrow_schema(REPORT_SCHEMA),
    "regional_reports": to_arrow_schema(REPORT_SCHEMA),
    "stop_files": pa.schema([("file_name", pa.string()), ("content", pa.string())]),
    "stop_groups": pa.schema(
        [("group_no", pa.int64()), ("full_name", pa.string()), ("stops", _STOPS)]
    ),
}


def at(seconds: float) -> dt.datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + dt.timedelta(seconds=seconds)


def make_message(**fields: object) -> dict:
    """Build a nested message from flat observation fields."""
    root: dict = {}
    for name, value in fields.items():
        *parents, leaf = FIELD_PATHS[name].split(".")
        node = root
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = value.isoformat() if isinstance(value, dt.datetime) else value
    return root


def standing(
    stop: str | None, seconds: float, vehicle: int | None = 1, **more: object
) -> dict:
    """Build an ``at_stop`` message for a bus on line 100."""
    fields = {"bus_state": "at_stop", "last_stop_id": stop, "observed_at": at(seconds)}
    return make_message(
        **{"bus_number": "100", "bus_registr_num": vehicle} | fields | more
    )


def approaching(
    stop: str | None, seconds: float, vehicle: int | None = 2, **more: object
) -> dict:
    """Build an ``on_track`` message for an on-time bus on line 100 due to depart from ``stop``."""
    fields = {
        "bus_state": "on_track",
        "next_stop_id": stop,
        "observed_at": at(seconds - 60),
        "next_departure": at(seconds),
        "delay": 0,
    }
    return make_message(
        **{"bus_number": "100", "bus_registr_num": vehicle} | fields | more
    )


def make_report(record_id: int, received_at: dt.datetime, body: dict) -> dict:
    """Build a snapshot row."""
    return {"record_id": record_id, "received_at": received_at, **body}


def make_record(
    record_id: int, received_at: dt.datetime, body: dict | bytes | None
) -> dict:
    """Build a raw feed row."""
    value = json.dumps(body).encode() if isinstance(body, dict) else body
    return {"record_id": record_id, "received_at": received_at, "value": value}


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def reports(
    spark: SparkSession, bodies: Iterable[dict], first_id: int = 1
) -> DataFrame:
    """Create a DataFrame of nested reports with ids and receive times in input order."""
    rows = [
        make_report(record_id, at(record_id), body)
        for record_id, body in enumerate(bodies, first_id)
    ]
    return make_df(spark, rows, REPORT_SCHEMA)


def make_records_df(
    spark: SparkSession, bodies: Iterable[dict | bytes | None]
) -> DataFrame:
    """Create a DataFrame of raw records with ids (from 1) and receive times in input order."""
    rows = [
        make_record(record_id, at(record_id), body)
        for record_id, body in enumerate(bodies, 1)
    ]
    return make_df(spark, rows, RECORD_SCHEMA)


def make_skewed_reports(
    spark: SparkSession, num_rows: int, interval_us: int
) -> DataFrame:
    """Create at-stop reports for two buses at one stop, with ``expected_at == observed_at``."""
    return spark.range(num_rows).selectExpr(
        "id AS record_id",
        "'100' AS bus_number",
        "'at_stop' AS bus_state",
        "'A' AS last_stop_id",
        "'A' AS next_stop_id",
        "int(id % 2) AS bus_registr_num",
        "string(id % 2) AS trip_id",
        "timestamp_seconds(0) AS trip_start",
        f"timestamp_micros(id * {interval_us}) AS observed_at",
        f"timestamp_micros(id * {interval_us}) AS expected_at",
        "15D AS x",
        "49D AS y",
    )


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write the input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
