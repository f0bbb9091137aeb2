"""Versioned Parquet tables that can be overwritten safely, even by a query that reads them.

Spark's built-in overwrite deletes the old files first, so a job that fails midway loses the table.
It also refuses to overwrite a table that the query reads. Here each write instead creates a new
table version, called an edition, in its own directory::

    <location>/tables/<name>/edition=00000007/

A marker file then commits the edition, and the catalog entry is pointed at it. Readers of the old
edition are unaffected, and partial writes are never visible. Dropping a table commits a tombstone
edition that invalidates all earlier ones. Each table supports only one writer at a time.
"""

import datetime as dt
import json
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bunchwatch.session import get_shared_dir
from bunchwatch.sources.files import FileSystem

DEFAULT_DATABASE = "bunchwatch"
SCRATCH_DATABASE = "bunchwatch_scratch"

_COMMIT_MARKER = "_COMMITTED"
_DROP_MARKER = "_DROPPED"
_CATALOG_LOCK = threading.RLock()


class Workspace:
    """A directory of result tables and streaming checkpoints, with a database for the tables.

    Reopening the same ``location`` resumes from its stored state, whether or not the session's
    catalog is persistent. Without a location, the workspace is a new, empty directory under
    ``spark.checkpoint.dir``, and its tables are registered in a scratch database by default.

    If ``keep_editions`` is set, :meth:`discard_superseded` runs after every write, which bounds
    the storage used by a process that reruns its jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
        keep_editions: int | None = None,
    ):
        database = database or (DEFAULT_DATABASE if location else SCRATCH_DATABASE)
        location = location or f"{get_shared_dir(spark)}/bunchwatch-{uuid.uuid4().hex}"
        self.spark = spark
        self.database = _validate_identifier(database)
        self._files = FileSystem(spark, location)
        self.location = self._files.qualified(location)
        self._keep_editions = keep_editions
        self._own_editions: dict[str, list[str]] = defaultdict(list)

    def sql_name(self, name: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{_validate_identifier(name)}"

    def checkpoint_folder(self, name: str) -> str:
        """Return the streaming checkpoint path for table ``name``. It changes after each drop."""
        drop_markers = self._files.glob(self._folder(name), f"edition=*/{_DROP_MARKER}")
        suffix = (
            f"-{drop_markers[-1].split('/')[-2].removeprefix('edition=')}"
            if drop_markers
            else ""
        )
        return f"{self.location}/checkpoints/{name}{suffix}"

    def scratch_folder(self) -> str:
        """Return a unique, unused scratch path."""
        return f"{self.location}/scratch/{uuid.uuid4().hex}"

    def has(self, name: str) -> bool:
        """Return whether the workspace has a committed edition of the table."""
        return bool(self._editions(name))

    def load(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later writes do not affect the returned DataFrame."""
        edition_dir, metadata = self.latest_edition(name)
        schema = StructType.fromJson(metadata["schema"])
        reader = self.spark.read.schema(schema)
        if not metadata.get("by_day"):
            return reader.parquet(edition_dir)
        partition_dirs = self._day_folders(name).values()
        return (
            reader.option("basePath", self._folder(name))
            .parquet(*partition_dirs)
            .select(schema.names)
        )

    def notes(self, name: str) -> dict[str, Any]:
        """Return a table's latest commit metadata, or an empty dict if the table does not exist."""
        return self.latest_edition(name)[1] if self.has(name) else {}

    def save(self, name: str, df: DataFrame, **metadata: Any) -> DataFrame:
        """Create or replace a table with the given commit ``metadata`` and return the saved rows."""
        with self.new_edition(
            name, schema=df.schema.jsonValue(), **metadata
        ) as edition_dir:
            df.write.parquet(edition_dir)
        self._publish(name, df.schema, edition_dir)
        self._retain(name, edition_dir)
        return self.spark.read.schema(df.schema).parquet(edition_dir)

    def save_days(
        self,
        name: str,
        df: DataFrame,
        days: Iterable[dt.date | str] | None = None,
        *,
        rebalance: bool = True,
        **metadata: Any,
    ) -> DataFrame:
        """Write a table partitioned by ``day`` and return the full table.

        Without ``days``, the whole table is overwritten. Otherwise only the partitions in ``days``
        or present in ``df`` are overwritten, and all others are left untouched. If ``df`` is
        already evenly range-partitioned by day, disable ``rebalance`` to avoid a shuffle.
        """
        metadata |= {"schema": df.schema.jsonValue(), "by_day": True}
        with self.new_edition(name, **metadata) as edition_dir:
            # Unlike repartition("day"), rebalancing splits a skewed day across multiple tasks.
            output_df = df.hint("rebalance", "day") if rebalance else df
            output_df.write.partitionBy("day").parquet(edition_dir)
            for day in self._day_folders(name) if days is None else days:
                self._files.make_folder(f"{edition_dir}/day={day}")
        self._publish(name, df.schema, edition_dir, self._day_folders(name))
        self._retain(name, edition_dir)
        return self.load(name)

    def save_view(self, name: str, table: str, *columns: str) -> None:
        """Save a view that selects ``columns`` from a table and reflects later writes to it."""
        view_metadata = {
            "view_of": table,
            "columns": list(map(_validate_identifier, columns)),
        }
        if self.notes(name) != view_metadata:
            with self.new_edition(name, **view_metadata):
                pass
        self.attach(name)

    def append_folder(self, name: str, schema: StructType) -> str:
        """Create or reopen a table for streaming appends and return its directory."""
        if not self.has(name):
            with self.new_edition(name, schema=schema.jsonValue()) as edition_dir:
                self._files.make_folder(edition_dir)
        edition_dir, _ = self.latest_edition(name)
        self._publish(name, schema, edition_dir)
        return edition_dir

    @contextmanager
    def new_edition(self, name: str, **metadata: Any) -> Iterator[str]:
        """Yield the path of a new edition and commit it with ``metadata`` if the block succeeds."""
        edition_dir = self._next_edition(name)
        yield edition_dir
        self._files.write_text(f"{edition_dir}/{_COMMIT_MARKER}", json.dumps(metadata))

    def latest_edition(self, name: str) -> tuple[str, dict[str, Any]]:
        """Return the directory and metadata of the latest committed edition."""
        edition_dirs = self._editions(name)
        if not edition_dirs:
            raise FileNotFoundError(f"No table {name} in {self.location}")
        return edition_dirs[-1], json.loads(
            self._files.read_text(f"{edition_dirs[-1]}/{_COMMIT_MARKER}")
        )

    def attach(self, *names: str) -> None:
        """Register stored tables and views, by default all of them, in the session catalog."""
        existing_names = filter(self.has, names or self.names())
        latest_editions = {name: self.latest_edition(name) for name in existing_names}
        for name, (edition_dir, metadata) in latest_editions.items():
            if "schema" in metadata:
                partition_dirs = (
                    self._day_folders(name) if metadata.get("by_day") else None
                )
                self._publish(
                    name,
                    StructType.fromJson(metadata["schema"]),
                    edition_dir,
                    partition_dirs,
                )
        for name, (_, metadata) in latest_editions.items():
            if "view_of" in metadata:
                self._publish_view(name, metadata["view_of"], metadata["columns"])

    def names(self) -> list[str]:
        """List all tables and views ever stored in the workspace, including dropped ones."""
        return [
            table_dir.rpartition("/")[2]
            for table_dir in self._files.glob(self.location, "tables/*")
        ]

    def drop(self, *names: str) -> None:
        """Permanently drop tables if they exist. Their files become :meth:`superseded`.

        A stream that writes to a dropped table restarts from the beginning.
        """
        for name in names:
            with _CATALOG_LOCK:
                if self._described(name):
                    self.spark.sql(f"DROP TABLE {self.sql_name(name)}")
            if self.has(name):
                self._files.write_text(f"{self._next_edition(name)}/{_DROP_MARKER}", "")

    def superseded(self, name: str) -> list[str]:
        """List a table's directories made obsolete by later writes or a drop. Deletes nothing."""
        latest_dir = max(self._markers(name), default="").rpartition("/")[0]
        metadata = self.notes(name)
        if metadata.get("by_day"):
            pattern, active_dirs = "edition=*/day=*", set(
                self._day_folders(name).values()
            )
        else:
            pattern, active_dirs = "edition=*", set(metadata.get("builds_on", ()))
        paths = self._files.glob(self._folder(name), pattern)
        return [path for path in paths if path < latest_dir and path not in active_dirs]

    def discard_superseded(self, name: str, keep: int = 10) -> None:
        """Delete editions saved by this instance, except the latest ``keep`` and any still in use.

        Called by streams that overwrite a table in every micro-batch. Editions written by earlier
        runs are retained.
        """
        edition_dirs = self._own_editions[name]
        active_dirs = {
            path.rpartition("/day=")[0] for path in self._day_folders(name).values()
        }
        for edition_dir in edition_dirs[: -max(keep, 1)]:
            if edition_dir not in active_dirs:
                self._files.remove(edition_dir)
                edition_dirs.remove(edition_dir)

    def _retain(self, name: str, edition_dir: str) -> None:
        self._own_editions[name].append(edition_dir)
        if self._keep_editions is not None:
            self.discard_superseded(name, self._keep_editions)

    def _folder(self, name: str) -> str:
        return f"{self.location}/tables/{_validate_identifier(name)}"

    def _next_edition(self, name: str) -> str:
        existing_dirs = self._files.glob(self._folder(name), "edition=*")
        next_number = (
            int(existing_dirs[-1].rpartition("=")[2]) + 1 if existing_dirs else 1
        )
        return f"{self._folder(name)}/edition={next_number:08d}"

    def _markers(self, name: str) -> list[str]:
        return self._files.glob(
            self._folder(name), f"edition=*/{{{_COMMIT_MARKER},{_DROP_MARKER}}}"
        )

    def _editions(self, name: str) -> list[str]:
        """List the editions committed since the table was last dropped."""
        edition_dirs: list[str] = []
        for marker_path in self._markers(name):
            edition_dir, _, marker_name = marker_path.rpartition("/")
            edition_dirs = (
                [*edition_dirs, edition_dir] if marker_name == _COMMIT_MARKER else []
            )
        return edition_dirs

    def _day_folders(self, name: str) -> dict[str, str]:
        """Map each day to its partition directory in the latest committed edition containing it."""
        committed_dirs = set(self._editions(name))
        partition_dirs = {}
        for path in self._files.glob(self._folder(name), "edition=*/day=*"):
            edition_dir, _, day = path.rpartition("/day=")
            if edition_dir in committed_dirs:
                partition_dirs[day] = path
        return partition_dirs

    def _described(self, name: str) -> dict[str, Any]:
        """Return a table's catalog metadata, or an empty dict if it is not registered."""
        table = self.sql_name(name)
        if not self.spark.catalog.tableExists(table):
            return {}
        table_info = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()[0][0]
        )
        if table_info["type"] != "EXTERNAL":
            raise ValueError(f"{table} is not a workspace table; use another database")
        return table_info

    def _publish(
        self,
        name: str,
        schema: StructType,
        edition_dir: str,
        partition_dirs: dict[str, str] | None = None,
    ) -> None:
        """Point the catalog table at an edition, keeping it readable unless its schema changes."""
        table, sql = self.sql_name(name), self.spark.sql
        using_clause = (
            "USING parquet"
            if partition_dirs is None
            else "USING parquet PARTITIONED BY (day)"
        )
        table_ddl = f"({schema.toNullable().toDDL()}) {using_clause}"
        ddl_hash = uuid.uuid5(uuid.NAMESPACE_URL, f"{self.location} {table_ddl}").hex
        # Dropping a database deletes its directory, so table data is stored outside it.
        database_location = _quote_sql_string(f"{self.location}/database")
        with _CATALOG_LOCK:
            table_info = self._described(name)
            if table_info.get("table_properties", {}).get("shape") == ddl_hash:
                published_dir = (
                    f"{self._folder(name)}/{table_info['location'].rpartition('/')[2]}"
                )
                partition_dirs = updated_partitions = {
                    day: path
                    for day, path in (partition_dirs or {}).items()
                    if path.rpartition("/")[0] > published_dir
                }
                sql(
                    f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(edition_dir)}"
                )
            else:
                sql(
                    f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {database_location}"
                )
                sql(f"DROP TABLE IF EXISTS {table}")
                table_clauses = f"LOCATION {_quote_sql_string(edition_dir)} TBLPROPERTIES (shape = '{ddl_hash}')"
                sql(f"CREATE TABLE {table} {table_ddl} {table_clauses}")
                updated_partitions = {}
            if partition_dirs:
                partition_specs = " ".join(
                    f"PARTITION (day = {_quote_sql_string(day)}) LOCATION {_quote_sql_string(path)}"
                    for day, path in partition_dirs.items()
                )
                sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")
            for day, path in updated_partitions.items():
                sql(
                    f"ALTER TABLE {table} PARTITION (day = '{day}') SET LOCATION {_quote_sql_string(path)}"
                )

    def _publish_view(self, name: str, table: str, columns: list[str]) -> None:
        query = f"SELECT {', '.join(columns)} FROM {self.sql_name(table)}"
        with _CATALOG_LOCK:
            if self.spark.catalog.tableExists(self.sql_name(table)):
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}"
                )


def register_views(**dfs: DataFrame) -> None:
    """Create or replace a temporary view for each DataFrame, named after its keyword."""
    for name, df in dfs.items():
        df.createOrReplaceTempView(name)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"Not a valid table or database name: {name!r}")
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
