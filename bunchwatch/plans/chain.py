"""Resolve upstream dependencies for single-stage jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bunchwatch.plans.inputs import load_city_top_stops
from bunchwatch.sources.messages import CITY, REGIONAL
from bunchwatch.sources.tables import (
    DataDir,
    read_snapshot,
    read_stop_groups,
    get_table_versions,
)
from bunchwatch.sources.workspace import Workspace
from bunchwatch.transit import stages
from bunchwatch.transit.hotspots import join_stop_names
from bunchwatch.transit.positions import flatten_city, flatten_regional
from bunchwatch.transit.stops import build_stop_name_lookup

# The input tables that a stage can depend on.
CITY_INPUTS = ("city_reports",)
REGIONAL_INPUTS = ("regional_reports",)
CITY_AND_CATALOG_INPUTS = ("city_reports", "stop_groups")


class StageChain:
    """The pipeline stages for one data directory and workspace.

    Each saved stage records the versions of its input tables. It is reused while those versions
    are current and recomputed otherwise, so results never depend on a stale stage.
    """

    def __init__(
        self, spark: SparkSession, data_dir: DataDir, workspace: Workspace | None
    ):
        self._inputs = (spark, data_dir)
        self.workspace = workspace or Workspace(spark)

    def origin(self, tables: tuple[str, ...] = CITY_INPUTS) -> list[str]:
        """Return the current versions of ``tables``, used as a stage's lineage metadata."""
        return get_table_versions(*self._inputs, *tables)

    def save(
        self, stage: str, rows: DataFrame, tables: tuple[str, ...] = CITY_INPUTS
    ) -> DataFrame:
        """Save a stage and its input versions for downstream jobs."""
        return self.workspace.save(stage, rows, origin=self.origin(tables))

    def is_current(self, stage: str, tables: tuple[str, ...] = CITY_INPUTS) -> bool:
        """Check whether the stage is saved and was built from the current versions of ``tables``."""
        saved_versions = self.workspace.notes(stage).get("origin")
        return saved_versions is not None and saved_versions == self.origin(tables)

    def stored_or(
        self,
        stage: str,
        compute_fn: Callable[[], DataFrame],
        tables: tuple[str, ...] = CITY_INPUTS,
    ) -> DataFrame:
        """Load the saved stage if it is current; otherwise recompute it with ``compute_fn``."""
        return (
            self.workspace.load(stage)
            if self.is_current(stage, tables)
            else compute_fn()
        )

    def city(self) -> DataFrame:
        """Load or compute the city positions."""
        return self.stored_or(
            stages.CITY_POSITIONS,
            lambda: flatten_city(read_snapshot(*self._inputs, CITY)),
        )

    def regional(self) -> DataFrame:
        """Load or compute the regional positions."""
        return self.stored_or(
            stages.REGIONAL_POSITIONS,
            lambda: flatten_regional(read_snapshot(*self._inputs, REGIONAL)),
            REGIONAL_INPUTS,
        )

    def count_top_stops(self) -> DataFrame:
        """Rank the top stops from the saved pairs if current, or else without enumerating pairs."""
        if self.is_current(stages.PAIRS):
            return stages.rank_top_stops_from_pairs(self.workspace.load(stages.PAIRS))
        return load_city_top_stops(*self._inputs)

    def top_stops(self) -> DataFrame:
        """Load or compute the top stops, without names."""
        return self.stored_or(stages.TOP_STOPS, self.count_top_stops)

    def names(self) -> DataFrame:
        """Build the lookup from stop id to name using the loaded catalog."""
        return build_stop_name_lookup(read_stop_groups(*self._inputs))

    def named_stops(self) -> DataFrame:
        """Load or compute the top stops joined with their names."""
        return self.stored_or(
            stages.TOP_STOPS,
            lambda: join_stop_names(self.top_stops(), self.names()),
            CITY_AND_CATALOG_INPUTS,
        )
