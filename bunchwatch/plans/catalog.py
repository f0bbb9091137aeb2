"""Jobs that validate, load and maintain the catalog of stop names."""

from pyspark.sql import DataFrame, SparkSession

from bunchwatch.plans import sql_parts as sql
from bunchwatch.plans.inputs import load_all_observations
from bunchwatch.session import materialize
from bunchwatch.sources import catalog
from bunchwatch.sources.tables import DataDir, read_stop_downloads, read_stop_groups
from bunchwatch.sources.workspace import Workspace
from bunchwatch.transit import stages, stops

LOOKUP_TABLE = "stop_name_lookup"
BROKEN_FILES_TABLE = "broken_catalog_files"


def stop_catalog_sizes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate each downloaded catalog file, reporting its parse status and entry counts."""
    return catalog.summarise_catalog_files(
        catalog.parse_catalog(read_stop_downloads(spark, data_dir))
    )


def stop_names_load(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Unpack the downloaded catalog and save the lookup table from stop id to name."""
    workspace = workspace or Workspace(spark)
    downloads = read_stop_downloads(spark, data_dir)
    catalog_dir = catalog.unpack_downloads(downloads, workspace.scratch_folder())
    stop_groups = catalog.explode_catalog_groups(
        catalog.read_catalog_files(spark, catalog_dir)
    )
    return workspace.save(stages.STOP_NAMES, stops.build_stop_name_lookup(stop_groups))


def unnamed_stop_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the observed stops that the name join would drop or duplicate, with the reason."""
    return stops.audit_names(
        load_all_observations(spark, data_dir), read_stop_groups(spark, data_dir)
    )


def stop_names_refresh(
    spark: SparkSession, data_dir: DataDir, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the downloaded catalog into the lookup table, retaining retired stops.

    A missing lookup table is initialized from the baseline catalog in ``stop_groups``. The result
    is a diff of the download against that baseline, so it is the same on every run. Malformed
    files are recorded in a separate table.
    """
    workspace = workspace or Workspace(spark)
    baseline_names = stops.get_edition_names(read_stop_groups(spark, data_dir))
    if not workspace.has(LOOKUP_TABLE):
        workspace.save(LOOKUP_TABLE, baseline_names.selectExpr("*", "false AS retired"))
    parsed_files = materialize(
        catalog.parse_catalog(read_stop_downloads(spark, data_dir))
    )
    workspace.save(BROKEN_FILES_TABLE, catalog.find_malformed_files(parsed_files))
    downloaded_names = stops.get_edition_names(
        catalog.explode_catalog_groups(parsed_files)
    )
    upserted = stops.merge_edition(workspace.load(LOOKUP_TABLE), downloaded_names)
    lookup = upserted.selectExpr(
        "station_id", "stop_name", "change = 'retired' AS retired"
    )
    workspace.save(LOOKUP_TABLE, lookup)
    return stops.merge_edition(baseline_names, downloaded_names)


STOP_CATALOG_SIZES_SQL = f"""WITH {sql.DOWNLOADS}
SELECT file_name, stop_list IS NOT NULL AS readable, len(stop_list)::INT AS n_names,
  len(stop_list)::INT AS n_id_lists,
  CASE WHEN stop_list IS NOT NULL
    THEN coalesce(list_sum([len(entry.stops) FOR entry IN stop_list]), 0) END::BIGINT AS n_stops
FROM documents"""

STOP_NAMES_LOAD_SQL = f"""WITH {sql.DOWNLOADS}
SELECT stop_name, stop_id AS station_id FROM downloaded_ids"""

UNNAMED_STOP_AUDIT_SQL = f"""WITH {sql.SNAPSHOTS}, {sql.CATALOG},
used AS (
  SELECT last_stop, count(*) FILTER (feed = 'city') AS city_rows,
    count(*) FILTER (feed = 'regional') AS regional_rows,
    (SELECT count(*) FROM first_ids WHERE stop_id = last_stop) AS first_id_entries
  FROM snapshots WHERE last_stop IS NOT NULL GROUP BY 1)
SELECT last_stop AS stop_id, CASE
    WHEN first_id_entries > 1 THEN 'listed_repeatedly'
    WHEN last_stop IN (SELECT stop_id FROM places) THEN 'later_id_only'
    ELSE 'unlisted' END AS problem,
  first_id_entries, city_rows, regional_rows
FROM used WHERE first_id_entries <> 1"""

STOP_NAMES_REFRESH_SQL = f"""WITH {sql.CATALOG}, {sql.DOWNLOADS},
earlier AS (SELECT stop_id, min(stop_name) AS name FROM first_ids GROUP BY 1),
later AS (SELECT stop_id, min(stop_name) AS name FROM downloaded_ids GROUP BY 1)
SELECT coalesce(later.stop_id, earlier.stop_id) AS station_id,
  CASE WHEN later.stop_id IS NULL THEN earlier.name ELSE later.name END AS stop_name,
  earlier.name AS previous_name, CASE
    WHEN earlier.stop_id IS NULL THEN 'added'
    WHEN later.stop_id IS NULL THEN 'retired'
    WHEN earlier.name IS DISTINCT FROM later.name THEN 'renamed'
    ELSE 'unchanged' END AS change
FROM earlier FULL JOIN later ON earlier.stop_id = later.stop_id"""
