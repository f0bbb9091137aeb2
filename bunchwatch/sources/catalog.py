"""Readers for the published stop catalog: multi-line JSON documents that list stop groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from bunchwatch.functions.json_text import VARIANT_ROOT, parse_object, parse_variant
from bunchwatch.operators.columns import with_columns_no_pushdown

_STOP_SCHEMA = StructType().add("gtfsIds", ArrayType(StringType()))
_GROUP_SCHEMA = (
    StructType().add("fullName", StringType()).add("stops", ArrayType(_STOP_SCHEMA))
)
CATALOG_SCHEMA = StructType().add("stopGroups", ArrayType(_GROUP_SCHEMA))


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog file, or a directory of them, and parse it with :func:`parse_catalog`.

    Files are read as whole text and then parsed, because the multi-line JSON reader would accept
    a top-level array or a document with trailing content.
    """
    files_df = spark.read.text(path, wholetext=True)
    return parse_catalog(
        files_df.select("_metadata.file_name", F.col("value").alias("content"))
    )


def read_catalog_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog with schema inference to inspect the fields ``CATALOG_SCHEMA`` omits."""
    return spark.read.json(path, multiLine=True)


def parse_catalog(downloads_df: DataFrame) -> DataFrame:
    """Parse ``(file_name, content)`` rows into ``(file_name, groups, broken)``.

    ``broken`` is true unless the file is a single complete JSON object. ``groups`` is null if the
    file has no ``stopGroups`` array.
    """
    content = F.col("content")
    groups_type = ArrayType(_GROUP_SCHEMA).simpleString()
    parsed_df = with_columns_no_pushdown(
        downloads_df, {"document": parse_object(content, CATALOG_SCHEMA)}
    )
    root_type = F.schema_of_variant(
        F.try_variant_get(parse_variant(content), VARIANT_ROOT, "variant")
    )
    is_malformed = F.col("document").isNull() & ~root_type.startswith(
        "OBJECT"
    ).eqNullSafe(True)
    groups = F.coalesce(
        F.col("document.stopGroups"),
        # parse_object rejects an array containing a non-object; a variant nulls only that element.
        F.try_variant_get(
            parse_variant(content), f"{VARIANT_ROOT}.stopGroups", groups_type
        ),
    )
    output_cols = {"groups": groups, "broken": is_malformed}
    return with_columns_no_pushdown(parsed_df, output_cols).select(
        "file_name", *output_cols
    )


def unpack_downloads(downloads_df: DataFrame, output_dir: str) -> str:
    """Write each archived download to a separate file in ``output_dir``, which must not exist."""
    downloads_df.select("content").write.option("maxRecordsPerFile", 1).text(output_dir)
    return output_dir


def explode_catalog_groups(catalog_df: DataFrame) -> DataFrame:
    """Explode readable files into one row per group, in the format of the ``stop_groups`` table."""
    return catalog_df.select(F.inline("groups")).selectExpr(
        "fullName AS full_name",
        "transform(stops, stop -> struct(stop.gtfsIds AS gtfs_ids)) AS stops",
    )


def find_malformed_files(catalog_df: DataFrame) -> DataFrame:
    """Return the names of files that are not a single complete JSON object."""
    return catalog_df.where("broken").select("file_name")


def summarise_catalog_files(catalog_df: DataFrame) -> DataFrame:
    """Return whether each file is readable, along with its name, ID list and stop counts."""

    def add_stop_count(acc: Column, stops: Column) -> Column:
        return acc + F.coalesce(F.array_size(stops), F.lit(0))

    return catalog_df.select(
        "file_name",
        F.col("groups").isNotNull().alias("readable"),
        F.array_size("groups.fullName").alias("n_names"),
        F.array_size("groups.stops").alias("n_id_lists"),
        F.aggregate("groups.stops", F.lit(0).cast("long"), add_stop_count).alias(
            "n_stops"
        ),
    )
