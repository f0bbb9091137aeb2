"""Data quality checks for the feeds: invalid messages, schema drift, completeness and latency.

Every input here has a ``feed`` column.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructType,
)

from bunchwatch.functions.instants import HOUR, SECOND, floor_to, utc_day
from bunchwatch.functions.json_text import VARIANT_ROOT, parse_variant, decode_utf8
from bunchwatch.operators.columns import with_columns_no_pushdown
from bunchwatch.operators.quantiles import exact_quantiles, histogram, percentile
from bunchwatch.operators.timeline import slot_window
from bunchwatch.session import default_settings, materialize
from bunchwatch.sources.messages import (
    MESSAGE_LEAVES,
    build_message_schema,
    with_parsed_message,
)
from bunchwatch.transit.observations import STATES, observation_fields

OK = "ok"
LATE_S = 600


def validate_records(records: DataFrame) -> DataFrame:
    """Decode raw records and add a ``verdict``: the first failed validation rule, or ``ok``."""
    decoded = with_parsed_message(records).select("*", "message.*")
    fields = observation_fields()
    verdict = (
        F.when(F.col("message").isNull(), "undecodable")
        .when(fields["bus_number"].isNull(), "no_line")
        .when(fields["observed_at"].isNull(), "bad_time")
        .when(
            fields["last_stop_id"].isNull() & fields["next_stop_id"].isNull(), "no_stop"
        )
        .when(
            fields["bus_state"].isNull() | ~fields["bus_state"].isin(*STATES),
            "bad_state",
        )
        .when(
            fields["next_stop_id"].isNotNull() & fields["expected_at"].isNull(),
            "no_prediction",
        )
        .otherwise(OK)
    )
    return decoded.withColumn("verdict", verdict).drop("message")


def split_valid_invalid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid records as decoded reports, and invalid ones with raw value and verdict."""
    is_valid = F.col("verdict") == OK
    raw_value = F.when(~is_valid, F.col("value"))
    validated = materialize(validate_records(records).withColumn("value", raw_value))
    return (
        validated.where(is_valid).drop("value", "verdict"),
        validated.where(~is_valid).select(*records.columns, "verdict"),
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Find keys not in the message schema, and type mismatches in int or boolean leaf fields.

    Each message is parsed once, as a variant, which preserves data the schema would drop.
    """
    unknown_exprs, mistyped_exprs = _build_drift_checks(build_message_schema())
    findings = F.expr(
        f"explode(map('unknown', concat({', '.join(unknown_exprs)}),"
        f" 'mistyped', array_compact(array({', '.join(mistyped_exprs)}))))"
    )
    # Decoding keeps the last value of a duplicate key, but variant parsing rejects it by default.
    with default_settings(
        records.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(
            with_columns_no_pushdown(
                records, {"message": parse_variant(decode_utf8(F.col("value")))}
            )
            .select("feed", "received_at", findings.alias("problem", "paths"))
            .withColumn("field_path", F.explode("paths"))
            .groupBy("feed", "field_path", "problem")
            .agg(
                F.count("*").alias("messages"),
                F.min("received_at").alias("first_received"),
            )
        )


def _build_drift_checks(
    schema: StructType, prefix: str = ""
) -> tuple[list[str], list[str]]:
    """Build SQL over the ``message`` variant for unknown-path arrays and single mistyped paths."""

    def variant_get_sql(path: str, data_type: str) -> str:
        variant_path = f"{VARIANT_ROOT}.{path}".removesuffix(".")
        return f"try_variant_get(message, '{variant_path}', '{data_type}')"

    # Only the map keys are needed; a value type that rarely matches avoids converting the values.
    field_map = variant_get_sql(prefix, "map<string, array<int>>")
    known_keys = ", ".join(f"'{name}'" for name in schema.names)
    extra_keys = (
        f"coalesce(array_except(map_keys({field_map}), array({known_keys})), array())"
    )
    unknown_exprs = [f"transform({extra_keys}, key -> '{prefix}' || key)"]
    mistyped_exprs = []
    for field in schema:
        path = prefix + field.name
        actual_type = f"schema_of_variant({variant_get_sql(path, 'variant')})"
        if isinstance(field.dataType, StructType):
            nested_checks = _build_drift_checks(field.dataType, f"{path}.")
            unknown_exprs += nested_checks[0]
            mistyped_exprs += nested_checks[1]
        elif isinstance(field.dataType, BooleanType):
            mistyped_exprs.append(
                f"if({actual_type} NOT IN ('VOID', 'BOOLEAN'), '{path}', NULL)"
            )
        elif isinstance(field.dataType, IntegerType):
            expected_type = (
                f"if({variant_get_sql(path, 'int')} IS NULL, 'VOID', 'BIGINT')"
            )
            mistyped_exprs.append(
                f"if({actual_type} != {expected_type}, '{path}', NULL)"
            )
    return unknown_exprs, mistyped_exprs


def profile_completeness(reports: DataFrame) -> DataFrame:
    """Count null and empty values for each message leaf field in a single scan."""

    def build_profile_sql(path: str) -> str:
        dtype = type(MESSAGE_LEAVES[path])
        is_empty = {StringType: f"{path} = ''", ArrayType: f"size({path}) = 0"}.get(
            dtype, "false"
        )
        return (
            f"struct('{path}' AS field_path, count(*) AS n_rows,"
            f" count(*) - count({path}) AS n_null, count_if({is_empty}) AS n_empty)"
        )

    field_profiles = F.array(
        *[F.expr(build_profile_sql(path)) for path in MESSAGE_LEAVES]
    )
    return reports.agg(field_profiles.alias("leaves")).select(F.inline("leaves"))


def profile_latency(observations: DataFrame, late_s: int = LATE_S) -> DataFrame:
    """Compute ingestion lag statistics and out-of-order counts per feed and UTC arrival day."""
    arrivals = materialize(
        observations.selectExpr(
            "feed",
            "bus_registr_num",
            "unix_micros(received_at) AS at",
            "unix_micros(observed_at) AS observed",
        )
        .groupBy("feed", "bus_registr_num", "at", "observed")
        .count()
    ).where("observed IS NOT NULL")
    keys = ["feed", "day"]
    lag_hist = histogram(
        _mark_out_of_order(arrivals).withColumn(
            "day", utc_day(F.timestamp_micros("at"))
        ),
        keys,
        (F.col("at") - F.col("observed")) / SECOND,
        F.expr("sum(if(out_of_order, count, 0)) AS out_of_order"),
        weight="count",
    )
    totals = lag_hist.groupBy(*keys).agg(
        F.sum("weight").alias("reports"),
        F.expr("sum(if(value < 0, weight, 0)) AS ahead"),
        F.sum(F.when(F.col("value") > late_s, F.col("weight")).otherwise(0)).alias(
            "late"
        ),
        F.sum("out_of_order").alias("out_of_order"),
    )
    quantiles = {"median_lag_s": percentile(50), "p99_lag_s": percentile(99)}
    return totals.join(exact_quantiles(lag_hist, keys, 1.0, quantiles), keys).select(
        *keys, "reports", "ahead", "late", *quantiles, "out_of_order"
    )


def _mark_out_of_order(arrivals: DataFrame) -> DataFrame:
    """Flag reports received after a more recent observation from the same vehicle.

    The running maximum is computed per arrival hour and combined with the maxima of earlier
    hours, so a vehicle's full history is never sorted in one task.
    """
    vehicle_keys = ["feed", "bus_registr_num"]
    bucketed = arrivals.where("bus_registr_num IS NOT NULL").withColumn(
        "slot", floor_to(F.col("at"), HOUR)
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    earlier_hours = (
        Window.partitionBy(*vehicle_keys).orderBy("slot").rowsBetween(*preceding_frame)
    )
    prior_maxima = (
        bucketed.groupBy(*vehicle_keys, "slot")
        .agg(F.max("observed").alias("observed"))
        .select(
            *vehicle_keys,
            "slot",
            F.max("observed").over(earlier_hours).alias("carried"),
        )
    )
    running_max = F.max("observed").over(
        slot_window(vehicle_keys).rangeBetween(*preceding_frame)
    )
    out_of_order = (F.greatest("carried", running_max) > F.col("observed")).alias(
        "out_of_order"
    )
    marked = bucketed.join(prior_maxima, [*vehicle_keys, "slot"]).select(
        *arrivals.columns, out_of_order
    )
    return marked.unionByName(
        arrivals.where("bus_registr_num IS NULL"), allowMissingColumns=True
    )
