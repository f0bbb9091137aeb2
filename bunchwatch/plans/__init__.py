"""Built-in jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write tables also take a :class:`~bunchwatch.sources.workspace.Workspace`; by default
they use a new workspace under ``spark.checkpoint.dir``. If a job's result can be expressed in
plain SQL, the equivalent query is defined in the job's module as ``<JOB>_SQL``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from bunchwatch.plans.catalog import (
    stop_catalog_sizes,
    stop_names_load,
    stop_names_refresh,
    unnamed_stop_audit,
)
from bunchwatch.plans.feeds import (
    feed_broker_subscription,
    feed_ingest,
    feed_row_count,
    feed_snapshot,
)
from bunchwatch.plans.fleet import (
    expected_departure_error,
    line_punctuality,
    run_summaries,
    run_trajectories,
    unreported_stop_passages,
    vehicle_close_approaches,
    vehicle_track_faults,
    vehicle_turnarounds,
)
from bunchwatch.plans.frozen import live_snapshot_analysis
from bunchwatch.plans.headways import (
    bunching_causes,
    bunching_episodes,
    bunching_onsets,
    excess_wait_time,
    headway_regularity,
    holding_points,
    overtakings,
    regional_transfer_waits,
    segment_delay_gain,
    stop_headways,
    stop_visits,
)
from bunchwatch.plans.history import (
    approx_delay_quantiles,
    approx_distinct_vehicles,
    approx_heavy_hotspots,
    hotspot_counts_incremental,
    report_history_merge,
)
from bunchwatch.plans.hotspots import (
    daily_top_hotspots,
    hotspot_weekly_change,
    hotspots_by_stop_group,
    hotspots_per_feed,
    hotspots_without_self_pairs,
    named_hotspots,
    pairs_per_stop,
    top_hotspots,
)
from bunchwatch.plans.live import (
    stream_bunching_pairs,
    stream_headway_alerts,
    stream_hotspot_watch,
    stream_hotspot_windows,
    stream_line_delay_windows,
    stream_report_dedup,
    stream_vehicle_sessions,
    stream_vehicle_state_upsert,
)
from bunchwatch.plans.maps import (
    bunching_heatmap,
    hotspot_map_features,
    hotspot_markers,
    hotspot_positions,
    map_point_sample,
    map_point_slice,
    route_shape_inference,
)
from bunchwatch.plans.patterns import (
    bunching_by_line_and_type,
    bunching_corridors,
    bunching_hourly_profile,
    bunching_incidents,
    bunching_platoons,
    bunching_rate_per_stop,
    cross_line_stop_conflicts,
    gap_threshold_sweep,
    hotspot_downstream_reach,
)
from bunchwatch.plans.predictions import (
    arrival_time_model,
    bunching_risk_model,
    hotspot_forecast,
    hotspot_forecast_backtest,
    stop_profile_clusters,
)
from bunchwatch.plans.quality import (
    feed_lateness,
    feed_schema_drift,
    feed_validation,
    field_completeness,
)
from bunchwatch.plans.report import bunching_report_end_to_end
from bunchwatch.plans.stages import (
    bunching_pairs,
    city_positions,
    following_buses,
    leading_buses,
    regional_positions,
    scheduled_dwell,
    shared_stop_count,
    shared_stop_join,
    stage_preview,
    stage_rebuild,
)

__all__ = [
    "approx_delay_quantiles",
    "approx_distinct_vehicles",
    "approx_heavy_hotspots",
    "arrival_time_model",
    "bunching_by_line_and_type",
    "bunching_causes",
    "bunching_corridors",
    "bunching_episodes",
    "bunching_heatmap",
    "bunching_hourly_profile",
    "bunching_incidents",
    "bunching_onsets",
    "bunching_pairs",
    "bunching_platoons",
    "bunching_rate_per_stop",
    "bunching_report_end_to_end",
    "bunching_risk_model",
    "city_positions",
    "cross_line_stop_conflicts",
    "daily_top_hotspots",
    "excess_wait_time",
    "expected_departure_error",
    "feed_broker_subscription",
    "feed_ingest",
    "feed_lateness",
    "feed_row_count",
    "feed_schema_drift",
    "feed_snapshot",
    "feed_validation",
    "field_completeness",
    "following_buses",
    "gap_threshold_sweep",
    "headway_regularity",
    "holding_points",
    "hotspot_counts_incremental",
    "hotspot_downstream_reach",
    "hotspot_forecast",
    "hotspot_forecast_backtest",
    "hotspot_map_features",
    "hotspot_markers",
    "hotspot_positions",
    "hotspot_weekly_change",
    "hotspots_by_stop_group",
    "hotspots_per_feed",
    "hotspots_without_self_pairs",
    "leading_buses",
    "line_punctuality",
    "live_snapshot_analysis",
    "map_point_sample",
    "map_point_slice",
    "named_hotspots",
    "overtakings",
    "pairs_per_stop",
    "regional_positions",
    "regional_transfer_waits",
    "report_history_merge",
    "route_shape_inference",
    "run_summaries",
    "run_trajectories",
    "scheduled_dwell",
    "segment_delay_gain",
    "shared_stop_count",
    "shared_stop_join",
    "stage_preview",
    "stage_rebuild",
    "stop_catalog_sizes",
    "stop_headways",
    "stop_names_load",
    "stop_names_refresh",
    "stop_profile_clusters",
    "stop_visits",
    "stream_bunching_pairs",
    "stream_headway_alerts",
    "stream_hotspot_watch",
    "stream_hotspot_windows",
    "stream_line_delay_windows",
    "stream_report_dedup",
    "stream_vehicle_sessions",
    "stream_vehicle_state_upsert",
    "top_hotspots",
    "unnamed_stop_audit",
    "unreported_stop_passages",
    "vehicle_close_approaches",
    "vehicle_track_faults",
    "vehicle_turnarounds",
]


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {name: globals()[name] for name in __all__}
