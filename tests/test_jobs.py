"""Run every job on realistic, edge-case and empty tables and compare with its reference SQL, if any."""

import sys
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from bunchwatch.plans import all_jobs
from tests.compare import assert_matches_sql

JOBS = all_jobs()
DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]

# Approximation, sampling and model jobs are covered in test_estimates.py and test_models.py.
WITHOUT_SQL = {
    "approx_delay_quantiles",
    "approx_distinct_vehicles",
    "approx_heavy_hotspots",
    "arrival_time_model",
    "bunching_risk_model",
    "hotspot_forecast",
    "hotspot_forecast_backtest",
    "hotspot_map_features",
    "map_point_sample",
    "route_shape_inference",
    "stop_profile_clusters",
}


def get_job_sql(name: str) -> str:
    return getattr(sys.modules[JOBS[name].__module__], f"{name.upper()}_SQL")


@pytest.fixture(scope="module")
def results(request, spark) -> dict[tuple[str, str], Future]:
    """Run the selected cases concurrently, since each job uses only one core on small tables."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if getattr(item, "function", None) is test_job
    ]

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            (case["name"], case["folder"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_job(request, results, name, folder):
    result = results[name, folder].result()
    if name not in WITHOUT_SQL:
        assert_matches_sql(result, get_job_sql(name), request.getfixturevalue(folder))
    assert result.num_rows > 0 or folder == "empty_dir"
