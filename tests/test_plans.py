"""Physical plans: pruned, filtered scans and no Python operators in the observation jobs."""

import pytest

from isobar.plans import climate, learned, profiles

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_means_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(climate.monthly_means(spark, sf001))
    assert "PushedFilters: [Not(EqualNullSafe(LATITUDE,LATITUDE))]" in plan
    assert "ReadSchema: struct<DATE:string,LATITUDE:string,LONGITUDE:string,HourlyDryBulbTemperature:string>" in plan
    assert "partial_avg" in plan


@pytest.mark.parametrize(
    "job",
    [climate.monthly_means, climate.station_means, climate.heatmap_layer_all_fields, climate.station_series,
     climate.location_month_coverage, profiles.duplicate_observation_rows, profiles.hourly_gap_fill,
     profiles.sky_cover_layers, profiles.non_numeric_cell_profile],
    ids=lambda f: f.__name__,
)
def test_observation_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_anomaly_groups_of_all_stations_move_no_readings(spark, sf001):
    """Readings are never gathered in the few tasks that groups without a station would give."""
    plan = _plan(learned.reading_anomaly_detection(spark, sf001))
    assert "SortMergeJoin [every" not in plan and "SortMergeJoin [season" not in plan
    assert "SortMergeJoin [STATION" in plan
