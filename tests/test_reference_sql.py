"""Every job that has reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from isobar.plans import acquisition, climate, profiles, reports
from tests.compare import assert_same, duck

SQL_CHECKS = [
    (mod, name[: -len("_SQL")].lower())
    for mod in (climate, profiles, acquisition, reports)
    for name in dir(mod)
    if name.endswith("_SQL") and not name.startswith("_")
]
# Jobs that read DATE strictly fail on a NULL or broken DATE; the odd tables hold
# NULL DATEs, so only date-free jobs are compared there.
DATE_FREE = {
    "station_readings", "geo_points", "pooled_location_means", "daily_summary_consistency",
    "precipitation_trace_share", "drop_header_rows", "non_numeric_cell_profile", "numeric_cells",
    "duplicate_observation_rows", "station_directory", "wind_direction_distribution", "hourly_gap_fill",
    "listing_entries", "listing_page_health", "file_urls", "sample_files", "sky_cover_layers",
    "storm_events", "monthly_climate_report",
}


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("mod, name", SQL_CHECKS, ids=[n for _, n in SQL_CHECKS])
def test_against_reference_sql(spark, cons, mod, name):
    sql = getattr(mod, name.upper() + "_SQL")
    tables, con = cons["sf0.01"]
    assert_same(getattr(mod, name)(spark, tables), con, sql)
    if name in DATE_FREE:
        tables, con = cons["odd"]
        assert_same(getattr(mod, name)(spark, tables), con, sql)


def test_strict_dates_fail_on_null_date(spark, odd):
    with pytest.raises(Exception, match="invalid LCD DATE"):
        climate.monthly_means(spark, odd).collect()
