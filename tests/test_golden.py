"""Hand-computed expectations on a small invented table (values made up for the test)."""

import pytest
from pyspark.sql import functions as F

from isobar.operators import aggregates as agg
from isobar.operators import readings as rd
from isobar.schema import LCD_SCHEMA, resolve_fields

ROWS = [
    ("A", "2023-01-01T00:00:00", "40.10", "-75.5", "10", "4"),
    ("A", "2023-01-01T01:00:00", "40.10", "-75.5", "20", ""),
    ("B", "2023-01-31T23:59:59", "40.10", "-75.5", "30", "8"),
    ("A", "2023-02-01T00:00:00", "40.10", "-75.5", "50", "3"),
    ("A", "2023-02-01T01:00:00", "40.10", "-75.5", "90s", "*"),
    ("A", "2023-03-01T00:00:00", "40.10", "-75.5", "", "9"),
    ("STATION", "DATE", "LATITUDE", "LONGITUDE", "HourlyDryBulbTemperature", "HourlyWindSpeed"),
    ("C", "2023-01-15T12:00:00", "40.1", "-75.5", "-5", ""),
    ("D", "2023-01-15T12:00:00", "-33.9", "151.2", "75", "2"),
    ("D", "2023-01-15T12:00:00", "-33.9", "151.2", "75", "2"),
    ("D", "2023-01-16T12:00:00", "-33.9", "151.2", "45", "2"),
]
REQUEST = ["drybulb", "windspeed"]
T, W = "HourlyDryBulbTemperature", "HourlyWindSpeed"


@pytest.fixture(scope="module")
def golden(spark):
    names = ["STATION", "DATE", "LATITUDE", "LONGITUDE", T, W]
    full = [
        tuple(dict(zip(names, r)).get(c, "") for c in LCD_SCHEMA.names) for r in ROWS
    ]
    return spark.createDataFrame(full, LCD_SCHEMA)


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_monthly_means(golden):
    fields = resolve_fields(REQUEST)
    m = _by(agg.monthly_means(rd.monthly_readings(golden, REQUEST), fields).collect(), "month", "lat", "lon")
    assert len(m) == 5
    assert (m[("2023-01", "40.10", "-75.5")][T], m[("2023-01", "40.10", "-75.5")][W]) == (20.0, 6.0)
    assert (m[("2023-02", "40.10", "-75.5")][T], m[("2023-02", "40.10", "-75.5")][W]) == (50.0, 3.0)
    assert (m[("2023-03", "40.10", "-75.5")][T], m[("2023-03", "40.10", "-75.5")][W]) == (None, 9.0)
    assert (m[("2023-01", "40.1", "-75.5")][T], m[("2023-01", "40.1", "-75.5")][W]) == (-5.0, None)
    assert (m[("2023-01", "-33.9", "151.2")][T], m[("2023-01", "-33.9", "151.2")][W]) == (65.0, 2.0)


def test_results_do_not_depend_on_partitioning(golden):
    fields = resolve_fields(REQUEST)
    a = agg.monthly_means(rd.monthly_readings(golden, REQUEST), fields)
    b = agg.monthly_means(rd.monthly_readings(golden.repartition(7).orderBy(F.rand(3)), REQUEST), fields)
    assert sorted(a.collect()) == sorted(b.collect())
