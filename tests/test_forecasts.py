"""Models over the hourly runs: their figures against plain counts, and what they beat."""

import random

import pytest

from isobar.operators.models import ranking_auc
from isobar.plans import learned
from isobar.plans.reports import _REAL_DATE
from isobar.plans.sqltext import num
from tests.compare import duck


def test_auc_counts_every_pair(spark):
    rng = random.Random(3)
    rows = [(rng.choice([0.0, 0.2, 0.2001, 0.5, 1.0, rng.random()]), float(rng.random() < 0.4)) for _ in range(200)]
    wet, dry = ([s for s, y in rows if y == k] for k in (1.0, 0.0))
    want = sum((a > b) + (a == b) / 2 for a in wet for b in dry) / (len(wet) * len(dry))
    df = spark.createDataFrame([*rows, (None, 1.0), (0.3, None)], "s double, label double")
    assert ranking_auc(df, "s").first()["auc"] == pytest.approx(want)
    assert ranking_auc(df.where("label = 1"), "s").first()["auc"] is None


def test_nowcast_beats_persistence(spark, sf001, odd):
    got = learned.precipitation_nowcast_metrics(spark, sf001).first()
    sql = (
        f"WITH r AS (SELECT STATION, DATE, coalesce(max({num('HourlyPrecipitation')}), 0) > 0 AS wet FROM hourly_runs "
        f"WHERE trim(REPORT_TYPE, ' ') = 'FM-15' AND {_REAL_DATE} GROUP BY ALL), "
        "n AS (SELECT *, lead(wet) OVER (PARTITION BY STATION ORDER BY DATE) AS label FROM r), "
        f"l AS (SELECT *, DATE >= '{learned.HELD_OUT_SINCE}' AS late FROM n WHERE label IS NOT NULL), "
        "t AS (SELECT count(*) FILTER (wet AND label) a, count(*) FILTER (wet AND NOT label) b, "
        "count(*) FILTER (NOT wet AND label) c, count(*) FILTER (NOT wet AND NOT label) d FROM l WHERE late) "
        "SELECT (SELECT count(*) FROM l WHERE NOT late), a + b + c + d, (a + c) / (a + b + c + d), "
        "(a * d + (a * b + c * d) / 2) / ((a + c) * (b + d)) FROM t"
    )
    want = duck(sf001).sql(sql).fetchall()[0]
    assert (got["train"], got["held_out"]) == want[:2]
    assert (got["base_rate"], got["persistence_auc"]) == pytest.approx(want[2:])
    assert got["auc"] > got["persistence_auc"] and got["accuracy"] > 0.8
    assert learned.precipitation_nowcast_metrics(spark, odd).count() == 1


def test_forecast_beats_no_change(spark, sf001, odd):
    out = learned.day_ahead_temperature_forecast(spark, sf001).collect()
    sql = (
        f"WITH r AS (SELECT STATION, strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS t, avg({num('HourlyDryBulbTemperature')}) AS v FROM hourly_runs "
        f"WHERE trim(REPORT_TYPE, ' ') = 'FM-15' AND {_REAL_DATE} GROUP BY ALL HAVING v IS NOT NULL) "
        "SELECT a.STATION, strftime(a.t, '%Y-%m-%dT%H:%M:%S'), a.v, b.v FROM r a JOIN r b ON a.STATION = b.STATION AND b.t = a.t + INTERVAL 1 DAY "
        f"WHERE a.t >= TIMESTAMP '{learned.HELD_OUT_SINCE}'"
    )
    want = {(s, d): (a, b) for s, d, a, b in duck(sf001).sql(sql).fetchall()}
    assert len(out) == len(want) and {(r["STATION"], r["DATE"]) for r in out} == set(want)
    assert all((r["current"], r["observed"]) == pytest.approx(want[r["STATION"], r["DATE"]]) for r in out)
    assert sum((r["forecast"] - r["observed"]) ** 2 for r in out) < sum((r["current"] - r["observed"]) ** 2 for r in out)
    assert learned.day_ahead_temperature_forecast(spark, odd).where("forecast IS NULL").count() == 0


def test_models_without_rows(spark, sf001):
    none = spark.read.parquet(f"{sf001}/hourly_runs.parquet").limit(0)
    m = learned.models.precipitation_nowcast_metrics(none, learned.HELD_OUT_SINCE).first()
    assert (m["train"], m["held_out"], m["auc"], m["accuracy"]) == (0, 0, None, None)
    assert learned.models.day_ahead_forecast(none, learned.HELD_OUT_SINCE).count() == 0
