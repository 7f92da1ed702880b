"""Decoding, models and iterative screening on small tables built here (all values made up)."""

import math
import random

import pytest
from pyspark.sql import functions as F

from isobar.operators.codes import decode_remarks
from isobar.operators.models import (
    climate_clusters,
    nowcast_features,
    precipitation_nowcast,
    reading_anomalies,
    temperature_imputation,
    temperature_imputation_metrics,
)
from isobar.schema import DRY_BULB, LCD_SCHEMA


def test_decode_remarks(spark):
    rem = "MET10501/02/23 13:51:00 METAR QABC 021351Z VRB03G15KT 1 1/2SM FEW020 BKN250 M02/M05 A2992 RMK AO2 SLP132 T10221050"
    d = spark.createDataFrame([(rem,), ("",)], "r string").select(decode_remarks(F.col("r")).alias("d")).collect()
    got = d[0]["d"]
    assert (got["kind"], got["wind_direction"], got["wind_variable"], got["wind_speed_kt"], got["gust_kt"]) == ("METAR", None, True, 3, 15)
    assert got["visibility_sm"] == 1.5
    assert [(x["cover"], x["height_ft"]) for x in got["sky"]] == [("FEW", 2000), ("BKN", 25000)]
    assert (got["temperature_c"], got["dew_point_c"], got["altimeter_inhg"]) == (-2.0, -5.0, 29.92)
    assert got["sea_level_pressure_hpa"] == pytest.approx(1013.2)
    assert (got["temperature_precise_c"], got["dew_point_precise_c"]) == (-2.2, -5.0)
    assert d[1]["d"]["kind"] is None and d[1]["d"]["temperature_c"] is None


def _obs(spark, rows):
    names = LCD_SCHEMA.names
    return spark.createDataFrame([tuple(r.get(c, "") for c in names) for r in rows], LCD_SCHEMA)


def _synthetic(n_days=60, seed=3, outliers=()):
    rng = random.Random(seed)
    rows = []
    for day in range(n_days):
        for hour in range(0, 24, 2):
            t = 50 + 15 * math.sin(2 * math.pi * hour / 24) + rng.gauss(0, 1)
            rh = rng.uniform(30, 95)
            a, b = 17.62, 243.12
            tc = (t - 32) * 5 / 9
            gamma = math.log(rh / 100) + a * tc / (b + tc)
            td = b * gamma / (a - gamma) * 9 / 5 + 32
            date = f"2023-{1 + day // 28:02d}-{1 + day % 28:02d}T{hour:02d}:51:00"
            temp = f"{t:.1f}"
            if (day, hour) in outliers:
                temp = f"{t + 60:.1f}"
            rows.append({
                "STATION": "S1", "DATE": date, "LATITUDE": "10.0", "LONGITUDE": "20.0", "REPORT_TYPE": "FM-15",
                "HourlyDryBulbTemperature": temp if day % 7 else "", "HourlyDewPointTemperature": f"{td:.1f}",
                "HourlyRelativeHumidity": f"{rh:.0f}", "HourlyStationPressure": "29.90",
                "HourlyPrecipitation": "0.05" if (day * 12 + hour // 2) % 5 < 2 else "0.00",
            })
    return rows


def test_imputation_beats_the_mean_on_held_out_rows(spark):
    obs = _obs(spark, _synthetic())
    filled, m = temperature_imputation(obs), temperature_imputation_metrics(obs).first()
    assert m["held_out"] > 50 and m["model_rmse"] < 0.25 * m["baseline_rmse"]
    f = filled.where("imputed").collect()
    assert f and all(r["filled"] == r["predicted"] and r["observed"] is None for r in f)


def test_models_cover_every_report(spark):
    """Repeated records, absent inputs, short histories and long gaps: nothing is left out."""
    rows = _synthetic(n_days=20)
    rows += [dict(rows[0]), dict(rows[0], HourlyDewPointTemperature="", HourlyDryBulbTemperature="")]
    rows += [dict(rows[1], STATION="rare", DATE=d) for d in ("2023-01-01T01:00:00", "2023-01-01T20:00:00", "2023-03-01T00:00:00")]
    obs = _obs(spark, rows)
    reports = hourly = obs.where("trim(REPORT_TYPE) IN ('FM-15', 'FM-16', 'FM-12')").count()
    filled = temperature_imputation(obs)
    assert filled.count() == reports and filled.where("filled IS NULL").count() == 0
    scored = reading_anomalies(obs)
    assert scored.count() == filled.where("observed IS NOT NULL").count() and scored.where("readings < 20").count() == 0
    features = nowcast_features(obs)
    assert features.count() == hourly
    assert [r["label"] is None for r in features.where("STATION = 'rare'").orderBy("DATE").collect()] == [False, False, True]


def test_anomalies_flag_injected_spikes(spark):
    out = reading_anomalies(_obs(spark, _synthetic(outliers={(1, 4), (9, 10)})), min_readings=5)
    flagged = {r["DATE"] for r in out.where("anomaly").collect()}
    assert {"2023-01-02T04:51:00", "2023-01-10T10:51:00"} <= flagged
    assert len(flagged) <= 4


def test_nowcast_learns_a_persistent_signal(spark):
    rows = _synthetic(n_days=80)
    scored, metrics = precipitation_nowcast(_obs(spark, rows))
    m = metrics.first()
    assert m["held_out_rows"] > 50 and m["auc"] > 0.7


def test_clusters_separate_distinct_profiles(spark):
    rng = random.Random(1)
    rows = []
    for i in range(12):
        warm = i % 2 == 0
        for m in range(1, 13):
            base = 80 if warm else 30
            rows.append((f"{i}", "0", m, base + 10 * math.sin(m / 2) + rng.gauss(0, 0.5), 1))
    df = spark.createDataFrame(rows, "lat string, lon string, calendar_month int, value double, years long")
    got = {r["lat"]: r["cluster"] for r in climate_clusters(df, k=2).collect()}
    warm = {got[str(i)] for i in range(0, 12, 2)}
    cold = {got[str(i)] for i in range(1, 12, 2)}
    assert len(warm) == 1 and len(cold) == 1 and warm != cold


def test_gap_fill_across_bucket_boundaries(spark):
    from isobar.operators.timeseries import hourly_gap_fill

    def row(date, temp, station="S1"):
        return {"STATION": station, "DATE": date, "LATITUDE": "1", "LONGITUDE": "2", "REPORT_TYPE": "FM-15",
                "HourlyDryBulbTemperature": temp}

    rows = [
        row("2023-01-01T22:00:00", "10"), row("2023-01-02T00:00:00", ""), row("2023-01-02T02:00:00", "20"),
        row("2023-01-02T02:00:00", "20"),  # an exact repeat counts once
        row("2023-01-02T09:00:00", "*"), row("2023-01-02T15:30:00", "40"),
        row("2023-01-03T23:59:00", ""), row("2023-01-04T00:01:00", "7"), row("2023-01-03T23:58:00", "5"),
    ]
    got = {r["DATE"]: (r["observed"], r["filled"]) for r in hourly_gap_fill(_obs(spark, rows)).collect()}
    assert got["2023-01-02T00:00:00"] == (None, pytest.approx(15.0))
    assert got["2023-01-02T09:00:00"] == (None, None)
    assert got["2023-01-03T23:59:00"] == (None, pytest.approx(5 + 2 / 3))  # 1 of 3 minutes from 5 to 7
    assert got["2023-01-02T02:00:00"] == (20.0, 20.0)
    assert len(got) == 8


def test_imputation_of_other_reports_and_missing_inputs(spark):
    """Any report type with a reading counts, an unpadded DATE doesn't, and no reading has a humidity."""
    rows = [{"STATION": "S", "DATE": f"2023-01-{d:02d}T{h:02d}:51:00", "REPORT_TYPE": kind, DRY_BULB: str(30 + h), "HourlyDewPointTemperature": str(20 + h)} for d in range(1, 11) for h, kind in enumerate(["FM-15", "SY-MT", "FM-16"])]
    rows += [{"STATION": "S", "DATE": "2023-1-5T00:51:00", "REPORT_TYPE": "FM-15", DRY_BULB: "900"}, {"STATION": "S", "DATE": "2023-01-05T23:59:00", "REPORT_TYPE": "SOD  "}]
    found = temperature_imputation_metrics(_obs(spark, rows)).first()
    assert (found["train"], found["held_out"]) == (24, 6) and found["model_rmse"] < found["baseline_rmse"]
