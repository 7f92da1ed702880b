"""Approximate summaries against exact values computed in plain Python over the same table."""

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from isobar.plans import profiles

NUM = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _obs(tables):
    cols = ["DATE", "LATITUDE", "LONGITUDE", "HourlyDryBulbTemperature", "HourlyPresentWeatherType"]
    rows = pq.read_table(os.path.join(tables, "observations.parquet"), columns=cols).to_pylist()
    return [r for r in rows if r["LATITUDE"] != "LATITUDE"]


def _num(c):
    return float(c) if c is not None and NUM.match(c) else None


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_quantiles_and_medians_within_rank_error(spark, sf001):
    rows = _obs(sf001)
    by_month, by_loc = defaultdict(list), defaultdict(list)
    for r in rows:
        v = _num(r["HourlyDryBulbTemperature"])
        if v is not None:
            by_month[r["DATE"][:7]].append(v)
            by_loc[(r["LATITUDE"] or "", r["LONGITUDE"] or "")].append(v)
    got = {r["month"]: r for r in profiles.approx_monthly_temperature_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_month)
    for m, vals in by_month.items():
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(vals, q, got[m][col]), (m, col)
    med = {(r["lat"], r["lon"]): r["median"] for r in profiles.approx_station_medians(spark, sf001).collect()}
    assert set(med) == set(by_loc)
    for k, vals in by_loc.items():
        assert _rank_ok(vals, 0.5, med[k])


def test_top_weather_codes_are_the_most_frequent(spark, sf001):
    counts = Counter()
    for r in _obs(sf001):
        cell = r["HourlyPresentWeatherType"]
        if not cell:
            continue
        codes = {c.strip() for part in cell.split("|", 2) for c in part.strip().split() if c.strip()}
        counts.update(codes)
    got = {r["code"]: r["reports"] for r in profiles.approx_top_weather_codes(spark, sf001).collect()}
    assert len(got) == min(20, len(counts))
    assert all(counts[c] == n for c, n in got.items())
    cutoff = min(got.values())
    assert all(n <= cutoff for c, n in counts.items() if c not in got)
