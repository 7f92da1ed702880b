"""More jobs checked against plain-Python versions or reference SQL over the same tables."""

import csv
import datetime
import os
from collections import defaultdict

import pyarrow.parquet as pq

from isobar.plans import archive_jobs, climate, lines, profiles
from isobar.schema import LCD_COLUMNS
from tests.compare import assert_same, duck
from tests.test_bruteforce import _members, _records
from tests.test_sketches import NUM


def _obs(tables, cols):
    rows = pq.read_table(os.path.join(tables, "observations.parquet"), columns=cols).to_pylist()
    return [r for r in rows if r["LATITUDE"] != "LATITUDE"]


def test_coordinate_variants_and_shared_locations(spark, odd):
    rows = _obs(odd, ["STATION", "LATITUDE", "LONGITUDE"])
    pairs, stations, n_st, n_loc = defaultdict(set), defaultdict(set), defaultdict(int), defaultdict(int)
    for r in rows:
        loc = (r["LATITUDE"] or "", r["LONGITUDE"] or "")
        pairs[r["STATION"]].add(loc)
        stations[loc].add(r["STATION"])
        n_st[r["STATION"]] += 1
        n_loc[loc] += 1
    got = {r["STATION"]: (r["n_pairs"], [tuple(p) for p in r["pairs"]], r["rows"]) for r in profiles.station_coordinate_variants(spark, odd).collect()}
    assert got == {s: (len(p), sorted(p), n_st[s]) for s, p in pairs.items() if len(p) > 1}
    got = {(r["lat"], r["lon"]): (r["n_stations"], r["stations"], r["rows"]) for r in profiles.shared_locations(spark, odd).collect()}
    assert got == {k: (len(v), sorted(v), n_loc[k]) for k, v in stations.items() if len(v) > 1}


def test_arrival_lateness(spark, sf001):
    landed = {a["archive"]: a["landed_at"] for a in pq.read_table(os.path.join(sf001, "archives.parquet")).to_pylist()}
    members, _ = _members(sf001)
    want = {}
    for a, _, e, name, data in members:
        if not (name.endswith(".csv") and "/" not in name):
            continue
        recs = [r for r in _records(data) if r["LATITUDE"] != "LATITUDE"]
        times = []
        for r in recs:
            try:
                if r["DATE"] and len(r["DATE"]) == 19:
                    times.append(datetime.datetime.strptime(r["DATE"], "%Y-%m-%dT%H:%M:%S"))
            except ValueError:
                pass
        newest = max(times) if times else None
        lag = (landed[a] - newest).total_seconds() / 3600 if newest else None
        want[(a, e)] = (name, newest, lag, len(recs))
    got = {(r["archive"], r["entry"]): (r["member"], r["newest"], r["lag_hours"], r["records"]) for r in archive_jobs.arrival_lateness(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, (m, newest, lag, n) in want.items():
        assert got[k][0] == m and got[k][1] == newest and got[k][3] == n
        assert (lag is None and got[k][2] is None) or abs(got[k][2] - lag) < 1e-9


def test_station_file_schema_check(spark, sf001):
    by_file = defaultdict(list)
    for r in pq.read_table(os.path.join(sf001, "raw_lines.parquet")).to_pylist():
        by_file[r["file_name"]].append((r["line_no"], r["line"]))
    want = {}
    for f, ls in by_file.items():
        ls.sort()
        head = ls[0][1][:-1] if ls[0][1].endswith("\r") else ls[0][1]
        cells = next(csv.reader([head])) if head else [""]
        recs = 0
        for _, ln in ls[1:]:
            ln = ln[:-1] if ln.endswith("\r") else ln
            if ln and next(csv.reader([ln]))[0] != "STATION":
                recs += 1
        want[f] = (len(cells), cells == list(LCD_COLUMNS), recs)
    got = {r["file_name"]: (r["fields"], r["matches"], r["records"]) for r in lines.station_file_schema_check(spark, sf001).collect()}
    assert got == want


def test_landed_table_keeps_every_row(spark, sf001):
    landed = archive_jobs.land_observation_table(spark, sf001)
    rows = _obs(sf001, ["DATE", "LATITUDE"])
    assert landed.count() == len(rows)
    months = {r["DATE"][:7] for r in rows}
    assert {r["month"] for r in landed.select("month").distinct().collect()} == months
    assert landed.columns == ["month", *LCD_COLUMNS]


def test_heatmap_job_matches_reference_sql(spark, sf001):
    assert_same(archive_jobs.heatmap_job(spark, sf001), duck(sf001), climate.HEATMAP_LAYER_SQL)
    rt = archive_jobs.results_round_trip(spark, sf001)
    direct = climate.station_monthly_series(spark, sf001)
    assert sorted(map(str, rt.collect())) == sorted(map(str, direct.select(*rt.columns).collect()))


def test_monthly_series_and_heatmap_run_match_python(spark, sf001):
    members, _ = _members(sf001)
    sums = defaultdict(lambda: [0.0, 0])
    for a, _, e, name, data in members:
        if not (name.endswith(".csv") and "/" not in name):
            continue
        for r in _records(data):
            if r["LATITUDE"] == "LATITUDE":
                continue
            try:
                month = datetime.datetime.strptime(r["DATE"] or "", "%Y-%m-%dT%H:%M:%S").strftime("%Y-%m")
            except ValueError:
                continue
            key = (month, r["LATITUDE"] or "", r["LONGITUDE"] or "")
            s = sums[key]
            v = r["HourlyDryBulbTemperature"]
            if v is not None and NUM.match(v):
                s[0] += float(v)
                s[1] += 1
    monthly = {k: (s[0] / s[1] if s[1] else None) for k, s in sums.items()}
    series = defaultdict(list)
    for (m, la, lo), v in monthly.items():
        series[(la, lo)].append((m, v))
    got = {(r["lat"], r["lon"]): [tuple(x) for x in r["months"]] for r in archive_jobs.monthly_series_job(spark, sf001).collect()}
    assert got.keys() == series.keys()
    for k, v in series.items():
        g = got[k]
        assert [m for m, _ in g] == sorted(m for m, _ in v)
        want = dict(v)
        assert all((want[m] is None and x is None) or abs(want[m] - x) < 1e-9 for m, x in g)
    means = {k: [x for _, x in v if x is not None] for k, v in series.items()}
    means = {k: sum(v) / len(v) for k, v in means.items() if v}
    layer = {(r["lat"], r["lon"]): r["value"] for r in archive_jobs.archive_to_heatmap_run(spark, sf001).collect()}
    assert layer.keys() == means.keys()
    assert all(abs(layer[k] - means[k]) < 1e-9 for k in means)
