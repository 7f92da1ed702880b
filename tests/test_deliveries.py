"""Jobs across archives and listings against plain-Python versions over the same tables."""

import datetime
import os
import re
from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from isobar.plans import archive_jobs
from tests.test_bruteforce import _members, _records
from tests.test_sketches import NUM


def _time(text, form):
    try:
        return datetime.datetime.strptime(text or "", form)
    except ValueError:
        return None


def test_backfill_draws_each_archive_alone(spark, sf001):
    members, _ = _members(sf001)
    last = {(a, name): data for a, _, _, name, data in sorted(members, key=lambda m: m[2]) if name.endswith(".csv") and "/" not in name}
    months = defaultdict(lambda: defaultdict(list))
    for (archive, _), data in last.items():
        for r in _records(data):
            t = _time(r["DATE"], "%Y-%m-%dT%H:%M:%S")
            if r["LATITUDE"] != "LATITUDE" and t and NUM.match(r["HourlyDryBulbTemperature"] or ""):
                months[archive, r["LATITUDE"] or "", r["LONGITUDE"] or ""][t.year, t.month].append(float(r["HourlyDryBulbTemperature"]))
    want = {k: fmean(fmean(v) for v in m.values()) for k, m in months.items()}
    got = {(r["archive"], r["lat"], r["lon"]): r for r in archive_jobs.heatmap_backfill(spark, sf001).collect()}
    assert got.keys() == want.keys()
    ranges = defaultdict(list)
    for (archive, *_), v in want.items():
        ranges[archive].append(v)
    for key, v in want.items():
        lo, hi = min(ranges[key[0]]), max(ranges[key[0]])
        r = got[key]
        assert (r["value"], r["lo"], r["hi"], r["intensity"]) == pytest.approx((v, lo, hi, (v - lo) / (hi - lo) if hi > lo else 0.0))


def test_deliveries_match_listings(spark, sf001):
    pages = pq.read_table(os.path.join(sf001, "listing_pages.parquet")).to_pylist()
    latest = {p["url"]: p for p in sorted(pages, key=lambda p: p["fetched_at"])}
    listed = defaultdict(set)
    for p in latest.values():
        table = re.search(r"(?is)<table\b.*?</table\s*>", p["html"] or "")
        if p["http_status"] != 200 or not table:
            continue
        for row in re.findall(r"(?is)<tr\b.*?</tr\s*>", table[0])[2:-2]:
            cells = [re.sub(r"<[^>]*>", "", c).replace("&nbsp;", " ").replace("&amp;", "&").strip() for c in re.findall(r"(?is)<td\b[^>]*>(.*?)</td\s*>", row)]
            if cells and cells[0].endswith(".csv"):
                listed[cells[0]].add(_time(cells[1] if len(cells) > 1 else "", "%Y-%m-%d %H:%M"))
    delivered = defaultdict(set)
    for archive, landed, _, name, _ in _members(sf001)[0]:
        if name.endswith(".csv") and "/" not in name:
            delivered[name].add((landed, archive))
    want = {}
    for name in listed.keys() | delivered.keys():
        modified = max((t for t in listed.get(name, ()) if t), default=None)
        landed = max(delivered[name])[0] if name in delivered else None
        status = "missing" if not landed else "unlisted" if name not in listed else "stale" if modified and modified > landed else "current"
        want[name] = (modified, landed, len(delivered.get(name, ())), status)
    got = {r["name"]: tuple(r)[1:] for r in archive_jobs.file_delivery_reconciliation(spark, sf001).collect()}
    assert got == want and len({w[3] for w in want.values()}) > 1
