"""Table-level jobs without reference SQL, checked against plain-Python versions over the same tables."""

import ast
import csv
import io
import os
import re
import zipfile
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from isobar.plans import acquisition, archive_jobs, lines
from isobar.schema import LCD_COLUMNS


def _rows(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def _members(tables):
    """(archive, landed_at, entry, name, bytes) of readable archives, and the unreadable names."""
    out, bad = [], []
    for a in _rows(tables, "archives"):
        try:
            z = zipfile.ZipFile(io.BytesIO(a["content"]))
            if z.testzip() is not None:
                raise zipfile.BadZipFile
            for i, info in enumerate(z.infolist()):
                out.append((a["archive"], a["landed_at"], i, info.filename, z.read(info)))
        except zipfile.BadZipFile:
            bad.append(a["archive"])
    return out, bad


def _lines(data):
    parts = data.decode("utf-8", errors="replace").split("\n")
    if parts and parts[-1] == "":
        parts.pop()
    return [p[:-1] if p.endswith("\r") else p for p in parts]


def _records(data):
    recs = []
    for ln in _lines(data):
        if ln == "":
            continue
        cells = next(csv.reader([ln], quotechar='"', doublequote=True))
        cells = cells + [None] * (125 - len(cells))
        recs.append(dict(zip(LCD_COLUMNS, cells[:125])))
    return recs


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_archive_jobs_match_python(spark, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    members, bad = _members(tables)
    csvs = [m for m in members if m[3].endswith(".csv") and "/" not in m[3]]

    got = sorted((r["archive"], r["entry"], r["line_no"], r["line"]) for r in archive_jobs.unpack_archives(spark, tables).collect())
    want = sorted((a, e, i + 1, ln) for a, _, e, _, data in csvs for i, ln in enumerate(_lines(data)))
    assert got == want

    inv = {(r["archive"], r["entry"]): r for r in archive_jobs.archive_member_inventory(spark, tables).collect()}
    assert {k[0] for k, r in inv.items() if not r["readable"]} == set(bad)
    for a, _, e, name, data in members:
        nonblank = [ln for ln in _lines(data) if ln != ""]
        assert (inv[(a, e)]["bytes"], inv[(a, e)]["lines"]) == (len(data), len(nonblank))

    kept = {}
    copies = defaultdict(int)
    for a, landed, e, name, data in csvs:
        copies[name] += 1
        if name not in kept or (landed, a, e) > kept[name][0]:
            kept[name] = ((landed, a, e), a, len(data))
    got = {r["member"]: (r["archive"], r["copies"], r["size"]) for r in archive_jobs.dedup_archive_members(spark, tables).collect()}
    assert got == {n: (k[1], copies[n], k[2]) for n, k in kept.items()}

    series = archive_jobs.station_series_job(spark, tables).collect()
    records = [r for *_, data in csvs for r in _records(data) if r["LATITUDE"] != "LATITUDE"]
    assert sum(len(s["readings"]) for s in series) == len(records)
    by_loc = defaultdict(list)
    for r in records:
        by_loc[(r["LATITUDE"] or "", r["LONGITUDE"] or "")].append((r["DATE"] or "", r["HourlyDryBulbTemperature"] or ""))
    assert {(s["lat"], s["lon"]): [tuple(x) for x in s["readings"]] for s in series} == {k: sorted(v) for k, v in by_loc.items()}


def test_legacy_import_matches_literal_eval(spark, sf001):
    got = {(r["shard"], r["line_no"]): (r["lat"], r["lon"], r["means"]) for r in archive_jobs.legacy_averages_import(spark, sf001).collect()}
    want = {}
    for r in _rows(sf001, "average_shards"):
        text = re.sub(r"np\.float64\(([^)]*)\)", r"\1", r["line"]).replace("nan", "None")
        try:
            lat, lon, vals = ast.literal_eval(text)
        except (SyntaxError, ValueError):
            continue
        want[(r["shard"], r["line_no"])] = (lat, lon, [v[0] if v[0] is None else float(v[0]) for v in vals])
    assert got == want


class _Rows(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.rows, self.depth, self.cell, self.first = 0, [], 0, None, None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables += 1
        if self.tables == 1 and tag == "tr":
            self.rows.append(None)
        if self.tables == 1 and tag == "td" and self.rows and self.rows[-1] is None and self.cell is None:
            self.cell = ""

    def handle_endtag(self, tag):
        if tag == "td" and self.cell is not None:
            self.rows[-1] = self.cell
            self.cell = None
        if tag == "table" and self.tables == 1:
            self.tables = 2

    def handle_data(self, data):
        if self.cell is not None:
            self.cell += data


def test_listing_entries_match_html_parser(spark, sf001):
    got = sorted((r["url"], r["fetched_at"], r["pos"], r["name"]) for r in acquisition.listing_entries(spark, sf001).collect())
    want = []
    for p in _rows(sf001, "listing_pages"):
        if p["html"] is None or "<table" not in p["html"]:
            continue
        parser = _Rows()
        parser.feed(p["html"])
        rows = parser.rows
        body = rows[2:-2] if len(rows) > 4 else []
        names = [c.strip() for c in body if c is not None]
        want += [(p["url"], p["fetched_at"], i, n) for i, n in enumerate(names)]
    assert got == sorted(want)


def test_line_validation_matches_python(spark, sf001):
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in lines.validate_observation_lines(spark, sf001).collect()}
    date_ok = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")
    import datetime

    def reason(line):
        line = line[:-1] if line.endswith("\r") else line
        if line == "":
            return "blank"
        cells = next(csv.reader([line]))
        if cells[0] == "STATION":
            return "header"
        if len(cells) < 125:
            return "short"
        try:
            assert date_ok.match(cells[1])
            datetime.datetime.strptime(cells[1], "%Y-%m-%dT%H:%M:%S")
        except (AssertionError, ValueError):
            return "bad_date"
        return None

    want = {(r["file_name"], r["line_no"]): reason(r["line"]) for r in _rows(sf001, "raw_lines")}
    assert got == want
