"""Outages from shuffled, repeated and late reports against a plain scan of sorted reports."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from isobar.streaming.outages import add_report, outages, watch_outages


def plain(reports: set[tuple[str, datetime]]) -> set[tuple]:
    newest, out, times = max(t for _, t in reports), set(), {}
    for station, t in sorted(reports):
        times.setdefault(station, []).append(t)
    for station, ts in times.items():
        for a, b in zip(ts, [*ts[1:], None]):
            hours = ((b or newest) - a).total_seconds() / 3600
            if hours > 2:
                out.add((station, a.isoformat(), b and b.isoformat(), hours))
    return out


def test_any_order_repeats_and_restarts(spark, scratch):
    """Made-up reports of three stations; one falls silent for good."""
    draw, start = random.Random(6), datetime(2023, 7, 1, 0, 51)
    reports = {(s, start + timedelta(minutes=draw.choice([60 * h, 60 * h + 4]))) for s in "abc" for h in range(200) if draw.random() < 0.6 and (s != "b" or h < 120)}
    rows = [(s, t.isoformat()) for s, t in reports] + [("a", "2023-02-30T00:00:00"), ("a", "2023-7-1T00:51:00"), ("STATION", "DATE"), ("a", None), (None, "2023-07-01T00:51:00")]
    rows += draw.sample(rows, 60)
    draw.shuffle(rows)
    stream = spark.readStream.schema("STATION string, DATE string").option("maxFilesPerTrigger", 1)
    for part in (rows[:250], rows[250:], []):
        if part:
            spark.createDataFrame(part, "STATION string, DATE string").repartition(2).write.mode("append").parquet(f"{scratch}/in")
        watch_outages(stream.parquet(f"{scratch}/in"), f"{scratch}/store").awaitTermination()
    found = [tuple(r) for r in outages(spark, f"{scratch}/store").collect()]
    assert len(found) == len(set(found)) and set(found) == plain(reports)


def test_stretches():
    """Exactly the limit apart is no outage; one report can join two stretches."""
    starts, ends = [], []
    for time in (100, 130, 119, 110, 50, 50, 75):
        add_report(starts, ends, time, 10)
    assert (starts, ends) == ([50, 75, 100, 130], [50, 75, 119, 130])
    add_report(starts, ends, 125, 10)
    assert (starts, ends) == ([50, 75, 100], [50, 75, 130])
