"""Merged records against a plain version, for archives merged in any order and any steps."""

from __future__ import annotations

import csv
import io
import os
import random
import re
import zipfile
from datetime import datetime

from isobar.plans.corrections import current_records, merge_archives, merge_observation_corrections
from isobar.schema import DRY_BULB, LCD_COLUMNS
from isobar.sources.tables import read_table


def plain(archives) -> dict[tuple, tuple]:
    """Read every archive with Python's own readers; the last delivery of a key wins."""
    best, held = {}, {}
    dry = LCD_COLUMNS.index(DRY_BULB)
    for name, landed, content in archives:
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
            files = [(i, m.filename, z.read(m).decode()) for i, m in enumerate(z.infolist())]
        except Exception:
            continue
        for entry, member, text in files:
            if not member.endswith(".csv") or "/" in member:
                continue
            for no, line in enumerate(text.split("\n"), 1):
                cells = next(csv.reader([line.rstrip("\r")]), [])
                if len(cells) < 125 or cells[2] == "LATITUDE" or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", cells[1]):
                    continue
                try:
                    datetime.fromisoformat(cells[1])
                except ValueError:
                    continue
                key = (cells[0], cells[1], cells[6])
                held.setdefault(key, set()).add(name)
                best[key] = max(best.get(key, ()), ((landed, name, entry, no), name, cells[dry]))
    return {k: (*v[1:], len(held[k])) for k, v in best.items()}


def by_key(rows) -> dict[tuple, tuple]:
    out = {(r["STATION"], r["DATE"], r["REPORT_TYPE"]): (r["archive"], r[DRY_BULB], r["deliveries"]) for r in rows.collect()}
    assert len(out) == rows.count()
    return out


def test_all_archives(spark, sf001):
    rows = [(r["archive"], r["landed_at"], bytes(r["content"])) for r in read_table(spark, sf001, "archives").collect()]
    assert by_key(merge_observation_corrections(spark, sf001)) == plain(rows)


def line(station: str, date: str, value: str, n: int = 125) -> str:
    cells = [""] * 125
    cells[0], cells[1], cells[6], cells[LCD_COLUMNS.index(DRY_BULB)] = station, date, "FM-15", value
    return ",".join(f'"{c}"' for c in cells[:n])


def made_up_archives() -> list[tuple]:
    """Made-up archives whose records correct each other, some cut short, misdated or unreadable."""
    draw, out = random.Random(2), []
    dates = ["2023-01-31T23:51:00", "2023-02-01T00:51:00", "2023-03-05T10:51:00", "2023-02-30T00:00:00", "2023-2-1T00:51:00"]
    for k in range(9):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as z:
            for name in ("a.csv", "b.csv", "older/c.csv"):
                lines = [line(draw.choice("12"), draw.choice(dates), draw.choice(["", str(k)]), draw.choice([125, 125, 125, 60])) for _ in range(4)]
                z.writestr(name, "\r\n".join([",".join(LCD_COLUMNS), *lines, ""]))
        out.append((f"{draw.random()}.zip", datetime(2023, 4, 1 + k // 2), buffer.getvalue()))
    return [*out, ("cut.zip", datetime(2023, 5, 1), out[0][2][:900])]


def test_any_order_and_steps(spark, scratch):
    archives, schema = made_up_archives(), "archive string, landed_at timestamp_ntz, content binary"
    expected = plain(archives)
    for k, sizes in enumerate([(3, 4, 3), (10,)]):
        shuffled, store = random.Random(k).sample(archives, len(archives)), os.path.join(scratch, str(k))
        for size in sizes:
            step, shuffled = shuffled[:size], shuffled[size:]
            merge_archives(spark, spark.createDataFrame(step, schema), store)
        assert by_key(current_records(spark, store)) == expected
    assert by_key(merge_archives(spark, spark.createDataFrame(archives[2:5], schema), store)) == expected
    assert {r["reason"] for r in spark.read.json(f"{store}/quarantine").collect()} == {"fewer than 125 fields", "DATE is not a time"}
    assert current_records(spark, store).columns[:3] == ["STATION", "DATE", "REPORT_TYPE"] and len(current_records(spark, store).columns) == 125 + 5
