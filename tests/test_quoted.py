"""Records that span lines, from files split anywhere and from one archive read by many tasks."""

from __future__ import annotations

import csv
import io
import os
import random
import zipfile

import pytest

from isobar.plans.archive_jobs import bulk_archive_import
from isobar.schema import LCD_COLUMNS
from isobar.sources.quoted import archive_records, quoted_records, read_quoted_files


def made_up_file(seed: int, rows: int) -> tuple[str, list[list[str]]]:
    """A made-up station file whose cells hold quotes, commas, spaces and line breaks."""
    draw = random.Random(seed)
    cells = ["", "45", ' "q" ', "a\nb", "\n", "é, ü", '""', "x\n\ny", "end\r\nof", " "]
    records = [[str(seed), *draw.choices(cells, k=124)] for _ in range(rows)]
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows([LCD_COLUMNS, *records])
    return out.getvalue(), records


@pytest.mark.parametrize("size", [1, 7, 1000, 1 << 20])
def test_records_survive_any_split(spark, scratch, size):
    expected = []
    short = ['"1","a\nb""",""\n\n"2","\n"\r\n', '"3"," é,\n"" "\n""\n"no end"']
    for k in range(2):
        text = short[k] if size < 1000 else made_up_file(k, 9)[0]
        with open(f"{scratch}/{k}.csv", "w", newline="") as file:
            file.write(text)
        at, held = 0, ""
        for line in text.split("\n"):
            held += line
            if held.count('"') % 2 == 0:
                expected.append((f"{k}.csv", at, held))
                at, held = at + len((held + "\n").encode()), ""
            else:
                held += "\n"
    open(f"{scratch}/empty.csv", "w").close()
    found = [(os.path.basename(r["path"]), r["offset"], r["line"]) for r in quoted_records(spark, scratch, size).collect()]
    assert sorted(found) == sorted(e for e in expected if e[2] or e[1] < os.path.getsize(f"{scratch}/{e[0]}"))


def test_cells_come_back_as_written(spark, scratch):
    text, records = made_up_file(3, 200)
    with open(f"{scratch}/a.csv", "w", newline="") as file:
        file.write(text)
    found = read_quoted_files(spark, scratch, 5000).where("STATION <> 'STATION'").collect()
    assert sorted(list(r) for r in found) == sorted(records)


def test_archive_is_read_by_many_tasks(spark, scratch):
    files = {f"{k}.csv": made_up_file(k, 30) for k in range(8)}
    with zipfile.ZipFile(f"{scratch}/all.zip", "w", zipfile.ZIP_DEFLATED) as z:
        for name, (text, _) in files.items():
            z.writestr(name, text)
        z.writestr("older/1.csv", "no")
        z.writestr("empty.csv", "")
    lines = archive_records(spark, f"{scratch}/all.zip", 1000)
    assert lines.rdd.getNumPartitions() >= 8 and lines.count() == 8 * 31
    table = bulk_archive_import(spark, f"{scratch}/all.zip", f"{scratch}/table", 1000)
    assert sorted(list(r) for r in table.collect()) == sorted(r for _, records in files.values() for r in records)
