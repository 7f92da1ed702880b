"""Zip packing, unpacking and the station-file store (contents made up for the test)."""

import io
import zipfile
from datetime import datetime

from isobar.plans.archive_jobs import upsert_station_files
from isobar.sources import archives as arc


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members:
            z.writestr(name, text)
    return buf.getvalue()


def _archives(spark, items):
    return spark.createDataFrame(items, "archive string, landed_at timestamp_ntz, content binary")


def test_unpack_cases(spark):
    good = _zip([("a.csv", "l1\r\nl2\n\nl4\n"), ("a.csv", "x1\n"), ("README.txt", "r"), ("older/b.csv", "o")])
    df = _archives(spark, [("g.zip", datetime(2023, 1, 1), good), ("bad.zip", datetime(2023, 1, 2), good[:40])])
    out = arc.unpack_archives(df)
    lines = sorted((r["entry"], r["line_no"], r["line"]) for r in arc.unpacked_lines(out).collect())
    assert lines == [(0, 1, "l1"), (0, 2, "l2"), (0, 3, ""), (0, 4, "l4"), (1, 1, "x1")]
    errors = arc.unpack_errors(out).collect()
    assert [r["archive"] for r in errors] == ["bad.zip"]
    inv = {(r["archive"], r["entry"]): r for r in arc.archive_member_inventory(df).collect()}
    assert inv[("bad.zip", -1)]["readable"] is False
    assert inv[("g.zip", 0)]["lines"] == 3 and inv[("g.zip", 3)]["is_csv"] is False


def test_pack_then_unpack_round_trip(spark, scratch):
    files = spark.createDataFrame(
        [("y1.zip", "a.csv", b"1\n2", 1), ("y1.zip", "a.csv", b"3", 2), ("y1.zip", "b.csv", b"", 1), ("y2.zip", "c.csv", b"z", 1)],
        "archive string, name string, content binary, seq int",
    )
    packed = arc.pack_archives(files, order="seq")
    written = arc.write_archives(packed, f"{scratch}/zips").collect()
    assert sorted(r["archive"] for r in written) == ["y1.zip", "y2.zip"]
    back = arc.read_archive_folder(spark, f"{scratch}/zips")
    members = sorted((r["archive"], r["member"], r["size"]) for r in arc.archive_member_digests(back).collect())
    assert members == [("y1.zip", "a.csv", 1), ("y1.zip", "b.csv", 0), ("y2.zip", "c.csv", 1)]
    again = arc.pack_archives(files, order="seq").select("archive", "content").collect()
    assert sorted(map(tuple, again)) == sorted((r["archive"], bytes(r["content"])) for r in packed.collect())


def test_upsert_replaces_by_member_and_is_idempotent(spark, scratch):
    store = f"{scratch}/store"
    first = _archives(spark, [("w1.zip", datetime(2023, 1, 1), _zip([("s.csv", "h\na\nb\n"), ("t.csv", "h\nt\n")]))])
    second = _archives(spark, [("w2.zip", datetime(2023, 2, 1), _zip([("s.csv", "h\n\nc\n")]))])
    upsert_station_files(spark, first, store)
    upsert_station_files(spark, second, store)
    rows = sorted((r["member"], r["archive"], r["line_no"], r["line"]) for r in spark.read.parquet(store).collect())
    expected = [("s.csv", "w2.zip", 1, "h"), ("s.csv", "w2.zip", 3, "c"), ("t.csv", "w1.zip", 1, "h"), ("t.csv", "w1.zip", 2, "t")]
    assert rows == expected
    upsert_station_files(spark, first.unionByName(second), store)
    again = sorted((r["member"], r["archive"], r["line_no"], r["line"]) for r in spark.read.parquet(store).collect())
    assert again == expected


def test_archive_with_a_corrupt_member_is_unreadable(spark):
    # made-up archive whose second member's stored bytes are altered after packing
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_STORED) as z:
        z.writestr("a.csv", "first\n")
        z.writestr("b.csv", "second-member\n")
    broken = buf.getvalue().replace(b"second-member", b"second-memBER")
    df = _archives(spark, [("c.zip", datetime(2023, 1, 1), broken), ("ok.zip", datetime(2023, 1, 2), _zip([("a.csv", "x\n")]))])
    out = arc.unpack_archives(df)
    assert [r["archive"] for r in arc.unpacked_lines(out).collect()] == ["ok.zip"]
    assert [r["archive"] for r in arc.unpack_errors(out).collect()] == ["c.zip"]
    inv = {(r["archive"], r["entry"]): r["readable"] for r in arc.archive_member_inventory(df).collect()}
    assert inv == {("c.zip", -1): False, ("ok.zip", 0): True}
    assert [r["archive"] for r in arc.archive_member_digests(df).collect()] == ["ok.zip"]


def test_upsert_in_steps_equals_upsert_at_once(spark, scratch):
    """Members share the one bucket; the latest copy of one is empty."""
    steps = [
        _archives(spark, [("w1.zip", datetime(2023, 1, 1), _zip([("s.csv", "h\na\n"), ("t.csv", "h\nt\n")]))]),
        _archives(spark, [("w2.zip", datetime(2023, 2, 1), _zip([("u.csv", "h\nu\n"), ("t.csv", "")]))]),
        _archives(spark, [("w0.zip", datetime(2022, 2, 1), _zip([("t.csv", "old\n")]))]),
    ]
    for step in steps:
        got = upsert_station_files(spark, step, f"{scratch}/steps", buckets=1)
    once = upsert_station_files(spark, steps[0].unionByName(steps[1]).unionByName(steps[2]), f"{scratch}/once", buckets=1)
    assert sorted(got.collect()) == sorted(once.collect())
    assert {r["member"] for r in got.collect()} == {"s.csv", "u.csv"}


def test_files_keep_their_archive_as_others_come(spark):
    files = spark.createDataFrame([("a.b.zip", f"{k % 30}.csv", bytes(9)) for k in range(60)] + [("c", "x", None)], "archive string, name string, content binary")
    out = {(r["archive"], r["name"]) for r in arc.deal_files(files, 4).collect()}
    assert len(out) == 31 and {a for a, _ in out if a != "c-00"} >= {f"a.b-0{k}.zip" for k in range(4)}
    assert {(r["archive"], r["name"]) for r in arc.deal_files(files.where("name < '2'"), 4).collect()} <= out
