"""The mirror of station files against a made-up site held in files."""

from __future__ import annotations

import os

from isobar.plans.mirror import mirror_year_files
from isobar.sources.fetch import RecordCounter, count_records, download_files

SITE = "https://files.example.org/access"


def page(*rows: tuple[str, str]) -> str:
    """A made-up listing page."""
    body = "".join(f"<tr><td><a href='{n}'>{n}</a></td><td>{t}</td><td>1K</td></tr>" for n, t in rows)
    return f"<table><tr><th>Name</th></tr><tr><th></th></tr>{body}<tr><td>-</td></tr><tr><td>note</td></tr></table>"


def made_up_site(folder: str):
    """Answers from ``folder``, and a log of every request."""

    def get(url: str) -> tuple[int, bytes]:
        name = url.removeprefix(SITE).strip("/").replace("/", "_").replace("?", "")
        with open(f"{folder}/log", "a") as log:
            log.write(name + "\n")
        if not os.path.exists(f"{folder}/{name}"):
            return 404, b""
        with open(f"{folder}/{name}", "rb") as file:
            body = file.read()
        if body == b"down":
            raise ConnectionError("no answer")
        return (503, body) if body == b"busy" else (200, body)

    return get


def put(folder: str, **files: str) -> None:
    for name, text in files.items():
        with open(f"{folder}/{name.replace('__', '=').replace('_csv', '.csv')}", "w") as file:
            file.write(text)


def requests(folder: str) -> list[str]:
    with open(f"{folder}/log") as log:
        names = [n for n in log.read().split() if n.endswith(".csv")]
    os.truncate(f"{folder}/log", 0)
    return sorted(names)


def test_later_runs_fetch_only_changes(spark, scratch):
    folder, store = f"{scratch}/site", f"{scratch}/store"
    os.mkdir(folder)
    put(folder, **{"2022_page=0": page(("a.csv", "2022-01-01 10:00"), ("b.csv", "2022-01-02 10:00"), ("notes.txt", "")), "2022_page=1": "busy", "2022_page=20": page(("late.csv", "")), "2023_page=3": page(("a.csv", "2023-01-01 10:00"), ("a.csv", "2023-01-01 10:00"), ("down.csv", ""))})
    text = '"STATION","DATE"\n"1","x\ny"\r\n\n"1","x\ny"\n"STATION","DATE"\n'
    put(folder, **{"2022_a.csv": text, "2022_late.csv": "STATION,DATE\n", "2023_a.csv": '"1","z"', "2023_down.csv": "down"})

    def run():
        rows = mirror_year_files(spark, [2022, 2023], SITE, store, made_up_site(folder)).collect()
        assert len({(r["year"], r["name"]) for r in rows}) == len(rows)
        return {(r["year"], r["name"]): (r["http_status"], r["records"]) for r in rows}

    first = {(2022, "a.csv"): (200, 2), (2022, "b.csv"): (404, None), (2022, "late.csv"): (200, 0), (2023, "a.csv"): (200, 1), (2023, "down.csv"): (None, None)}
    assert run() == first
    assert requests(folder) == ["2022_a.csv", "2022_b.csv", "2022_late.csv", "2023_a.csv", "2023_down.csv"]
    with open(f"{store}/files/2022/a.csv") as file:
        assert file.read() == text.replace("\r\n", "\n")

    assert run() == first
    assert requests(folder) == ["2022_b.csv", "2023_down.csv"]

    put(folder, **{"2022_page=0": page(("a.csv", "2022-05-01 10:00"), ("b.csv", "2022-01-02 10:00")), "2023_page=3": "busy", "2022_b.csv": '"1","z"\n'})
    put(folder, **{"2022_a.csv": "STATION\n1\n2\n3\n"})
    assert run() == first | {(2022, "a.csv"): (200, 3), (2022, "b.csv"): (200, 1)}
    assert requests(folder) == ["2022_a.csv", "2022_b.csv"]


def test_count_records():
    assert count_records(b"") == 0
    assert count_records(b'\r\n"STATION"\r\n"a ""q"" \n b",c\nlast') == 2
    assert count_records(b'x\n"open quote\nto the end') == 2


def test_count_records_in_pieces():
    text = b'"STATION","DATE"\r\n\r\n"1","x\ny"\n\nSTATION\n"STATION""S",2\n"2","""\n"""\r\nlast'
    for size in range(1, len(text) + 1):
        counter = RecordCounter()
        for at in range(0, len(text), size):
            counter.add(text[at : at + size])
        assert counter.records == count_records(text) == 4, size


def test_bodies_are_saved_piece_by_piece(spark, scratch):
    def get(url: str):
        """A made-up file whose second piece is sent only once the first is on its way to the folder."""

        def body():
            yield b'"STATION"\n"1'
            assert os.listdir(f"{scratch}/{url}") == [".a.csv.part"]
            yield b'"\n"2"\n'
            if url == "cut":
                raise ConnectionError("made-up end")

        return 200, body()

    files = spark.createDataFrame([("whole", "whole/a.csv"), ("cut", "cut/a.csv")], "file_url string, path string")
    rows = {r["path"]: r[1:] for r in download_files(files, scratch, get).collect()}
    assert rows == {"whole/a.csv": (200, None, 2), "cut/a.csv": (None, "ConnectionError: made-up end", None)}
    with open(f"{scratch}/whole/a.csv") as file:
        assert file.read() == '"STATION"\n"1"\n"2"\n'
    assert not os.path.exists(f"{scratch}/cut/a.csv")
