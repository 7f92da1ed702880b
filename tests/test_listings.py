"""Listing extraction, URLs and reproducible sampling (pages made up for the test)."""

from datetime import datetime

from isobar.operators.sampling import sample_files
from isobar.sources.listings import file_urls, listing_entries, listing_page_health

PAGE = """<table>
<tr><th>Name</th><th>Size</th></tr>
<tr><th colspan="2"><hr></th></tr>
<tr><td><a href="001.csv">001.csv</a></td><td>4K</td></tr>
<tr><td><a href="002.csv">A&amp;B&nbsp;</a></td><td>7K</td></tr>
<tr><td><a href="003.csv">003.csv</a></td><td>2K</td></tr>
<tr><th colspan="2"><hr></th></tr>
</table>"""


def test_entries_health_and_urls(spark):
    pages = spark.createDataFrame(
        [("https://h/access/2023/?page=1", datetime(2023, 1, 1), 200, PAGE),
         ("https://h/x/", datetime(2023, 1, 1), 200, "<p>no table</p>"),
         ("https://h/y/", datetime(2023, 1, 1), 504, None)],
        "url string, fetched_at timestamp_ntz, http_status int, html string",
    )
    got = [(r["pos"], r["name"]) for r in listing_entries(pages).orderBy("pos").collect()]
    assert got == [(0, "001.csv"), (1, "A&B")]
    urls = [r["file_url"] for r in file_urls(listing_entries(pages)).orderBy("pos").collect()]
    assert urls == ["https://h/access/2023/001.csv", "https://h/access/2023/A&B"]
    health = {r["url"]: (r["ok"], r["has_table"], r["entries"]) for r in listing_page_health(pages).collect()}
    assert health == {"https://h/access/2023/?page=1": (True, True, 2), "https://h/x/": (True, False, 0), "https://h/y/": (False, False, 0)}


def test_sampling_positions_are_reproducible(spark):
    entries = spark.createDataFrame([("p", i, f"n{i}") for i in range(4)], "url string, pos int, name string")
    draws = sample_files(entries, n=10, seed=42).orderBy("draw").collect()
    assert [r["pos"] for r in draws] == [0, 1, 2, 0, 1, 1, 0, 3, 3, 1]
    assert [r["name"] for r in draws][:3] == ["n0", "n1", "n2"]
