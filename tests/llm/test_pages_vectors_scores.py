"""Page rendering, vector search and domain scores on rows made up for the tests."""

from __future__ import annotations

import time

import numpy as np

from isobar.llm.domain_score import cross_entropy_difference
from isobar.llm.html_text import extract_text, page_text
from isobar.llm.vector_search import largest_products, whole_vectors


def test_layout():
    html = (
        "<title>T</title><h1>Head &amp; co</h1>Intro <b>bold</b><p>One<p>Two<br>Three<div hidden>no</div>"
        '<span style="display: none">no</span><ul><li>a<li>b<ol start=3><li>x</ol></ul>'
        "<table><tr><th>Name<th>N<tr><td>long name<td>1</table><script>if (a<b) x('</p>')</script>end"
    )
    assert page_text(html).split("\n") == [
        "Head & co", "", "Intro bold", "", "One", "", "Two", "Three", "", "- a", "- b", "", "  3. x", "", "Name       N", "long name  1", "", "end",
    ]


def test_broken_pages():
    deep = "<div>" * 5000 + "deep" + "<ul><li>" * 300 + "x"
    assert [page_text(h) for h in ("", "a<b", "<!-- x", "</p>x", "<table>x<tr><td>z")] == ["", "a<b", "", "x", "x\nz"]
    assert "deep" in page_text(deep) and "x" in page_text(deep)


def test_depth_hides_nothing_and_shows_nothing_hidden():
    for tag in ("div", "ul><li", "table><tr><td", "b", "table><div", "button><div"):
        page = f"<{tag}>" * 3000 + "seen<p hidden>secret</p><script>secret</script>" + "<table><tr><td>a<td>b</table>last"
        text = page_text(page)
        assert "secret" not in text and all(word in text for word in ("seen", "a", "b", "last")), tag
    assert page_text("<div>" * 300 + "<table><tr><td>a<td>b</table><ul><li>c") == "a  b\n\n- c"


def test_long_broken_pages_take_linear_time():
    parts = ("a <b ", "<b x='", '<b x=">" ', "<div>", "<div></span>", "<ul><li>x", "<table><tr><td>x", "<p><button><div>", "<b>x</p>", "</", "<!", "<a b=\"'\" c='", "<table><b>")
    for part in parts:
        start = time.process_time()
        page_text(part * (1_000_000 // len(part)))
        assert time.process_time() - start < 15, part
    assert page_text("x <b y='>' <i>z</i> w") == "x z w"
    assert page_text('x <b y=">" w') == 'x " w'


def test_tables_lose_no_text():
    assert page_text("<table><tr><form><td>a<td>b</form></tr></table>") == "a  b"
    assert page_text("<table>one <tr>two<td>a</td><b> three</b></tr><form><tr><td>b</table>") == "one two three\na\nb"
    assert page_text("<table><caption>c</caption><tr><td>a<td><table><tr><td>x</table></table>") == "c\na  x"
    assert page_text("<table><tr><td>a</td><span hidden>no</span></tr></table>") == "a"


def test_stray_quotes_in_tags():
    pages = ("<p title=it's>one don't two</p>", '<a href="x"">q</a> "z" >', "<p title = 'a>b' x=\"c>d\">t</p>", "<a b='open>text</a> more", '<p class="a"hidden">seen</p>', "<p class='a' hidden>no</p>", "<br/>x<a href=/b/>y")
    assert [page_text(h) for h in pages] == ["one don't two", 'q "z" >', "t", "text more", "seen", "", "xy"]


def test_pages_keep_nulls(spark):
    pages = spark.createDataFrame([(1, None, None), (None, "u", "<p>a"), (1, None, None)], "page_id long, url string, html string")
    assert sorted(map(repr, extract_text(pages).collect())) == sorted(["Row(page_id=1, url=None, text=None)"] * 2 + ["Row(page_id=None, url='u', text='a')"])


def test_search_against_all_products(spark):
    rng = np.random.default_rng(2)
    table = rng.integers(-3, 4, (20_000, 3))
    rows = [(k, [float(x) / 256 for x in v]) for k, v in enumerate(table)] + [(30_000, None), (30_001, [1.0, None, 2.0]), (30_002, [1.0, float("nan"), 2.0])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got: dict[int, list] = {}
    for r in largest_products(vectors, vectors.filter("vec_id % 1000 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert len(got) == 20
    for q, found in got.items():
        scores = table @ table[q]
        order = [int(k) for k in np.lexsort((np.arange(len(scores)), -scores)) if k != q][:5]
        assert found == [(k, int(scores[k])) for k in order]


def test_held_out_texts_score_by_domain(spark):
    rng = np.random.default_rng(4)
    make = lambda letters: " ".join("".join(rng.choice(list(letters), 4)) for _ in range(80))
    rows = [(k, make("abcdef" if k % 2 else "uvwxyz")) for k in range(200)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.difference for r in cross_entropy_difference(docs, docs.filter("doc_id % 2 = 1 and doc_id < 100")).collect()}
    assert scores[500] is None and scores[501] is None
    assert max(scores[k] for k in range(101, 200, 2)) < min(scores[k] for k in range(100, 200, 2))


def test_empty_tables(spark):
    vectors = whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert largest_products(vectors, vectors).count() == 0
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert cross_entropy_difference(docs, docs).count() == 0


def test_vectors_of_other_lengths_are_no_candidates(spark):
    rows = [(1, [3, 1]), (2, [2, 2]), (3, [9, 9, 9]), (4, []), (5, []), (6, [1, 1, 1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {tuple(r) for r in largest_products(table, table, 5).collect()}
    assert found == {(1, 1, 2, 8), (2, 1, 1, 8), (3, 1, 6, 27), (6, 1, 3, 27), (4, 1, 5, 0), (5, 1, 4, 0)}
