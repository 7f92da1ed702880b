"""Contour lines and map tiles on made-up surfaces and layers."""

from __future__ import annotations

import math

import pytest

from isobar.operators.maps import contour_lines, zoom_tiles
from isobar.plans.maps import heatmap_contours


def surface(spark, value, lats=range(0, 30), lons=range(100, 140)):
    cells = [(i - 89.5, j - 179.5, float(value(i, j))) for i in lats for j in lons]
    return spark.createDataFrame(cells, "cell_lat double, cell_lon double, value double").repartition(3)


def test_hill_and_slope(spark):
    hill = contour_lines(surface(spark, lambda i, j: 20 - math.hypot(i - 15, j - 120))).collect()
    rings = {r["level"]: r for r in hill if r["closed"]}
    assert rings[10.0]["crossings"] == len(rings[10.0]["path"]) and abs(rings[10.0]["length"] - 20 * math.pi) < 0.6
    slope = contour_lines(surface(spark, lambda i, j: i)).collect()
    assert sorted(r["level"] for r in slope) == [5, 10, 15, 20, 25]
    assert all(not r["closed"] and r["crossings"] == 40 and r["length"] == 39 for r in slope)
    assert {p["lat"] for r in slope if r["level"] == 10 for p in r["path"]} == {10 - 89.5}


@pytest.mark.parametrize("corner, lines", [(12, 2), (7, 2)])
def test_saddle(spark, corner, lines):
    """Warm corners meet if the middle is warm; each of the two lines crosses two sides either way."""
    values = {(0, 100): corner, (1, 101): corner, (0, 101): 4, (1, 100): 4}
    found = contour_lines(surface(spark, lambda i, j: values[i, j], range(2), range(100, 102)), 5.0).where("level = 5").collect()
    assert len(found) == lines and all(r["crossings"] == 2 for r in found)
    cut = {tuple(sorted((p["lat"] > -89.5, p["lon"] > -79.5) for p in r["path"])) for r in found}
    assert len(cut) == 2


def test_every_crossing_is_on_one_line(spark):
    """A bumpy made-up surface: lines close or end at the edge, and no side is crossed twice."""
    value = lambda i, j: round(18 * math.sin(i * 1.7) * math.cos(j * 0.9) + (i * j) % 7, 6)
    lats, lons = range(20), range(100, 125)
    found = contour_lines(surface(spark, value, lats, lons)).collect()
    for level in range(-25, 30, 5):
        warm = {(i, j): value(i, j) >= level for i in lats for j in lons}
        sides = sum(warm[i, j] != warm[i + 1, j] for i in lats[:-1] for j in lons) + sum(warm[i, j] != warm[i, j + 1] for i in lats for j in lons[:-1])
        assert sum(r["crossings"] for r in found if r["level"] == level) == sides
    edge = lambda p: p["lat"] in (-89.5, -70.5) or p["lon"] in (-79.5, -55.5)
    assert all(edge(r["path"][0]) and edge(r["path"][-1]) for r in found if not r["closed"])
    assert all(math.dist(list(a.asDict().values()), list(b.asDict().values())) < 1.5 for r in found for a, b in zip(r["path"], r["path"][1:]))


def test_tiles_add_up(spark):
    rows = [("t", x, y, float(v), 0.0, 10.0) for x, y, v in [(-180.0, 85.0, 1), (179.99, -85.0, 2), (10.0, 50.0, 4), (10.0001, 50.0, 8), (180.0, 0.0, 9), (0.0, 86.0, 9), (None, 1.0, 9)]]
    tiles = zoom_tiles(spark.createDataFrame(rows, "field string, x double, y double, value double, lo double, hi double")).collect()
    by = {(t["zoom"], t["tile_x"], t["tile_y"]): t for t in tiles}
    assert by[0, 0, 0]["points"] == 4 and by[0, 0, 0]["value"] == 3.75 and by[0, 0, 0]["intensity"] == 0.375
    assert [t["value"] for (z, x, _), t in by.items() if (z, x) == (12, 4095)] == [2]
    for (z, x, y), t in by.items():
        below = [by[k] for k in ((z + 1, 2 * x + a, 2 * y + b) for a in (0, 1) for b in (0, 1)) if k in by]
        if z < 12:
            assert sum(b["points"] for b in below) == t["points"]
            assert abs(sum(b["points"] * b["value"] for b in below) / t["points"] - t["value"]) < 1e-9


def test_contours_of_observations(spark, sf0001):
    found = heatmap_contours(spark, sf0001).collect()
    assert found and all(r["level"] % 5 == 0 and r["crossings"] == len(r["path"]) for r in found)
