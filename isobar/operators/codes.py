"""Decoding of the coded hourly fields: wind direction, sky layers, weather codes.

All parsing uses native string and higher-order array functions, so it stays
inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions.scalars import to_number

CALM = -1
VARIABLE = -2


def wind_sector(direction: Column) -> Column:
    """Compass sector 0-15 of a wind-direction cell; -1 calm, -2 variable, else NULL.

    Numeric 0 (also written ``000``) is calm and ``VRB`` variable; directions
    1-360 fall into 22.5-degree sectors centred on north.
    """
    d = to_number(direction)
    return (
        F.when(F.trim(direction) == "VRB", F.lit(VARIABLE))
        .when(d == 0, F.lit(CALM))
        .when((d >= 1) & (d <= 360), F.floor(F.pmod(d + 11.25, F.lit(360.0)) / 22.5).cast("int"))
    )


def wind_direction_distribution(located: DataFrame) -> DataFrame:
    """Count of wind-direction cells per location and sector."""
    s = wind_sector(F.col("HourlyWindDirection"))
    return (
        located.select("lat", "lon", s.alias("sector"))
        .where(F.col("sector").isNotNull())
        .groupBy("lat", "lon", "sector")
        .agg(F.count(F.lit(1)).alias("count"))
    )


_LAYER = r"^[A-Za-z]+:[0-9]{2}$"
_HEIGHT = r"^[0-9]+$"


def sky_layers(cell: Column) -> Column:
    """Array of ``(cover, oktas, height_hundreds_ft)`` layers parsed from a sky-condition cell.

    A layer is a ``CODE:NN`` token optionally followed by an integer height.
    """
    tokens = F.split(F.trim(F.coalesce(cell, F.lit(""))), r"\s+")
    n = F.size(tokens)

    def layer(tok: Column, i: Column) -> Column:
        nxt = F.when(i + 1 < n, F.element_at(tokens, i + 2))
        height = F.when(nxt.rlike(_HEIGHT), nxt.try_cast("int"))
        return F.when(
            tok.rlike(_LAYER),
            F.struct(
                F.substring_index(tok, ":", 1).alias("cover"),
                F.substring_index(tok, ":", -1).cast("int").alias("oktas"),
                height.alias("height_hundreds_ft"),
            ),
        )

    return F.filter(F.transform(tokens, layer), lambda x: x.isNotNull())


def sky_cover_layers(obs: DataFrame) -> DataFrame:
    """One row per cloud layer of each report, numbered from 1 in cell order."""
    return obs.select(
        "STATION", "DATE", "REPORT_TYPE", F.posexplode(sky_layers(F.col("HourlySkyConditions"))).alias("pos", "l")
    ).select(
        "STATION",
        "DATE",
        "REPORT_TYPE",
        (F.col("pos") + 1).cast("int").alias("layer"),
        F.col("l.cover").alias("cover"),
        F.col("l.oktas").alias("oktas"),
        F.col("l.height_hundreds_ft").alias("height_hundreds_ft"),
    )


def weather_codes(cell: Column) -> Column:
    """Distinct present-weather codes of a cell: split at ``|`` (up to 3 parts), then at spaces."""
    parts = F.split(cell, r"\|", 3)
    codes = F.flatten(F.transform(parts, lambda p: F.split(F.trim(p), r"\s+")))
    return F.array_distinct(F.filter(F.transform(codes, lambda c: F.trim(c)), lambda c: c != ""))


def top_weather_codes(obs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent present-weather codes, each counted once per cell.

    Counts are exact: codes are few, so the grouped count is a small partial
    aggregate on every task; the top-k is then a single ordered take.
    """
    cell = F.col("HourlyPresentWeatherType")
    counts = (
        obs.where(cell != "")
        .select(F.explode(weather_codes(cell)).alias("code"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    return counts.orderBy(F.col("reports").desc(), F.col("code")).limit(k)


# METAR-style groups in the remark text, as regular expressions over the body
# before the "RMK" marker (wind, visibility, sky layers, temperature/dew point,
# altimeter) and after it (sea-level pressure, precise temperatures).
_KIND = r"\b(METAR|SPECI|SYNOP)\b"
_WIND = r"\b(VRB|[0-9]{3})([0-9]{2,3})(?:G([0-9]{2,3}))?KT\b"
_VIS = r"\b(M?)([0-9]+(?: [0-9]+/[0-9]+)?|[0-9]+/[0-9]+)SM\b"
_SKY = r"\b(FEW|SCT|BKN|OVC|VV)([0-9]{3})\b"
_CLEAR = r"\b(CLR|SKC)\b"
_TEMP = r"\b(M?[0-9]{2})/(M?[0-9]{2})?\b"
_ALT = r"\bA([0-9]{4})\b"
_SLP = r"\bSLP([0-9]{3})\b"
_TGROUP = r"\bT([01])([0-9]{3})([01])([0-9]{3})\b"


def _signed(c: Column) -> Column:
    """A METAR temperature token (``M`` marks minus) as a number."""
    return F.when(c.startswith("M"), -F.substring(c, 2, 3).cast("double")).otherwise(c.cast("double"))


def _fraction(c: Column) -> Column:
    """``3``, ``1/2`` or ``1 1/2`` as a number."""
    whole = F.when(~c.contains("/"), c).when(c.contains(" "), F.substring_index(c, " ", 1))
    frac = F.when(c.contains("/"), F.substring_index(c, " ", -1))
    num = F.substring_index(frac, "/", 1).cast("double") / F.substring_index(frac, "/", -1).cast("double")
    return F.coalesce(whole.cast("double"), F.lit(0.0)) + F.coalesce(num, F.lit(0.0))


def remark_sections(c: Column) -> tuple[Column, Column]:
    """``(body, rmk)`` of a remark cell: the report groups before ``RMK`` and the remark groups after it.

    The report proper follows its kind keyword; a record prefix with its own
    date and time comes before it.
    """
    report = F.regexp_extract(F.coalesce(c, F.lit("")), r"\b(?:METAR|SPECI|SYNOP)\b(.*)$", 1)
    body = F.substring_index(report, " RMK ", 1)
    rmk = F.when(report.contains(" RMK "), F.substring_index(report, " RMK ", -1)).otherwise(F.lit(""))
    return body, rmk


def decode_remarks(c: Column) -> Column:
    """Struct of the groups decoded from an LCD remark (REM) cell.

    Fields: ``kind`` (METAR, SPECI or SYNOP), ``wind_direction`` (degrees,
    NULL when variable), ``wind_variable``, ``wind_speed_kt``, ``gust_kt``,
    ``visibility_sm``, ``sky`` (layers of cover and height in feet; empty for
    a clear sky), ``temperature_c``, ``dew_point_c``, ``altimeter_inhg``,
    ``sea_level_pressure_hpa`` and the tenth-degree ``temperature_precise_c``
    and ``dew_point_precise_c`` of the remark T group. Missing groups are NULL.
    """
    text = F.coalesce(c, F.lit(""))
    body, rmk = remark_sections(text)
    return decode_sections(text, body, rmk)


def decode_sections(text: Column, body: Column, rmk: Column) -> Column:
    """The decoded struct of :func:`decode_remarks` from a cell already split into sections."""
    wind_dir = F.regexp_extract(body, _WIND, 1)
    has_wind = body.rlike(_WIND)
    gust = F.regexp_extract(body, _WIND, 3)
    vis = F.regexp_extract(body, _VIS, 2)
    temp = F.regexp_extract(body, _TEMP, 1)
    dew = F.regexp_extract(body, _TEMP, 2)
    alt = F.regexp_extract(body, _ALT, 1)
    slp = F.nullif(F.regexp_extract(rmk, _SLP, 1), F.lit("")).cast("double")
    layers = F.transform(
        F.regexp_extract_all(body, F.lit(_SKY), 0),
        lambda g: F.struct(
            F.regexp_extract(g, _SKY, 1).alias("cover"),
            (F.regexp_extract(g, _SKY, 2).cast("int") * 100).alias("height_ft"),
        ),
    )
    tg = [F.regexp_extract(rmk, _TGROUP, i) for i in range(1, 5)]
    has_t = rmk.rlike(_TGROUP)

    def tenths(sign: Column, digits: Column) -> Column:
        return F.when(has_t, F.when(sign == "1", -1.0).otherwise(1.0) * digits.cast("double") / 10.0)

    return F.struct(
        F.nullif(F.regexp_extract(text, _KIND, 1), F.lit("")).alias("kind"),
        F.when(has_wind & (wind_dir != "VRB"), wind_dir.cast("int")).alias("wind_direction"),
        F.when(has_wind, wind_dir == "VRB").alias("wind_variable"),
        F.when(has_wind, F.regexp_extract(body, _WIND, 2).cast("int")).alias("wind_speed_kt"),
        F.when(gust != "", gust.cast("int")).alias("gust_kt"),
        F.when(body.rlike(_VIS), _fraction(vis)).alias("visibility_sm"),
        F.when(body.rlike(_SKY) | body.rlike(_CLEAR), layers).alias("sky"),
        F.when(temp != "", _signed(temp)).alias("temperature_c"),
        F.when(dew != "", _signed(dew)).alias("dew_point_c"),
        F.when(alt != "", alt.cast("double") / 100.0).alias("altimeter_inhg"),
        F.when(slp.isNotNull(), F.when(slp < 500, 1000.0 + slp / 10.0).otherwise(900.0 + slp / 10.0)).alias(
            "sea_level_pressure_hpa"
        ),
        tenths(tg[0], tg[1]).alias("temperature_precise_c"),
        tenths(tg[2], tg[3]).alias("dew_point_precise_c"),
    )


def remark_decoding(obs: DataFrame) -> DataFrame:
    """One row per record with a non-empty REM: its identity and the decoded groups."""
    rem = F.col("REM")
    body, rmk = remark_sections(rem)
    # Sections get their own projection so every group pattern reads a
    # computed column instead of re-extracting the report from the cell.
    split = obs.where(F.coalesce(F.trim(rem), F.lit("")) != "").select(
        "STATION", "DATE", "REPORT_TYPE", F.coalesce(rem, F.lit("")).alias("_text"), body.alias("_body"), rmk.alias("_rmk")
    )
    return split.select(
        "STATION", "DATE", "REPORT_TYPE", decode_sections(F.col("_text"), F.col("_body"), F.col("_rmk")).alias("d")
    ).select("STATION", "DATE", "REPORT_TYPE", "d.*")
