import pytest
from isobar.functions import lcd_timestamp, month_key, to_number
from isobar.schema import LCD_COLUMNS, field_positions, resolve_fields


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("45", 45.0), (" 45 ", 45.0), ("-3", -3.0), ("+0.02", 0.02), (".5", 0.5), ("5.", 5.0), ("1e2", 100.0),
        ("", None), ("45s", None), ("T", None), ("*", None), ("VRB", None), ("45d", None), ("45f", None),
        ("0x1p3", None), ("1_000", None), ("NaN", None), ("inf", None), ("2.50V", None), (None, None),
    ],
)
def test_to_number(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "v string").select(to_number("v")).first()[0]
    assert got == expected


@pytest.mark.parametrize("raw", ["2023-01-31T23:59:59", "2023-1-5T1:2:3"])
def test_month_key_valid(spark, raw):
    assert spark.createDataFrame([(raw,)], "d string").select(month_key("d")).first()[0] == "2023-01"


def test_month_key_ignores_time_zone(spark):
    df = spark.createDataFrame([("2023-03-12T02:30:00",)], "d string")
    for zone in ("America/New_York", "Europe/Berlin", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert df.select(month_key("d")).first()[0] == "2023-03"
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "raw", ["2023-02-30T00:00:00", "2023-01-05 01:02:03", "2023-01-05T01:02:03Z", "", "2023-13-01T00:00:00", None]
)
def test_month_key_fails_on_bad_date(spark, raw):
    df = spark.createDataFrame([(raw,)], "d string")
    assert df.select(lcd_timestamp("d")).first()[0] is None
    with pytest.raises(Exception, match="invalid LCD DATE"):
        df.select(month_key("d")).collect()


@pytest.mark.parametrize(
    "request_, positions",
    [
        (["LATITUDE", "LONGITUDE", "HourlyDryBulbTemperature"], [10]),
        (["temperature"], [9, 10, 20]),
        (["wind"], [21, 22, 23]),
        (["pressure"], [13, 14, 17, 18]),
        (["windspeed", "drybulb"], [10, 23]),
        (["temperature", "bulb"], [9, 10, 20]),
        ([""], list(range(8, 24))),
    ],
)
def test_resolve_fields(request_, positions):
    assert [p for _, p in field_positions(request_)] == positions
    assert len(LCD_COLUMNS) == 125


def test_resolve_fields_rejects_empty_match():
    with pytest.raises(ValueError):
        resolve_fields(["nothing-like-this"])


def test_epoch_seconds_ignore_time_zone(spark):
    from isobar.operators.timeseries import epoch_seconds

    df = spark.createDataFrame([("2023-03-12T02:30:00",), ("1970-01-01T00:00:01",), ("2023-1-5T1:2:3",)], "d string")
    want = [1678588200, 1, 1672880523]
    for zone in ("America/New_York", "Europe/Berlin", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert [r[0] for r in df.select(epoch_seconds(lcd_timestamp("d"))).collect()] == want
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("raw", ["2023-01-01T24:00:00", "2023-01-01T23:60:00", "2023-01-01T23:59:60", "2023-00-10T00:00:00"])
def test_padded_out_of_range_fields_are_invalid(spark, raw):
    assert spark.createDataFrame([(raw,)], "d string").select(lcd_timestamp("d")).first()[0] is None
