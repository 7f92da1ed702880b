"""CSV parsing of station-file lines (all sample records are made up for the test)."""

from pyspark.sql import functions as F

from isobar.schema import LCD_COLUMNS
from isobar.sources.records import matches_lcd_header, parse_records, read_observation_files, strip_line_end


def _line(*cells, quote=True):
    return ",".join(f'"{c}"' if quote else c for c in cells)


def test_parse_records_cases(spark, scratch):
    full = [f"v{i}" for i in range(125)]
    rows = [
        (1, _line(*(["S1", "2023-01-01T00:00:00", "40.1", "-75.5", "10", "NAME, WITH COMMA"] + full[6:]))),
        (2, _line(*(["S2", "2023-01-01T00:00:00", 'say ""hi""'] + full[3:])) + "\r"),
        (3, '"S3",,"x"'),
        (4, ""),
        (5, "\r"),
        (6, _line(*LCD_COLUMNS)),
    ]
    df = spark.createDataFrame(rows, "line_no long, line string")
    out = {r["line_no"]: r for r in parse_records(df).collect()}
    assert sorted(out) == [1, 2, 3, 6]
    assert out[1]["NAME"] == "NAME, WITH COMMA" and out[1]["WindEquipmentChangeDate"] == "v124"
    assert out[2]["LATITUDE"] == 'say "hi"' and out[2]["WindEquipmentChangeDate"] == "v124"
    assert (out[3]["STATION"], out[3]["DATE"], out[3]["LATITUDE"], out[3]["LONGITUDE"]) == ("S3", "", "x", None)
    assert out[6]["LATITUDE"] == "LATITUDE"
    assert df.select(matches_lcd_header(F.col("line"))).collect()[5][0] is True
    assert df.select(matches_lcd_header(F.col("line"))).collect()[0][0] is False


def test_file_scan_matches_line_parse(spark, scratch):
    text = "\r\n".join([_line(*LCD_COLUMNS), _line(*(["S", "2023-01-01T00:00:00", "40.10"] + ["1"] * 122)), "", '"T","2023"'])
    with open(f"{scratch}/a.csv", "w", newline="") as fh:
        fh.write(text + "\r\n")
    rows = read_observation_files(spark, scratch).collect()
    assert len(rows) == 3
    assert rows[1]["LATITUDE"] == "40.10"
    assert rows[2]["DATE"] == "2023" and rows[2]["LATITUDE"] is None


def test_line_cut_inside_a_quote(spark):
    # made-up truncated record: the third field opens a quote and the line ends
    df = spark.createDataFrame([(1, '"S","2023-05-26T16:51:00","'), (2, '"S","2023-05-26T16:51:00","ab,c')], "line_no long, line string")
    out = {r["line_no"]: r for r in parse_records(df).collect()}
    assert (out[1]["LATITUDE"], out[1]["LONGITUDE"]) == ("", None)
    assert (out[2]["LATITUDE"], out[2]["LONGITUDE"]) == ("ab,c", None)


def test_strip_line_end(spark):
    lines = {"a\r": "a", "a": "a", "a\rb": "a\rb", '"x\r\ny"\r': '"x\r\ny"', "\r": "", "": ""}
    df = spark.createDataFrame([*((x,) for x in lines), (None,)], "line string")
    assert {r[0]: r[1] for r in df.select("line", strip_line_end(F.col("line"))).collect()} == lines | {None: None}
