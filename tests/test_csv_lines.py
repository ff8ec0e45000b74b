"""CSV export lines: every line is skipped, good or quarantined with the first rule it breaks."""

from __future__ import annotations

import os

from limelight.sources.csv_lines import HEADER, bad_lines, classify_lines, file_lines, good_rows
from limelight.sources.csv_lines_sql import BAD_CSV_LINES_SQL, GOOD_CSV_ROWS_SQL
from tests.conftest import duck_on
from tests.helpers import assert_same_rows

LINES = "line_id long, file_name string, line_no int, line string"


def _lines(spark, texts, file_name="f.csv"):
    return spark.createDataFrame([(i + 1, file_name, i + 1, t) for i, t in enumerate(texts)], LINES)


def test_rules(spark):
    # Made-up export lines, several deliberately malformed.
    texts = [
        "﻿" + HEADER + "\r",
        'Ada,1,Acting,Adah,1.5\r',
        '"Jo, ""J""",0,Acting,"Jo, ""J""",0\r',
        '" Bo ",,,"",\r',
        "",
        HEADER,
        '"Cy,2,Acting,Cy,1.0',
        '"Cy"x,2,Acting,Cy,1.0',
        "Di,2,Acting,Di",
        "Di,2,Acting,Di,1.0,extra",
        "Ed,F,Acting,Ed,1.0",
        "Ed,1.0,Acting,Ed,1.0",
        "Flo,1,Acting,Flo,n/a",
        "Flo,+1,Acting,Flo,-1.5e3",
        "Gus,99999999999,Acting,Gus,1",
        'Hal "H",2,Art,Hal,.5',
    ]
    c = classify_lines(_lines(spark, texts))
    status = {r["line_no"]: (r["status"], r["reason"]) for r in c.collect()}
    assert status[1] == ("skipped", None) and status[5] == ("skipped", None) and status[6] == ("skipped", None)
    assert status[7] == ("bad", "bad_quoting") and status[8] == ("bad", "bad_quoting")
    assert status[9] == ("bad", "field_count") and status[10] == ("bad", "field_count")
    assert status[11] == ("bad", "bad_gender") and status[12] == ("bad", "bad_gender")
    assert status[13] == ("bad", "bad_popularity")
    assert status[15] == ("bad", "bad_gender")
    good = {r["line_no"]: tuple(r)[2:] for r in good_rows(c).collect()}
    assert good[2] == ("Ada", 1, "Acting", "Adah", 1.5)
    assert good[3] == ('Jo, "J"', 0, "Acting", 'Jo, "J"', 0.0)
    assert good[4] == (" Bo ", None, None, None, None)
    assert good[14] == ("Flo", 1, "Acting", "Flo", -1500.0)
    assert good[16] == ('Hal "H"', 2, "Art", "Hal", 0.5)
    bad = {r["line_no"]: r["line"] for r in bad_lines(c).collect()}
    assert bad[7] == texts[6]
    assert len(good) + len(bad) + 3 == len(texts)


def test_file_lines_numbering(spark):
    files = spark.createDataFrame([("/x/a.csv", "h\r\nl1\r\n\r\nl3\r\n"), ("/x/b.csv", "h\nl1")], "path string, value string")
    got = sorted(tuple(r) for r in file_lines(files).collect())
    assert got == [("a.csv", 1, "h\r"), ("a.csv", 2, "l1\r"), ("a.csv", 3, "\r"), ("a.csv", 4, "l3\r"),
                   ("b.csv", 1, "h"), ("b.csv", 2, "l1")]


def test_matches_cross_check_sql(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_dir, folder)
        lines = spark.read.parquet(os.path.join(path, "people_csv.parquet"))
        con = duck_on(path)
        c = classify_lines(lines)
        assert_same_rows(good_rows(c), con.sql(GOOD_CSV_ROWS_SQL))
        assert_same_rows(bad_lines(c), con.sql(BAD_CSV_LINES_SQL))
        counts = {r["status"]: r["count"] for r in c.groupBy("status").count().collect()}
        assert sum(counts.values()) == lines.count()


def test_very_long_fields_and_lines_parse(spark):
    from limelight.sources.csv_lines import classify_lines
    long_field = '"' + "a" * 200_000 + '",1,Acting,b,2.5'
    lines = spark.createDataFrame([(1, "f", 2, long_field), (2, "f", 3, "," * 200_000)], "line_id long, file_name string, line_no int, line string")
    assert classify_lines(lines).count() == 2
    classify_lines(lines).collect()
