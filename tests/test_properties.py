"""Property tests: column rules against plain-Python definitions on generated text."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from limelight.functions.text import trim_spaces
from limelight.sources.csv_lines import HEADER, classify_lines, good_rows

EDGE = [" ", " ", "　", " ", "\t", "x", "é", ",", '"']


def python_trim(s: str) -> str:
    start, end = 0, len(s)
    while start < end and unicodedata.category(s[start]) == "Zs":
        start += 1
    while end > start and unicodedata.category(s[end - 1]) == "Zs":
        end -= 1
    return s[start:end]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.sampled_from(EDGE), max_size=8), min_size=1, max_size=20))
def test_trim_matches_unicode_space_separators(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(trim_spaces("s")).collect()]
    assert got == [python_trim(t) for t in texts]


def csv_field(value: str | None) -> str:
    # Written the way the exports quote: quotes doubled, quoted when needed.
    if value is None:
        return ""
    if value == "" or any(c in value for c in ',"') or value != value.strip(" "):
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.text(alphabet=st.sampled_from(EDGE), min_size=1, max_size=6),
                          st.one_of(st.none(), st.integers(-5, 5)),
                          st.one_of(st.none(), st.floats(0, 100, allow_nan=False).map(lambda x: round(x, 3)))),
                min_size=1, max_size=10))
def test_csv_lines_round_trip(spark, rows):
    # Made-up people written as export lines, then parsed back.
    lines = [HEADER] + [",".join([csv_field(n), "" if g is None else str(g), "Acting", csv_field(n),
                                  "" if p is None else repr(p)]) for n, g, p in rows]
    df = spark.createDataFrame([(i + 1, "f.csv", i + 1, t) for i, t in enumerate(lines)],
                               "line_id long, file_name string, line_no int, line string")
    got = [(r["name"], r["gender"], r["popularity"]) for r in good_rows(classify_lines(df)).orderBy("line_no").collect()]
    assert got == [(n, g, p) for n, g, p in rows]
