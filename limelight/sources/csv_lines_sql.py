"""Cross-check SQL (DuckDB dialect) for parsing the CSV export lines.

Quoting is checked with one regular expression and fields are taken apart
with another, exactly like the Spark parser, so the two can be compared line
by line.
"""

_FIELD = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'

PARSED_LINES_CTE = r"""
t AS (
    SELECT line_id, file_name, line_no, line,
           CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
                ELSE regexp_replace(line, '\r$', '') END AS txt
    FROM people_csv
),
c AS (
    SELECT *,
           (line_no = 1 OR txt = '' OR txt = 'name,gender,known_for_department,original_name,popularity') AS skipped,
           regexp_full_match(txt, '""" + _FIELD + "(?:," + _FIELD + r""")*') AS sound
    FROM t
),
f AS (
    SELECT *, CASE WHEN sound AND NOT skipped THEN
        regexp_extract_all(txt || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) END AS fields
    FROM c
),
u AS (
    SELECT *, list_transform(fields, lambda x: CASE WHEN starts_with(x, '"')
                 THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS vals
    FROM f
),
v AS (
    SELECT *, nullif(vals[1], '') AS v0, nullif(vals[2], '') AS v1, nullif(vals[3], '') AS v2,
              nullif(vals[4], '') AS v3, nullif(vals[5], '') AS v4
    FROM u
),
classified AS (
    SELECT *,
        CASE WHEN skipped THEN NULL
             WHEN NOT sound THEN 'bad_quoting'
             WHEN len(fields) <> 5 THEN 'field_count'
             WHEN NOT (v1 IS NULL OR (regexp_full_match(v1, '[+-]?[0-9]+') AND TRY_CAST(v1 AS INTEGER) IS NOT NULL))
                 THEN 'bad_gender'
             WHEN NOT (v4 IS NULL OR regexp_full_match(v4, '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))
                 THEN 'bad_popularity'
        END AS reason
    FROM v
)"""

GOOD_CSV_ROWS_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, line_no, v0 AS name, CAST(v1 AS INTEGER) AS gender, v2 AS known_for_department,
       v3 AS original_name, CAST(v4 AS DOUBLE) AS popularity
FROM classified WHERE NOT skipped AND reason IS NULL"""

BAD_CSV_LINES_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT line_id, file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL"""
