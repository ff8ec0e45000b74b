"""Cross-check SQL (DuckDB dialect) for the data-quality checks."""

from limelight.plans.people_sql import ENRICHED_CTE, STAGED_CTE

NOT_NULL_STAGING_SQL = "WITH " + STAGED_CTE + """
SELECT column_name, person_sk FROM (
    SELECT 'person_sk' AS column_name, person_sk FROM staged WHERE person_sk IS NULL
    UNION ALL SELECT 'person_name', person_sk FROM staged WHERE person_name IS NULL
    UNION ALL SELECT 'original_name', person_sk FROM staged WHERE original_name IS NULL
    UNION ALL SELECT 'gender', person_sk FROM staged WHERE gender IS NULL
    UNION ALL SELECT 'department', person_sk FROM staged WHERE department IS NULL
    UNION ALL SELECT 'popularity_score', person_sk FROM staged WHERE popularity_score IS NULL
)"""

DUPLICATE_RAW_NAMES_SQL = """
SELECT name, count(*) AS n_rows FROM people_raw WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1"""

UNACCEPTED_GENDER_CODES_SQL = """
SELECT gender, count(*) AS n_rows FROM people_raw
WHERE gender IS NOT NULL AND gender NOT IN (SELECT code FROM gender_codes)
GROUP BY gender ORDER BY gender"""

FEED_FRESHNESS_AUG_2026_SQL = """
SELECT max(loaded_at) AS max_loaded_at,
       (epoch(TIMESTAMPTZ '2026-08-01 00:00:00+00') - epoch(max(loaded_at))) / 86400.0 AS age_days,
       CASE WHEN max(loaded_at) IS NULL THEN 'error'
            WHEN (epoch(TIMESTAMPTZ '2026-08-01 00:00:00+00') - epoch(max(loaded_at))) / 86400.0 > 30 THEN 'error'
            WHEN (epoch(TIMESTAMPTZ '2026-08-01 00:00:00+00') - epoch(max(loaded_at))) / 86400.0 > 7 THEN 'warn'
            ELSE 'pass' END AS status
FROM people_feed"""

RANK_BEYOND_DEPARTMENT_SIZE_SQL = "WITH " + ENRICHED_CTE + """
SELECT person_sk, person_name, department, popularity_rank_in_department, department_size
FROM enriched WHERE popularity_rank_in_department > department_size"""

RANK_GAP_SQL = "WITH " + ENRICHED_CTE + """
SELECT 'gap in global ranks' AS failure FROM enriched
HAVING count(*) > 0 AND max(popularity_rank_overall) <> count(*)"""

ROW_COUNT_9980_SQL = "WITH " + ENRICHED_CTE + """
SELECT count(*) AS n_rows, CAST(9980 AS BIGINT) AS expected FROM enriched HAVING count(*) <> 9980"""

DUPLICATE_RAW_ROWS_SQL = """
SELECT name, gender, known_for_department, original_name, popularity, count(*) AS n_copies
FROM people_raw GROUP BY ALL HAVING count(*) > 1"""

INGEST_AUDIT_SQL = """
SELECT gender, count(*) AS n_rows, count(DISTINCT name) AS n_unique_names,
       round(CAST(sum(CAST(popularity AS DECIMAL(38, 9))) AS DOUBLE) / count(popularity) * 100) / 100
           AS avg_popularity
FROM people_raw GROUP BY gender ORDER BY gender NULLS LAST"""

RAW_COLUMN_REPORT_SQL = """
SELECT * FROM (VALUES (1, 'name', 'string'), (2, 'gender', 'int'), (3, 'known_for_department', 'string'),
                      (4, 'original_name', 'string'), (5, 'popularity', 'double')) t(position, column_name, data_type),
     (SELECT count(*) AS n_rows FROM people_raw)"""

# What a table holds after a way through CSV, which cannot tell an empty text from NULL.
RAW_ROWS_WITHOUT_EMPTY_TEXT_SQL = """
SELECT nullif(name, '') AS name, gender, nullif(known_for_department, '') AS known_for_department,
       nullif(original_name, '') AS original_name, popularity
FROM people_raw"""
