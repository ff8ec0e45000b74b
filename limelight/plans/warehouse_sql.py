"""Cross-check SQL (DuckDB dialect) for the quality suite, the mart exports and the full refresh."""

from limelight.plans.marts_sql import _TOP_100_TAIL, department_stats_cte
from limelight.plans.people_sql import enriched_cte
from limelight.sources.csv_lines_sql import PARSED_LINES_CTE


def _marts_cte(source: str = "people_raw") -> str:
    # enriched, department_stats and top_100 over a relation with the raw list's five columns.
    return department_stats_cte(enriched_cte(source)) + _TOP_100_TAIL


def _mart_counts(source: str) -> str:
    return f"""
    SELECT 'fct_people' AS mart, count(*) AS n_rows FROM enriched
    UNION ALL SELECT 'dim_department_stats', count(*) FROM department_stats
    UNION ALL SELECT 'dim_gender_stats', count(*) FROM (SELECT gender FROM enriched GROUP BY gender)
    UNION ALL SELECT 'mart_top_100', count(*) FROM top_100
    UNION ALL SELECT 'mart_department_gender_matrix', count(*) FROM (SELECT department, gender FROM enriched GROUP BY ALL)
    UNION ALL SELECT 'mart_global_kpis', 1"""


QUALITY_REPORT_SQL = "WITH " + _marts_cte() + """,
checks AS (
    SELECT 'raw_name_not_null' AS check_name, count(*) FILTER (WHERE name IS NULL) AS n, 'warn' AS on_fail
    FROM people_raw
    UNION ALL SELECT 'raw_popularity_not_null', count(*) FILTER (WHERE popularity IS NULL), 'warn' FROM people_raw
    UNION ALL SELECT 'raw_gender_accepted', count(DISTINCT gender), 'warn' FROM people_raw
        WHERE gender IS NOT NULL AND gender NOT IN (SELECT code FROM gender_codes)
    UNION ALL SELECT 'stg_person_sk_unique', count(*), 'fail' FROM (
        SELECT person_sk FROM enriched WHERE person_sk IS NOT NULL GROUP BY person_sk HAVING count(*) > 1)
    UNION ALL SELECT 'stg_person_sk_not_null', count(*) FILTER (WHERE person_sk IS NULL), 'fail' FROM enriched
    UNION ALL SELECT 'stg_department_not_null', count(*) FILTER (WHERE department IS NULL), 'fail' FROM enriched
    UNION ALL SELECT 'stg_popularity_tier_accepted',
        count(*) FILTER (WHERE popularity_tier IS NULL OR popularity_tier NOT IN ('high', 'medium', 'low')), 'fail'
        FROM enriched
    UNION ALL SELECT 'rank_within_department_size',
        count(*) FILTER (WHERE popularity_rank_in_department > department_size), 'fail' FROM enriched
    UNION ALL SELECT 'ranks_contiguous',
        CASE WHEN count(*) > 0 AND max(popularity_rank_overall) <> count(*) THEN 1 ELSE 0 END, 'fail' FROM enriched
    UNION ALL SELECT 'fct_row_count',
        CASE WHEN (SELECT count(*) FROM enriched) <> (SELECT count(*) FROM people_raw) THEN 1 ELSE 0 END, 'fail'
    UNION ALL SELECT 'dim_department_unique', count(*), 'fail' FROM (
        SELECT department FROM department_stats WHERE department IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'top_100_rank_unique', count(*), 'fail' FROM (
        SELECT rank FROM top_100 WHERE rank IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
)
SELECT check_name, CAST(n AS BIGINT) AS n_failures, CASE WHEN n = 0 THEN 'pass' ELSE on_fail END AS status
FROM checks"""

EXPORT_ROW_COUNTS_SQL = "WITH " + _marts_cte() + "\n" + _mart_counts("people_raw")

REFRESH_ROW_COUNTS_SQL = "WITH " + PARSED_LINES_CTE + """,
csv_raw AS (
    SELECT v0 AS name, CAST(v1 AS INTEGER) AS gender, v2 AS known_for_department, v3 AS original_name,
           CAST(v4 AS DOUBLE) AS popularity
    FROM classified WHERE NOT skipped AND reason IS NULL
),
""" + _marts_cte("csv_raw").lstrip() + """,
mart_counts AS (""" + _mart_counts("csv_raw") + """
)
SELECT 'raw.popular_people' AS table_name, count(*) AS n_rows FROM csv_raw
UNION ALL SELECT 'marts.' || mart, n_rows FROM mart_counts
UNION ALL SELECT 'raw.popular_people_quarantine', count(*) FROM classified WHERE reason IS NOT NULL"""
