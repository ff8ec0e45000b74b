"""Cross-check SQL (DuckDB dialect) for the marts, built on the shared people CTEs."""

from limelight.plans.people_sql import ENRICHED_CTE

_R3 = "round({x} * 1000) / 1000"
_R2 = "round({x} * 100) / 100"


def _mean(col: str) -> str:
    return (f"CASE WHEN count({col}) > 0 THEN "
            + _R3.format(x=f"CAST(sum({col}) AS DOUBLE) / count({col})") + " END")


def _pct(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN " + _R2.format(x=f"100.0 * {part} / {whole}") + " END"


def _segment_stats(by: str, rank: str) -> str:
    return f"""
seg_n AS (
    SELECT {by} AS k, count(popularity_score) AS n FROM enriched GROUP BY {by}
),
seg_median AS (
    SELECT e.{by} AS k,
           CAST(round((min(popularity_score) + max(popularity_score)) * 0.5, 3) AS DECIMAL(10, 3)) AS median_popularity
    FROM enriched e JOIN seg_n s ON e.{by} IS NOT DISTINCT FROM s.k
    WHERE s.n > 0 AND e.{rank} IN (s.n // 2 + 1, (s.n + 1) // 2)
    GROUP BY e.{by}
),
seg AS (
    SELECT
        {by},
        count(*) AS n_people,
        count(*) FILTER (WHERE gender = 'female') AS n_female,
        count(*) FILTER (WHERE gender = 'male') AS n_male,
        count(*) FILTER (WHERE gender = 'non_binary') AS n_non_binary,
        count(*) FILTER (WHERE gender = 'not_specified') AS n_not_specified,
        {_mean("popularity_score")} AS avg_popularity,
        CAST(round(max(popularity_score), 3) AS DECIMAL(10, 3)) AS max_popularity,
        CAST(round(min(popularity_score), 3) AS DECIMAL(10, 3)) AS min_popularity,
        {_R3.format(x="stddev_samp(popularity_score)")} AS stddev_popularity,
        CAST(round(sum(popularity_score), 3) AS DECIMAL(20, 3)) AS sum_popularity,
        count(*) FILTER (WHERE popularity_tier = 'high') AS n_high_tier,
        count(*) FILTER (WHERE popularity_tier = 'medium') AS n_medium_tier,
        count(*) FILTER (WHERE popularity_tier = 'low') AS n_low_tier,
        first(person_name ORDER BY {rank}) AS top_person_name
    FROM enriched
    GROUP BY {by}
),
stats AS (
    SELECT seg.*, m.median_popularity
    FROM seg LEFT JOIN seg_median m ON seg.{by} IS NOT DISTINCT FROM m.k
)"""


def department_stats_cte(enriched: str = ENRICHED_CTE) -> str:
    """CTEs ending in ``department_stats``, over CTE text that ends in ``enriched``."""
    return enriched + "," + _segment_stats("department", "popularity_rank_in_department") + _DEPARTMENT_STATS_TAIL


_DEPARTMENT_STATS_TAIL = f""",
department_stats AS (
    SELECT department, n_people, n_female, n_male, n_non_binary, n_not_specified,
           avg_popularity, median_popularity, max_popularity, min_popularity, stddev_popularity,
           sum_popularity, n_high_tier, n_medium_tier, n_low_tier,
           {_pct("n_female", "n_people")} AS pct_female,
           top_person_name, max_popularity AS top_person_popularity
    FROM stats
)"""

DEPARTMENT_STATS_CTE = department_stats_cte()

DEPARTMENT_STATS_SQL = "WITH " + DEPARTMENT_STATS_CTE + """
SELECT * FROM department_stats ORDER BY n_people DESC, department"""

GENDER_STATS_CTE = ENRICHED_CTE + "," + _segment_stats("gender", "popularity_rank_in_gender") + f""",
gender_stats AS (
    SELECT gender, n_people,
           {_pct("n_people", "sum(n_people) OVER ()")} AS pct_of_total,
           avg_popularity, median_popularity, max_popularity, min_popularity, stddev_popularity,
           sum_popularity, n_high_tier, n_medium_tier, n_low_tier,
           top_person_name, max_popularity AS top_person_popularity
    FROM stats
)"""

GENDER_STATS_SQL = "WITH " + GENDER_STATS_CTE + "\nSELECT * FROM gender_stats"

FACT_PEOPLE_SQL = "WITH " + ENRICHED_CTE + "\nSELECT * FROM enriched"

def top_100_cte(enriched: str = ENRICHED_CTE) -> str:
    """CTEs ending in ``top_100``."""
    return enriched + _TOP_100_TAIL


_TOP_100_TAIL = """,
top_100 AS (
    SELECT popularity_rank_overall AS rank, person_name, department, popularity_score, gender
    FROM enriched WHERE popularity_rank_overall <= 100
)"""

TOP_100_CTE = top_100_cte()

TOP_100_SQL = "WITH " + TOP_100_CTE + "\nSELECT * FROM top_100 ORDER BY rank"

DEPARTMENT_GENDER_MATRIX_SQL = "WITH " + ENRICHED_CTE + f""",
pairs AS (
    SELECT department, gender, count(*) AS n_people, {_mean("popularity_score")} AS avg_popularity
    FROM enriched GROUP BY department, gender
)
SELECT department, gender, n_people, avg_popularity,
       {_pct("n_people", "sum(n_people) OVER (PARTITION BY department)")} AS pct_of_department
FROM pairs"""

def global_kpis_cte(enriched: str = ENRICHED_CTE) -> str:
    """CTEs ending in ``global_kpis``."""
    return enriched + _GLOBAL_KPIS_TAIL


_GLOBAL_KPIS_TAIL = f""",
kpi_parts AS (
    SELECT count(*) AS total_people,
           count(DISTINCT department) AS n_departments,
           {_mean("popularity_score")} AS avg_popularity_score,
           CAST(round(max(popularity_score), 3) AS DECIMAL(10, 3)) AS max_popularity_score,
           count(*) FILTER (WHERE gender = 'female') AS n_female,
           first(person_name ORDER BY popularity_rank_overall) AS top_person_name,
           count(*) FILTER (WHERE popularity_tier = 'high') AS n_high_tier
    FROM enriched
),
global_kpis AS (
    SELECT total_people, n_departments, avg_popularity_score, max_popularity_score,
           {_pct("n_female", "total_people")} AS pct_female, top_person_name, n_high_tier
    FROM kpi_parts
)"""

GLOBAL_KPIS_CTE = global_kpis_cte()

GLOBAL_KPIS_SQL = "WITH " + GLOBAL_KPIS_CTE + "\nSELECT * FROM global_kpis"

DEPARTMENT_SCORE_QUANTILES_SQL = "WITH " + ENRICHED_CTE + """,
ranked AS (
    SELECT department, popularity_score,
           row_number() OVER (PARTITION BY department ORDER BY popularity_score, person_sk) AS pos,
           count(popularity_score) OVER (PARTITION BY department) AS n
    FROM enriched WHERE popularity_score IS NOT NULL
)
SELECT department, max(n) AS n_scores,
       max(popularity_score) FILTER (WHERE pos = ceil(n * 0.10)) AS p10,
       max(popularity_score) FILTER (WHERE pos = ceil(n * 0.25)) AS p25,
       max(popularity_score) FILTER (WHERE pos = ceil(n * 0.50)) AS p50,
       max(popularity_score) FILTER (WHERE pos = ceil(n * 0.75)) AS p75,
       max(popularity_score) FILTER (WHERE pos = ceil(n * 0.90)) AS p90
FROM ranked GROUP BY department ORDER BY department"""

KPI_CUBE_SQL = "WITH " + ENRICHED_CTE + f"""
SELECT department, gender, popularity_tier,
       grouping(department) = 1 AS all_departments, grouping(gender) = 1 AS all_genders, grouping(popularity_tier) = 1 AS all_tiers,
       count(*) AS total_people, count(DISTINCT in_department) AS n_departments,
       {_mean("popularity_score")} AS avg_popularity_score,
       CAST(round(max(popularity_score), 3) AS DECIMAL(10, 3)) AS max_popularity_score,
       {_pct("count(*) FILTER (WHERE in_gender = 'female')", "count(*)")} AS pct_female,
       first(person_name ORDER BY popularity_rank_overall) AS top_person_name,
       count(*) FILTER (WHERE in_tier = 'high') AS n_high_tier
FROM (SELECT *, department AS in_department, gender AS in_gender, popularity_tier AS in_tier FROM enriched)
GROUP BY CUBE (department, gender, popularity_tier)
HAVING count(*) > 0"""
