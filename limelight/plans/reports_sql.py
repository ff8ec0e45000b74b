"""Cross-check SQL (DuckDB dialect) for the report datasets, with the registered parameter values."""

from limelight.plans.marts_sql import DEPARTMENT_STATS_CTE, GENDER_STATS_CTE, GLOBAL_KPIS_CTE, TOP_100_CTE
from limelight.plans.people_sql import ENRICHED_CTE, STAGED_CTE

_R = "round({x} * {s}) / {s}"


def _r(x: str, digits: int) -> str:
    return _R.format(x=x, s=10**digits)


def _mean(col: str, digits: int) -> str:
    return f"CASE WHEN count({col}) > 0 THEN " + _r(f"CAST(sum({col}) AS DOUBLE) / count({col})", digits) + " END"


def _pct(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN " + _r(f"100.0 * {part} / {whole}", 2) + " END"


BROWSE_BY_SCORE_SQL = "WITH " + ENRICHED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY popularity_score DESC NULLS LAST, person_sk) AS BIGINT) AS position,
       person_sk, person_name, department, gender, popularity_score, popularity_tier, popularity_rank_overall
FROM enriched
ORDER BY popularity_score DESC NULLS LAST, person_sk
LIMIT 100"""

PERSON_1_VS_DEPARTMENT_SQL = "WITH " + DEPARTMENT_STATS_CTE + """
SELECT e.person_sk, e.person_name, e.department, e.popularity_score,
       d.avg_popularity AS department_avg, d.median_popularity AS department_median,
       round((CAST(e.popularity_score AS DOUBLE) - d.avg_popularity) * 1000) / 1000 AS gap,
       e.popularity_zscore_in_department
FROM enriched e LEFT JOIN department_stats d ON e.department = d.department
WHERE e.person_sk = 1"""

TOP_PERSON_PER_GENDER_SQL = "WITH " + GENDER_STATS_CTE + """
SELECT gender, top_person_name, top_person_popularity FROM gender_stats"""

SENIORITY_COUNTS_SQL = "WITH " + STAGED_CTE + """
SELECT department,
       CASE WHEN popularity_score >= 20 THEN 'A-list' WHEN popularity_score >= 10 THEN 'Star'
            WHEN popularity_score >= 3 THEN 'Established' ELSE 'Rising' END AS seniority,
       count(*) AS n_people
FROM staged GROUP BY ALL"""

UNDERREPRESENTED_SHARE_SQL = "WITH " + STAGED_CTE + f""",
u AS (
    SELECT department, count(*) AS n_people,
           count(*) FILTER (WHERE gender IN ('female', 'non_binary')) AS n_underrepresented
    FROM staged GROUP BY department
)
SELECT department, n_people, n_underrepresented,
       {_pct("n_underrepresented", "n_people")} AS pct_underrepresented
FROM u"""

DEPARTMENT_SECTOR_STATS_SQL = "WITH " + STAGED_CTE + f""",
s AS (
    SELECT coalesce(d.sector, 'unmapped') AS sector, p.*
    FROM staged p LEFT JOIN department_sectors d ON p.department = d.department
)
SELECT sector, count(*) AS n_people, count(DISTINCT department) AS n_departments,
       {_mean("popularity_score", 3)} AS avg_popularity,
       {_pct("count(*) FILTER (WHERE gender = 'female')", "count(*)")} AS pct_female
FROM s GROUP BY sector"""

TOP3_PER_DEPARTMENT_SQL = "WITH " + ENRICHED_CTE + """
SELECT department, popularity_rank_in_department AS rank, person_sk, person_name, popularity_score
FROM enriched WHERE popularity_rank_in_department <= 3"""

TIER_SUMMARY_SQL = "WITH " + ENRICHED_CTE + f""",
t AS (
    SELECT popularity_tier, count(*) AS n_people,
           {_mean("popularity_score", 2)} AS avg_score,
           {_r("CAST(min(popularity_score) AS DOUBLE)", 2)} AS min_score,
           {_r("CAST(max(popularity_score) AS DOUBLE)", 2)} AS max_score
    FROM enriched GROUP BY popularity_tier
)
SELECT popularity_tier, n_people, avg_score, min_score, max_score,
       {_pct("n_people", "sum(n_people) OVER ()")} AS pct_of_total
FROM t
ORDER BY CASE popularity_tier WHEN 'high' THEN 0 WHEN 'medium' THEN 1 ELSE 2 END"""

SCORE_HISTOGRAM_SQL = "WITH " + STAGED_CTE + """,
b AS (
    SELECT CAST(min(popularity_score) * 10000 AS BIGINT) AS lo0, CAST(max(popularity_score) * 10000 AS BIGINT) AS hi0,
           CAST(sum(popularity_score) AS DOUBLE) / count(popularity_score) AS mean_score
    FROM staged WHERE popularity_score IS NOT NULL
),
bb AS (
    SELECT CASE WHEN lo0 = hi0 THEN lo0 - 5000 ELSE lo0 END AS lo,
           CASE WHEN lo0 = hi0 THEN hi0 + 5000 ELSE hi0 END AS hi, mean_score
    FROM b WHERE lo0 IS NOT NULL
),
c AS (
    SELECT least((CAST(s.popularity_score * 10000 AS BIGINT) - lo) * 50 // (hi - lo), 49) AS bin, count(*) AS n
    FROM staged s, bb WHERE s.popularity_score IS NOT NULL GROUP BY 1
)
SELECT CAST(r.bin AS INTEGER) AS bin,
       lo / 10000.0 + r.bin * ((hi - lo) / 10000.0 / 50) AS bin_start,
       lo / 10000.0 + (r.bin + 1) * ((hi - lo) / 10000.0 / 50) AS bin_end,
       coalesce(c.n, 0) AS n_people, mean_score
FROM bb, range(50) r(bin) LEFT JOIN c ON c.bin = r.bin
ORDER BY 1"""

DEPARTMENT_GENDER_PIVOT_SQL = "WITH " + STAGED_CTE + """
SELECT department,
       count(*) FILTER (WHERE gender = 'female') AS female,
       count(*) FILTER (WHERE gender = 'male') AS male,
       count(*) FILTER (WHERE gender = 'non_binary') AS non_binary,
       count(*) FILTER (WHERE gender = 'not_specified') AS not_specified,
       count(*) FILTER (WHERE gender IS NOT NULL) AS total
FROM staged GROUP BY department ORDER BY total DESC, department"""

TRANSLATED_NAME_SHARE_SQL = "WITH " + STAGED_CTE + f"""
SELECT count(*) AS n_people, count(*) FILTER (WHERE has_translated_name) AS n_translated,
       {_pct("count(*) FILTER (WHERE has_translated_name)", "count(*)")} AS pct_translated
FROM staged"""

LEADERBOARD_15_SQL = "WITH " + TOP_100_CTE + """
SELECT rank, person_name, department, popularity_score,
       CASE WHEN person_name IS NOT NULL THEN person_name || ' (' || coalesce(department, '') || ')' END AS label
FROM top_100 WHERE rank <= 15 ORDER BY rank"""

DOMINANT_VS_REST_SQL = "WITH " + DEPARTMENT_STATS_CTE + """
SELECT department, CAST(row_number() OVER (ORDER BY n_people DESC, department) AS BIGINT) AS position,
       n_people, row_number() OVER (ORDER BY n_people DESC, department) = 1 AS is_dominant
FROM department_stats"""

DEPARTMENTS_BY_AVERAGE_SQL = "WITH " + DEPARTMENT_STATS_CTE + """
SELECT department,
       CAST(row_number() OVER (ORDER BY avg_popularity ASC NULLS LAST, department) AS BIGINT) AS position,
       avg_popularity, median_popularity, n_people
FROM department_stats"""

DIVERSITY_RANKING_SQL = "WITH " + DEPARTMENT_STATS_CTE + """
SELECT department,
       CAST(row_number() OVER (ORDER BY pct_female ASC NULLS LAST, department) AS BIGINT) AS position,
       n_people, pct_female,
       CASE WHEN pct_female < 20 THEN 'red' WHEN pct_female < 35 THEN 'orange' ELSE 'green' END AS band
FROM department_stats WHERE n_people >= 5"""

TOP10_WOMEN_AND_MEN_SQL = "WITH " + ENRICHED_CTE + """
SELECT gender, popularity_rank_in_gender AS rank, person_name, department, popularity_score
FROM enriched WHERE gender IN ('female', 'male') AND popularity_rank_in_gender <= 10"""

WOMEN_IN_DIRECTING_TOP10_SQL = "WITH " + ENRICHED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY popularity_score DESC NULLS LAST, person_sk) AS BIGINT) AS position,
       person_sk, person_name, popularity_score, popularity_rank_in_department
FROM enriched WHERE department = 'Directing' AND gender = 'female'
ORDER BY popularity_score DESC NULLS LAST, person_sk LIMIT 10"""

KPIS_LONG_SQL = "WITH " + GLOBAL_KPIS_CTE + """
SELECT 'total_people' AS metric, CAST(total_people AS VARCHAR) AS value FROM global_kpis
UNION ALL SELECT 'n_departments', CAST(n_departments AS VARCHAR) FROM global_kpis
UNION ALL SELECT 'avg_popularity_score', CAST(avg_popularity_score AS VARCHAR) FROM global_kpis
UNION ALL SELECT 'max_popularity_score', CAST(max_popularity_score AS VARCHAR) FROM global_kpis
UNION ALL SELECT 'pct_female', CAST(pct_female AS VARCHAR) FROM global_kpis
UNION ALL SELECT 'top_person_name', top_person_name FROM global_kpis
UNION ALL SELECT 'n_high_tier', CAST(n_high_tier AS VARCHAR) FROM global_kpis"""

FACET_FILTER_SQL = "WITH " + ENRICHED_CTE + """
SELECT person_sk, person_name, department, gender, popularity_tier, popularity_score
FROM enriched
WHERE department IN ('Acting', 'Directing') AND gender IN ('female', 'non_binary')
  AND popularity_score >= 2.0 AND popularity_score <= 20.0"""

SEARCH_NAME_LOQUI_SQL = "WITH " + STAGED_CTE + """
SELECT person_sk, person_name, department, popularity_score
FROM staged WHERE contains(lower(person_name), 'loqui')"""
