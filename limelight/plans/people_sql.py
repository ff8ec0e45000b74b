"""Cross-check SQL (DuckDB dialect) for the people models, used as an independent check.

Each constant is a complete query over tables registered under their own
names (``people_raw``, ``gender_codes`` and so on). The CTE texts are shared
by the mart and report checks.
"""

# Staging: trimmed names, decoded gender, filled department, fixed-point score,
# translation flag and the surrogate key.
_STAGED_TEMPLATE = r"""
staged AS (
    SELECT
        CAST(row_number() OVER (
            ORDER BY popularity DESC NULLS LAST, name ASC NULLS LAST, original_name ASC NULLS LAST,
                     gender ASC NULLS LAST, known_for_department ASC NULLS LAST) AS BIGINT) AS person_sk,
        regexp_replace(name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS person_name,
        regexp_replace(original_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS original_name,
        CASE gender WHEN 0 THEN 'not_specified' WHEN 1 THEN 'female' WHEN 2 THEN 'male'
                    WHEN 3 THEN 'non_binary' END AS gender,
        CAST(gender AS INTEGER) AS gender_code,
        coalesce(known_for_department, 'Unknown') AS department,
        CAST(round(popularity * 10000) / 10000 AS DECIMAL(10, 4)) AS popularity_score,
        name <> original_name AS has_translated_name
    FROM {source}
)"""

# Enrichment over ``staged``.
_ENRICHED_TEMPLATE = r""",
enriched AS (
    SELECT
        s.*,
        CASE WHEN popularity_score >= 10.0 THEN 'high' WHEN popularity_score >= 3.0 THEN 'medium'
             ELSE 'low' END AS popularity_tier,
        person_sk AS popularity_rank_overall,
        CAST(row_number() OVER (PARTITION BY department
             ORDER BY popularity_score DESC NULLS LAST, person_sk) AS BIGINT) AS popularity_rank_in_department,
        CAST(row_number() OVER (PARTITION BY gender
             ORDER BY popularity_score DESC NULLS LAST, person_sk) AS BIGINT) AS popularity_rank_in_gender,
        CAST(round(percent_rank() OVER (ORDER BY popularity_score ASC NULLS LAST) * 10000) / 10000
             AS DECIMAL(5, 4)) AS popularity_percentile,
        CAST(CASE
            WHEN coalesce(stddev_samp(popularity_score) OVER (PARTITION BY department), 0) = 0 THEN 0
            WHEN popularity_score IS NULL THEN NULL
            ELSE round((CAST(popularity_score AS DOUBLE)
                        - CAST(sum(popularity_score) OVER (PARTITION BY department) AS DOUBLE)
                          / count(popularity_score) OVER (PARTITION BY department))
                       / stddev_samp(popularity_score) OVER (PARTITION BY department) * 10000) / 10000
        END AS DECIMAL(14, 4)) AS popularity_zscore_in_department,
        person_sk <= ceil(count(*) OVER () * 0.01) AS is_top_1_pct,
        count(*) OVER (PARTITION BY department) AS department_size,
        count(*) OVER (PARTITION BY gender) AS gender_size
    FROM staged s
)"""



def staged_cte(source: str = "people_raw") -> str:
    """The ``staged`` CTE over a relation with the raw list's five columns."""
    return _STAGED_TEMPLATE.replace("{source}", source)


def enriched_cte(source: str = "people_raw") -> str:
    """The ``staged`` and ``enriched`` CTEs over a relation with the raw list's five columns."""
    return staged_cte(source) + _ENRICHED_TEMPLATE


STAGED_CTE = staged_cte()
ENRICHED_CTE = enriched_cte()

STAGED_PEOPLE_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM staged"

ENRICHED_PEOPLE_SQL = "WITH " + ENRICHED_CTE + "\nSELECT * FROM enriched"
