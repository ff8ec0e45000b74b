"""The staging and enriched people as stored views that hold no rows (Spark SQL).

A view follows the table it reads, so its ranks have to be worked out whenever
it is read. An ordinary global row number would send all rows to one task.
Here the order is cut into ranges: thousands of narrow bands of the score, each
parted at its most frequent score, and the people who share that one by the first
letters of their names. A row's number is its place in its range plus the rows of all
earlier ranges.
"""

from __future__ import annotations

# Rows of a range of the enriched people, which are numbered already.
ROWS_PER_RANGE = 250_000

STAGED_PEOPLE_VIEW = r"""
WITH banded AS (
    -- Bands get wider with the score: about 0.1 % of it each.
    SELECT *, coalesce(-floor(1000 * sign(popularity) * ln(1 + abs(popularity))), 1000000) AS band FROM {source}
), scores AS (
    SELECT band AS s_band, popularity AS score, count(*) AS n FROM banded GROUP BY band, popularity
), frequent AS (
    SELECT s_band, max(struct(n, score)).score AS frequent_score FROM scores GROUP BY s_band
), parted AS (
    SELECT *, CASE WHEN popularity > frequent_score THEN 0 WHEN popularity < frequent_score THEN 2 ELSE 1 END AS side
    FROM banded JOIN frequent ON band = s_band
), ranged AS (
    SELECT *, CASE WHEN side = 1 THEN left(name, 8) ELSE '' END AS letters FROM parted
), sizes AS (
    SELECT band AS b, side AS s, letters AS l, count(*) AS n FROM ranged GROUP BY band, side, letters
), starts AS (
    SELECT b, s, l, sum(n) OVER (ORDER BY b, s, l NULLS LAST) - n AS before FROM sizes
)
SELECT
    before + row_number() OVER (
        PARTITION BY band, side, letters
        ORDER BY popularity DESC NULLS LAST, name NULLS LAST, original_name NULLS LAST, gender NULLS LAST, known_for_department NULLS LAST) AS person_sk,
    regexp_replace(name, r'^\p{Zs}+|\p{Zs}+\z', '') AS person_name,
    regexp_replace(original_name, r'^\p{Zs}+|\p{Zs}+\z', '') AS original_name,
    CASE gender WHEN 0 THEN 'not_specified' WHEN 1 THEN 'female' WHEN 2 THEN 'male' WHEN 3 THEN 'non_binary' END AS gender,
    CAST(gender AS INT) AS gender_code,
    coalesce(known_for_department, 'Unknown') AS department,
    CASE WHEN abs(round(popularity * 10000D, 0) / 10000D) >= 1000000D
         THEN raise_error(concat('score out of range for decimal(10,4): ', CAST(popularity AS STRING)))
         ELSE CAST(round(popularity * 10000D, 0) / 10000D AS DECIMAL(10, 4)) END AS popularity_score,
    name <> original_name AS has_translated_name
FROM ranged JOIN starts ON band = b AND side = s AND letters <=> l
"""

ENRICHED_PEOPLE_VIEW = r"""
WITH people AS (
    SELECT *, (person_sk - 1) DIV {rows_per_range} AS range FROM {source}
), groups AS (
    SELECT range AS g_range, department AS g_department, gender AS g_gender, count(*) AS n, count(popularity_score) AS scored,
           sum(popularity_score) AS total, sum(CAST(popularity_score * popularity_score AS DECIMAL(28, 8))) AS squares
    FROM people GROUP BY range, department, gender
), summed AS (
    SELECT *, sum(n) OVER in_department - sum(n) OVER (PARTITION BY g_department, g_range) AS d_before,
           sum(n) OVER in_gender - sum(n) OVER (PARTITION BY g_gender, g_range) AS g_before,
           sum(n) OVER of_department AS department_size, sum(n) OVER (PARTITION BY g_gender) AS gender_size,
           sum(n) OVER () AS n_people, sum(scored) OVER () AS n_scored,
           sum(scored) OVER of_department AS d_scored, sum(total) OVER of_department AS d_total, sum(squares) OVER of_department AS d_squares
    FROM groups
    WINDOW in_department AS (PARTITION BY g_department ORDER BY g_range), in_gender AS (PARTITION BY g_gender ORDER BY g_range),
           of_department AS (PARTITION BY g_department)
), ties AS (
    SELECT popularity_score AS score, max(person_sk) AS last_sk FROM people WHERE popularity_score IS NOT NULL GROUP BY popularity_score
), placed AS (
    SELECT people.*, department_size, gender_size, n_people,
           d_before + row_number() OVER (PARTITION BY range, department ORDER BY person_sk) AS popularity_rank_in_department,
           g_before + row_number() OVER (PARTITION BY range, gender ORDER BY person_sk) AS popularity_rank_in_gender,
           n_scored - coalesce(last_sk, 0) AS lower,
           CAST(d_total AS DOUBLE) / nullif(CAST(d_scored AS DOUBLE), 0D) AS mean,
           sqrt(CAST(d_squares - d_total / d_scored * d_total AS DOUBLE) / nullif(CAST(d_scored - 1 AS DOUBLE), 0D)) AS deviation
    FROM people
    JOIN summed ON range = g_range AND department = g_department AND gender <=> g_gender
    LEFT JOIN ties ON popularity_score = score
)
SELECT
    person_sk, person_name, original_name, gender, gender_code, department, popularity_score, has_translated_name,
    CASE WHEN popularity_score >= {high}D THEN 'high' WHEN popularity_score >= {medium}D THEN 'medium' ELSE 'low' END AS popularity_tier,
    person_sk AS popularity_rank_overall,
    popularity_rank_in_department,
    popularity_rank_in_gender,
    CAST(CASE WHEN n_people <= 1 THEN 0D ELSE round(lower / CAST(n_people - 1 AS DOUBLE) * 10000D, 0) / 10000D END AS DECIMAL(5, 4)) AS popularity_percentile,
    CAST(CASE WHEN coalesce(deviation, 0D) = 0D THEN 0D
              ELSE round((CAST(popularity_score AS DOUBLE) - mean) / deviation * 10000D, 0) / 10000D END AS DECIMAL(14, 4)) AS popularity_zscore_in_department,
    person_sk <= ceil(CAST(n_people AS DECIMAL(20, 0)) * 0.01BD) AS is_top_1_pct,
    department_size,
    gender_size
FROM placed
"""


def staged_people_view(source: str) -> str:
    """The staging model over the raw table ``source``."""
    return STAGED_PEOPLE_VIEW.replace("{source}", source)


def enriched_people_view(source: str, high: float = 10.0, medium: float = 3.0) -> str:
    """The enriched model over the staging view ``source``."""
    named = {"source": source, "rows_per_range": str(ROWS_PER_RANGE), "high": str(high), "medium": str(medium)}
    text = ENRICHED_PEOPLE_VIEW
    for name, value in named.items():
        text = text.replace("{" + name + "}", value)
    return text
