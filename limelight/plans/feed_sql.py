"""Cross-check SQL (DuckDB dialect) for the change-feed models, with the registered parameter values."""

from limelight.plans.people_sql import STAGED_CTE

_VALID = """
valid AS (
    SELECT *, lower(regexp_replace(op, '^[\\s\\p{Zs}]+|[\\s\\p{Zs}]+$', '', 'g')) AS op_n
    FROM people_feed
    WHERE observed_at IS NOT NULL
      AND lower(regexp_replace(op, '^[\\s\\p{Zs}]+|[\\s\\p{Zs}]+$', '', 'g')) IN ('upsert', 'delete')
)"""


def _current(as_of: str | None = None) -> str:
    cond = f"WHERE observed_at <= TIMESTAMPTZ '{as_of}'" if as_of else ""
    return _VALID + f""",
latest AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY observed_at DESC, event_id DESC, loaded_at ASC,
        op DESC NULLS LAST, name DESC NULLS LAST, original_name DESC NULLS LAST, gender DESC NULLS LAST,
        known_for_department DESC NULLS LAST, popularity DESC NULLS LAST) AS rn
    FROM valid {cond}
),
current_people AS (
    SELECT person_id, name, original_name, gender, known_for_department, popularity,
           observed_at AS last_observed_at, event_id AS last_event_id
    FROM latest WHERE rn = 1 AND op_n = 'upsert'
)"""


INVALID_FEED_ROWS_SQL = """
SELECT DISTINCT event_id, person_id, loaded_at,
       CASE WHEN observed_at IS NULL THEN 'missing_observed_at' ELSE 'bad_op' END AS reason
FROM people_feed
WHERE NOT (observed_at IS NOT NULL
           AND coalesce(lower(regexp_replace(op, '^[\\s\\p{Zs}]+|[\\s\\p{Zs}]+$', '', 'g')) IN ('upsert', 'delete'), false))"""

CURRENT_PEOPLE_SQL = "WITH " + _current() + "\nSELECT * FROM current_people"

PEOPLE_AS_OF_APRIL_2026_SQL = "WITH " + _current("2026-04-01 00:00:00+00") + "\nSELECT * FROM current_people"

LATE_ARRIVALS_1H_SQL = """
WITH ev AS (
    SELECT event_id, min(observed_at) AS observed_at, min(loaded_at) AS loaded_at
    FROM people_feed WHERE observed_at IS NOT NULL GROUP BY event_id
),
d AS (
    SELECT CAST(timezone('UTC', observed_at) AS DATE) AS observed_date,
           epoch(loaded_at) - epoch(observed_at) AS lag
    FROM ev
)
SELECT observed_date, count(*) AS n_events, count(*) FILTER (WHERE lag > 3600) AS n_late,
       round(100.0 * count(*) FILTER (WHERE lag > 3600) / count(*) * 100) / 100 AS pct_late,
       round(max(lag) / 3600.0 * 1000) / 1000 AS max_lag_hours
FROM d GROUP BY observed_date ORDER BY observed_date"""

TIER_MIGRATIONS_MAR_JUN_2026_SQL = """
WITH """ + _current("2026-03-01 00:00:00+00").replace("current_people AS", "before_people AS").replace(
    "latest AS", "latest_b AS").replace("FROM latest WHERE", "FROM latest_b WHERE") + """,
b AS (SELECT person_id, CASE WHEN CAST(round(popularity * 10000) / 10000 AS DECIMAL(10, 4)) >= 10.0 THEN 'high'
                             WHEN CAST(round(popularity * 10000) / 10000 AS DECIMAL(10, 4)) >= 3.0 THEN 'medium'
                             ELSE 'low' END AS tier FROM before_people),
latest_a AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY observed_at DESC, event_id DESC, loaded_at ASC,
        op DESC NULLS LAST, name DESC NULLS LAST, original_name DESC NULLS LAST, gender DESC NULLS LAST,
        known_for_department DESC NULLS LAST, popularity DESC NULLS LAST) AS rn
    FROM valid WHERE observed_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
),
a AS (SELECT person_id, CASE WHEN CAST(round(popularity * 10000) / 10000 AS DECIMAL(10, 4)) >= 10.0 THEN 'high'
                             WHEN CAST(round(popularity * 10000) / 10000 AS DECIMAL(10, 4)) >= 3.0 THEN 'medium'
                             ELSE 'low' END AS tier FROM latest_a WHERE rn = 1 AND op_n = 'upsert')
SELECT coalesce(b.tier, 'absent') AS tier_before, coalesce(a.tier, 'absent') AS tier_after, count(*) AS n_people
FROM b FULL OUTER JOIN a ON b.person_id = a.person_id
GROUP BY ALL"""

# Events once each: the earliest delivered copy (then the greatest payload).
_DISTINCT_VALID = _VALID + """,
distinct_valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at ASC,
            op DESC NULLS LAST, person_id DESC NULLS LAST, name DESC NULLS LAST, original_name DESC NULLS LAST,
            gender DESC NULLS LAST, known_for_department DESC NULLS LAST, popularity DESC NULLS LAST,
            observed_at DESC NULLS LAST) AS rn
        FROM valid)
    WHERE rn = 1
)"""

PEOPLE_HISTORY_SQL = "WITH " + _DISTINCT_VALID + """,
ordered AS (
    SELECT *,
        lag(op_n) OVER w AS prev_op,
        lag(struct_pack(name, original_name, gender, known_for_department, popularity)) OVER w AS prev_vals,
        struct_pack(name, original_name, gender, known_for_department, popularity) AS vals
    FROM distinct_valid
    WINDOW w AS (PARTITION BY person_id ORDER BY observed_at, event_id)
),
bounds AS (
    SELECT *,
        (op_n = 'upsert' AND (coalesce(prev_op, '') <> 'upsert' OR prev_vals IS DISTINCT FROM vals)) AS opens
    FROM ordered
    WHERE (op_n = 'upsert' AND (coalesce(prev_op, '') <> 'upsert' OR prev_vals IS DISTINCT FROM vals))
       OR (op_n = 'delete' AND prev_op = 'upsert')
),
versions AS (
    SELECT *, lead(observed_at) OVER (PARTITION BY person_id ORDER BY observed_at, event_id) AS valid_to
    FROM bounds
)
SELECT person_id,
       CAST(row_number() OVER (PARTITION BY person_id ORDER BY observed_at, event_id) AS BIGINT) AS version,
       name, original_name, gender, known_for_department, popularity,
       observed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions WHERE opens"""

BRONZE_EVENTS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) AS rn,
           min(loaded_at) OVER (PARTITION BY event_id) AS first_loaded_at,
           count(*) OVER (PARTITION BY event_id) AS n_deliveries
    FROM people_feed
)
SELECT event_id, person_id, op, name, original_name, gender, known_for_department, popularity, observed_at,
       first_loaded_at, n_deliveries
FROM ranked WHERE rn = 1"""

HOURLY_DEPARTMENT_COUNTS_SQL = """
WITH first_copy AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) AS rn FROM people_feed)
    WHERE rn = 1
),
v AS (
    SELECT * FROM first_copy
    WHERE observed_at IS NOT NULL
      AND lower(regexp_replace(op, '^[\\s\\p{Zs}]+|[\\s\\p{Zs}]+$', '', 'g')) = 'upsert'
)
SELECT time_bucket(INTERVAL 1 HOUR, observed_at) AS window_start,
       coalesce(known_for_department, 'Unknown') AS department,
       count(*) AS n_events,
       CASE WHEN count(popularity) > 0 THEN
           round(CAST(sum(CAST(popularity AS DECIMAL(38, 9))) AS DOUBLE) / count(popularity) * 1000) / 1000 END
           AS avg_popularity
FROM v GROUP BY ALL"""


def _current_people_source() -> str:
    # The current people in the raw list's five columns, as CTE text, for the people CTEs.
    return _current() + """,
feed_people AS (
    SELECT name, gender, known_for_department, original_name, popularity FROM current_people
),
"""


def _feed_enriched() -> str:
    from limelight.plans.people_sql import enriched_cte
    return _current_people_source() + enriched_cte("feed_people").lstrip()


def _feed_mart_sql(builder, final: str) -> str:
    return "WITH " + builder(_feed_enriched()) + "\n" + final


def feed_department_stats_sql() -> str:
    from limelight.plans.marts_sql import department_stats_cte
    return _feed_mart_sql(department_stats_cte, "SELECT * FROM department_stats")


def feed_top_100_sql() -> str:
    from limelight.plans.marts_sql import top_100_cte
    return _feed_mart_sql(top_100_cte, "SELECT * FROM top_100")


def feed_global_kpis_sql() -> str:
    from limelight.plans.marts_sql import global_kpis_cte
    return _feed_mart_sql(global_kpis_cte, "SELECT * FROM global_kpis")


FEED_DEPARTMENT_STATS_SQL = feed_department_stats_sql()
FEED_TOP_100_SQL = feed_top_100_sql()
FEED_GLOBAL_KPIS_SQL = feed_global_kpis_sql()

FEED_DAILY_VOLUME_SQL = """
WITH d AS (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS loaded_date, event_id,
           coalesce(observed_at IS NOT NULL
                    AND lower(regexp_replace(op, '^[\\s\\p{Zs}]+|[\\s\\p{Zs}]+$', '', 'g')) IN ('upsert', 'delete'),
                    false) AS valid,
           lower(regexp_replace(op, '^[\\s\\p{Zs}]+|[\\s\\p{Zs}]+$', '', 'g')) AS op_n
    FROM people_feed
)
SELECT loaded_date, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
       count(*) FILTER (WHERE valid AND op_n = 'upsert') AS n_upserts,
       count(*) FILTER (WHERE valid AND op_n = 'delete') AS n_deletes,
       count(*) FILTER (WHERE NOT valid) AS n_invalid
FROM d GROUP BY loaded_date ORDER BY loaded_date"""


PERSON_POPULARITY_SERIES_SQL = "WITH " + _VALID + """,
per_day AS (
    SELECT person_id, CAST(timezone('UTC', observed_at) AS DATE) AS day, observed_at, event_id, op_n, popularity,
           row_number() OVER (PARTITION BY person_id, CAST(timezone('UTC', observed_at) AS DATE)
               ORDER BY observed_at DESC, event_id DESC, loaded_at ASC, op DESC NULLS LAST, name DESC NULLS LAST,
                        original_name DESC NULLS LAST, gender DESC NULLS LAST,
                        known_for_department DESC NULLS LAST, popularity DESC NULLS LAST) AS rn
    FROM valid
),
last_day AS (
    SELECT max(CAST(timezone('UTC', observed_at) AS DATE)) AS d FROM people_feed WHERE observed_at IS NOT NULL
),
grid AS (
    SELECT p.person_id, CAST(g.day AS DATE) AS day
    FROM (SELECT person_id, min(day) AS first_day FROM per_day GROUP BY person_id) p, last_day,
         LATERAL (SELECT unnest(generate_series(p.first_day, last_day.d, INTERVAL 1 DAY)) AS day) g
),
filled AS (
    SELECT g.person_id, g.day,
           last_value(CASE WHEN d.rn = 1 THEN struct_pack(op_n := d.op_n, popularity := d.popularity,
                                                          observed_at := d.observed_at) END IGNORE NULLS)
               OVER (PARTITION BY g.person_id ORDER BY g.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM grid g LEFT JOIN per_day d ON d.person_id = g.person_id AND d.day = g.day AND d.rn = 1
)
SELECT day, person_id, s.popularity AS popularity, s.observed_at AS last_observed_at
FROM filled WHERE s.op_n = 'upsert'"""

NAMESAKES_SQL = "WITH " + _VALID + r""",
events AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) = 1
),
held AS (
    SELECT DISTINCT regexp_replace(name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS person_name, person_id, known_for_department AS department
    FROM events WHERE op_n = 'upsert' AND known_for_department IS NOT NULL
),
people AS (
    SELECT person_name, person_id, count(*) AS n FROM held WHERE person_name <> '' GROUP BY ALL
)
SELECT person_name, count(*) AS n_people,
       (SELECT count(DISTINCT department) FROM held WHERE held.person_name = people.person_name) AS n_departments,
       count(*) FILTER (n > 1) AS n_moved,
       CASE WHEN count(*) = 1 THEN 'move' WHEN count(*) FILTER (n > 1) = 0 THEN 'namesakes' ELSE 'both' END AS kind
FROM people GROUP BY person_name HAVING n_departments > 1"""

TOP_100_HISTORY_SQL = "WITH " + _VALID + """,
per_day AS (
    SELECT person_id, CAST(timezone('UTC', observed_at) AS DATE) AS day, op_n, popularity FROM valid
    QUALIFY row_number() OVER (PARTITION BY person_id, CAST(timezone('UTC', observed_at) AS DATE)
        ORDER BY observed_at DESC, event_id DESC, loaded_at ASC, op DESC NULLS LAST, name DESC NULLS LAST,
                 original_name DESC NULLS LAST, gender DESC NULLS LAST,
                 known_for_department DESC NULLS LAST, popularity DESC NULLS LAST) = 1
),
days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM per_day
),
spans AS (
    SELECT *, lead(day, 1, DATE '9999-12-31') OVER (PARTITION BY person_id ORDER BY day) AS until FROM per_day
),
charts AS (
    SELECT d.day, s.person_id, row_number() OVER (PARTITION BY d.day ORDER BY s.popularity DESC, s.person_id) AS rank
    FROM days d JOIN spans s ON s.day <= d.day AND d.day < s.until
    WHERE s.op_n = 'upsert' AND s.popularity IS NOT NULL
    QUALIFY rank <= 100
),
marked AS (
    SELECT *, min(rank) OVER (PARTITION BY person_id) AS best,
           day - CAST(row_number() OVER (PARTITION BY person_id ORDER BY day) AS INTEGER) AS stay
    FROM charts
),
stays AS (
    SELECT person_id, best, stay, count(*) AS n, count(*) FILTER (WHERE rank = best) AS at_best, min(day) AS first_day, max(day) AS last_day
    FROM marked GROUP BY person_id, best, stay
)
SELECT person_id, sum(n) AS n_days, count(*) AS n_stays, max(n) AS longest_stay, min(best) AS best_rank,
       sum(at_best) AS days_at_best, min(first_day) AS first_day, max(last_day) AS last_day
FROM stays GROUP BY person_id"""

POPULARITY_BREAKOUTS_SQL = "WITH " + _DISTINCT_VALID + """,
updates AS (
    SELECT event_id, person_id, observed_at, popularity, count(*) OVER past AS n_baseline,
           CAST(sum(CAST(popularity AS DECIMAL(38, 12))) OVER past AS DOUBLE) / count(*) OVER past AS baseline_mean
    FROM distinct_valid WHERE op_n = 'upsert' AND popularity IS NOT NULL
    WINDOW past AS (PARTITION BY person_id ORDER BY observed_at
                    RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT *, popularity / baseline_mean AS ratio FROM updates
WHERE n_baseline >= 5 AND baseline_mean > 0 AND popularity > 1.5 * baseline_mean"""


def _comparable(column: str) -> str:
    spaced = f"trim(regexp_replace({column}, '[\\s\\p{{Z}}\\x{{85}}\\x0B]+', ' ', 'g'))"
    return f"nfc_normalize(translate(lower({spaced}), 'ς', 'σ'))"


LIST_MATCHES_SQL = "WITH " + STAGED_CTE + ", " + _current() + f""",
known AS (
    SELECT {_comparable("name")} AS name, {_comparable("original_name")} AS original_name, gender, person_id FROM current_people
),
matches AS (
    SELECT s.person_sk, count(k.person_id) AS n_candidates, min(k.person_id) AS id
    FROM staged s LEFT JOIN known k ON k.name <> '' AND k.original_name <> '' AND k.gender = s.gender_code
        AND k.name = {_comparable("s.person_name")} AND k.original_name = {_comparable("s.original_name")}
    GROUP BY s.person_sk
)
SELECT person_sk, CASE WHEN n_candidates = 1 THEN id END AS person_id, n_candidates,
       CASE n_candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM matches"""
