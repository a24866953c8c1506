"""Reference SQL (DuckDB) for the stored-table jobs.

Running counts are written as self-joins (every earlier landing day) where
the jobs use windows or stored partitions.
"""

from milemarts.operators import activity_sql, cohorts_sql, fact_sql, growth_sql
from milemarts.operators.fact_sql import EVENT_CTES

INCREMENTAL_REFRESH_SQL = EVENT_CTES + """
, c AS (SELECT dt, CAST(timezone('UTC', received_at) AS DATE) AS b, count(*) AS n FROM raw GROUP BY 1, 2)
SELECT c1.b AS batch_date, c1.dt, CAST(sum(c2.n) AS BIGINT) AS rows_after
FROM c c1 JOIN c c2 ON c2.dt IS NOT DISTINCT FROM c1.dt AND c2.b <= c1.b
GROUP BY c1.b, c1.dt
"""

LIFETIME_SNAPSHOT_CHAIN_SQL = EVENT_CTES + """
, rd AS (SELECT coalesce(user_id, 'null') AS user_id, CAST(timezone('UTC', received_at) AS DATE) AS b FROM raw),
days AS (SELECT DISTINCT CAST(timezone('UTC', received_at) AS DATE) AS d FROM miles_events),
firsts AS (SELECT user_id, min(b) AS fb FROM rd GROUP BY 1),
per_day AS (SELECT b, count(*) AS n, count(DISTINCT user_id) AS changed FROM rd GROUP BY b)
SELECT days.d AS snapshot_date,
       CAST((SELECT count(*) FROM firsts WHERE fb <= days.d) AS BIGINT) AS users,
       CAST(coalesce((SELECT sum(n) FROM per_day WHERE b <= days.d), 0) AS BIGINT) AS total_events,
       CAST(coalesce((SELECT changed FROM per_day WHERE b = days.d), 0) AS BIGINT) AS users_changed
FROM days
"""

_COUNTS = [
    ("raw_events_d", fact_sql.LOAD_RAW_EVENTS_SQL),
    ("dim_users", fact_sql.DIM_USERS_SQL),
    ("fct_events_d", fact_sql.FCT_EVENTS_SQL),
    ("s_active_users_d", activity_sql.ACTIVE_USERS_DAILY_SQL),
    ("s_active_users_w", activity_sql.ACTIVE_USERS_WEEKLY_SQL),
    ("s_active_users_m", activity_sql.ACTIVE_USERS_MONTHLY_SQL),
    ("s_user_total_activity_d", activity_sql.USER_LIFETIME_SQL),
    ("s_user_activity_w", activity_sql.USER_ACTIVITY_WEEKLY_SQL),
    ("s_user_activity_m", activity_sql.USER_ACTIVITY_MONTHLY_SQL),
    ("s_user_retention_w", growth_sql.GROWTH_ACCOUNTING_WEEKLY_SQL),
    ("s_user_retention_m", growth_sql.GROWTH_ACCOUNTING_MONTHLY_SQL),
    ("s_user_retention_triangle_w", cohorts_sql.RETENTION_TRIANGLE_WEEKLY_SQL),
    ("s_user_retention_triangle_m", cohorts_sql.RETENTION_TRIANGLE_MONTHLY_SQL),
]

BUILD_MARTS_SQL = " UNION ALL ".join(
    [f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in _COUNTS]
    + [
        "SELECT 'dim_date', CAST(coalesce(datediff('day', min(event_date_utc), max(event_date_utc)) + 1, 0) AS BIGINT) "
        f"FROM ({fact_sql.FCT_EVENTS_SQL})"
    ]
)
