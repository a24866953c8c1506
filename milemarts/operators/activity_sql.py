"""Reference SQL (DuckDB) for active users and per-user activity.

Segments are written as four plain GROUP BYs joined with UNION ALL rather
than grouping sets, so the check does not share the jobs' formulation.
"""

from milemarts.operators.fact_sql import EVENT_CTES


def _active_users(
    period_expr: str, period_cols: str, count_name: str, where: str, dims: tuple[str, str] = ("transaction_category", "country")
) -> str:
    d1, d2 = dims
    parts = []
    for a, b in (("'all'", d2), (d1, "'all'"), (d1, d2), ("'all'", "'all'")):
        group = ", ".join(["p"] + [c for c in (a, b) if not c.startswith("'")])
        parts.append(
            f"SELECT p, {a} AS {d1}, {b} AS {d2}, "
            f"CAST(count(DISTINCT user_id) AS BIGINT) AS {count_name} FROM ev GROUP BY {group}"
        )
    return (
        EVENT_CTES
        + f", ev AS (SELECT {period_expr} AS p, * FROM fact {where}), seg AS ("
        + " UNION ALL ".join(parts)
        + f") SELECT {period_cols}, {d1}, {d2}, {count_name}, strftime(p, '%Y%m%d') AS dt FROM seg"
    )


ACTIVE_USERS_DAILY_SQL = _active_users("event_date_utc", "p AS event_date_utc", "dau", "")
ACTIVE_USERS_BY_PLATFORM_DAILY_SQL = _active_users(
    "event_date_utc", "p AS event_date_utc", "dau", "", dims=("platform", "country")
)
ACTIVE_USERS_WEEKLY_SQL = _active_users(
    "CAST(date_trunc('week', event_date_utc) AS DATE)",
    "p AS week_start_date, 'W' || CAST(weekofyear(p) AS VARCHAR) AS week",
    "wau",
    "WHERE event_date_utc IS NOT NULL",
)
ACTIVE_USERS_MONTHLY_SQL = _active_users(
    "CAST(date_trunc('month', event_date_utc) AS DATE)",
    "p AS month_start_date, strftime(p, '%Y-%m') AS month",
    "mau",
    "WHERE event_date_utc IS NOT NULL",
)

USER_LIFETIME_SQL = EVENT_CTES + """
SELECT user_id, min(event_date_utc) AS first_event_date, max(event_date_utc) AS last_event_date,
       CAST(count(*) AS BIGINT) AS total_event_count, sum(miles_amount) AS total_miles_amount
FROM fact GROUP BY user_id
"""


def _user_activity(period_expr: str, period_cols: str) -> str:
    return EVENT_CTES + f"""
, ev AS (SELECT {period_expr} AS p, * FROM fact WHERE event_date_utc IS NOT NULL)
SELECT {period_cols}, user_id, CAST(count(*) AS BIGINT) AS total_event_count,
       sum(miles_amount) AS total_miles_amount, strftime(p, '%Y%m%d') AS dt
FROM ev GROUP BY p, user_id
"""


USER_ACTIVITY_WEEKLY_SQL = _user_activity(
    "CAST(date_trunc('week', event_date_utc) AS DATE)",
    "p AS week_start_date, 'W' || CAST(weekofyear(p) AS VARCHAR) AS week",
)
USER_ACTIVITY_MONTHLY_SQL = _user_activity(
    "CAST(date_trunc('month', event_date_utc) AS DATE)", "p AS month_start_date, strftime(p, '%Y-%m') AS month"
)

STICKINESS_DAILY_SQL = EVENT_CTES + """
, d AS (SELECT event_date_utc, count(DISTINCT user_id) AS dau FROM fact
        WHERE event_date_utc IS NOT NULL GROUP BY 1),
m AS (SELECT date_trunc('month', event_date_utc) AS m, count(DISTINCT user_id) AS mau FROM fact
      WHERE event_date_utc IS NOT NULL GROUP BY 1)
SELECT d.event_date_utc, CAST(dau AS BIGINT) AS dau, CAST(mau AS BIGINT) AS mau, dau / mau AS stickiness
FROM d JOIN m ON date_trunc('month', d.event_date_utc) = m.m
"""

#: Every window looks at its own days' events again.
ACTIVE_USERS_ANY_RANGE_SQL = EVENT_CTES + """
, seen AS (SELECT DISTINCT event_date_utc AS d, transaction_category AS c, country AS n, user_id FROM fact WHERE event_date_utc IS NOT NULL),
ends AS (SELECT w, d AS last_day FROM (SELECT DISTINCT d FROM seen), (VALUES (7), (28)) AS lengths(w)),
inside AS (SELECT w, last_day, c, n, user_id FROM ends JOIN seen ON d BETWEEN last_day - CAST(w - 1 AS INTEGER) AND last_day)
SELECT CAST(w AS BIGINT) AS window_days, last_day AS event_date_utc,
       CASE WHEN grouping(c) = 1 THEN 'all' ELSE c END AS transaction_category,
       CASE WHEN grouping(n) = 1 THEN 'all' ELSE n END AS country,
       count(DISTINCT user_id) AS active_users
FROM inside GROUP BY GROUPING SETS ((w, last_day), (w, last_day, c), (w, last_day, n), (w, last_day, c, n))
"""
