"""Reference SQL (DuckDB) for growth accounting.

Written with set operations on (user, period) where the jobs use one window
pass, so the two formulations check each other.
"""

from milemarts.operators.fact_sql import EVENT_CTES

_WEEK = "CAST(date_trunc('week', event_date_utc) AS DATE)"
_MONTH = "CAST(date_trunc('month', event_date_utc) AS DATE)"


def _base(period: str, step: str, date_range: tuple[str, str] | None, horizon: str | None) -> str:
    """Sets of (user, period): ``expected`` are the active ones moved on by one period."""
    inside = f"event_date_utc BETWEEN DATE '{date_range[0]}' AND DATE '{date_range[1]}'" if date_range else "true"
    limit = f"DATE '{horizon}'" if horizon else "(SELECT max(p) FROM active)"
    return EVENT_CTES + f"""
, seen AS (SELECT DISTINCT user_id, {period} AS p, {inside} AS inside FROM fact WHERE event_date_utc IS NOT NULL),
active AS (SELECT DISTINCT user_id, p FROM seen WHERE inside),
newcomer AS (SELECT user_id, min(p) AS p FROM seen GROUP BY user_id),
expected AS (SELECT user_id, CAST(p + INTERVAL {step} AS DATE) AS p FROM active),
known AS (FROM active EXCEPT FROM newcomer),
status AS (
  SELECT *, 'new' AS user_status FROM (FROM active INTERSECT FROM newcomer)
  UNION ALL SELECT *, 'retained' FROM (FROM known INTERSECT FROM expected)
  UNION ALL SELECT *, 'resurrected' FROM (FROM known EXCEPT FROM expected)
),
churn AS (SELECT *, 'churned' AS user_status FROM (FROM expected EXCEPT FROM active) WHERE p <= {limit}),
tally AS (SELECT p, histogram(user_status) AS h FROM (FROM status UNION ALL FROM churn) GROUP BY p),
growth AS (
  SELECT p, {", ".join(f"CAST(coalesce(h['{s}'], 0) AS BIGINT) AS {s}_user_count" for s in ("new", "retained", "resurrected", "churned"))}
  FROM tally
)
"""


def _growth(period, step, name, date_range=None, horizon=None) -> str:
    return _base(period, step, date_range, horizon) + f"""
SELECT p AS {name}, new_user_count, retained_user_count, resurrected_user_count, churned_user_count,
       strftime(p, '%Y%m%d') AS dt
FROM growth
"""


USER_STATUS_WEEKLY_SQL = _base(_WEEK, "7 DAY", None, None) + "SELECT p AS week_start, user_id, user_status FROM status"
USER_STATUS_MONTHLY_SQL = _base(_MONTH, "1 MONTH", None, None) + "SELECT p AS month_start, user_id, user_status FROM status"
CHURNED_USERS_WEEKLY_SQL = _base(_WEEK, "7 DAY", None, None) + "SELECT p AS week_start, user_id, user_status FROM churn"
CHURNED_USERS_MONTHLY_SQL = _base(_MONTH, "1 MONTH", None, None) + "SELECT p AS month_start, user_id, user_status FROM churn"

GROWTH_ACCOUNTING_WEEKLY_SQL = _growth(_WEEK, "7 DAY", "week_start")
GROWTH_ACCOUNTING_MONTHLY_SQL = _growth(_MONTH, "1 MONTH", "month_start")
GROWTH_ACCOUNTING_WEEKLY_REFERENCE_SQL = _growth(
    _WEEK, "7 DAY", "week_start", ("2025-01-01", "2025-12-31"), "2025-06-02"
)
GROWTH_ACCOUNTING_MONTHLY_REFERENCE_SQL = _growth(
    _MONTH, "1 MONTH", "month_start", ("2025-01-01", "2025-12-31"), "2025-06-01"
)


def _quick_ratio(period, step, name) -> str:
    return _base(period, step, None, None) + f"""
SELECT p AS {name}, new_user_count + resurrected_user_count AS gained, churned_user_count AS lost,
       CASE WHEN churned_user_count = 0 THEN NULL
            ELSE (new_user_count + resurrected_user_count) / churned_user_count END AS quick_ratio
FROM growth
"""


QUICK_RATIO_WEEKLY_SQL = _quick_ratio(_WEEK, "7 DAY", "week_start")
QUICK_RATIO_MONTHLY_SQL = _quick_ratio(_MONTH, "1 MONTH", "month_start")

GROWTH_REPORT_WEEKLY_SQL = _base(_WEEK, "7 DAY", None, None) + """
SELECT p AS week_start, new_user_count, retained_user_count, resurrected_user_count, churned_user_count
FROM growth ORDER BY p DESC
"""
GROWTH_REPORT_MONTHLY_SQL = _base(_MONTH, "1 MONTH", None, None) + """
SELECT p AS month_start, new_user_count, retained_user_count, resurrected_user_count, churned_user_count
FROM growth ORDER BY p DESC
"""
