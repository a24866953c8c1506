"""Reference SQL (DuckDB) for the segment choices and active-user series."""

from milemarts.operators.activity_sql import (
    ACTIVE_USERS_DAILY_SQL,
    ACTIVE_USERS_MONTHLY_SQL,
    ACTIVE_USERS_WEEKLY_SQL,
)

SEGMENT_OPTIONS_SQL = f"""
SELECT DISTINCT 'country' AS dimension, country AS value FROM ({ACTIVE_USERS_DAILY_SQL})
UNION
SELECT DISTINCT 'transaction_category', transaction_category FROM ({ACTIVE_USERS_DAILY_SQL})
ORDER BY dimension COLLATE "C", value COLLATE "C"
"""

DAU_SERIES_SQL = f"""
SELECT event_date_utc AS activity_date, dau FROM ({ACTIVE_USERS_DAILY_SQL})
WHERE country = 'all' AND transaction_category = 'all'
ORDER BY activity_date NULLS LAST
"""

WAU_SERIES_SQL = f"""
SELECT week_start_date, week || '(' || strftime(week_start_date, '%Y-%m-%d') || ')' AS week_label, wau
FROM ({ACTIVE_USERS_WEEKLY_SQL})
WHERE country = 'all' AND transaction_category = 'all'
ORDER BY week_start_date
"""

MAU_SERIES_SQL = f"""
SELECT month, mau FROM ({ACTIVE_USERS_MONTHLY_SQL})
WHERE country = 'all' AND transaction_category = 'all'
ORDER BY month_start_date
"""
