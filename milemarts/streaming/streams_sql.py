"""Reference SQL (DuckDB) for the streaming daily active users with a lateness limit."""

from milemarts.operators.fact_sql import EVENT_CTES

STREAM_ACTIVE_USERS_DAILY_SQL = EVENT_CTES + """
, r AS (
  SELECT CAST(event_time AS DATE) AS d, coalesce(user_id, 'null') AS u,
         timezone('UTC', received_at) < CAST(CAST(event_time AS DATE) + INTERVAL 2 DAY AS TIMESTAMP) AS on_time
  FROM raw WHERE event_time IS NOT NULL
)
SELECT d AS event_date,
       CAST(count(DISTINCT u) FILTER (WHERE on_time) AS BIGINT) AS dau,
       CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS dropped_records
FROM r GROUP BY d
"""
