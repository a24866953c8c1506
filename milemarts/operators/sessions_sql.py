"""Reference SQL (DuckDB) for sessions, from each event's distance to the one before."""

from milemarts.operators.fact_sql import EVENT_CTES

SESSION_ACTIVITY_DAILY_SQL = EVENT_CTES + """
, timed AS (SELECT event_date_utc, user_id, event_time_utc AS t,
                   row_number() OVER (PARTITION BY user_id ORDER BY event_time_utc) AS n
            FROM fact WHERE event_time_utc IS NOT NULL),
marked AS (SELECT a.*, b.t IS NULL OR epoch_us(a.t) - epoch_us(b.t) > 1800000000 AS opens
           FROM timed a LEFT JOIN timed b ON b.user_id = a.user_id AND b.n = a.n - 1),
numbered AS (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY user_id ORDER BY n) AS s FROM marked),
lengths AS (SELECT user_id, s, (epoch_us(max(t)) - epoch_us(min(t))) / 1e6 AS seconds FROM numbered GROUP BY 1, 2)
SELECT event_date_utc, user_id, count(*) AS events, CAST(count(*) FILTER (WHERE opens) AS BIGINT) AS sessions,
       CAST(coalesce(sum(seconds) FILTER (WHERE opens), 0) AS DOUBLE) AS session_seconds
FROM numbered JOIN lengths USING (user_id, s) GROUP BY 1, 2
"""
