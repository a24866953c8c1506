"""Reference SQL (DuckDB) for the redemption funnel and channel quality."""

from milemarts.operators.fact_sql import DIM_USERS_SQL, EVENT_CTES

REDEMPTION_FUNNEL_MONTHLY_SQL = EVENT_CTES + """
, e AS (SELECT user_id, event_time_utc AS t, event_date_utc AS d, lower(trim(event_type)) AS kind
        FROM fact WHERE event_time_utc IS NOT NULL AND user_id <> 'null'),
cohort AS (SELECT user_id, CAST(date_trunc('month', min(d)) AS DATE) AS m FROM e GROUP BY 1),
earned AS (SELECT user_id, min(t) AS t FROM e WHERE kind = 'earn' GROUP BY 1),
redeemed AS (SELECT e.user_id, min(e.t) AS t FROM e JOIN earned USING (user_id) WHERE kind = 'redeem' AND e.t >= earned.t GROUP BY 1)
SELECT m AS cohort_month, count(*) AS users, count(earned.t) AS earned_users, count(redeemed.t) AS redeemed_users,
       CAST(median(datediff('day', earned.t, redeemed.t)) AS DOUBLE) AS median_days_to_redeem
FROM cohort LEFT JOIN earned USING (user_id) LEFT JOIN redeemed USING (user_id) GROUP BY m
"""

CHANNEL_QUALITY_SQL = f"""
WITH members AS ({DIM_USERS_SQL}), """ + EVENT_CTES.strip().removeprefix("WITH ") + """
, came AS (SELECT user_id, utm_source, CAST(date_trunc('month', first_event_time) AS DATE) AS m
           FROM members WHERE first_event_time IS NOT NULL),
active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_date_utc) AS DATE) AS m FROM fact WHERE event_date_utc IS NOT NULL),
miles AS (SELECT user_id, sum(miles_amount) FILTER (WHERE miles_amount > 0) AS earned,
                 sum(miles_amount) FILTER (WHERE miles_amount < 0) AS redeemed FROM fact GROUP BY 1),
u AS (SELECT came.utm_source, came.m < (SELECT max(m) FROM active) AS eligible, active.user_id IS NOT NULL AS returned, earned, redeemed
      FROM came LEFT JOIN active ON active.user_id = came.user_id AND active.m = came.m + INTERVAL 1 MONTH
      JOIN miles ON miles.user_id = came.user_id)
SELECT utm_source, count(*) AS users, count(*) FILTER (WHERE eligible) AS eligible_users,
       count(*) FILTER (WHERE eligible AND returned) AS retained_users,
       count(*) FILTER (WHERE eligible AND returned) / nullif(count(*) FILTER (WHERE eligible), 0) AS retention_rate,
       coalesce(sum(earned), 0.0) AS miles_earned, coalesce(sum(redeemed), 0.0) AS miles_redeemed
FROM u GROUP BY 1
"""
