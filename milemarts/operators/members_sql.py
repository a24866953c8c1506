"""Reference SQL (DuckDB) for the member-registry joins and miles reports."""

from milemarts.operators.fact_sql import EVENT_CTES

UNREGISTERED_EVENT_USERS_SQL = EVENT_CTES + """
SELECT user_id, CAST(count(*) AS BIGINT) AS events, min(event_date_utc) AS first_event_date
FROM fact WHERE user_id <> 'null' AND user_id NOT IN (SELECT user_id FROM member_profiles)
GROUP BY user_id
"""

_LIFETIME = """
, life AS (SELECT user_id, min(event_date_utc) AS first_event_date, max(event_date_utc) AS last_event_date,
                  count(*) AS total_event_count, sum(miles_amount) AS total_miles_amount
           FROM fact GROUP BY user_id),
ml AS (
  SELECT p.user_id, CAST(timezone('UTC', p.signup_time) AS DATE) AS signup_date, p.home_country,
         l.first_event_date, l.last_event_date, CAST(coalesce(l.total_event_count, 0) AS BIGINT) AS total_event_count,
         l.total_miles_amount, coalesce(l.total_event_count, 0) > 0 AS is_active
  FROM member_profiles p LEFT JOIN life l ON l.user_id = p.user_id
)
"""

MEMBER_LIFETIME_SQL = EVENT_CTES + _LIFETIME + "SELECT * FROM ml"

MEMBER_ACTIVATION_MONTHLY_SQL = EVENT_CTES + _LIFETIME + """
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, CAST(count(*) AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS activated,
       count(*) FILTER (WHERE is_active) / count(*) AS activation_rate
FROM ml GROUP BY 1
"""

MAU_BY_MEMBER_SEGMENT_SQL = EVENT_CTES + """
SELECT CAST(date_trunc('month', f.event_date_utc) AS DATE) AS month_start_date, p.sex, p.age_group,
       CAST(count(DISTINCT f.user_id) AS BIGINT) AS mau
FROM fact f JOIN member_profiles p ON p.user_id = f.user_id
WHERE f.event_date_utc IS NOT NULL
GROUP BY 1, 2, 3
"""

MILES_BY_CATEGORY_MONTHLY_SQL = EVENT_CTES + """
SELECT CAST(date_trunc('month', event_date_utc) AS DATE) AS month_start_date, transaction_category,
       CAST(count(*) AS BIGINT) AS events,
       coalesce(sum(miles_amount) FILTER (WHERE miles_amount > 0), 0.0) AS miles_earned,
       coalesce(sum(miles_amount) FILTER (WHERE miles_amount < 0), 0.0) AS miles_redeemed,
       coalesce(sum(miles_amount) FILTER (WHERE miles_amount > 0), 0.0)
         + coalesce(sum(miles_amount) FILTER (WHERE miles_amount < 0), 0.0) AS net_miles
FROM fact WHERE event_date_utc IS NOT NULL GROUP BY 1, 2
"""

TOP_EARNERS_MONTHLY_SQL = EVENT_CTES + """
, um AS (SELECT CAST(date_trunc('month', event_date_utc) AS DATE) AS month_start_date, user_id,
                CAST(sum(CAST(miles_amount AS DECIMAL(24, 6))) AS DOUBLE) AS total_miles_amount
         FROM fact WHERE event_date_utc IS NOT NULL AND user_id <> 'null' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month_start_date
                                   ORDER BY total_miles_amount DESC, user_id COLLATE "C") AS rank
      FROM um WHERE total_miles_amount IS NOT NULL)
SELECT month_start_date, CAST(rank AS BIGINT) AS rank, user_id, total_miles_amount FROM r WHERE rank <= 10
"""

MILES_BALANCE_BY_USER_SQL = EVENT_CTES + """
, ud AS (SELECT user_id, event_date_utc AS d, coalesce(sum(CAST(miles_amount AS DECIMAL(24, 6))), 0) AS net
         FROM fact WHERE event_date_utc IS NOT NULL AND user_id <> 'null' GROUP BY 1, 2),
run AS (SELECT a.user_id, a.d, sum(b.net) AS bal FROM ud a JOIN ud b ON b.user_id = a.user_id AND b.d <= a.d GROUP BY 1, 2),
last AS (SELECT user_id, max(d) AS d FROM ud GROUP BY 1)
SELECT r.user_id,
       CAST(max(CASE WHEN r.d = l.d THEN r.bal END) AS DOUBLE) AS miles_balance,
       CAST(min(r.bal) AS DOUBLE) AS lowest_balance,
       min(CASE WHEN r.bal < 0 THEN r.d END) AS first_negative_date
FROM run r JOIN last l ON l.user_id = r.user_id
GROUP BY r.user_id
"""
