"""Reference SQL (DuckDB) for events counted once and the miles still owed."""

from milemarts.operators.fact_sql import EVENT_CTES

_EVENT = "event_time, user_id, event_type, transaction_category, miles_amount, platform, utm_source, country"

_ONCE = EVENT_CTES + f"""
, once AS (
  SELECT {_EVENT}, min(received_at) AS first_received_at, count(*) AS deliveries
  FROM raw WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY {_EVENT}
  UNION ALL
  SELECT {_EVENT}, min(received_at), count(*)
  FROM raw WHERE user_id IS NULL OR event_time IS NULL GROUP BY {_EVENT}, source_file, line_no)
"""

DEDUP_EVENTS_SQL = _ONCE + """
SELECT CAST(event_time AS DATE) AS event_date_utc, event_time AS event_time_utc, coalesce(user_id, 'null') AS user_id,
       coalesce(event_type, 'null') AS event_type, coalesce(transaction_category, 'null') AS transaction_category,
       miles_amount, coalesce(platform, 'null') AS platform, coalesce(utm_source, 'null') AS utm_source,
       coalesce(country, 'null') AS country, first_received_at, deliveries
FROM once
"""

# What is left of a month's credits is the growth of the balance above zero
# when that month is added to the earlier ones.
OUTSTANDING_MILES_BY_MONTH_SQL = _ONCE + """
, amounts AS (SELECT user_id, CAST(date_trunc('month', event_time) AS DATE) AS m, CAST(miles_amount AS DECIMAL(30, 6)) AS a
              FROM once WHERE miles_amount IS NOT NULL AND user_id IS NOT NULL),
credits AS (SELECT user_id, m, coalesce(m, DATE '9999-01-01') AS k, sum(a) AS earned FROM amounts WHERE a > 0 GROUP BY 1, 2),
spent AS (SELECT user_id, sum(a) AS s FROM amounts WHERE a < 0 GROUP BY 1),
upto AS (SELECT c.user_id, c.m, c.earned, sum(b.earned) + coalesce(any_value(s), 0) AS owed
         FROM credits c JOIN credits b ON b.user_id = c.user_id AND b.k <= c.k
         LEFT JOIN spent ON spent.user_id = c.user_id GROUP BY 1, 2, 3),
remains AS (SELECT m, earned, greatest(owed, 0) - greatest(owed - earned, 0) AS rest FROM upto)
SELECT m AS earn_month, CAST(sum(earned) AS DOUBLE) AS miles_earned, CAST(sum(rest) AS DOUBLE) AS outstanding_miles,
       count(*) FILTER (WHERE rest > 0) AS holders
FROM remains GROUP BY m
"""
