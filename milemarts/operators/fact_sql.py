"""Reference SQL (DuckDB) for loading, the fact and the dimensions.

Each constant states what a job returns as plain SQL over the input tables
registered as views under their own names (``miles_events``,
``member_profiles``, ``landing_files``). The tests run both and compare.
The SQL is written independently of the Spark code: joins where the jobs
use windows, integer arithmetic where they use floating point.
"""

# The missing-value tokens, as an SQL list.
_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_AMOUNT_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _unmissing(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


# Common table expressions: landed text with missing tokens as NULL
# (``txt``), the typed raw table (``raw``), quarantined records
# (``quarantine``) and the cleaned fact (``fact``).
EVENT_CTES = f"""
WITH txt AS (
  SELECT {", ".join(_unmissing(c) for c in ("event_time", "user_id", "event_type", "transaction_category", "miles_amount", "platform", "utm_source", "country"))},
         received_at, source_file, line_no,
         event_time AS landed_event_time
  FROM miles_events
),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time, '{_TIME_RE}')
              THEN try_cast(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS parsed_time
  FROM txt
),
raw AS (
  SELECT parsed_time AS event_time, user_id, event_type, transaction_category,
         CASE WHEN regexp_full_match(miles_amount, '{_AMOUNT_RE}') THEN CAST(miles_amount AS DOUBLE) END AS miles_amount,
         platform, utm_source, country, received_at, source_file, line_no,
         (SELECT max(received_at) FROM miles_events) AS etl_at_utc,
         strftime(CAST(parsed_time AS DATE), '%Y%m%d') AS dt
  FROM typed
  WHERE event_time IS NULL OR parsed_time IS NOT NULL
),
fact AS (
  SELECT CAST(event_time AS DATE) AS event_date_utc,
         event_time AS event_time_utc,
         coalesce(user_id, 'null') AS user_id,
         coalesce(event_type, 'null') AS event_type,
         coalesce(transaction_category, 'null') AS transaction_category,
         miles_amount,
         coalesce(platform, 'null') AS platform,
         coalesce(utm_source, 'null') AS utm_source,
         coalesce(country, 'null') AS country,
         dt
  FROM raw
)
"""

LOAD_RAW_EVENTS_SQL = EVENT_CTES + "SELECT * FROM raw"

QUARANTINE_BAD_EVENTS_SQL = EVENT_CTES + """
SELECT m.*, 'invalid_event_time' AS reason
FROM miles_events m
WHERE NOT (m.event_time IS NULL OR m.event_time IN (""" + _TOKENS + """))
  AND (NOT regexp_full_match(m.event_time, '""" + _TIME_RE + """')
       OR try_cast(replace(m.event_time, 'T', ' ') AS TIMESTAMP) IS NULL)
"""

FCT_EVENTS_SQL = EVENT_CTES + "SELECT * FROM fact"

DISTINCT_USERS_SQL = EVENT_CTES + "SELECT DISTINCT user_id FROM raw WHERE user_id IS NOT NULL"

DIM_USERS_SQL = EVENT_CTES + """
, ranked AS (
  SELECT user_id, coalesce(platform, 'null') AS platform, coalesce(utm_source, 'null') AS utm_source,
         coalesce(country, 'null') AS country, event_time,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY event_time,
                                     coalesce(platform, 'null') COLLATE "C",
                                     coalesce(utm_source, 'null') COLLATE "C",
                                     coalesce(country, 'null') COLLATE "C") AS rn
  FROM raw WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
span AS (
  SELECT user_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time
  FROM raw WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT s.user_id, r.platform, r.utm_source, r.country, s.first_event_time, s.last_event_time
FROM span s LEFT JOIN ranked r ON r.user_id = s.user_id AND r.rn = 1
"""

FIRST_LAST_EVENT_SQL = EVENT_CTES + """
, timed AS (SELECT * FROM fact WHERE event_time_utc IS NOT NULL),
f AS (
  SELECT user_id, event_time_utc, event_type, miles_amount,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time_utc,
             event_type COLLATE "C", transaction_category COLLATE "C", platform COLLATE "C",
             utm_source COLLATE "C", country COLLATE "C", miles_amount NULLS LAST) AS rn
  FROM timed
),
l AS (
  SELECT user_id, event_time_utc, event_type, miles_amount,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time_utc DESC,
             event_type COLLATE "C", transaction_category COLLATE "C", platform COLLATE "C",
             utm_source COLLATE "C", country COLLATE "C", miles_amount NULLS LAST) AS rn
  FROM timed
)
SELECT f.user_id,
       f.event_time_utc AS first_event_time, f.event_type AS first_event_type, f.miles_amount AS first_miles_amount,
       l.event_time_utc AS last_event_time, l.event_type AS last_event_type, l.miles_amount AS last_miles_amount
FROM f JOIN l ON f.user_id = l.user_id AND l.rn = 1
WHERE f.rn = 1
"""

DIM_DATE_SQL = EVENT_CTES + """
, span AS (SELECT min(event_date_utc) AS lo, max(event_date_utc) AS hi FROM fact),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span WHERE lo IS NOT NULL)
SELECT d AS base_date, strftime(d, '%Y%m%d') AS yyyymmdd, dayname(d) AS day_name,
       CAST(date_trunc('week', d) AS DATE) AS week_start_date,
       CAST(date_trunc('week', d) + INTERVAL 6 DAY AS DATE) AS week_end_date,
       'W' || CAST(weekofyear(d) AS VARCHAR) AS week,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date, strftime(d, '%Y-%m') AS month,
       CAST(date_trunc('quarter', d) AS DATE) AS quarter_start_date, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter,
       CAST(date_trunc('year', d) AS DATE) AS year_start
FROM days
"""
