"""Reference SQL (DuckDB) for cohorts, retention triangles and their reports.

Every user has a diary: the list of their active periods in order. Its first
entry is the cohort, and a cohort's triangle row is a histogram of how far its
users' entries lie from the first. The jobs use windows and counts instead.
Rates are rounded from the exact decimal expansion of the double (``printf``
with 30 places), independently of the floating-point method the jobs use.
"""

from milemarts.operators.fact_sql import EVENT_CTES

#: Periods between two period starts.
_APART = {"week": "datediff('day', {a}, {b}) // 7", "month": "datediff('month', {a}, {b})"}


def exact_round4(k: str, n: str) -> str:
    """SQL for k / n rounded half away from zero on the double's exact value."""
    s = f"printf('%.30f', CAST({k} AS DOUBLE) / {n})"
    up = f"CASE WHEN substr({s}, 7) >= '5{'0' * 25}' THEN 1 ELSE 0 END"
    return f"(CAST(replace(left({s}, 6), '.', '') AS BIGINT) + {up}) / 10000.0"


def diaries(grain: str, date_range: tuple[str, str] | None = None, key: str = "", condition: str = "true") -> str:
    """CTEs ``diary`` (a row per user) and ``cells`` (a row per cohort and distance).

    Only periods with an event inside ``date_range`` are counted in the cells.
    ``key`` is an aggregate that splits users further, ``condition`` selects events.
    """
    counted = f"event_date_utc BETWEEN DATE '{date_range[0]}' AND DATE '{date_range[1]}'" if date_range else "true"
    split, by = (f"{key} AS split, ", "split, ") if key else ("", "")
    return EVENT_CTES + f"""
, diary AS (
  SELECT user_id, {split}list_sort(list(DISTINCT p)) AS periods, list(DISTINCT p) FILTER (counted) AS shown
  FROM (SELECT *, CAST(date_trunc('{grain}', event_date_utc) AS DATE) AS p, {counted} AS counted FROM fact
        WHERE event_date_utc IS NOT NULL AND {condition})
  GROUP BY user_id
),
cells AS (
  SELECT {by}cohort, n, CAST(cell.key AS BIGINT) AS off, CAST(cell.value AS BIGINT) AS k FROM (
    SELECT {by}periods[1] AS cohort, count(*) AS n,
           unnest(map_entries(list_aggregate(flatten(list([{_APART[grain].format(a="periods[1]", b="x")} for x in shown])), 'histogram'))) AS cell
    FROM diary GROUP BY {by}periods[1])
)
"""


def _triangle(grain: str, date_range=None, shift_text: bool = False) -> str:
    label = "cohort"
    if shift_text:
        label = "strftime(CAST(cohort + INTERVAL 1 MONTH AS DATE), '%Y-%m-%d')"
    return diaries(grain, date_range) + f"""
SELECT {label} AS cohort_{grain}, off AS {grain}_offset, k AS retained_users, n AS cohort_size,
       {exact_round4('k', 'n')} AS retention_rate
FROM cells
"""


def _activity(grain: str) -> str:
    return diaries(grain) + f"""
SELECT user_id, periods[1] AS cohort_{grain}, p AS activity_{grain}, CAST({_APART[grain].format(a="periods[1]", b="p")} AS BIGINT) AS {grain}_offset
FROM (SELECT *, unnest(periods) AS p FROM diary)
"""


USER_COHORTS_WEEKLY_SQL = diaries("week") + "SELECT user_id, periods[1] AS cohort_week FROM diary"
USER_COHORTS_MONTHLY_SQL = diaries("month") + "SELECT user_id, periods[1] AS cohort_month FROM diary"
COHORT_ACTIVITY_WEEKLY_SQL = _activity("week")
COHORT_ACTIVITY_MONTHLY_SQL = _activity("month")
COHORT_SIZES_WEEKLY_SQL = diaries("week") + "SELECT periods[1] AS cohort_week, count(*) AS cohort_size FROM diary GROUP BY ALL"
COHORT_SIZES_MONTHLY_SQL = diaries("month") + "SELECT periods[1] AS cohort_month, count(*) AS cohort_size FROM diary GROUP BY ALL"

RETENTION_TRIANGLE_WEEKLY_SQL = _triangle("week")
RETENTION_TRIANGLE_MONTHLY_SQL = _triangle("month")
RETENTION_TRIANGLE_WEEKLY_REFERENCE_SQL = _triangle("week", ("2025-01-01", "2025-12-31"), shift_text=True)
RETENTION_TRIANGLE_MONTHLY_REFERENCE_SQL = _triangle("month", ("2025-01-01", "2025-12-31"), shift_text=True)

_FIRST_COUNTRY = "first(country ORDER BY event_time_utc, platform, utm_source, country)"
RETENTION_TRIANGLE_BY_COUNTRY_MONTHLY_SQL = diaries("month", key=_FIRST_COUNTRY, condition="user_id <> 'null'") + f"""
SELECT split AS country, cohort AS cohort_month, off AS month_offset, k AS retained_users, n AS cohort_size,
       {exact_round4('k', 'n')} AS retention_rate
FROM cells
"""


def _report(grain: str) -> str:
    return diaries(grain) + f"""
SELECT cohort AS cohort_{grain}, off AS {grain}_offset, k AS retained_users,
       {exact_round4('k', 'n')} AS retention_rate
FROM cells ORDER BY cohort, off
"""


def _pivot(grain: str, offsets: range, display: bool) -> str:
    if display:
        cell = f"format('{{}}% ({{}})', CAST(round_even({exact_round4('k', 'n')} * 100, 0) AS BIGINT), k)"
        fill = "'0% (0)'"
    else:
        cell = exact_round4("k", "n")
        fill = "0.0"
    cols = ", ".join(f'coalesce(max(CASE WHEN off = {o} THEN {cell} END), {fill}) AS "{o}"' for o in offsets)
    return diaries(grain) + f"SELECT cohort AS cohort_{grain}, {cols} FROM cells GROUP BY cohort ORDER BY cohort"


TRIANGLE_REPORT_WEEKLY_SQL = _report("week")
TRIANGLE_REPORT_MONTHLY_SQL = _report("month")
TRIANGLE_PIVOT_WEEKLY_SQL = _pivot("week", range(31), display=False)
TRIANGLE_PIVOT_MONTHLY_SQL = _pivot("month", range(7), display=False)
TRIANGLE_DISPLAY_WEEKLY_SQL = _pivot("week", range(31), display=True)
TRIANGLE_DISPLAY_MONTHLY_SQL = _pivot("month", range(7), display=True)
