"""Reference SQL (DuckDB) for the data-quality checks.

Duplicates are counted over all eleven columns here, not on the record key
the jobs use, so the check also confirms that the key identifies a record.
"""

from milemarts.operators.fact_sql import _AMOUNT_RE, _TIME_RE, _TOKENS, EVENT_CTES

_TEXT = ("event_time", "user_id", "event_type", "transaction_category", "miles_amount", "platform", "utm_source", "country")


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


_VALID_TIME = f"(regexp_full_match(event_time, '{_TIME_RE}') AND try_cast(replace(event_time, 'T', ' ') AS TIMESTAMP) IS NOT NULL)"

EVENT_QUALITY_REPORT_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        [f"SELECT 'missing' AS \"check\", '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS records FROM miles_events" for c in _TEXT]
        + [
            f"SELECT 'invalid_time', 'event_time', CAST(count(*) FILTER (WHERE NOT {_missing('event_time')} AND NOT {_VALID_TIME}) AS BIGINT) FROM miles_events",
            f"SELECT 'invalid_amount', 'miles_amount', CAST(count(*) FILTER (WHERE NOT {_missing('miles_amount')} AND NOT regexp_full_match(miles_amount, '{_AMOUNT_RE}')) AS BIGINT) FROM miles_events",
            "SELECT 'duplicate_record', 'all', CAST((SELECT count(*) FROM miles_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM miles_events)) AS BIGINT)",
            f"SELECT 'late_record', 'received_at', CAST(count(*) FILTER (WHERE {_VALID_TIME} AND timezone('UTC', received_at) > try_cast(replace(event_time, 'T', ' ') AS TIMESTAMP) + INTERVAL 24 HOUR) AS BIGINT) FROM miles_events",
            "SELECT 'unlisted_file', 'source_file', CAST(count(*) FILTER (WHERE source_file NOT IN (SELECT file_name FROM landing_files)) AS BIGINT) FROM miles_events",
        ]
    )
    + ")"
)

DUPLICATE_RECORDS_SQL = """
SELECT source_file, line_no, received_at, CAST(count(*) AS BIGINT) AS copies
FROM miles_events GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(_TEXT + ("received_at", "source_file", "line_no")))

LATE_ARRIVALS_SQL = EVENT_CTES + """
SELECT CAST(event_time AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE timezone('UTC', received_at) >= CAST(CAST(event_time AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)) AS BIGINT) AS late_records,
       max(epoch_us(timezone('UTC', received_at)) - epoch_us(event_time)) / 3600000000.0 AS max_delay_hours
FROM raw WHERE event_time IS NOT NULL GROUP BY 1
"""

BATCH_PARTITION_IMPACT_SQL = EVENT_CTES + """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS batch_date, dt, CAST(count(*) AS BIGINT) AS records
FROM raw GROUP BY 1, 2
"""

LANDING_FILE_AUDIT_SQL = """
WITH d AS (SELECT source_file, count(*) AS delivered, count(DISTINCT line_no) AS lines FROM miles_events GROUP BY 1),
names AS (SELECT file_name FROM landing_files UNION SELECT source_file FROM miles_events)
SELECT n.file_name, m.declared_rows,
       CAST(coalesce(d.delivered, 0) AS BIGINT) AS delivered_rows,
       CAST(coalesce(d.lines, 0) AS BIGINT) AS distinct_lines,
       CASE WHEN m.file_name IS NULL THEN 'unlisted'
            WHEN coalesce(d.delivered, 0) = 0 THEN 'missing'
            WHEN d.delivered > d.lines THEN 'duplicated'
            WHEN d.lines < m.declared_rows THEN 'short'
            WHEN d.lines > m.declared_rows THEN 'excess'
            ELSE 'ok' END AS status
FROM names n LEFT JOIN landing_files m ON m.file_name = n.file_name
LEFT JOIN d ON d.source_file = n.file_name
"""
