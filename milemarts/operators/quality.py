"""Data-quality checks on landed records and the file manifest.

Each check is one aggregation over the landed records. A record is
identified by (source_file, line_no): two landed rows equal there are equal
in every column, so duplicates are counted on that key rather than by
shuffling whole rows. File-level checks aggregate the records to one row
per file before meeting the manifest, so the join is file-sized, not
record-sized.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarts.functions import calendar as cal
from milemarts.functions import cleaning as cl

RECORD_KEY = ("source_file", "line_no")
_LATE_AFTER_MICROS = 24 * 3600 * 1_000_000


def duplicate_records(landed: DataFrame) -> DataFrame:
    """Records occurring more than once, with how many copies landed."""
    return (
        landed.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("received_at"))
        .where(F.col("copies") > 1)
        .select("source_file", "line_no", "received_at", "copies")
    )


def event_quality_report(
    landed: DataFrame,
    landing_files: DataFrame,
    missing_tokens: Iterable[str] = cl.MISSING_TOKENS,
) -> DataFrame:
    """Thirteen (check, column_name, records) counts, zeros included.

    One aggregation reduces the records to one row per file with every
    flag counted; the manifest join happens at that file grain, and a
    final one-row aggregation totals the counts. Duplicates are rows minus
    distinct (file, line) keys, since a key identifies one record. The keys
    are counted apart, so that no task holds the flags of every record.
    """
    tokens = tuple(missing_tokens)
    text = cl.EVENT_TEXT_COLUMNS
    event_time = F.col("event_time")
    valid_time = cl.parse_event_time(event_time)
    late = valid_time.isNotNull() & (
        cal.instant_micros(F.col("received_at")) - cal.ntz_micros(valid_time) > _LATE_AFTER_MICROS
    )
    flags = {f"m_{c}": cl.is_missing(F.col(c), tokens) for c in text}
    flags["invalid_time"] = cl.is_invalid_event_time(event_time, tokens)
    flags["invalid_amount"] = cl.is_invalid_amount(F.col("miles_amount"), tokens)
    flags["late"] = late
    per_file = landed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(v).alias(k) for k, v in flags.items()],
    )
    listed = landing_files.select(F.col("file_name").alias("source_file"), F.lit(True).alias("listed")).distinct()
    lines = landed.where(F.col("line_no").isNotNull()).select(*RECORD_KEY).distinct().agg(F.count(F.lit(1))).scalar()
    joined = per_file.join(listed, "source_file", "left")
    totals = joined.agg(
        *[F.sum(k).alias(k) for k in flags],
        (F.sum("rows") - lines).alias("duplicate"),
        F.sum(F.when(F.col("listed").isNull(), F.col("rows")).otherwise(0)).alias("unlisted"),
    )
    entries = [("missing", c, f"m_{c}") for c in text] + [
        ("invalid_time", "event_time", "invalid_time"),
        ("invalid_amount", "miles_amount", "invalid_amount"),
        ("duplicate_record", "all", "duplicate"),
        ("late_record", "received_at", "late"),
        ("unlisted_file", "source_file", "unlisted"),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(check).alias("check"), F.lit(col).alias("column_name"), F.coalesce(F.col(src), F.lit(0)).cast("long").alias("records"))
            for check, col, src in entries
        ]
    )
    return totals.select(F.inline(rows))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per event date: records, those landed from the second day on, max delay.

    A record is late when it landed at or after midnight UTC starting the
    second day after its event date; the delay is in hours, both times UTC.
    """
    t = F.col("event_time")
    received = cal.instant_micros(F.col("received_at"))
    d = F.to_date(t)
    cutoff = cal.date_micros(F.date_add(d, 2))
    delay_hours = (received - cal.ntz_micros(t)) / F.lit(3_600_000_000.0)
    return (
        raw.where(t.isNotNull())
        .groupBy(d.alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(received >= cutoff).alias("late_records"),
            F.max(delay_hours).alias("max_delay_hours"),
        )
    )


def batch_partition_impact(raw: DataFrame) -> DataFrame:
    """Records per (landing day, event-date partition) a refresh must touch."""
    return raw.groupBy(cal.utc_date(F.col("received_at")).alias("batch_date"), "dt").agg(
        F.count(F.lit(1)).alias("records")
    )


def landing_file_audit(landed: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Reconcile the manifest with the landed records, one row per file.

    Status, first match wins: unlisted, missing, duplicated, short, excess,
    ok. The records are reduced to one row per file before the full outer
    join with the manifest.
    """
    delivered = landed.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("delivered_rows"), F.count_distinct("line_no").alias("distinct_lines")
    )
    manifest = landing_files.select("file_name", "declared_rows", F.lit(True).alias("_listed"))
    j = manifest.join(delivered, "file_name", "full_outer")
    delivered_rows = F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("long")
    distinct_lines = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(delivered_rows == 0, "missing")
        .when(delivered_rows > distinct_lines, "duplicated")
        .when(distinct_lines < F.col("declared_rows"), "short")
        .when(distinct_lines > F.col("declared_rows"), "excess")
        .otherwise("ok")
    )
    return j.select(
        "file_name",
        "declared_rows",
        delivered_rows.alias("delivered_rows"),
        distinct_lines.alias("distinct_lines"),
        status.alias("status"),
    )
