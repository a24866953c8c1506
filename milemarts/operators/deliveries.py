"""Events counted once, however often a client or a file load delivered them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarts.operators import fact
from milemarts.operators.activity import deal

EVENT_COLUMNS = ["event_time", "user_id", "event_type", "transaction_category", "miles_amount", "platform", "utm_source", "country"]


def dedup_events(raw: DataFrame) -> DataFrame:
    """The event fact with one row per event, its first landing and its deliveries.

    Raw rows that agree in all event columns are deliveries of one event.
    Different visitors without an id, or without a time, can look alike, so
    such rows must also come from the same line of the same file.
    """
    unsure = F.col("user_id").isNull() | F.col("event_time").isNull()
    placed = raw.withColumn("place", F.when(unsure, F.struct("source_file", "line_no")))
    # Few rows repeat, so they are dealt out before they are counted: a task that reads them would keep nearly all of its own.
    events = deal(placed, "event_time", "user_id", "place").groupBy(*EVENT_COLUMNS, "place").agg(
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("deliveries")
    )
    return fact.clean_events(events, keep=("first_received_at", "deliveries")).drop("dt")
