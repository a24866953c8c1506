"""Sessions per user and day, from the gaps between event times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milemarts.functions.calendar import ntz_micros

#: Minutes without an event after which the next one starts a session.
GAP_MINUTES = 30


def session_activity(fact: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Events, sessions started and their length in seconds per user and day.

    A session ends when the next event comes more than ``gap_minutes`` later;
    it may run across midnight and belongs to the date it starts on. Events
    are first joined into stretches within each day, so a very busy user is
    split over the days, and only the stretches are then put in order per user.
    """
    gap = gap_minutes * 60 * 1_000_000
    at = ntz_micros(F.col("event_time_utc"))
    timed = fact.where(F.col("event_time_utc").isNotNull()).select("event_date_utc", "user_id", at.alias("at"))
    by_day = Window.partitionBy("user_id", "event_date_utc").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(by_day) > gap, F.lit(True))
    ends = F.coalesce(F.lead("at").over(by_day) - F.col("at") > gap, F.lit(True))
    edges = timed.select("*", begins.alias("begins"), ends.alias("ends"), F.row_number().over(by_day).cast("long").alias("n")).where("begins or ends")
    # The end of a stretch is its first event or the next edge.
    edge = F.struct("at", "n")
    end = F.when(F.col("ends"), edge).otherwise(F.lead(edge).over(Window.partitionBy("user_id", "event_date_utc").orderBy("n")))
    stretches = (
        edges.withColumn("end", end)
        .where("begins")
        .select("event_date_utc", "user_id", F.col("at").alias("first"), F.col("end.at").alias("last"), (F.col("end.n") - F.col("n") + 1).alias("events"))
    )
    by_user = Window.partitionBy("user_id").orderBy("first")
    before = F.lag("last").over(by_user)
    starts = F.coalesce(F.col("first") - before > gap, F.lit(True))
    # A stretch that goes on with a session adds its time, and the pause before it, to the date the session started on.
    joined = stretches.select("*", starts.alias("starts"), F.when(starts, F.col("first")).otherwise(before).alias("since"))
    started_on = F.last(F.when(F.col("starts"), F.col("event_date_utc")), ignorenulls=True).over(by_user)
    own = F.struct("event_date_utc", "events", F.col("starts").cast("long").alias("sessions"), F.lit(0).cast("long").alias("micros"))
    length = F.struct(
        F.col("started_on").alias("event_date_utc"), F.lit(0).cast("long").alias("events"), F.lit(0).cast("long").alias("sessions"), (F.col("last") - F.col("since")).alias("micros")
    )
    return (
        joined.withColumn("started_on", started_on)
        .select("user_id", F.inline(F.array(own, length)))
        .groupBy("event_date_utc", "user_id")
        .agg(F.sum("events").alias("events"), F.sum("sessions").alias("sessions"), (F.sum("micros") / F.lit(1e6)).alias("session_seconds"))
    )
