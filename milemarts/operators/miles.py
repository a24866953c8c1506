"""Miles flows, per-user distributions and top earners by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milemarts.functions.cleaning import NULL_LABEL
from milemarts.functions.numeric import exact_sum

# Accuracy of the percentile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def miles_by_category(fact: DataFrame) -> DataFrame:
    """Events, miles earned (positive), redeemed (negative) and net per month and category."""
    a = F.col("miles_amount")
    agg = (
        fact.where(F.col("event_date_utc").isNotNull())
        .groupBy(F.trunc("event_date_utc", "month").alias("month_start_date"), "transaction_category")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)).alias("miles_earned"),
            F.coalesce(F.sum(F.when(a < 0, a)), F.lit(0.0)).alias("miles_redeemed"),
        )
    )
    return agg.withColumn("net_miles", F.col("miles_earned") + F.col("miles_redeemed"))


def user_miles_quantiles(monthly_activity: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-user monthly miles.

    ``percentile_approx`` keeps a mergeable sketch per month, so a month is
    never gathered into one task; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("total_miles_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = (
        monthly_activity.where(F.col("total_miles_amount").isNotNull())
        .groupBy("month_start_date")
        .agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
    )
    return agg.select(
        "month_start_date",
        "users",
        F.col("_q")[0].alias("p50_miles"),
        F.col("_q")[1].alias("p90_miles"),
        F.col("_q")[2].alias("p99_miles"),
    )


def top_earners(monthly_activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the largest miles total in each month.

    Ranked by total descending, ties by user_id ascending. The rank filter
    lets Spark cut each month to its top ``k`` inside every task before the
    shuffle (a partial window group limit), so a month's users are never
    gathered into one task.
    """
    w = Window.partitionBy("month_start_date").orderBy(F.col("total_miles_amount").desc(), F.col("user_id").asc())
    ranked = (
        monthly_activity.where(F.col("total_miles_amount").isNotNull() & (F.col("user_id") != F.lit(NULL_LABEL)))
        .select("month_start_date", "user_id", "total_miles_amount")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )
    return ranked.select("month_start_date", F.col("rank").cast("long").alias("rank"), "user_id", "total_miles_amount")


def miles_balance(fact: DataFrame) -> DataFrame:
    """Each identified member's miles balance over time.

    Signed amounts of timed events are netted per user and day first (a
    map-side aggregation, so the busiest account becomes one row per day),
    then a running sum over each user's days gives the end-of-day balance.
    Output per user: the final balance, the lowest end-of-day balance and
    the first day it ended below zero (NULL if never). Days whose amounts
    are all NULL add nothing. Sums are exact decimals, so a balance that
    returns to zero is exactly zero and the sign test does not depend on
    summation order.
    """
    daily = (
        fact.where(F.col("event_date_utc").isNotNull() & (F.col("user_id") != F.lit(NULL_LABEL)))
        .groupBy("user_id", "event_date_utc")
        .agg(F.coalesce(exact_sum(F.col("miles_amount")), F.lit(0.0)).alias("_net"))
    )
    upto = Window.partitionBy("user_id").orderBy("event_date_utc").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.withColumn("_balance", exact_sum(F.col("_net"), upto))
    return running.groupBy("user_id").agg(
        F.max_by("_balance", "event_date_utc").alias("miles_balance"),
        F.min("_balance").alias("lowest_balance"),
        F.min(F.when(F.col("_balance") < 0, F.col("event_date_utc"))).alias("first_negative_date"),
    )


def outstanding_miles(events: DataFrame) -> DataFrame:
    """Miles earned and not yet spent, by the month they were earned.

    ``events`` holds each event once. All of a user's spending, whenever it
    happened, uses up their earnings month by month from the oldest, undated
    ones last; spending beyond all earnings is dropped. Amounts are first
    totalled per user and month. With the spending put before the months, a
    running sum tells what is owed up to each month, and the month itself
    holds at most its own earnings of that.
    """
    miles = F.col("miles_amount")
    spent = miles < 0
    totals = (
        events.where(miles.isNotNull() & (miles != 0) & (F.col("user_id") != NULL_LABEL))
        .groupBy("user_id", spent.alias("spent"), F.when(~spent, F.trunc("event_date_utc", "month")).alias("earn_month"))
        .agg(exact_sum(miles).alias("miles"))
    )
    oldest_first = Window.partitionBy("user_id").orderBy(F.desc("spent"), F.asc_nulls_last("earn_month"))
    owed = exact_sum(F.col("miles"), oldest_first.rowsBetween(Window.unboundedPreceding, 0))
    left = totals.withColumn("left", F.greatest(F.lit(0.0), F.least("miles", owed))).where(~F.col("spent"))
    return left.groupBy("earn_month").agg(
        exact_sum(F.col("miles")).alias("miles_earned"),
        exact_sum(F.col("left")).alias("outstanding_miles"),
        F.count_if(F.col("left") > 0).alias("holders"),
    )
