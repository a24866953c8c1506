"""How new users develop: from earning to redeeming, and by acquisition channel.

Both reports first reduce the events to one row per user and day or month,
so the busiest account is split over the calendar before its rows meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarts.functions.cleaning import NULL_LABEL
from milemarts.functions.numeric import exact_sum


def redemption_funnel(fact: DataFrame) -> DataFrame:
    """Per monthly cohort: users, those who earned, those who then redeemed, and the median days between.

    Only a redemption at or after the user's first earning counts. On the day
    of that earning the day's last redemption decides; on later days any does.
    """
    time, kind = F.col("event_time_utc"), F.lower(F.trim("event_type"))
    days = (
        fact.where(time.isNotNull() & (F.col("user_id") != NULL_LABEL))
        .groupBy("user_id", "event_date_utc")
        .agg(F.min(F.when(kind == "earn", time)).alias("earned"), F.max(F.when(kind == "redeem", time)).alias("redeemed"))
    )
    users = (
        days.withColumn("first_earned", F.min("earned").over(Window.partitionBy("user_id")))
        .groupBy("user_id")
        .agg(
            F.trunc(F.min("event_date_utc"), "month").alias("cohort_month"),
            F.to_date(F.min("first_earned")).alias("earn_date"),
            F.min(F.when(F.col("redeemed") >= F.col("first_earned"), F.col("event_date_utc"))).alias("redeem_date"),
        )
    )
    return users.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("earn_date").alias("earned_users"),
        F.count("redeem_date").alias("redeemed_users"),
        F.median(F.datediff("redeem_date", "earn_date")).alias("median_days_to_redeem"),
    )


def _sum_or_zero(amount: Column) -> Column:
    return F.coalesce(exact_sum(amount), F.lit(0.0))


def channel_quality(fact: DataFrame) -> DataFrame:
    """Per acquisition channel: users, next-month retention, and miles earned and redeemed.

    A user's channel is the ``utm_source`` of their first event, with ties
    broken as in the user dimension. Users who joined in the latest active
    month cannot have returned yet and are left out of the retention rate.
    """
    month = F.trunc("event_date_utc", "month")
    miles = F.col("miles_amount")
    first = F.when(F.col("event_time_utc").isNotNull(), F.struct("event_time_utc", "platform", "utm_source", "country"))
    months = (
        fact.where(F.col("user_id") != NULL_LABEL)
        .groupBy("user_id", month.alias("month"))
        .agg(
            F.min(first).alias("first"),
            exact_sum(F.when(miles > 0, miles)).alias("earned"),
            exact_sum(F.when(miles < 0, miles)).alias("redeemed"),
        )
    )
    users = (
        months.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("user_id")
        .agg(
            F.min("first").alias("first"),
            F.min("cohort").alias("cohort"),
            F.max(F.col("month") == F.add_months("cohort", 1)).alias("returned"),
            exact_sum(F.col("earned")).alias("earned"),
            exact_sum(F.col("redeemed")).alias("redeemed"),
        )
        .where(F.col("first").isNotNull())
    )
    eligible = F.col("cohort") < fact.agg(F.max(month)).scalar()
    channels = users.groupBy(F.col("first.utm_source").alias("utm_source")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(eligible).alias("eligible_users"),
        F.count_if(eligible & F.col("returned")).alias("retained_users"),
        _sum_or_zero(F.col("earned")).alias("miles_earned"),
        _sum_or_zero(F.col("redeemed")).alias("miles_redeemed"),
    )
    rate = F.try_divide(F.col("retained_users").cast("double"), F.col("eligible_users").cast("double"))
    return channels.select(
        "utm_source", "users", "eligible_users", "retained_users", rate.alias("retention_rate"), "miles_earned", "miles_redeemed"
    )
