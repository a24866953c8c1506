"""Activity joined with the member registry.

Events are reduced to user grain (or user and month) before they meet the
registry, so every join here is between two user-sized tables and shuffles
on user_id; neither side is broadcast, since both grow with the members.
Ids match exactly: case, spaces and Unicode composition matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarts.functions import calendar as cal
from milemarts.functions.cleaning import NULL_LABEL


def unregistered_event_users(fact: DataFrame, profiles: DataFrame) -> DataFrame:
    """Identified users who send events but have no member profile."""
    per_user = (
        fact.where(F.col("user_id") != F.lit(NULL_LABEL))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"), F.min("event_date_utc").alias("first_event_date"))
    )
    return per_user.join(profiles.select("user_id"), "user_id", "left_anti")


def member_lifetime(lifetime: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every member with signup details and lifetime activity (0 when none)."""
    j = profiles.select("user_id", "signup_time", "home_country").join(lifetime, "user_id", "left")
    count = F.coalesce(F.col("total_event_count"), F.lit(0)).cast("long")
    return j.select(
        "user_id",
        cal.utc_date(F.col("signup_time")).alias("signup_date"),
        "home_country",
        "first_event_date",
        "last_event_date",
        count.alias("total_event_count"),
        "total_miles_amount",
        (count > 0).alias("is_active"),
    )


def member_activation(member_lifetime_df: DataFrame) -> DataFrame:
    """Per signup month: members, those ever active, and the share."""
    return (
        member_lifetime_df.groupBy(F.trunc("signup_date", "month").alias("signup_month"))
        .agg(F.count(F.lit(1)).alias("members"), F.count_if("is_active").alias("activated"))
        .withColumn("activation_rate", F.col("activated") / F.col("members"))
    )


def mau_by_member_segment(fact: DataFrame, profiles: DataFrame) -> DataFrame:
    """Monthly active registered members by sex and age group.

    Events are first reduced to distinct (month, user) pairs, then joined to
    the registry; users without a profile and the anonymous user drop out
    in the inner join. NULL sex or age group forms its own group.
    """
    pairs = (
        fact.where(F.col("event_date_utc").isNotNull() & (F.col("user_id") != F.lit(NULL_LABEL)))
        .select(F.trunc("event_date_utc", "month").alias("month_start_date"), "user_id")
        .distinct()
    )
    j = pairs.join(profiles.select("user_id", "sex", "age_group"), "user_id")
    return j.groupBy("month_start_date", "sex", "age_group").agg(F.count(F.lit(1)).alias("mau"))
