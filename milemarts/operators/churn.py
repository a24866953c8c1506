"""The chance that a month's active users stay away in the next month.

A user's habits up to the end of a month (how many days and events, how
recently, in how many of the months before) are compared with what happened in
the next month. A logistic regression learns this from all earlier months and
scores the users of one month. The fitted model can be saved and applied to
later months.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NO_USER = "null"
#: What the model sees of a user in a month.
HABITS = ["events", "active_days", "days_since_last", "months_before", "share_of_months", "events_before", "was_active_before", "was_active_two_before", "days_since_first"]


def monthly_habits(fact: DataFrame) -> DataFrame:
    """A row per user and active month: user_id, month, the columns of ``HABITS``, and churned.

    Habits use only events up to the end of the month. ``churned`` tells whether
    the user has no event in the following month.
    """
    date = F.col("event_date_utc")
    months = (
        fact.where(date.isNotNull() & (F.col("user_id") != NO_USER))
        .groupBy("user_id", F.trunc(date, "month").alias("month"))
        .agg(F.count("*").alias("n"), F.count_distinct(date).alias("days"), F.min(date).alias("first"), F.max(date).alias("last"))
    )
    own = Window.partitionBy("user_id").orderBy("month")
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    age = F.months_between("month", F.trunc(F.min("first").over(own), "month"))
    earlier = F.count("*").over(before)
    # The two months before, whether or not the user was active in them.
    gap = lambda n: F.coalesce((F.months_between("month", F.lag("month", n).over(own))), F.lit(99))
    size = lambda c: F.log1p(c.cast("double"))
    return months.select(
        "user_id",
        "month",
        size(F.col("n")).alias("events"),
        size(F.col("days")).alias("active_days"),
        size(F.date_diff(F.last_day("month"), "last")).alias("days_since_last"),
        size(earlier).alias("months_before"),
        ((earlier + 1) / (age + 1)).alias("share_of_months"),
        size(F.coalesce(F.sum("n").over(before) / earlier, F.lit(0))).alias("events_before"),
        (gap(1) == 1).cast("double").alias("was_active_before"),
        ((gap(1) == 2) | (gap(2) == 2)).cast("double").alias("was_active_two_before"),
        size(F.date_diff(F.last_day("month"), F.min("first").over(own))).alias("days_since_first"),
        (~F.coalesce(F.lead("month").over(own) == F.add_months("month", 1), F.lit(False))).alias("churned"),
    )


def fit_churn(habits: DataFrame, score_month: Column) -> PipelineModel | None:
    """Learn from the months before ``score_month``; None if there are none."""
    known = habits.where(F.col("month") < score_month).withColumn("label", F.col("churned").cast("double"))
    if known.isEmpty():
        return None
    steps = [
        VectorAssembler(inputCols=HABITS, outputCol="habits"),
        StandardScaler(inputCol="habits", outputCol="scaled", withMean=True),
        LogisticRegression(featuresCol="scaled", labelCol="label", regParam=0.001),
    ]
    return Pipeline(stages=steps).fit(known)


def score_churn(habits: DataFrame, score_month: Column, model: PipelineModel | None) -> DataFrame:
    """The users of ``score_month``: user_id, churn_probability, churned. Without a model every chance is 0.5."""
    users = habits.where(F.col("month") == score_month)
    if model is None:
        return users.select("user_id", F.lit(0.5).alias("churn_probability"), "churned")
    return model.transform(users).select("user_id", vector_to_array("probability")[1].alias("churn_probability"), "churned")
