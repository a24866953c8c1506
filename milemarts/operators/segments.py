"""Groups of users by how recently, how often and for how many miles they are active.

The three numbers are put on a logarithmic scale, standardised and divided by
k-means. Scaling and centres are one fitted model, which can be saved so that
later users are placed in the same segments.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_USER = "null"
MEASURES = ["recency_days", "total_event_count", "total_miles_amount"]
#: K-means ends in a division that small moves cannot better; the best of this many is taken.
STARTS = 8
#: Users per task while fitting.
USERS_PER_TASK = 1_000_000


def user_measures(lifetime: DataFrame) -> DataFrame:
    """user_id and ``MEASURES`` of the identified users with a dated event, from their lifetime summaries."""
    dated = lifetime.where(F.col("last_event_date").isNotNull() & (F.col("user_id") != NO_USER))
    latest = dated.agg(F.max("last_event_date")).scalar()
    return dated.select("user_id", F.date_diff(latest, "last_event_date").cast("long").alias("recency_days"), *MEASURES[1:])


def _logarithmic(users: DataFrame) -> DataFrame:
    value = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return users.withColumns({f"log_{c}": F.signum(value(c)) * F.log1p(F.abs(value(c))) for c in MEASURES})


def fit_segments(users: DataFrame, k: int = 5) -> PipelineModel | None:
    """Scaling and centres for ``k`` segments; None without users.

    Users are dealt to tasks by their id and sorted, so that equal input gives
    equal segments.
    """
    n_users = users.count()
    if not n_users:
        return None
    dealt = _logarithmic(users).repartition(1 + n_users // USERS_PER_TASK, "user_id").sortWithinPartitions("user_id")
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in MEASURES], outputCol="measures")
    scaling = Pipeline(stages=[assembler, StandardScaler(inputCol="measures", outputCol="position", withMean=True)]).fit(dealt)
    positions = scaling.transform(dealt).select("position").persist()
    fits = [KMeans(k=k, featuresCol="position", predictionCol="cluster", seed=seed, maxIter=300, tol=1e-7).fit(positions) for seed in range(STARTS)]
    positions.unpersist()
    return PipelineModel([*scaling.stages, min(fits, key=lambda m: m.summary.trainingCost)])


def segment_order(users: DataFrame, model: PipelineModel) -> DataFrame:
    """The segment number of each cluster, by falling mean number of events: one row per segment."""
    means = model.transform(_logarithmic(users)).groupBy("cluster").agg(F.avg("total_event_count").alias("mean_event_count"), F.count("*").alias("users"))
    number = F.row_number().over(Window.orderBy(F.desc("mean_event_count"), "cluster")).cast("long")
    return means.withColumn("segment", number)


def place_users(users: DataFrame, model: PipelineModel, order: DataFrame) -> DataFrame:
    """user_id, ``MEASURES`` and the segment whose centre is nearest."""
    return model.transform(_logarithmic(users)).join(order.select("cluster", "segment"), "cluster").select("user_id", *MEASURES, "segment")
