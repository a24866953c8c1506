"""Mix document sources to target shares of words by Pareto order sampling.

Each source gets a target number of words. A document first gets the whole
copies that its source's rate (target / size) makes certain. The words that
are still missing come from a sample without replacement: each document draws
a random number ``u`` and ranks by Pareto order, the odds of ``u`` divided by
the odds of its inclusion probability, and the lowest ranks are taken until
the source's words are reached. The number of sampled words is thus fixed,
while each document keeps (nearly) its own inclusion probability. Longer
documents get higher odds, since a corpus has too few long contexts.

No source is ever sorted as a whole: ranks are first summed up in a fixed
number of slices per source, and only the slice in which the target is
reached is ordered. Every step is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarts.sources import tables

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is repeated at most this often.
MOST_COPIES = 3
#: A document's inclusion odds follow its words to this power; at 0 all documents of a source have equal odds.
LENGTH_POWER = 0.5
#: Rank slices per source; one of them is ordered, about a thousandth of the source.
SLICES = 1024


def count_words(text: Column) -> Column:
    """Words (runs of anything but ASCII white space) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def random_draw(seed: int, *cols: Column) -> Column:
    """A number between 0 and 1 fixed by the row's content, so that reruns agree."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11).cast("double") + 0.5) / F.lit(float(2**53))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Target words of each source (columns source, source_size, target).

    Sources in code-point order, null last, take the weights in turn and share
    the words of all sources. A target stops at ``most_copies`` times the
    source's size; what is cut off is shared again by weight until no target
    is above its limit. In order of limit per weight, the sources that stop
    come first, so one running sum finds the final share per weight.
    Works on one row per source; further columns of ``sizes`` pass through.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size").cast("double") * most_copies)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum(F.col("source_size").cast("double")).over(Window.partitionBy())
    shared = limited.withColumn(
        "level", (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    ).withColumn("stops", F.col("limit") <= F.col("level") * F.col("weight"))
    # The level at the first source that does not stop holds for all after it; there it is highest.
    level = F.max(F.when(~F.col("stops"), F.col("level"))).over(Window.partitionBy())
    return shared.select(*sizes.columns, F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def _ranked(sized: DataFrame, targets: DataFrame, length_power: float) -> DataFrame:
    """Sized documents with their source's figures, certain copies and Pareto rank."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    joined = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    whole = F.floor(F.col("_rate") + F.lit(1e-12))
    odds = lambda p: p / (1 - p)
    # Relative to the source's mean, so that ranks of all sources spread over the slices alike.
    preference = F.pow(F.col("size") / F.col("mean_size"), F.lit(float(length_power)))
    return (
        joined.withColumn("_rate", rate)
        .withColumn("whole", whole)
        .withColumn("chance", F.greatest(F.lit(0.0), F.col("_rate") - F.col("whole")))
        .withColumn("rank", F.when((F.col("chance") > 0) & (F.col("size") > 0), odds(F.col("draw")) / (preference * odds(F.col("chance")))))
        .withColumn("slice", F.floor(F.lit(SLICES) * (1 - 1 / (1 + F.col("rank")))))
        .drop("_rate", "mean_size")
    )


def _cuts(ranked: DataFrame) -> DataFrame:
    """For each source with words to sample: the slice and the rank up to which documents are taken."""
    wanted = F.first("chance") * F.first("source_size")
    filled = ranked.where(F.col("rank").isNotNull()).groupBy("source", "slice").agg(F.sum("size").alias("words"), wanted.alias("wanted"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    cut = (
        filled.withColumn("after", running)
        .where((F.col("after") >= F.col("wanted")) & (F.col("after") - F.col("words") < F.col("wanted")))
        .select(F.col("source").alias("_source"), F.col("slice").alias("cut_slice"), (F.col("wanted") - F.col("after") + F.col("words")).alias("missing"))
    )
    inside = ranked.join(cut, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("cut_slice")))
    by_rank = inside.groupBy("_source", "cut_slice", "missing", "rank").agg(F.sum("size").alias("words"))
    reached = F.sum("words").over(Window.partitionBy("_source").orderBy("rank"))
    # The document that crosses the target is taken if that ends nearer to it.
    near = by_rank.withColumn("nearer", reached - F.col("words") / 2 <= F.col("missing"))
    return near.groupBy("_source", "cut_slice").agg(F.coalesce(F.max(F.when(F.col("nearer"), F.col("rank"))), F.lit(-1.0)).alias("cut_rank"))


def _measured(documents: DataFrame, seed: int, *keep) -> DataFrame:
    """Source, size in words and random draw of each document, beside the columns in ``keep``.

    Equal rows draw equal numbers and are taken or left together.
    """
    return documents.select(
        *keep,
        F.col("source"),
        count_words(F.col("text")).alias("size"),
        random_draw(seed, F.col("doc_id"), F.col("text")).alias("draw"),
    )


def _source_plan(sized: DataFrame, work_dir: str, length_power: float) -> tuple[DataFrame, DataFrame]:
    """Targets and cuts of the sources, one row each, stored in ``work_dir``.

    Read back, the small tables have known sizes, so Spark broadcasts them
    only while they are small indeed.
    """
    spark = sized.sparkSession
    mean_size = F.avg(F.when(F.col("size") > 0, F.col("size"))).alias("mean_size")
    source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), mean_size)).write.parquet(f"{work_dir}/targets")
    targets = spark.read.parquet(f"{work_dir}/targets")
    _cuts(_ranked(sized, targets, length_power)).write.parquet(f"{work_dir}/cuts")
    return targets, spark.read.parquet(f"{work_dir}/cuts")


def _with_copies(measured: DataFrame, targets: DataFrame, cuts: DataFrame, length_power: float) -> DataFrame:
    """Measured documents with ``source_size``, ``target`` and ``copies``."""
    before_cut = F.col("slice") < F.col("cut_slice")
    in_cut = (F.col("slice") == F.col("cut_slice")) & (F.col("rank") <= F.col("cut_rank"))
    return _ranked(measured, targets, length_power).join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn(
        "copies", F.col("whole") + F.coalesce(before_cut | in_cut, F.lit(False)).cast("long")
    )


def mixed_sizes(documents: DataFrame, seed: int = 0, length_power: float = LENGTH_POWER) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken (words, repeats counted).

    Null texts have size 0; a null source is one source; an empty table gives
    an empty result. The texts are read once.
    """
    spark = documents.sparkSession
    work_dir = tables.fresh_dir(spark, "mixing")
    _measured(documents, seed, "doc_id").write.parquet(f"{work_dir}/sizes")
    sized = spark.read.parquet(f"{work_dir}/sizes")
    return _with_copies(sized, *_source_plan(sized, work_dir, length_power), length_power).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def mix_sources(documents: DataFrame, seed: int = 0, length_power: float = LENGTH_POWER) -> DataFrame:
    """The mixed corpus: the documents' own columns, each row as often as the mix takes it.

    All columns pass through unchanged, whatever their names. Documents
    without words are left out.
    """
    spark = documents.sparkSession
    work_dir = tables.fresh_dir(spark, "mixing")
    _measured(documents, seed).write.parquet(f"{work_dir}/sizes")
    plan = _source_plan(spark.read.parquet(f"{work_dir}/sizes"), work_dir, length_power)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    taken = _with_copies(_measured(documents, seed, row), *plan, length_power).where("copies > 0 and size > 0")
    return taken.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("_row.*")
