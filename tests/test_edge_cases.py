"""Input edge cases and stored tables without rows. All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from milemarts.functions import cleaning
from milemarts.functions.numeric import exact_sum
from milemarts.operators import activity
from milemarts.operators import fact as facts
from milemarts.sources import tables


def test_line_feed_after_a_value_is_invalid(spark):
    row = spark.createDataFrame([("2025-03-01 10:00:00\n", "5\n")], "t string, a string")
    assert tuple(row.select(cleaning.parse_event_time(F.col("t")), cleaning.parse_amount(F.col("a"))).first()) == (None, None)


def test_sums_do_not_depend_on_order(spark):
    rows = spark.createDataFrame([("b", 0.1), ("b", 0.2), ("a", 0.3), ("c", None), ("d", 1e30), ("d", 1.0)], "u string, x double")
    sums = {r["u"]: r["s"] for r in rows.groupBy("u").agg(exact_sum(F.col("x")).alias("s")).collect()}
    assert sums == {"a": 0.3, "b": 0.3, "c": None, "d": 1e30}


def test_empty_partitioned_table_reads_back(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.write_table(spark.createDataFrame([], "x long, dt string"), path, partition_by="dt")
    back = tables.read_table(spark, path)
    assert dict(back.dtypes) == {"x": "bigint", "dt": "string"} and back.count() == 0
    assert tables.read_if_exists(spark, str(tmp_path / "none")) is None


def test_csv_files_with_different_headers_are_rejected(spark, tmp_path):
    names = list(cleaning.EVENT_TEXT_COLUMNS)
    for i, header in enumerate((names, names[::-1])):
        (tmp_path / f"{i}.csv").write_text(",".join(header) + "\n" + ",".join("abcdefgh") + "\n")
    with pytest.raises(Exception, match="(?i)header"):
        tables.read_events_csv(spark, str(tmp_path)).collect()


def test_date_dimension(spark):
    days = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2025, 1, 2),)], "event_date_utc date")
    rows = facts.date_dimension_for(days).collect()
    assert len(rows) == 4


@pytest.mark.parametrize("grain", ["day", "week", "month"])
def test_one_segment_equals_its_rows_in_the_mart(spark, grain):
    rows = [(dt.date(2025, 1, d), u, c, k) for d, u, c, k in ((1, "a", "SG", "x"), (1, "b", "SG", "y"), (9, "a", "MY", "x"), (9, "a", "SG", "x"))]
    fact = spark.createDataFrame(rows, "event_date_utc date, user_id string, country string, transaction_category string")
    mart = activity.active_users(fact, grain)
    for country, category in (("all", "all"), ("SG", "all"), ("SG", "x")):
        one = activity.segment_active_users(fact, grain, country, category).select(mart.columns)
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, mart.where((F.col("country") == country) & (F.col("transaction_category") == category)).collect()))


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        tables.shared_root(Session())
