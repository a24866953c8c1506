"""Cleaning, parsing, calendar and rounding expressions on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from milemarts.functions import calendar as cal
from milemarts.functions import cleaning as cl
from milemarts.functions import numeric as num


def test_missing_tokens_are_exact(spark):
    values = ["", "NA", "na", " NA", "None", "<NA>", "SG", None, "null", "Null", "#N/A N/A", "nan", "NaN "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.m for r in df.select(cl.is_missing(F.col("v")).alias("m")).collect()]
    assert got == [True, True, False, False, True, True, False, True, True, False, True, True, False]


def test_event_time_validity(spark):
    cases = {
        "2025-03-01 10:15:00": dt.datetime(2025, 3, 1, 10, 15),
        "2025-03-01T10:15:00.5": dt.datetime(2025, 3, 1, 10, 15, 0, 500000),
        "2025-03-01T10:15:00.123456": dt.datetime(2025, 3, 1, 10, 15, 0, 123456),
        "2025-03-01 10:15:00.1234567": None,
        "2025-02-30 10:15:00": None,
        "2025-03-01 24:00:00": None,
        "yesterday 10pm": None,
        "1743000000": None,
        "2025-03-01": None,
        "2025-03-01 10:15:00+08:00": None,
        "1970-01-01 00:00:00": dt.datetime(1970, 1, 1),
        "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", cl.parse_event_time(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_amounts(spark):
    cases = {"123": 123.0, "25.16": 25.16, "-3400": -3400.0, "+5": 5.0, "1e5": None, "Infinity": None, "1,000": None, " 7": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.a for r in df.select("s", cl.parse_amount(F.col("s")).alias("a")).collect()}
    assert got == cases


def test_rate_rounding_is_exact_on_the_binary_value(spark):
    n_max = 400
    pairs = spark.range(1, n_max + 1).toDF("n").crossJoin(spark.range(0, n_max + 1).toDF("k")).where("k <= n")
    got = pairs.select("k", "n", num.rate(F.col("k"), F.col("n")).alias("r")).collect()
    for k, n, r in got:
        expected = float(Decimal(k / n).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        assert r == expected, (k, n, r, expected)


def test_named_rounding_cases(spark):
    df = spark.createDataFrame([(57, 800), (1, 8), (1, 3), (0, 5), (1, 0)], "k long, n long")
    got = [r.r for r in df.select(num.rate(F.col("k"), F.col("n")).alias("r")).collect()]
    assert got == [0.0712, 0.125, 0.3333, 0.0, None]
    cells = df.where("n > 0").select(num.percent_cell(num.rate(F.col("k"), F.col("n")), F.col("k")).alias("c"))
    assert [r.c for r in cells.collect()] == ["7% (57)", "12% (1)", "33% (1)", "0% (0)"]


def test_calendar_labels(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 12, 31),), (dt.date(2025, 3, 9),)], "d date")
    week, month = cal.WEEK, cal.MONTH
    rows = df.select(
        week.start(F.col("d")).alias("w"), week.label(week.start(F.col("d"))).alias("wl"), month.label(F.col("d")).alias("ml")
    ).collect()
    assert [(r.w.isoformat(), r.wl, r.ml) for r in rows] == [
        ("2024-12-30", "W1", "2025-01"),
        ("2025-12-29", "W1", "2025-12"),
        ("2025-03-03", "W10", "2025-03"),
    ]


def test_utc_helpers_ignore_the_session_zone(spark):
    # 2025-03-09 02:30 does not exist in New York; the value must survive.
    df = spark.createDataFrame([("2025-03-09 02:30:00.25",)], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
    micros = df.select(cal.ntz_micros(F.col("t")).alias("m")).first().m
    assert micros == int((dt.datetime(2025, 3, 9, 2, 30, 0, 250000) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    inst = spark.createDataFrame([(dt.datetime(2025, 3, 9, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert inst.select(cal.utc_date(F.col("ts")).alias("d")).first().d == dt.date(2025, 3, 9)


def test_no_missing_token_reads_as_a_time(spark):
    df = spark.createDataFrame([(t,) for t in cl.MISSING_TOKENS], "s string")
    assert df.where(F.col("s").try_cast("timestamp_ntz").isNotNull()).count() == 0


def test_exact_sum_keeps_small_amounts_in_any_order(spark):
    amounts = [0.1, 0.2, 4e-13, 25.16, -25.16, 1e-20, None]
    for order in (amounts, amounts[::-1]):
        rows = spark.createDataFrame([(x,) for x in order], "x double").repartition(3)
        assert rows.select(num.exact_sum(F.col("x"))).first()[0] == 0.3 + 4e-13
    tiny = spark.createDataFrame([(4e-13,), (4e-13,)], "x double")
    assert tiny.select(num.exact_sum(F.col("x"))).first()[0] == 8e-13
