"""Stored day sets, churn scores and segments."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from milemarts import jobs
from milemarts.operators import activity, churn, segments
from milemarts.plans import user_sets
from milemarts.sources import tables

FACT = "event_date_utc date, transaction_category string, country string, user_id string"


def _events(spark, rows):
    return spark.createDataFrame([(dt.date(2025, m, d), c, n, u) for m, d, c, n, u in rows], FACT)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_day_sets_give_the_weekly_and_monthly_counts(spark, odd_dir):
    fact = jobs.fct_events(spark, odd_dir)
    sets = user_sets.add_events(spark, tables.fresh_dir(spark, "sets"), fact).read("user_days")
    for grain, count in (("week", "wau"), ("month", "mau")):
        found = user_sets.active_in_periods(sets, grain)
        expected = activity.active_users(fact, grain).select(*found.columns[:-1], count)
        assert _rows(found) == _rows(expected)


def test_late_events_change_only_the_sets_of_their_day(spark):
    path = tables.fresh_dir(spark, "sets")
    first = _events(spark, [(1, 5, "air", "KR", "a"), (1, 6, "air", "KR", "b"), (2, 1, "all", "JP", "a")])
    late = _events(spark, [(1, 5, "air", "KR", "c"), (1, 5, "air", "KR", "a")])
    before = user_sets.add_events(spark, path, first)
    after = user_sets.add_events(spark, path, late)
    old, new = (set(_rows(s.read("user_days").select("event_date_utc", "country", "bucket", F.hex("users")))) for s in (before, after))
    assert {r[0] for r in old ^ new} == {dt.date(2025, 1, 5)}
    again = user_sets.add_events(spark, path, late.union(first))
    assert _rows(again.read("user_days")) == _rows(after.read("user_days"))
    assert again.read("user_numbers").select("user_number").distinct().count() == 3
    counts = {tuple(r)[:-1]: r[-1] for r in user_sets.active_in_windows(again.read("user_days"), [1, 2, 28]).collect()}
    assert [counts[n, dt.date(2025, 1, 6), "all", "all"] for n in (1, 2, 28)] == [1, 3, 3]
    with pytest.raises(ValueError):
        user_sets.active_in_windows(again.read("user_days"), [0])


def test_no_events_give_no_rows(spark):
    none = _events(spark, [(1, 5, "air", "KR", "a")]).limit(0)
    store = user_sets.add_events(spark, tables.fresh_dir(spark, "sets"), none)
    assert user_sets.active_in_windows(store.read("user_days")).count() == 0
    habits = churn.monthly_habits(none)
    assert churn.fit_churn(habits, F.lit("2025-01-01").cast("date")) is None


def test_churn_scores_separate_users_and_ignore_later_events(spark, small_dir):
    rows = jobs.churn_scores_monthly(spark, os.path.join(os.path.dirname(small_dir), "sf0.01")).collect()
    gone, stayed = ([r["churn_probability"] for r in rows if r["churned"] is left] for left in (True, False))
    better = sum((a > b) + (a == b) / 2 for a in gone for b in stayed)
    assert min(len(gone), len(stayed)) >= 30 and better >= 0.8 * len(gone) * len(stayed)
    share = len(gone) / len(rows)
    assert sum((r["churn_probability"] - r["churned"]) ** 2 for r in rows) / len(rows) < share * (1 - share)

    fact, month = jobs.fct_events(spark, small_dir), F.lit("2025-04-01").cast("date")
    scores = []
    for events in (fact, fact.where("event_date_utc < '2025-05-01'")):
        habits = churn.monthly_habits(events)
        scores.append({r["user_id"]: r["churn_probability"] for r in churn.score_churn(habits, month, churn.fit_churn(habits, month)).collect()})
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_users_are_in_the_segment_with_the_nearest_mean(spark, small_dir):
    rows = jobs.member_segments(spark, os.path.join(os.path.dirname(small_dir), "sf0.01")).collect()
    assert _rows(jobs.member_segments(spark, os.path.join(os.path.dirname(small_dir), "sf0.01"))) == sorted(map(tuple, rows), key=str)
    logs = [[math.copysign(math.log1p(abs(x or 0)), x or 0) for x in (r[1], r[2], r[3])] for r in rows]
    scaled = []
    for column in zip(*logs):
        mean = sum(column) / len(column)
        deviation = math.sqrt(sum((x - mean) ** 2 for x in column) / len(column))
        scaled.append([(x - mean) / deviation for x in column])
    places = list(zip(*scaled))
    members = {s: [i for i, r in enumerate(rows) if r["segment"] == s] for s in range(1, 6)}
    centres = {s: [sum(places[i][d] for i in own) / len(own) for d in range(3)] for s, own in members.items()}
    for place, row in zip(places, rows):
        assert math.dist(place, centres[row["segment"]]) <= 1.001 * min(math.dist(place, c) for c in centres.values())
    means = [sum(rows[i]["total_event_count"] for i in members[s]) / len(members[s]) for s in range(1, 6)]
    assert means == sorted(means, reverse=True)


def test_equal_users_share_a_segment(spark):
    users = spark.createDataFrame([(str(i), 0, 3, None) for i in range(4)], "user_id string, recency_days long, total_event_count long, total_miles_amount double")
    model = segments.fit_segments(users)
    assert {r["segment"] for r in segments.place_users(users, model, segments.segment_order(users, model)).collect()} == {1}
    assert segments.fit_segments(users.limit(0)) is None
