"""Growth accounting and triangles on random events against a pure-Python brute force.

The events are random and made up for the test: a few users, dates over
two years (so weeks and months cross year ends), some untimed events and
the anonymous user.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from milemarts import schema as S
from milemarts.operators import cohorts, fact, growth, load


def _period(d: dt.date, grain: str) -> dt.date:
    return d - dt.timedelta(days=d.weekday()) if grain == "week" else d.replace(day=1)


def _shift(p: dt.date, grain: str, n: int) -> dt.date:
    if grain == "week":
        return p + dt.timedelta(days=7 * n)
    m = p.month - 1 + n
    return dt.date(p.year + m // 12, m % 12 + 1, 1)


def _offset(c: dt.date, p: dt.date, grain: str) -> int:
    return (p - c).days // 7 if grain == "week" else (p.year - c.year) * 12 + p.month - c.month


def brute_force(events, grain):
    active = defaultdict(set)
    for t, user in events:
        if t is not None:
            active[user or "null"].add(_period(t.date(), grain))
    rows = defaultdict(lambda: [0, 0, 0, 0])
    horizon = max(p for ps in active.values() for p in ps)
    for user, ps in active.items():
        first = min(ps)
        for p in ps:
            if p == first:
                rows[p][0] += 1
            elif _shift(p, grain, -1) in ps:
                rows[p][1] += 1
            else:
                rows[p][2] += 1
            nxt = _shift(p, grain, 1)
            if nxt not in ps and nxt <= horizon:
                rows[nxt][3] += 1
    cells = defaultdict(int)
    sizes = defaultdict(int)
    for user, ps in active.items():
        c = min(ps)
        sizes[c] += 1
        for p in ps:
            cells[(c, _offset(c, p, grain))] += 1
    triangle = {
        key: (k, sizes[key[0]], float(Decimal(k / sizes[key[0]]).quantize(Decimal("0.0001"), ROUND_HALF_UP)))
        for key, k in cells.items()
    }
    return {p: tuple(v) for p, v in rows.items()}, triangle


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("grain", ["week", "month"])
def test_random_events(spark, seed, grain):
    rng = random.Random(seed)
    users = [f"u{i}" for i in range(25)] + [""]
    start = dt.datetime(2024, 11, 1)
    events = []
    for _ in range(400):
        user = rng.choice(users)
        t = None if rng.random() < 0.05 else start + dt.timedelta(minutes=rng.randrange(0, 600 * 24 * 60))
        events.append((t, user))
    received = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    rows = [
        (t.strftime("%Y-%m-%d %H:%M:%S") if t else None, u, "earn", "dining", "1", "ios", "", "SG", received, "r.csv", i)
        for i, (t, u) in enumerate(events)
    ]
    f = fact.clean_events(load.load_raw_events(spark.createDataFrame(rows, S.LANDED_EVENTS)))
    expected_growth, expected_triangle = brute_force(events, grain)
    got_growth = {r[0]: tuple(r[1:5]) for r in growth.growth_accounting(f, grain).collect()}
    assert got_growth == expected_growth
    tri = cohorts.retention_triangle(f, grain).collect()
    got_triangle = {(r[0], r[1]): (r[2], r[3], r[4]) for r in tri}
    assert got_triangle == expected_triangle
