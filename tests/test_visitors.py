"""Reach of the site over days with gaps."""

import datetime as dt
import random

from tidemark.plans.visitors import visitor_reach


def test_reach_equals_sets_of_clients(spark):
    draw = random.Random(6)
    days = [0, 1, 2, 9, 10, 40, 41, 75]  # nobody comes in between
    rows = [(f"10.0.0.{draw.randrange(25)}", draw.choice(days)) for _ in range(120)] + [("10.0.0.1", 0), ("10.0.0.1", 75)]
    start = dt.datetime(2025, 1, 1, 23, 59, tzinfo=dt.timezone.utc)
    logs = spark.createDataFrame([(c, start + dt.timedelta(days=d)) for c, d in rows], "client_ip string, log_time timestamp")
    expected = []
    for day in range(76):
        within = [len({c for c, d in rows if day - span < d <= day}) for span in (1, 7, 30)]
        first = sum(min(d for c, d in rows if c == client) == day for client in {c for c, _ in rows})
        expected.append((start.date() + dt.timedelta(days=day), *within, first))
    assert sorted(map(tuple, visitor_reach(logs).collect())) == expected
    assert visitor_reach(logs.limit(0)).count() == 0
