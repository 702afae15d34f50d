"""The endless generated log in different batches, and request limits against a plain replay."""

from __future__ import annotations

import datetime as dt
import os
import random
import subprocess
import sys
from fractions import Fraction

import pytest

from tidemark.plans import generated, limits

LOG = "client_ip string, log_time timestamp, request_line string"
START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_the_feed_is_the_same_in_any_batches(spark, scratch_dir):
    rule = {"seed": 7, "start_us": 1_740_787_200_000_000}
    whole = generated.insert_generated_errors(spark, f"{scratch_dir}/one", rows=3000, rows_per_batch=5000, **rule)
    part = generated.insert_generated_errors(spark, f"{scratch_dir}/two", rows=1000, rows_per_batch=400, **rule)
    assert part.count() == whole.where("row_no < 1000").count()
    rows = sorted(map(tuple, whole.collect()))
    assert len({r[0] for r in rows}) == len(rows) and abs(len(rows) - 3000 * 3 / 7) < 3 * 3000**0.5
    for number, at, line, status, size in rows:
        behind = dt.datetime.fromtimestamp(rule["start_us"] / 1e6) + number * dt.timedelta(milliseconds=100) - at
        assert dt.timedelta(seconds=5) <= behind <= dt.timedelta(seconds=15) and at.microsecond % 1000 == 0
        assert status in ("400", "401", "403") and len(line.split(" ")) == 3 and 100 <= size < 10**7


def plain_refusals(requests, capacity, refill):
    """Replay request by request with exact fractions."""
    out = {}
    for client, at in sorted(requests):
        credit, before, total, refused, first = out.get(client, (Fraction(capacity), at, 0, 0, None))
        credit = min(Fraction(capacity), credit + Fraction((at - before) // dt.timedelta(microseconds=1), refill))
        if credit >= 1:
            out[client] = (credit - 1, at, total + 1, refused, first)
        else:
            out[client] = (credit, at, total + 1, refused + 1, first or at)
    return {client: v[2:] for client, v in out.items()}


@pytest.mark.parametrize("capacity,refill", [(3, 3600), (1, 60), (2, 7)])
def test_refusals_equal_a_plain_replay(spark, capacity, refill):
    draw = random.Random(capacity)
    times = [START + dt.timedelta(seconds=draw.randrange(40_000), microseconds=draw.choice([0, 0, 1, 999_999])) for _ in range(500)]
    rows = {(draw.choice(["10.0.0.1", "10.0.0.1", f"10.0.1.{draw.randrange(60)}"]), draw.choice([at, times[0]]), f"GET /{i} HTTP/1.1") for i, at in enumerate(times)}
    frame = spark.createDataFrame([*rows, *list(rows)[:50]], LOG)
    got = {r.client_ip: (r.requests, r.refused, r.first_refused) for r in limits.refusals(frame, capacity, f"{refill} seconds").collect()}
    expected = plain_refusals([(c, at) for c, at, _ in rows], capacity, refill * 10**6)
    assert got == {c: (n, r, first and first.replace(tzinfo=None)) for c, (n, r, first) in expected.items()}
    assert limits.refusals(frame.limit(0)).count() == 0


def test_rows_that_differ_anywhere_are_requests_of_their_own(spark):
    values = [None, "", "-", "1:", "0:", "a", "A", "a ", "1:a", "\u00e4", "a\u0308"]
    rows = [("10.0.0.1", START, a, b, size) for a in values for b in values for size in (None, 0, 1)]
    frame = spark.createDataFrame(rows + rows[::3], "client_ip string, log_time timestamp, user_agent string, request_line string, size int")
    found = limits.refusals(frame)
    assert [(r.requests, r.refused) for r in found.collect()] == [(len(rows), len(rows) - 3)]
    # One shuffle to find repeated rows, one to bring a client's requests together.
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 2


def test_limits_run_where_the_package_is_missing(small_dir, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = f"""
import sys
sys.path.insert(0, {root!r})
from tidemark import build_session
from tidemark.plans import limits
print("clients", limits.rate_limit_refusals(build_session("local[2]"), {small_dir!r}).count() > 0)
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300, cwd=tmp_path, env=env)
    assert "clients True" in done.stdout, done.stderr[-2000:]
