"""Alerts on clients that are denied often: late requests, resumed runs and what is kept."""

from __future__ import annotations

import datetime as dt
import os
import random

from tidemark.plans import alerts

REQUEST = "client_ip string, log_time timestamp, status_code string"
START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def stage(spark, folder, pieces):
    for rows in pieces:
        spark.createDataFrame([(ip, START + dt.timedelta(minutes=m), code) for ip, m, code in rows], REQUEST
                              ).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(REQUEST).option("maxFilesPerTrigger", "1").parquet(folder)


def expected(pieces, threshold):
    """Counts of each window that ends by the last watermark, over the requests read while it was open."""
    counts, closed = {}, -10**9
    for rows in pieces:
        for ip, minute, code in rows:
            for end in range(minute // 60 + 1, minute // 60 + 25):
                if end > closed:
                    denied, requests = counts.get((ip, end), (0, 0))
                    counts[ip, end] = (denied + (code in ("401", "403")), requests + 1)
        closed = max(closed, *((minute * 60 - 1) // 3600 for _, minute, _ in rows))
    return {key: found for key, found in counts.items() if key[1] <= closed and found[0] >= threshold}


def found(frame):
    rows = [((r.client_ip, int((r.hop_end - START.replace(tzinfo=None)).total_seconds() // 3600)), (r.denied, r.requests))
            for r in frame.collect()]
    assert len(dict(rows)) == len(rows)  # each window once
    return dict(rows)


def made_up_log(draw, pieces=4, size=150):
    """Requests over some days that come up to 30 hours late; codes and clients are made up for the test."""
    minutes = sorted(draw.randrange(0, 6000) for _ in range(pieces * size))
    rows = [(draw.choice(["a", "A", "b", None]), m - draw.choice([0, 0, 5, 170, 1800]), draw.choice(["200", "401", "403", "4010", None]))
            for m in minutes]
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def test_late_requests_count_in_open_windows_and_runs_resume(spark, scratch_dir):
    pieces = made_up_log(random.Random(3))
    logs = stage(spark, f"{scratch_dir}/in", pieces[:2])
    first = found(alerts.follow_denied_clients(spark, logs, f"{scratch_dir}/job"))
    assert first == expected(pieces[:2], 5) and first
    stage(spark, f"{scratch_dir}/in", pieces[2:])
    for _ in range(2):  # the second run has no new input
        assert found(alerts.follow_denied_clients(spark, logs, f"{scratch_dir}/job")) == expected(pieces, 5)


def test_a_repeated_batch_changes_nothing(spark, scratch_dir):
    pieces = made_up_log(random.Random(4), pieces=2)
    clients = alerts.DeniedClients(spark, scratch_dir, threshold=3)
    for number, rows in enumerate(pieces):
        stage(spark, f"{scratch_dir}/in{number}", [rows])
        for _ in range(2):
            clients.add(alerts.timed_requests(spark.read.schema(REQUEST).parquet(f"{scratch_dir}/in{number}")), number)
    assert found(clients.read()) == expected(pieces, 3)


def test_a_request_is_kept_once_and_not_for_each_window(spark, scratch_dir):
    (rows,) = made_up_log(random.Random(6), pieces=1)
    stage(spark, f"{scratch_dir}/server_logs.parquet", [rows])
    assert found(alerts.denied_client_alerts_stream(spark, scratch_dir, folder=f"{scratch_dir}/job")) == expected([rows], 5)
    kept = spark.read.parquet(f"{scratch_dir}/job/hours").count()
    assert kept == len({(ip, minute // 60) for ip, minute, _ in rows})
    assert not os.path.exists(f"{scratch_dir}/job/checkpoint/state")
