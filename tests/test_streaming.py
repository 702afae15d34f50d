"""Streaming behaviour: micro-batch boundaries, late rows, session merging and resume.

Inputs are made-up rows written as one Parquet file per micro-batch; files get
increasing modification times and are read one per trigger.
"""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import time

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidemark.functions.windows import session, tumble
from tidemark.plans import streams
from tidemark.streaming.runner import run_to_files

SENTINEL = 10_000_000  # far-future second that closes every earlier window


def _stage(folder: str, batches: list[list[tuple[int, int]]], start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=start):
        table = pa.table({"sec": pa.array([r[0] for r in rows], pa.int64()),
                          "v": pa.array([r[1] for r in rows], pa.int64()),
                          "k": pa.array(["u"] * len(rows))})
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table, path)
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))


def _source(spark, folder):
    return (spark.readStream.schema("sec long, v long, k string").option("maxFilesPerTrigger", "1")
            .parquet(folder).withColumn("ts", F.timestamp_seconds("sec")))


def _tumble_sums(spark, scratch, batches):
    src = f"{scratch}/in"
    _stage(src, batches + [[(SENTINEL, 0)]])
    frame = (_source(spark, src).withWatermark("ts", "1 second")
             .groupBy(tumble("ts", size="10 seconds").alias("w")).agg(F.sum("v").alias("s"))
             .select(F.unix_seconds(F.col("w.start")).alias("start"), "s"))
    run_to_files(frame, sink=f"{scratch}/out", checkpoint=f"{scratch}/ck")
    rows = spark.read.schema(frame.schema).parquet(f"{scratch}/out").collect()
    return {r["start"]: r["s"] for r in rows if r["start"] < SENTINEL - 100}


def test_late_row_in_next_batch_is_kept(spark, scratch_dir):
    assert _tumble_sums(spark, scratch_dir, [[(101, 1), (130, 2)], [(102, 10)]]) == {100: 11, 130: 2}


def test_late_row_after_spacer_batch_is_dropped(spark, scratch_dir):
    got = _tumble_sums(spark, scratch_dir, [[(101, 1), (138, 2)], [(139, 4)],
                                             [(102, 10), (103, 20), (131, 100)]])
    assert got == {100: 1, 130: 106}


def test_sessions_merge_across_batches(spark, scratch_dir):
    src = f"{scratch_dir}/in"
    _stage(src, [[(100, 1)], [(110, 2), (121, 4)], [(SENTINEL, 0)]])
    frame = (_source(spark, src).withWatermark("ts", "1 second")
             .groupBy(session("ts", gap="10 seconds").alias("s"), "k").agg(F.sum("v").alias("v"))
             .select(F.unix_seconds(F.col("s.start")).alias("start"),
                     F.unix_seconds(F.col("s.end")).alias("end"), "v"))
    run_to_files(frame, sink=f"{scratch_dir}/out", checkpoint=f"{scratch_dir}/ck")
    rows = sorted(tuple(r) for r in spark.read.schema(frame.schema).parquet(f"{scratch_dir}/out").collect()
                  if r["start"] < SENTINEL - 100)
    assert rows == [(100, 120, 3), (121, 131, 4)]


def test_resume_from_checkpoint_neither_loses_nor_repeats(spark, scratch_dir):
    src = f"{scratch_dir}/in"
    _stage(src, [[(1, 1), (2, 2)], [(15, 3)]])
    frame = (_source(spark, src).withWatermark("ts", "1 second")
             .groupBy(tumble("ts", size="10 seconds").alias("w")).agg(F.sum("v").alias("s"))
             .select(F.unix_seconds(F.col("w.start")).alias("start"), "s"))
    run_to_files(frame, sink=f"{scratch_dir}/out", checkpoint=f"{scratch_dir}/ck")
    first = spark.read.schema(frame.schema).parquet(f"{scratch_dir}/out").collect()
    assert sorted(tuple(r) for r in first) == [(0, 3)]
    time.sleep(1)
    _stage(src, [[(27, 5)], [(SENTINEL, 0)]], start=2)
    run_to_files(frame, sink=f"{scratch_dir}/out", checkpoint=f"{scratch_dir}/ck")
    rows = sorted(tuple(r) for r in spark.read.schema(frame.schema).parquet(f"{scratch_dir}/out").collect()
                  if r["start"] < SENTINEL - 100)
    assert rows == [(0, 3), (10, 3), (20, 5)]


def test_word_count_stream_resumes_without_double_counting(spark, scratch_dir):
    data = f"{scratch_dir}/data"
    os.makedirs(data)
    pq.write_table(pa.table({"line_id": pa.array([1, 2], pa.int64()),
                             "line": ["a b", "b"]}), f"{data}/text_lines.parquet")
    folder = f"{scratch_dir}/job"
    got = {r["word"]: r["num"] for r in streams.word_count_stream(spark, data, folder=folder).collect()}
    assert got == {"a": 1, "b": 2}
    again = {r["word"]: r["num"] for r in streams.word_count_stream(spark, data, folder=folder).collect()}
    assert again == got


def test_client_errors_rejects_dirty_codes(spark, scratch_dir):
    data = f"{scratch_dir}/data"
    os.makedirs(data)
    codes = ["404", "404\n", " 403", "401 ", "1404", "40", "4O4", None, "403", "500"]
    n = len(codes)
    pq.write_table(pa.table({
        "client_ip": ["1.2.3.4"] * n, "client_identity": ["-"] * n, "userid": ["-"] * n,
        "user_agent": ["x"] * n, "log_time": pa.array([1_740_787_200_000_000 + i for i in range(n)],
                                                      pa.timestamp("us", tz="UTC")),
        "request_line": ["GET / HTTP/1.1"] * n, "status_code": codes,
        "size": pa.array([100] * n, pa.int32())}), f"{data}/server_logs.parquet")
    got = sorted(r["status_code"] for r in streams.client_errors_insert(spark, data).collect())
    assert got == ["403", "404"]


def test_echo_passes_every_line_unchanged(spark, scratch_dir):
    data = f"{scratch_dir}/data"
    os.makedirs(data)
    lines = ["a", "", "  ", None, "a", "日本 語"]
    pq.write_table(pa.table({"line_id": pa.array(range(len(lines)), pa.int64()), "line": lines}),
                   f"{data}/text_lines.parquet")
    got = [r["value"] for r in streams.collection_stream_echo(spark, data, label="echo").collect()]
    assert sorted(got, key=repr) == sorted(lines, key=repr)


def test_errors_table_resumes_in_another_process(spark, small_dir, scratch_dir):
    """A second application with the same folder reads the table through a file URI, keeps the
    first one's rows and adds none twice."""
    first = streams.client_errors_insert(spark, small_dir, folder=f"{scratch_dir}/job").count()
    script = f"""
import sys
sys.path.insert(0, {os.path.dirname(os.path.dirname(os.path.abspath(__file__)))!r})
from tidemark import build_session
from tidemark.plans import streams
spark = build_session("local[2]", conf={{"spark.sql.warehouse.dir": "{scratch_dir}/other"}})
print("rows", streams.client_errors_insert(spark, "file://{small_dir}", folder="{scratch_dir}/job").count())
"""
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300, cwd=scratch_dir)
    assert f"rows {first}" in done.stdout, done.stderr[-2000:]


@pytest.mark.parametrize("job", ["client_errors_insert", "log_dedup_stream"])
def test_rerun_with_same_folder_repeats_nothing(spark, small_dir, scratch_dir, job):
    folder = f"{scratch_dir}/job"
    first = getattr(streams, job)(spark, small_dir, folder=folder).count()
    second = getattr(streams, job)(spark, small_dir, folder=folder).count()
    assert first == second > 0
