"""Strict feed parsing, word counts, generators and sampling, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import ipaddress
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.functions.patterns import similar_to, similar_to_regex
from tidemark.plans import scores
from tidemark.plans.text import count_words
from tidemark.sources import score_feed
from tidemark.sources.generate import generate_access_logs, generate_orders
from tidemark.plans.scores import season_leaders
from tidemark.sources.sample import dense_numbers, sample_with_replacement

# Made-up feed lines; the names are invented and the numbers arbitrary.
LINES = [
    (1, "21-22,甲-乙,61,47,28.9,7.3,0.8,1.6,19.7", None),
    (2, "21-22,甲-乙,61,47,28.9,7.3,0.8,1.6,19.7\r", None),
    (3, "﻿99-00,丙·丁,70,12,20,3,1,0,12", None),
    (4, "", "blank"),
    (5, " \t ", "blank"),
    (6, "season,player,playNum,firstCourt,time,assists,steals,blocks,scores", "bad_number"),
    (7, "21-22,甲-乙,61,47,28.9,7.3,0.8,1.6", "field_count"),
    (8, "21-22,甲-乙,61,47,28.9,7.3,0.8,1.6,19.7,extra", "field_count"),
    (9, "21-22,甲-乙,61,N/A,28.9,7.3,0.8,1.6,19.7", "bad_number"),
    (10, "21-22,甲-乙,61,47,1O.5,7.3,0.8,1.6,19.7", "bad_number"),
    (11, "21-22,甲-乙,61,47, 28.9,7.3,0.8,1.6,19.7", "bad_number"),
    (12, "21-22,甲-乙,61,٨٢,28.9,7.3,0.8,1.6,19.7", "bad_number"),
    (13, "21-22,甲-乙,61,47,28.,7.3,0.8,1.6,19.7", "bad_number"),
    (14, "21-22,甲-乙 ,61,-3,-28.9,5,1,0,19", None),
    (15, "21-22,甲-乙,61,47,28.9,7.3,0.8,1.6,19.7\r\r", "bad_number"),
]


@pytest.fixture()
def feed(spark):
    rows = [(i, "feed-0.csv", 1_740_787_200_000 + i, line) for i, line, _ in LINES]
    return spark.createDataFrame(rows, "line_id long, file_name string, emit_ms long, line string")


def test_reject_reasons(feed):
    got = {r["line_id"]: r["reason"] for r in score_feed.with_reason(feed).collect()}
    assert got == {i: reason for i, _, reason in LINES}


def test_valid_records_keep_text_as_written(feed):
    recs = {r["line_id"]: r for r in score_feed.valid_records(feed).collect()}
    assert set(recs) == {1, 2, 3, 14}
    assert recs[2]["scores"] == 19.7
    assert recs[3]["season"] == "﻿99-00"
    assert recs[14]["player"] == "甲-乙 " and recs[14]["first_court"] == -3


def test_ingest_and_rejects_cover_every_line(spark, feed, scratch_dir):
    records, quarantine = scores.ingest_score_feed(spark, feed, f"{scratch_dir}/feed")
    ids = [r["line_id"] for r in records.collect()] + [r["line_id"] for r in quarantine.collect()]
    assert sorted(ids) == [i for i, _, _ in LINES]


def test_feed_read_from_text_files(spark, scratch_dir):
    path = f"{scratch_dir}/feed.csv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("21-22,甲-乙,61,47,28.9,7.3,0.8,1.6,19.7\n\n21-22,甲-乙,61,x,1,1,1,1,1\n")
    lines = score_feed.read_score_text(spark, path)
    reasons = sorted(str(r["reason"]) for r in score_feed.with_reason(lines).collect())
    assert reasons == ["None", "bad_number", "blank"]


def test_top_three_players_with_ties(spark):
    counts = {"Ines": 3, "Bo": 6, "Ada": 3, "Cem": 3, "Dee": 1}
    rows, n = [], 0
    for player, c in counts.items():
        for _ in range(c):
            n += 1
            rows.append((n, "f", n, f"17-18,{player},1,1,1,1,1,1,{n}"))
    feed = spark.createDataFrame(rows, "line_id long, file_name string, emit_ms long, line string")
    top = scores.top_players_sql(spark, score_feed.valid_records(feed))
    assert [tuple(r) for r in top.collect()] == [("Bo", 6), ("Ada", 3), ("Cem", 3)]


def test_preview_prints_exactly_its_rows(spark, small_dir, capsys):
    rows = scores.labeled_preview(spark, small_dir, "top").collect()
    assert capsys.readouterr().out.splitlines() == [f"top> {r.player},{r.num}" for r in rows]


def test_empty_feed_gives_no_rows(spark, feed, scratch_dir):
    records, quarantine = scores.ingest_score_feed(spark, feed.limit(0), f"{scratch_dir}/feed")
    assert records.count() == quarantine.count() == 0


def test_word_count_lines(spark):
    lines = spark.createDataFrame([("Tide in, tide out",), ("low TIDE",), (" Hi, 小明 café_1",), (None,)],
                                  "line string")
    got = {r["word"]: r["num"] for r in count_words(lines).collect()}
    assert got == {"tide": 3, "in": 1, "out": 1, "low": 1, "hi": 1, "caf": 1, "_1": 1}


def test_similar_to_is_whole_string(spark):
    assert similar_to_regex("4[0-9][0-9]") == "4[0-9][0-9]"
    assert similar_to_regex("a%b_c.") == r"a(?s:.*)b(?s:.)c\."
    df = spark.createDataFrame([("Brand#12",), ("xBrand#12",), ("Brand#3",), (None,)], "b string")
    got = [r["b"] for r in df.where(similar_to(F.col("b"), "Brand#[12]%")).collect()]
    assert got == ["Brand#12"]


def test_durations():
    assert to_micros("24 hours") == to_micros("1 day") == 86_400_000_000
    assert to_micros("1 millisecond") == 1_000
    with pytest.raises(ValueError):
        to_micros("1 month")


def test_orders_generator_is_repeatable_for_any_partitioning(spark):
    start_ms = 1_740_787_200_000
    a = generate_orders(spark, 500, seed=3, product_count=20, start_ms=start_ms, span_ms=86_400_000,
                        partitions=1)
    b = generate_orders(spark, 500, seed=3, product_count=20, start_ms=start_ms, span_ms=86_400_000,
                        partitions=7)
    c = generate_orders(spark, 500, seed=4, product_count=20, start_ms=start_ms, span_ms=86_400_000)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    assert rows_a != sorted(map(tuple, c.collect()))
    assert [r[0] for r in rows_a] == list(range(500))
    stats = a.agg(F.min("product_id"), F.max("product_id"), F.min("price"), F.max("price"),
                  F.min(F.unix_millis("order_time")), F.max(F.unix_millis("order_time"))).first()
    assert 1 <= stats[0] and stats[1] <= 20 and stats[2] >= 0 and stats[3] <= 10000
    assert start_ms <= stats[4] and stats[5] < start_ms + 86_400_000
    assert str(a.schema["price"].dataType) == "DecimalType(32,2)"


def test_access_log_generator_rules(spark):
    latest = int(dt.datetime(2025, 3, 31, 12, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    a = generate_access_logs(spark, 2000, seed=1, latest_us=latest, partitions=3)
    b = generate_access_logs(spark, 2000, seed=1, latest_us=latest, partitions=1)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    for r in a.collect():
        assert ipaddress.ip_address(r["client_ip"]).is_global
        method, path, protocol = r["request_line"].split(" ")
        assert method in {"GET", "POST", "PUT", "PATCH"} and protocol in {"HTTP/1.1", "HTTP/2", "HTTP/1.0"}
        assert r["status_code"] in {"200", "201", "204", "301", "400", "401", "403"}
        assert 100 <= r["size"] <= 9_999_999
        assert r["client_identity"] == r["userid"] == "-"
    times = a.agg(F.min(F.unix_micros("log_time")), F.max(F.unix_micros("log_time"))).first()
    assert latest - 15_000_000 <= times[0] and times[1] <= latest - 5_000_000


def test_dense_numbers_and_sampling(spark):
    rows = spark.createDataFrame([(i * 7 + 3, f"p{i % 5}") for i in range(1000)], "line_id long, player string")
    numbered, total = dense_numbers(rows, "line_id", out="n", rows_per_bucket=64)
    assert total == 1000
    assert sorted(r["n"] for r in numbered.collect()) == list(range(1000))
    a = sample_with_replacement(spark, rows, 20000, seed=9, order_col="line_id")
    b = sample_with_replacement(spark, rows.repartition(5), 20000, seed=9, order_col="line_id")
    got = sorted(map(tuple, a.collect()))
    assert got == sorted(map(tuple, b.collect()))
    assert [r[0] for r in got] == list(range(20000))
    shares = {r["player"]: r["count"] / 20000 for r in a.groupBy("player").count().collect()}
    assert all(abs(s - 0.2) < 0.02 for s in shares.values())


def test_generated_tables_from_stored_sizes(spark, small_dir):
    from tidemark.plans import generated

    orders = generated.order_datagen(spark, small_dir)
    stored = spark.read.parquet(os.path.join(small_dir, "order_events.parquet")).count()
    assert orders.count() == stored
    loaded = generated.order_table_load(spark, small_dir)
    assert loaded.count() == stored


def test_empty_log_totals(spark, scratch_dir):
    from tidemark.plans import logs

    schema = ("client_ip string, client_identity string, userid string, user_agent string, "
              "log_time timestamp, request_line string, status_code string, size int")
    empty = spark.createDataFrame([], schema)
    row = logs.log_totals_of(empty).first()
    assert (row["requests"], row["bytes"], row["null_sizes"], row["distinct_clients"]) == (0, None, 0, 0)


def test_parquet_stream_replay_of_single_file(spark, scratch_dir):
    from tidemark.sources.tables import stream_table

    os.makedirs(f"{scratch_dir}/d")
    pq.write_table(pa.table({"x": [1, 2, 3]}), f"{scratch_dir}/d/t.parquet")
    pq.write_table(pa.table({"y": ["other"]}), f"{scratch_dir}/d/u.parquet")
    s = stream_table(spark, f"{scratch_dir}/d", "t")
    assert s.isStreaming and s.columns == ["x"]


def test_season_leaders_from_text_files(spark, tmp_path):
    # Lines made up for the test: a tie, CR and CRLF line ends, and two malformed lines.
    (tmp_path / "one.txt").write_bytes(b"S1, Ann ,7,1,2,3,4,5,10\r\nS1,Bo,7,1,2,3,4,5,9.5\rS2,Bo,7,1,2,3,4,5,-1\n")
    (tmp_path / "two.txt").write_bytes(b"S1,Cy,7,1,2,3,4,5,10.0\nS1,Di,7,1,2,3,4,5,x\nS2,Di,99\n")
    got = sorted(map(tuple, season_leaders(spark, str(tmp_path)).collect()))
    assert got == [("S1", "Ann", 10.0), ("S1", "Cy", 10.0), ("S2", "Bo", -1.0)]
