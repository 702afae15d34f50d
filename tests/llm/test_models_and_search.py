"""Top-k search against brute force, archives by round trip, models on held-out rows."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import captures, language, neighbours, quality


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = {i: draw.integers(-9, 9, 6).tolist() for i in range(300)}
    vectors.update({i: [3] * 6 for i in range(300, 400)})  # many ties
    rows = [*vectors.items(), (None, [1] * 6), (500, None)]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(tuple(r) for r in neighbours.top_k(data, data.where("vec_id % 20 = 0"), 5, pivots=7).collect())
    expected = []
    for query in range(0, 400, 20):
        scores = sorted((-int(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        expected += [(query, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert got == expected
    assert neighbours.top_k(data.limit(0), data.limit(0)).count() == 0


def test_top_k_of_clusters_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.integers(-200, 200, (12, 8))
    vectors = centres[draw.integers(0, 12, 3000)] + draw.integers(-9, 9, (3000, 8))
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    got = sorted(tuple(r) for r in neighbours.top_k(data, data.where("vec_id % 40 = 0"), 3).collect())
    expected = []
    for query in range(0, 3000, 40):
        scores = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[query]) if i != query)
        expected += [(query, n + 1, i, -s) for n, (s, i) in enumerate(scores[:3])]
    assert got == expected


def test_odd_vectors_take_no_part(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), (None,)]
    steps = spark.createDataFrame(rows, "v array<float>").select(neighbours.whole_steps(F.col("v")).alias("v"))
    assert [r.v for r in steps.collect()] == [[128, -1], None, None, None, None]


def test_archives_round_trip(spark, scratch_dir):
    page = "é" * 60
    rows = [(5, "http://b.example.org/x?q=1", page), (3, "https://a.example.org/#top", page), (4, None, None), (9, "not a url [", "short"),
            (8, "http://b.example.org/x?q=1", "short"), (None, "http://c.example.org", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = captures.write_archive(pages, scratch_dir)
    got = {r.page_id: r for r in captures.read_captures(index, captures.capture_keys(pages), scratch_dir).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload) for i, r in got.items()} == {
        3: ("response", None, page), 5: ("revisit", 3, None), 4: ("response", None, ""), 8: ("response", None, "short"),
        9: ("response", None, "short")}
    assert got[5].payload_bytes == 120 and got[5].payload_digest == hashlib.sha256(page.encode()).hexdigest()
    unknown = spark.createDataFrame([("org,example,b)/none 1",), ("",)], "key string")
    assert captures.read_captures(index, unknown, scratch_dir).count() == 0


def test_all_pages_through_the_query(spark, scratch_dir):
    draw = np.random.default_rng(4)
    bodies = ["", "short", *("<p>" + "".join(map(chr, draw.integers(97, 123, 150))) for _ in range(6))]
    rows = [(int(i), f"http://h{i % 7}.example.org/{i}", bodies[i % 8]) for i in draw.permutation(60)] + [(100, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    found = captures.archived_pages(spark, scratch_dir)
    first = {b: min(i for i, _, html in rows if html == b) for b in bodies}
    expected = set()
    for i, _, html in rows:
        body = (html or "").encode()
        revisit = len(body) >= 100 and first[html] != i
        expected.add((i, len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response", first[html] if revisit else None))
    assert {tuple(r) for r in found.collect()} == expected
    assert found.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_copies_leave_a_language_its_sample(spark):
    # Made-up texts: one is repeated over and over, the others teach the words of the language.
    rows = [("same old line", "xx")] * 3000 + [(f"zu{i} zo{i} za{i}", "xx") for i in range(30)] + [(f"the{i} of{i}", "en") for i in range(30)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), per_language=40)
    docs = spark.createDataFrame([(1, "zu99 zo98 za97"), (2, "the77 of76")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()} == {1: "xx", 2: "en"}


def test_languages_on_held_out_texts(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = language.document_languages(spark, sf_dir).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert total > 100 and right > 0.97


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "der die das und", "de"), (2, "the and of", "en"), (3, "12 !", "en"), (4, None, "en"), (5, "", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs)).collect()}
    assert {i: found[i] for i in (3, 4, 5)} == dict.fromkeys((3, 4, 5), "und")
    assert {r.lang_pred for r in language.identify(docs, language.train(docs.limit(0))).collect()} == {"und"}


def test_quality_on_labelled_texts(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    unseen = F.col("doc_id") % 4 == 0
    found = quality.score_quality(docs, labels.where(~unseen)).join(labels.where(unseen), "doc_id")
    assert found.agg(F.avg((F.col("keep") == F.col("good")).cast("double"))).first()[0] > 0.9
    assert {r.score for r in quality.score_quality(docs.limit(3), labels.limit(0)).collect()} == {0.5}


def test_quality_learns_from_all_unlabelled_texts(spark):
    # Made-up texts: forty words stand only in unlabelled ones, and only their source says which are good.
    labelled = [(i, ("fine" if i % 2 else "awful") + f" word{i}", "book" if i % 2 else "spam", "en", 10) for i in range(60)]
    others = [(100 + i, f"rare{i % 40}", "book" if i % 2 else "spam", "en", 10) for i in range(400)]
    asked = [(1000 + i, f"rare{i}", None, None, None) for i in range(40)]
    docs = spark.createDataFrame(labelled + others + asked, "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(60)], "doc_id long, good boolean")
    found = {r.doc_id: r.text_score for r in quality.score_quality(docs, labels, fit_rows=60).collect()}
    assert [found[1000 + i] > 0.5 for i in range(40)] == [i % 2 == 1 for i in range(40)]
