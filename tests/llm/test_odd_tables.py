"""Every operator on tables with NULLs, repeated rows, long texts, clashing columns and no rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import language, leaks, licenses, pieces, quality, repeats, simhash

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for columns of their own.
CLASHING = ["print", "component_id", "node", "root", "at", "seed", "side", "places", "_id", "_passages", "first_word", "item_id",
            "share", "score", "lang_pred", "good", "keep", "labels", "label", "start", "piece_ids", "decoded", "count", "h", "n"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up documents: each column is NULL somewhere, two rows are alike in everything."""
    draw = random.Random(11)

    def word():
        return f"{draw.choice('bcdfg')}{draw.randrange(10**5)}"

    shared = " ".join(word() for _ in range(70))
    texts = [shared, f"{shared} {word()}", "the cat and the dog", "", " \t\n", None, "all rights reserved", "x" * 300_000,
             " ".join(word() for _ in range(60_000)), "der Hund und die Katze"]
    made = [(i, t, ("en", "de", None)[i % 3], None if i % 4 == 0 else "web", None if i == 3 else len(t or "")) for i, t in enumerate(texts)]
    return [*made, made[1], made[1], made[5], (None, "no id", "en", "web", 5), (None, None, None, None, None)]


def benchmark(spark):
    return spark.createDataFrame([(1, "one two three four five six seven eight nine ten"), (None, "x"), (2, None), (3, "")],
                                 "item_id long, text string")


def good(spark):
    return spark.createDataFrame([(0, True), (1, True), (2, False), (2, False), (None, True), (4, None)], "doc_id long, good boolean")


OPERATORS = {
    "near duplicates": lambda spark, docs: simhash.near_duplicates(docs),
    "languages": lambda spark, docs: language.identify(docs, language.train(docs)),
    "repeats": lambda spark, docs: repeats.repeated_passages(docs),
    "leaks": lambda spark, docs: leaks.find_leaks(docs, benchmark(spark)),
    "licenses": lambda spark, docs: licenses.find_notices(docs),
    "pieces": lambda spark, docs: pieces.encode_and_decode(docs).select("doc_id", "piece_ids", "decoded"),
    "quality": lambda spark, docs: quality.score_quality(docs, good(spark)),
}


def content(frame):
    return sorted((repr(tuple(r)) for r in frame.collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_clashing_columns_change_nothing(spark, rows, name):
    docs = spark.createDataFrame(rows, DOCUMENT)
    extra = docs.select("*", *(F.lit("clash").alias(c) for c in CLASHING if name != "pieces" or c not in ("piece_ids", "decoded")))
    assert content(OPERATORS[name](spark, docs)) == content(OPERATORS[name](spark, extra))


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows_give_no_rows(spark, name):
    assert OPERATORS[name](spark, spark.createDataFrame([], DOCUMENT)).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_all_columns(spark, rows, scratch_dir, name, stage):
    benchmark(spark).write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame(rows, DOCUMENT).select("*", *(F.lit("clash").alias(c) for c in CLASHING))
    kept = stage(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} <= {r[0] for r in rows}
    assert stage(spark, docs.limit(0), scratch_dir).count() == 0
