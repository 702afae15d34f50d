"""Clean a corpus of documents for training, stage by stage.

Every stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps; its result is
written as Parquet and read again as the next stage's input, so a lost executor costs at most
the stage at hand.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, leaks, pieces, repeats, simhash
from tidemark.session import run_dir
from tidemark.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents whose text is in a language that the labelled ones teach."""
    found = language.identify(docs, language.train(docs))
    sure = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return docs.join(sure.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs)
    heads = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(heads, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])


def repeats_once(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave passages of 50 or more words that repeat only where they stand first."""
    return repeats.drop_repeats(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = leaks.find_leaks(docs, read_table(spark, base_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return pieces.encode_and_decode(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", repeats_once),
    ("benchmark leaks", no_benchmark_items),
    ("encoding", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
