"""Passages that repeat across a corpus, found with a sparse suffix array.

Of all suffixes (texts read from a word to the end) only those at minimiser positions are
kept, which the content around them selects, so copies of a passage keep the same ones.
Suffixes whose first words occur again are sorted, so that equal ones stand side by side, and
the passages around them are compared there. The first place of each passage keeps it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import blocks, hashed_words, keep, span_hashes
from tidemark.sources.tables import read_table

MIN_WORDS = 50
SEED_WORDS = 20
HOT_SEEDS, SHARES = 1_000, 64  # so many of the most frequent seeds are dealt to so many tasks each
PART = 1_000_000


def minimisers(seeds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the smallest value, the first of equal ones, of all windows of ``size`` values.

    With each place come the first and the last window that it is the smallest of.
    """
    if len(seeds) < size:
        return (np.zeros(0, np.int64),) * 3
    windows = np.lib.stride_tricks.sliding_window_view(seeds, size)
    places, low, count = np.unique(windows.argmin(1) + np.arange(len(windows)), return_index=True, return_counts=True)
    return places, low, low + count - 1


def sparse_suffixes(docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """``doc_id``, ``at`` (word, from 0) and ``seed`` (hash of the first words) of kept suffixes.

    Each stands for the passages of ``min_words`` words that begin at words ``low`` to ``high``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            hashes, firsts, _, _ = hashed_words(batch.column(1), lower=False)
            rows, places, seeds = [], [], []  # places: at, low and high
            starts = np.arange(max(len(hashes) - seed_words + 1, 0))
            grams = span_hashes(hashes, starts, starts + seed_words)
            for row, (first, last) in enumerate(zip(firsts[:-1], firsts[1:])):
                if last - first >= min_words:
                    own = grams[first:last - seed_words + 1]
                    found = minimisers(own, min_words - seed_words + 1)
                    rows.append(np.full(len(found[0]), row))
                    places.append(found)
                    seeds.append(own[found[0]])
            if rows:
                yield pa.record_batch([batch.column(0).take(pa.array(np.concatenate(rows))),
                                       *(pa.array(np.concatenate(p).astype(np.int32)) for p in zip(*places)),
                                       pa.array(np.concatenate(seeds).view(np.int64))], ["doc_id", "at", "low", "high", "seed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).dropna().mapInArrow(
        run, "doc_id long, at int, low int, high int, seed long")


def _contexts(docs: DataFrame, found: DataFrame, min_words: int) -> DataFrame:
    """The words of each suffix (``context``) and those before it that its passages hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["seed", "context", "before", "doc_id", "low"]
        for batch in blocks(batches, "text"):
            columns: list[list] = [[] for _ in names]
            for doc_id, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                words = re.split(r"[\x09-\x0D\x20]+", text.strip("\t\n\x0b\x0c\r "))
                for place in places:
                    at, low = place["at"], place["low"]
                    for column, value in zip(columns, (place["seed"], " ".join(words[at:place["high"] + min_words]),
                                                       " ".join(words[low:at]), doc_id, low)):
                        column.append(value)
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    places = found.groupBy("doc_id").agg(F.collect_list(F.struct("at", "low", "high", "seed")).alias("places"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).dropna()
    return texts.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(
        run, "seed long, context string, before string, doc_id long, low int")


def _passages(batch: pa.RecordBatch, min_words: int) -> np.ndarray:
    """Seed, hash, document and first word of every passage around sorted suffixes, as four rows."""
    seed, context, before, doc_id, low = batch.columns
    hashes, firsts, _, _ = hashed_words(pa.compute.binary_join_element_wise(before, context, " "), lower=False)
    counts = np.maximum(np.diff(firsts) - min_words + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = firsts[rows] + within
    return np.array([seed.to_numpy()[rows], span_hashes(hashes, starts, starts + min_words).view(np.int64),
                     doc_id.to_numpy()[rows], low.to_numpy()[rows] + within])


def _first_places(passages: np.ndarray, unfinished: set[int], min_words: int) -> Iterator[pa.RecordBatch]:
    """Spans of words that repeat, and whether they stand there first.

    Passages of ``unfinished`` seeds may also occur elsewhere: of these the first place goes on
    with its seed, hash and number of places.
    """
    seed, passage, doc_id, start = passages = passages[:, np.lexsort(passages[::-1])]
    heads = np.flatnonzero(np.append(True, (np.diff(seed) != 0) | (np.diff(passage) != 0)))
    counts = np.diff(np.append(heads, len(seed)))
    head, count = np.repeat(heads, counts), np.repeat(counts, counts)
    original = (doc_id == doc_id[head]) & (start == start[head])
    later = np.isin(seed, list(unfinished))
    sure = np.flatnonzero(~original | ~later & (count > 1))
    sure = sure[np.lexsort((start[sure], doc_id[sure], original[sure]))]
    new = np.append(True, (np.diff(doc_id[sure]) != 0) | np.diff(original[sure]) | (np.diff(start[sure]) > 1))[:len(sure)]
    first, last = sure[new], sure[np.append(new[1:], True)[:len(sure)]]
    names = ["doc_id", "original", "start", "end", "seed", "passage", "n"]
    none = pa.nulls(len(first), pa.int64())
    yield pa.record_batch([pa.array(doc_id[first]), pa.array(original[first]), pa.array(start[first]),
                           pa.array(start[last] + min_words), none, none, none], names)
    left = heads[later[heads]]
    yield pa.record_batch([pa.array(doc_id[left]), pa.nulls(len(left), pa.bool_()), pa.array(start[left]), pa.array(start[left] + min_words),
                           pa.array(seed[left]), pa.array(passage[left]), pa.array(count[left])], names)


def compare_sorted(batches: Iterator[pa.RecordBatch], min_words: int, part: int) -> Iterator[pa.RecordBatch]:
    """Compare the passages of sorted suffixes with the same seed.

    A seed may go on in the partition before or after, and one with very many passages is
    compared in parts; what these leave open is marked for a comparison across all parts.
    """
    waiting, size, unfinished = [], 0, None
    for batch in blocks(batches, "context"):
        made = _passages(batch, min_words)
        if not made.size:
            continue
        if unfinished is None:
            unfinished = {int(made[0, 0])}
        waiting.append(made)
        size += made.shape[1]
        if size >= part:
            held = np.hstack(waiting)
            last = int(held[0, -1])
            cut = int(np.argmax(held[0] == last))
            if not cut:
                unfinished.add(last)
                cut = size
            yield from _first_places(held[:, :cut], unfinished, min_words)
            waiting, size, unfinished = [held[:, cut:]], size - cut, unfinished & {last}
    if size:
        held = np.hstack(waiting)
        yield from _first_places(held, unfinished | {int(held[0, -1])}, min_words)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS, part: int = PART) -> DataFrame:
    """Passages of at least ``min_words`` words that occur more than once.

    Returns ``doc_id``, ``first_word`` (from 0), ``n_words`` and ``original``. Every
    ``min_words`` words in a row that repeat are original where they stand first, by the
    smallest id and word, and a copy elsewhere; a passage joins those that overlap or touch.
    Words are separated by ASCII white space and compare exactly. A repeated row is another
    copy; rows with NULL take no part. About ``part`` passages are compared at once.
    """
    suffixes = sparse_suffixes(docs, min_words, seed_words)
    seeds = keep(suffixes.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1"))
    hot = F.broadcast(seeds.orderBy(F.desc("n"), "seed").limit(HOT_SEEDS).select("seed", F.lit(True).alias("hot")))
    dealt = seeds.join(hot, "seed", "left").select("seed", F.explode(
        F.sequence(F.lit(0), F.when(F.col("hot"), SHARES - 1).otherwise(0))).alias("share"))
    share = F.when(F.col("hot"), F.pmod(F.hash("doc_id", "at"), F.lit(SHARES))).otherwise(0)
    found = suffixes.join(hot, "seed", "left").withColumn("share", share).join(dealt, ["seed", "share"]).select(
        "doc_id", "at", "low", "high", "seed")
    order = ["seed", "context", "doc_id", "low"]
    # Ranges end at sampled keys, which pass through the driver; a few letters of the words are enough for them.
    ranges = ["seed", F.substring("context", 1, 32), "doc_id", "low"]
    compared = keep(_contexts(docs, found, min_words).repartitionByRange(*ranges).sortWithinPartitions(*order).mapInArrow(
        lambda batches: compare_sorted(batches, min_words, part),
        "doc_id long, original boolean, start long, end long, seed long, passage long, n long"))
    left = compared.where("passage is not null")
    heads = left.groupBy("seed", "passage").agg(F.min(F.struct("doc_id", "start")).alias("head"), F.sum("n").alias("n")).where("n > 1")
    columns = ["doc_id", "original", "start", "end"]
    spans = compared.where("passage is null").select(*columns).union(
        left.drop("n").join(heads, ["seed", "passage"]).withColumn("original", F.struct("doc_id", "start") == F.col("head")).select(*columns))
    along = Window.partitionBy("doc_id", "original").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("group", F.sum("new").over(along)).groupBy("doc_id", "original", "group")
            .agg(F.min("start").cast("int").alias("first_word"), (F.max("end") - F.min("start")).cast("int").alias("n_words"))
            .select("doc_id", "first_word", "n_words", "original"))


def without_words(text: str, passages: list[dict]) -> str:
    """Cut repeated passages out of a text; words of an original passage stay."""
    words = list(re.finditer(r"[^\x09-\x0D\x20]+", text))
    cut = np.zeros(len(words), bool)
    for original in (False, True):
        for p in passages:
            if p["original"] == original:
                cut[p["first_word"]:p["first_word"] + p["n_words"]] = not original
    edges = np.flatnonzero(np.diff(np.concatenate(([False], cut, [False])).astype(np.int8)))
    kept, at = [], 0
    for first, last in zip(edges[0::2], edges[1::2]):
        kept.append(text[at:words[first].start()])
        at = words[last].start() if last < len(words) else len(text)
    return "".join([*kept, text[at:]])


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents with each repeated passage left only where it stands first.

    All columns stay; ``n_chars``, if there, follows the text. A document of which no word is
    left goes. Documents without repeats stay as they are, also those with NULL.
    """
    longest = max(docs.columns, key=len)  # names that begin with it are free
    own_id, own = f"{longest}_id", f"{longest}_passages"
    passages = repeated_passages(docs, min_words).groupBy(F.col("doc_id").alias(own_id)).agg(
        F.collect_list(F.struct("first_word", "n_words", "original")).alias(own))
    copies = passages.where(F.exists(own, lambda p: ~p["original"]))
    place, count = docs.columns.index("text"), docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, left = batch.columns[:-1], np.ones(len(batch), bool)
            found = batch.column(len(columns))
            if found.null_count < len(batch):
                texts = columns[place].to_pylist()
                for row in np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False)):
                    texts[row] = without_words(texts[row], found[row].as_py())
                    left[row] = bool(texts[row].strip("\t\n\x0b\x0c\r "))
                columns[place] = pa.array(texts, pa.string())
                if count is not None:
                    sizes = pa.compute.cast(pa.compute.utf8_length(columns[place]), columns[count].type)
                    columns[count] = pa.compute.if_else(found.is_valid(), sizes, columns[count])
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1]).filter(pa.array(left))

    joined = docs.join(copies, docs["doc_id"] == copies[own_id], "left").drop(own_id)
    return joined.mapInArrow(run, docs.schema)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage of 50 or more words that occurs more than once in the documents."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
