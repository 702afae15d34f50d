"""Near-duplicate groups of documents by the Jaccard similarity of their word shingles.

Each document's set of shingles is summed up by many minima under universal hashes. Bands of
minima deal the sets into buckets, whose members are compared first by their signatures, then
by their full sets. Each is compared with one hub of its bucket; linked members need no further
comparison, so most of a large group of near copies costs one comparison a member, not one a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.texts import blocks, hashed_words, keep, span_hashes
from tidemark.sources.tables import read_table

SHINGLE_WORDS = 2
MIN_PERCENT = 80
BANDS, BAND_ROWS = 32, 5  # three of a million pairs at 80 percent meet in no bucket
#: Share of equal minima from which full sets are compared: 4.7 standard deviations below 0.8.
MIN_AGREEING = 0.65
UNIT_SHINGLES = 1_000_000  # of sets that a task compares at once
_MIX = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Words stand between ASCII white space, A-Z count as lower case. A text of fewer than
    ``size`` words is one shingle; a text without words, or NULL, has none.
    """
    words, firsts, *_ = hashed_words(texts)
    counts = np.diff(firsts)
    numbers = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.cumsum(numbers)
    text = np.repeat(np.arange(len(numbers)), numbers)
    starts = firsts[:-1][text] + np.arange(len(text)) - (ends - numbers)[text]
    hashes = span_hashes(words, starts, np.minimum(starts + size, firsts[1:][text]))
    return [np.unique(part) for part in np.split(hashes, ends[:-1])]


def minima(sets: list[np.ndarray], count: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The smallest value of each non-empty set under ``count`` hashes ``a * x + b``, a row a set."""
    draw = np.random.default_rng(42)
    factors = draw.integers(0, 1 << 31, count, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 1 << 32, count, np.uint32)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), count), np.uint32)
    for i, (a, b) in enumerate(zip(factors, shifts)):
        out[:, i] = np.minimum.reduceat(values * a + b, starts)
    return out


def _buckets(signatures: np.ndarray) -> np.ndarray:
    """The bucket of every signature in every band: the band's number and its minima, a byte each."""
    out = np.broadcast_to(np.arange(BANDS), (len(signatures), BANDS)).astype(np.int64)
    for i in range(BAND_ROWS):
        out = out << 8 | signatures[:, i::BAND_ROWS]
    return out


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Of every document: size and 128-bit digest of its set, one byte a minimum, and its buckets."""
    names = ["doc_id", "n_shingles", "key_1", "key_2", "signature", "buckets"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sets = shingle_sets(batch.column(1), size)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            keys, signatures = np.zeros((2, len(sets)), np.uint64), [None] * len(sets)
            numbers: list[np.ndarray | None] = [None] * len(sets)
            if full.size:
                filled = [sets[i] for i in full]
                values, starts = np.concatenate(filled), np.cumsum([0, *map(len, filled[:-1])])
                keys[0, full] = np.add.reduceat(values, starts)
                keys[1, full] = np.add.reduceat((values ^ (values >> np.uint64(31))) * _MIX, starts)
                found = minima(filled).astype(np.uint8)
                for i, signature, row in zip(full, found, _buckets(found)):
                    signatures[i], numbers[i] = signature.tobytes(), row
            yield pa.record_batch([batch.column(0), pa.array(sizes), *(pa.array(k.view(np.int64)) for k in keys),
                                   pa.array(signatures, pa.binary()), pa.array(numbers, pa.list_(pa.int64()))], names)

    return docs.mapInArrow(run, "doc_id long, n_shingles long, key_1 long, key_2 long, signature binary, buckets array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sets = pa.array([s.view(np.int64) for s in shingle_sets(batch.column(1), size)], pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0), sets], ["node", "shingles"])

    return docs.mapInArrow(run, "node long, shingles array<long>")


def _agreeing(pairs: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` whose signatures ``of_a`` and ``of_b`` agree often enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(len(batch), -1) for c in batch.columns[2:])
            yield batch.select([0, 1]).filter(pa.array((one == two).mean(1) >= MIN_AGREEING))

    return pairs.select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long")


def _both(pairs: DataFrame, facts: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of both ends of each pair."""
    for end in "ab":
        pairs = pairs.join(facts.select(F.col("node").alias(end), F.col(column).alias(f"of_{end}")), end)
    return pairs


def _similar(common: F.Column | np.ndarray, one: F.Column | int, two: F.Column | np.ndarray, min_percent: int) -> F.Column | np.ndarray:
    """Whether sets of these sizes with ``common`` shingles in common are alike enough."""
    return 100 * common >= min_percent * (one + two - common)


def _units(members: DataFrame) -> DataFrame:
    """Deal the members of every bucket to units in which all pairs left to compare meet once.

    ``joined`` members are connected with each other already. They and the others are cut into
    parts of about UNIT_SHINGLES; a unit has one part of others and one part of either kind.
    """
    sizes = members.groupBy("bucket").agg(*(F.ceil(F.coalesce(F.sum(F.when(F.col("joined") == side, F.size("shingles"))), F.lit(0))
                                                   / UNIT_SHINGLES).alias(name) for side, name in ((False, "n_others"), (True, "n_joined"))))
    draw = F.xxhash64("node", "bucket")
    own = F.when(F.col("joined"), F.col("n_others") + F.pmod(draw, F.col("n_joined"))).otherwise(F.pmod(draw, F.col("n_others")))
    partners = F.when(F.col("joined"), F.col("n_others")).otherwise(F.col("n_others") + F.col("n_joined"))
    return (members.join(sizes, "bucket").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), partners - 1)))
            .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "root", "signature", "shingles"))


def _connect(unit: pa.Table, min_percent: int) -> pa.Table:
    """Links between differently rooted members of a unit, as few as connect what is alike enough.

    A pair that meets in several bands is compared in the first of them only.
    """
    nodes, own = unit["node"].to_numpy(), unit["own"].to_numpy()
    roots = np.unique(unit["root"].to_numpy(), return_inverse=True)[1]
    signatures = np.frombuffer(b"".join(unit["signature"].to_pylist()), np.uint8).reshape(len(nodes), -1)
    lists = unit["shingles"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    numbers = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    sets = np.split(numbers, np.cumsum(sizes)[:-1])
    band, known, links = unit["bucket"][0].as_py() >> 8 * BAND_ROWS, np.zeros(len(numbers) + 1, bool), []
    pool = np.flatnonzero(own == unit["j"][0].as_py())
    for asked in np.flatnonzero(own == unit["i"][0].as_py()):
        others = pool[roots[pool] != roots[asked]]
        equal = signatures[others] == signatures[asked]
        first_band = equal.reshape(len(others), BANDS, BAND_ROWS).all(2).argmax(1)
        others = others[(equal.mean(1) >= MIN_AGREEING) & (first_band == band)]
        if not others.size:
            continue
        known[sets[asked]] = True
        found = known[np.concatenate([sets[i] for i in others])]
        known[sets[asked]] = False
        common = np.add.reduceat(found, np.cumsum([0, *sizes[others[:-1]]]), dtype=np.int64)
        others = others[_similar(common, sizes[asked], sizes[others], min_percent)]
        joined, places = np.unique(roots[others], return_index=True)
        links += [(nodes[asked], nodes[i]) for i in others[places]]
        roots[np.isin(roots, joined)] = roots[asked]
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table([ends[:, 0], ends[:, 1]], ["a", "b"])


def similar_roots(members: DataFrame, signatures: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Component roots (``node``, ``root``) of all sets that share a bucket and are alike enough.

    ``members`` has ``bucket`` and ``node``. First each member is compared with the smallest node
    of its buckets, which connects most of a group of near copies. Where a bucket still has
    several components, their members are compared with each other, in units of bounded size.
    """
    hubs = members.groupBy("bucket").agg(F.min("node").alias("hub"))
    pairs = members.join(hubs, "bucket").where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    close = _both(_agreeing(_both(pairs, signatures, "signature")), sets, "shingles")
    close = close.where(_similar(F.size(F.array_intersect("of_a", "of_b")), F.size("of_a"), F.size("of_b"), min_percent))
    links = keep(close.select("a", "b"))
    roots = keep(connected_components(links))
    rooted = members.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    # The hub is the smallest node, but its root may be smaller; most members share that root.
    main = rooted.groupBy("bucket").agg(F.min_by("root", "node").alias("main"))
    rest = _open(rooted, "root").join(main, "bucket").withColumn("joined", F.col("root") == F.col("main")).drop("main")
    units = _units(keep(rest.join(signatures, "node").join(sets, "node")))
    more = units.groupBy("bucket", "i", "j").applyInArrow(lambda unit: _connect(unit, min_percent), "a long, b long")
    return connected_components(links.union(keep(more)))


def _open(members: DataFrame, column: str) -> DataFrame:
    """Members of buckets in which ``column`` has more than one value."""
    spread = members.groupBy("bucket").agg(F.min(column).alias("low"), F.max(column).alias("high"))
    return members.join(spread.where("low <> high").select("bucket"), "bucket", "left_semi")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents whose shingle sets are linked by steps of at least ``min_percent`` similarity.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of the group) and ``kept`` (whether that is its own). A document without words,
    or with a NULL text, is a group of its own. Equal ``doc_id`` stand for one document. Rows
    without a ``doc_id`` are never kept; they belong to the group of an equal document, if any,
    else their ``component_id`` is NULL. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = keep(_sketches(docs, shingle))
    keys = ["key_1", "key_2"]
    groups = sketches.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("first_doc"))
    heads = sketches.join(groups.withColumnRenamed("first_doc", "doc_id"), [*keys, "doc_id"], "left_semi")
    buckets = heads.select(F.explode("buckets").alias("bucket"), F.col("doc_id").alias("node"))
    members = keep(_open(buckets, "node"))
    texts = docs.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    roots = similar_roots(members, heads.select(F.col("doc_id").alias("node"), "signature"),
                          keep(_full_sets(texts, shingle)), min_percent)
    labels = groups.join(roots, F.col("first_doc") == F.col("node"), "left").select(
        *keys, F.coalesce("root", "first_doc").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", "n_shingles", *keys).join(labels, keys, "left")
            .select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
