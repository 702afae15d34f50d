"""Benchmark items that leaked into a corpus, paraphrased or not.

Windows of all documents and stretches of the benchmark items become TF-IDF vectors of
hashed words, projected on the leading singular vectors of the corpus (latent semantic
indexing). Pairs with a high cosine are candidates; the longest common subsequence of words,
and for paraphrases the item's answer, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import blocks, hashed_words, span_hashes
from tidemark.sources.tables import read_table

TERMS = 1 << 14  # hashed words; all statistics have this size whatever the corpus
RANK = 64
STEP, STEPS = 8, 3  # windows of 24 words begin at every eighth word
STRETCH = 16  # an item is searched by its stretches of 16 words, each inside some window
MIN_COSINE = 0.4
MIN_ITEM_WORDS = 8  # shorter items are found word for word
ITEM_BLOCK = 1_000
PIECES, FAN = 64, 64  # statistics are added up in so many pieces, of so many tasks at a time
COPY, PARAPHRASE = 0.8, 0.6  # shares of an item's words in common order


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(50)).astype(np.int64)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """One of 64 bits per word; the union over a passage says which words it can't hold."""
    return np.uint64(1) << (hashes >> np.uint64(44) & np.uint64(63))


def _steps(firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the consecutive stretches of ``size`` words of each text, and their texts."""
    counts = -(-np.diff(firsts) // size)
    texts = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts)
    return firsts[texts] + within * size, texts


def _stretch_sums(weights: np.ndarray, terms: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Sum of the words' rows of ``weights`` over each stretch of up to ``size`` words; its last row is zero."""
    places = starts[:, None] + np.arange(size)
    own = places < np.append(starts[1:], len(terms))[:, None]
    columns = np.where(own, terms[np.minimum(places, len(terms) - 1)], len(weights) - 1).T
    sums = weights[columns[0]]
    for column in columns[1:]:
        sums += weights[column]
    return sums


def _summed(parts: DataFrame) -> np.ndarray:
    """Add up arrays given in numbered pieces, in levels; one small array per piece reaches the driver.

    A level adds up the arrays of ``FAN`` tasks at a time, so no task gets more of them the more
    tasks there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for piece, part, values in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                sums[piece, part] = sums.get((piece, part), 0) + values.values.to_numpy()
        if sums:
            yield pa.record_batch([*map(pa.array, zip(*sums)), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["piece", "part", "values"])

    count = parts.rdd.getNumPartitions()
    parts = parts.select("piece", F.spark_partition_id().alias("part"), "values")
    while count > 1:
        count = -(-count // FAN)
        parts = parts.withColumn("part", F.pmod("part", F.lit(count))).repartition(max(count, PIECES), "piece", "part").mapInArrow(
            run, "piece long, part long, values array<double>")
    rows = parts.collect()
    return np.concatenate([np.array(r["values"]) for r in sorted(rows, key=lambda r: r["piece"])]) if rows else np.zeros(0)


def _in_pieces(values: np.ndarray, pieces: int = PIECES) -> pa.RecordBatch:
    return pa.record_batch([pa.array(range(pieces)), pa.array(list(values.reshape(pieces, -1)), pa.list_(pa.float64()))],
                           ["piece", "values"])


def latent_space(texts: DataFrame, rank: int = RANK) -> np.ndarray:
    """Weights that turn word counts into latent vectors: one row per hashed word.

    Frequencies and the randomised singular value decomposition (a Nyström sketch of the
    term-by-term matrix) cover every window of every text, in two passes.
    """
    size = STEP * STEPS

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * TERMS)  # windows with each word; the second half starts with their number
        for batch in blocks(batches, "text"):
            hashes, firsts, _, _ = hashed_words(batch.column(0), letters_only=True)
            starts, _ = _steps(firsts, size)
            window = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hashes))))
            keys = np.sort(window * TERMS + _terms(hashes))
            seen[:TERMS] += np.bincount(keys[np.diff(keys, prepend=-1) > 0] % TERMS, minlength=TERMS)
            seen[TERMS] += len(starts)
        yield _in_pieces(seen)

    counts = _summed(texts.mapInArrow(frequencies, "piece long, values array<double>"))
    if not counts.size or not counts[TERMS]:
        return np.zeros((TERMS, rank), np.float32)
    idf = np.log((1 + counts[TERMS]) / (1 + counts[:TERMS]))
    probe = np.linalg.qr(np.random.default_rng(5).standard_normal((TERMS, rank + 16)))[0]
    scaled = np.vstack([idf[:, None] * probe, np.zeros((1, probe.shape[1]))]).astype(np.float32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((scaled.shape[1], TERMS))
        for batch in blocks(batches, "text"):
            hashes, firsts, _, _ = hashed_words(batch.column(0), letters_only=True)
            if len(hashes):
                starts, _ = _steps(firsts, size)
                terms, lengths = _terms(hashes), np.diff(np.append(starts, len(hashes)))
                norms = np.add.reduceat((idf**2)[terms], starts)  # rows of the matrix have unit length
                seen = (_stretch_sums(scaled, terms, starts, size) / np.maximum(norms, 1e-9)[:, None]).T.copy()
                for row, values in zip(total, seen):
                    row += np.bincount(terms, np.repeat(values, lengths), TERMS)
        yield _in_pieces((total * idf).T.ravel())

    image = _summed(texts.mapInArrow(sketch, "piece long, values array<double>")).reshape(TERMS, -1)
    shift = 1e-6 * np.linalg.norm(image)
    image += shift * probe
    core = probe.T @ image
    left, singular, _ = np.linalg.svd(image @ np.linalg.inv(np.linalg.cholesky((core + core.T) / 2)).T, full_matrices=False)
    # Dividing by the singular values keeps the language of a text from dominating the cosine.
    return (idf[:, None] * left[:, :rank] / np.maximum(singular[:rank], 1e-9)).astype(np.float32)


def common_order(item: dict[int, int], full: int, words: list[int], least: float = 0) -> int:
    """Length of the longest common subsequence; ``item`` has a bit mask of places per word.

    Returns 0 if fewer than ``least`` words occur in the item at all, since none longer exists.
    """
    known, state = list(filter(None, map(item.get, words))), full
    if len(known) < least:
        return 0
    for match in known:
        hit = state & match
        state = ((state + hit) | (state - hit)) & full
    return full.bit_length() - state.bit_count()


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-20)


def _fullest(size: int) -> int:
    """How many words of a paraphrase some stretch of an item of ``size`` words holds at least."""
    before = max(-(-size // STRETCH) - 1, 0)  # the last stretch has only the other words to itself
    alone, most = size - before * STRETCH, int(PARAPHRASE * min(size, STRETCH))
    return next((n for n in range(most) if n * before + min(n, alone) >= PARAPHRASE * size - 1e-9), most)


def _exact(words: np.ndarray, firsts: np.ndarray, short: dict[int, dict[int, list[int]]]) -> set[tuple[int, int]]:
    """Texts and items of ``short`` (by number of words, then by hash) that stand in them word for word."""
    text, found = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)), set()
    for size, items in short.items():
        starts = np.arange(max(len(words) - size + 1, 0))
        starts = starts[text[starts] == text[starts + size - 1]]
        hashes = span_hashes(words, starts, starts + size)
        hit = np.isin(hashes, np.array(list(items), np.uint64))
        for at, value in np.unique(np.stack([text[starts[hit]].astype(np.uint64), hashes[hit]]), axis=1).T.tolist():
            found |= {(at, number) for number in items[value]}
    return found


def _search(docs: DataFrame, items: list[tuple[int, str, str | None]], space: np.ndarray) -> DataFrame:
    """Verified hits of one block of benchmark items in all documents."""
    hashes, firsts, _, _ = hashed_words(pa.array([i[1] for i in items], pa.string()), letters_only=True)
    answers, answer_firsts, _, _ = hashed_words(pa.array([i[2] for i in items], pa.string()), letters_only=True)
    known, vectors, owners, held, marks, spare = [], [], [], [], [], []
    short: dict[int, dict[int, list[int]]] = {}
    for number, (first, last) in enumerate(zip(firsts[:-1], firsts[1:])):
        words, masks = hashes[first:last].tolist(), {}
        for place, word in enumerate(words):
            masks[word] = masks.get(word, 0) | 1 << place
        known.append((masks, (1 << len(words)) - 1, answers[answer_firsts[number]:answer_firsts[number + 1]].tolist()))
        if 0 < len(words) < MIN_ITEM_WORDS:
            value = int(span_hashes(hashes, firsts[number:number + 1], firsts[number + 1:number + 2])[0])
            short.setdefault(len(words), {}).setdefault(value, []).append(number)
        if len(words) >= MIN_ITEM_WORDS:
            for at in range(0, len(words), STRETCH):
                at = max(min(at, len(words) - STRETCH), 0)
                stretch = hashes[first + at:min(first + at + STRETCH, last)]
                part = _terms(stretch)
                vectors.append(space[part].sum(0))
                marks.append(np.bitwise_or.reduce(_bits(stretch)))
                spare.append(len(stretch) - int(marks[-1]).bit_count())
                owners.append(number)
                held.append(np.isin(np.arange(TERMS), part))
    asked, owner, ids = _units(np.array(vectors or [np.zeros(space.shape[1])], np.float32)), np.array(owners or [0]), [i[0] for i in items]
    member = np.array(held or [np.zeros(TERMS, bool)])
    padded = np.vstack([space, np.zeros((1, space.shape[1]), space.dtype)])
    need = np.array([_fullest(k[1].bit_length()) for k in known])[owner]
    mark, least = np.array(marks or [0], np.uint64), need - np.array(spare or [0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            own, first, _, _ = hashed_words(batch.column(1), letters_only=True)
            if not len(own):
                continue
            starts, texts = _steps(first, STEP)
            terms = np.append(_terms(own), np.zeros(STEP * STEPS, np.int64))
            sums = _stretch_sums(padded, terms[:len(own)], starts, STEP)
            windows, bits = sums.copy(), np.bitwise_or.reduceat(_bits(own), starts)
            union = bits.copy()
            for ahead in range(1, STEPS):
                same = texts[ahead:] == texts[:-ahead]
                windows[:-ahead][same] += sums[ahead:][same]
                union[:-ahead][same] |= bits[ahead:][same]
            units, found = _units(windows), dict.fromkeys(_exact(own, first, short), 1.0)
            for low in range(0, len(units), 512):
                near, query = np.divmod(np.flatnonzero(units[low:low + 512] @ asked.T >= MIN_COSINE), len(asked))
                # A window with too few words of the stretch can't pass the comparison below.
                enough = np.bitwise_count(union[low + near] & mark[query]) >= least[query]
                near, query = near[enough], query[enough]
                places = starts[low + near][:, None] + np.arange(STEP * STEPS)
                enough = member[query[:, None], terms[places]].sum(1) >= need[query]
                for window, query in zip(near[enough], query[enough]):
                    number, text = int(owner[query]), int(texts[low + window])
                    masks, full, answer = known[number]
                    size, at = full.bit_length(), int(starts[low + window])
                    near = own[max(at - size, first[text]):min(at + STEP * STEPS + size, first[text + 1])].tolist()
                    share = common_order(masks, full, near, PARAPHRASE * size - 1e-9) / size
                    if share >= COPY or share >= PARAPHRASE and _holds(near, answer):
                        found[text, number] = max(share, found.get((text, number), 0))
            if found:
                yield pa.record_batch([batch.column(0).take(pa.array([t for t, _ in found])), pa.array([ids[n] for _, n in found], pa.int64()),
                                       pa.array(list(found.values()), pa.float64())], ["doc_id", "item_id", "share"])

    return docs.mapInArrow(run, "doc_id long, item_id long, share double")


def _holds(words: list[int], answer: list[int]) -> bool:
    """Whether the words of an answer stand in a text one after the other."""
    return bool(answer) and any(words[i:i + len(answer)] == answer for i, w in enumerate(words) if w == answer[0])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where a document holds a benchmark item.

    ``share`` is the part of the item's words found in common order: 0.8 or more is a copy;
    from 0.6 on it is a paraphrase if the answer stands next to it word for word. The answer is
    the benchmark's column ``answer`` or else the item's last four words. Items are searched in
    blocks against all documents. Items under eight words
    are only found word for word. Rows with NULL and items without words take no part.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).dropna()
    last = F.array_join(F.slice(F.split(F.rtrim("text"), r"\s+"), F.greatest(F.lit(-4), -F.size(F.split(F.rtrim("text"), r"\s+"))), 4), " ")
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else last
    rows = (benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"), answer.alias("answer"))
            .dropna(subset=["item_id", "text"]).toLocalIterator())
    space, found = None, []
    while block := [tuple(r) for r in islice(rows, ITEM_BLOCK)]:
        space = latent_space(texts.select("text")) if space is None else space
        found.append(_search(texts, block, space))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double")
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
