"""Document quality by co-training a text view and a metadata view.

One classifier sees only a document's text, the other only what is known about it (source,
language, length). Over some rounds each labels all unlabelled documents it is sure of for the
other, which learns from sums over them. Both are then calibrated on labelled documents kept aside and combined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.leaks import _in_pieces, _summed
from tidemark.llm.texts import blocks, hashed_words
from tidemark.sources.tables import read_table

TEXT_SIZE, PAGE_SIZE = 4096, 256
FIT_ROWS = 4000  # labelled documents to fit on
SENT_LABELS = 4_000_000  # ids of up to so many labels go to every executor, which saves moving the texts each round
ROUNDS = 4
SURE = 0.95


def text_view(texts: pa.Array) -> np.ndarray:
    """Feature rows of texts: hashed words by their share, and shares of kinds of characters."""
    out = np.zeros((len(texts), TEXT_SIZE + 8), np.float32)
    hashes, firsts, starts, ends = hashed_words(texts, letters_only=True)
    terms = (hashes >> np.uint64(52)).astype(np.int64)
    for row, text in enumerate(texts.to_pylist()):
        own = terms[firsts[row]:firsts[row + 1]]
        out[row, :TEXT_SIZE] = np.sqrt(np.bincount(own, minlength=TEXT_SIZE) / max(len(own), 1))
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        size, words = max(len(data), 1), max(len(own), 1)
        kinds = np.bincount(data, minlength=256)
        out[row, TEXT_SIZE:] = [kinds[65:91].sum() / size, kinds[48:58].sum() / size, kinds[33:48].sum() / size,
                                kinds[58:65].sum() / size + kinds[91:97].sum() / size + kinds[123:127].sum() / size,
                                10 * kinds[10] / size, len(np.unique(own)) / words, len(data) == 0, 1 / words]
    return out


def page_view(source: list, lang: list, n_chars: list) -> np.ndarray:
    """Feature rows of metadata: hashed source and language, and the length's power of two."""
    out = np.zeros((len(source), PAGE_SIZE), np.float32)
    names = pa.array([x for s, g in zip(source, lang) for x in (f"source={s}".replace(" ", "_"), f"lang={g}".replace(" ", "_"))])
    hashes, firsts, _, _ = hashed_words(names)
    places = (hashes[firsts[:-1]] % np.uint64(PAGE_SIZE - 40)).astype(np.int64).reshape(-1, 2)
    rows = np.arange(len(source))
    out[rows, places[:, 0]] = out[rows, places[:, 1]] = 1
    out[rows, [PAGE_SIZE - 40 + min(max(int(n or 0), 0).bit_length(), 39) for n in n_chars]] = 1
    return out


def fit_logistic(rows: np.ndarray, truth: np.ndarray, even: bool = True, ridge: float = 1e-4, steps: int = 150,
                 others: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression; with ``even`` both classes weigh the same.

    ``others`` are weights and, per class, the sums of ``pool_sums`` at these weights over further
    rows. Together those weigh at most as much as ``rows``.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)]).astype(np.float32)
    weights, slope, spread = np.zeros(rows.shape[1], np.float32), np.float32(0), np.float32(0)
    sizes, pull, bend, base = np.array([(~truth).sum(), truth.sum()], float), np.float32(0), np.float32(0), np.float32(0)
    if others and others[1][:, 0].sum():
        base, sums = others
        sums = sums * min(1, len(rows) / sums[:, 0].sum())
        sizes += sums[:, 0]
        pull, bend = ((sums[:, 1:] * (0.5 / np.maximum(sizes, 1))[:, None]).sum(0).reshape(2, -1)).astype(np.float32)
    share = np.where(truth, *(0.5 / np.maximum(sizes, 1))[::-1]) if even else np.full(len(truth), 1 / len(truth))
    share = share.astype(np.float32)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-(rows @ weights))) - truth) * share
        gradient = rows.T @ error + ridge * weights + pull + bend * (weights - base)
        slope, spread = 0.9 * slope + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights -= 0.2 * (slope / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return weights


def logits(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return rows @ weights[:-1] + weights[-1]


def pool_sums(views: list[np.ndarray], weights: list[np.ndarray]) -> list[np.ndarray]:
    """What each view learns from the rows that the other is sure of, as sums that add up.

    Per view one row for poor and one for good: the number of rows, the gradient of their
    logistic loss at ``weights`` and a bound of its curvature along each weight.
    """
    chances, found = [1 / (1 + np.exp(-logits(v, w))) for v, w in zip(views, weights)], []
    for view, own, other in zip(views, chances, chances[::-1]):
        sums = []
        for good, sure in ((0, other < 1 - SURE), (1, other > SURE)):
            rows = np.hstack([view[sure], np.ones((sure.sum(), 1), view.dtype)])
            sums.append(np.concatenate([[len(rows)], (own[sure] - good) @ rows, rows.sum(1) @ rows / 4]))
        found.append(np.array(sums, float))
    return found


def co_train(views: list[np.ndarray], truth: np.ndarray, pool: Callable[[list[np.ndarray]], list[np.ndarray]],
             rounds: int = ROUNDS) -> list[np.ndarray]:
    """Weights of each view after exchanging confident labels; ``pool`` gives the ``pool_sums`` at some weights."""
    weights = [fit_logistic(rows, truth) for rows in views]
    for _ in range(rounds):
        weights = [fit_logistic(rows, truth, others=(w, sums)) for rows, w, sums in zip(views, weights, pool(weights))]
    return weights


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return text_view(batch.column(1)), page_view(*(batch.column(i).to_pylist() for i in (2, 3, 4)))


def score_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Score every document: ``doc_id``, ``text_score``, ``page_score``, ``score`` and ``keep``.

    ``labels`` has ``doc_id``, ``good`` (boolean); rows with NULL are left out. The models are
    fitted on about ``fit_rows`` labelled documents, chosen by the hash of their id, and on all
    unlabelled ones; every third labelled one only serves to calibrate. Scores are
    probabilities of being good, and ``keep`` is a score of 0.5 or more. Without labels of both
    kinds every score is 0.5. NULL columns count as a value of their own.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("source").cast("string"),
                       F.col("lang").cast("string"), F.col("n_chars").cast("long"))
    labels = labels.select(F.col("doc_id").cast("long"), F.col("good").cast("boolean")).dropna()
    known = labels.count()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, fit_rows / max(known, 1)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            packed = [pa.array([row.astype(np.float16).tobytes() for row in view], pa.binary()) for view in _views(batch)]
            yield pa.record_batch([batch.column(0), *packed, batch.column(5)], ["doc_id", "text_view", "page_view", "good"])

    schema = "doc_id long, text_view binary, page_view binary, good boolean"
    picked = rows.join(labels.where(drawn), "doc_id").mapInArrow(features, schema).toArrow().sort_by("doc_id")
    ids = labels.select("doc_id")
    others = rows.join(F.broadcast(ids) if known <= SENT_LABELS else ids, "doc_id", "left_anti")

    def pool(weights: list[np.ndarray]) -> list[np.ndarray]:
        sizes = [2 * (1 + 2 * len(w)) for w in weights]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(-(-sum(sizes) // 64) * 64)
            for batch in blocks(batches, "text"):
                sums[:sum(sizes)] += np.concatenate([s.ravel() for s in pool_sums(_views(batch), weights)])
            yield _in_pieces(sums)

        sums = _summed(others.mapInArrow(add, "piece long, values array<double>"))
        sums = sums if sums.size else np.zeros(sum(sizes))
        return [part.reshape(2, -1) for part in np.split(sums[:sum(sizes)], sizes[:1])]

    def views(table: pa.Table) -> list[np.ndarray]:
        return [np.array([np.frombuffer(x, np.float16) for x in table[c].to_pylist()], np.float32).reshape(len(table), -1)
                for c in ("text_view", "page_view")]

    truth, weights, mix = np.array(picked["good"].to_pylist(), bool), None, None
    if 0 < truth.sum() < len(truth):
        seen, aside = views(picked), np.arange(len(truth)) % 3 == 0
        if not 0 < truth[aside].sum() < aside.sum() or not 0 < truth[~aside].sum() < (~aside).sum():
            aside = np.ones(len(truth), bool)
        fit = ~aside if not aside.all() else aside
        weights = co_train([v[fit] for v in seen], truth[fit], pool)
        both = [logits(v[aside], w)[:, None] for v, w in zip(seen, weights)]
        mix = [fit_logistic(m, truth[aside], even=False) for m in (*both, np.hstack(both))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            scores = [np.full(len(batch), 0.5)] * 3
            if weights:
                both = [logits(v, w)[:, None] for v, w in zip(_views(batch), weights)]
                scores = [1 / (1 + np.exp(-logits(m, w))) for m, w in zip((*both, np.hstack(both)), mix)]
            yield pa.record_batch([batch.column(0), *(pa.array(s, pa.float64()) for s in scores), pa.array(scores[2] >= 0.5)],
                                  ["doc_id", "text_score", "page_score", "score", "keep"])

    return rows.mapInArrow(run, "doc_id long, text_score double, page_score double, score double, keep boolean")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document; good means labelled as of quality and not toxic."""
    labels = read_table(spark, base_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return score_quality(read_table(spark, base_dir, "documents"), labels)
