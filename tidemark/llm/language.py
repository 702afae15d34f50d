"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three characters. The weights are
trained with follow-the-regularised-leader and elastic-net penalties, and a temperature
fitted on texts left out of training calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

UNKNOWN = "und"
BITS = 15
TRAIN_PER_LANGUAGE = 500
_ODD = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a whole text and how often each occurs.

    Letters count in lower case; digits, signs and white space of ASCII all count as a gap.
    """
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where((codes < 97) | ((codes > 122) & (codes < 128)), np.uint32(32), codes)
    counts, hashed = np.zeros(1 << BITS, np.int64), np.zeros(len(codes), np.uint32)
    for size, odd in enumerate(_ODD):
        hashed = (hashed[: len(codes) - size] ^ codes[size:]) * odd
        counts += np.bincount(hashed >> np.uint32(32 - BITS), minlength=1 << BITS)
    places = np.flatnonzero(counts)
    return places, counts[places]


@dataclass
class LanguageModel:
    """Trained weights; ``languages`` is empty if there was nothing to learn from."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros((1 << BITS, 0)))
    temperature: float = 1.0

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        places, counts = grams(text)
        values = (1 + np.log(counts)) * self.idf[places]
        return places, values / max(np.linalg.norm(values), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most probable language and its probability; ``und`` for a text without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        places, values = self.vector(text)
        chances = softmax(values @ self.weights[places] / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    out = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return out / out.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3,
               rate: float = 1.0, smooth: float = 1.0, lasso: float = 0.01, ridge: float = 0.01) -> np.ndarray:
    """Weights per n-gram and class by follow-the-regularised-leader with elastic net."""
    pulls, squares = np.zeros((1 << BITS, classes)), np.zeros((1 << BITS, classes))

    def weights(pull: np.ndarray, square: np.ndarray) -> np.ndarray:
        shrunk = np.sign(pull) * lasso - pull
        return np.where(np.abs(pull) > lasso, shrunk / ((smooth + np.sqrt(square)) / rate + ridge), 0.0)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            places, values, truth = rows[i]
            pull, square = pulls[places], squares[places]
            now = weights(pull, square)
            error = softmax(values @ now)
            error[truth] -= 1
            slope = np.outer(values, error)
            step = (np.sqrt(square + slope**2) - np.sqrt(square)) / rate
            pulls[places], squares[places] = pull + slope - step * now, square + slope**2
    return weights(pulls, squares)


def _gram_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each hashed n-gram occurs; only sums per n-gram leave the tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found[grams(text.as_py())[0]] += 1
        places = np.flatnonzero(found)
        yield pa.record_batch([pa.array(places), pa.array(found[places])], ["gram", "texts"])

    sums = texts.mapInArrow(run, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    out = np.zeros(1 << BITS)
    for gram, n in sums.collect():
        out[gram] = n
    return out


def train(examples: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on rows of ``text`` and ``lang``; rows with NULL in either are left out.

    N-gram frequencies cover all rows. The weights are fitted on about ``per_language``
    different texts of each language, chosen by the hash of the text; every fifth of them
    only serves to fit the temperature.
    """
    examples = examples.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    sizes = {r["lang"]: r for r in examples.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts")).collect()}
    frequencies, languages = _gram_frequencies(examples.select("text")), sorted(sizes)
    model = LanguageModel(languages, np.log((1 + sum(r["rows"] for r in sizes.values())) / (1 + frequencies)) + 1)
    if not languages:
        return model
    share = F.create_map(*(F.lit(x) for k, r in sizes.items() for x in (k, min(1.0, per_language / r["texts"]))))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [model.vector(t.as_py()) for t in batch.column(0)]
            yield pa.record_batch([pa.array([v[i].astype(kind) for v in vectors], pa.list_(arrow))
                                   for i, kind, arrow in ((0, np.int32, pa.int32()), (1, np.float32, pa.float32()))]
                                  + [batch.column(1)], ["places", "counts", "lang"])

    rows = [(np.array(r[0]), np.array(r[1]), languages.index(r[2])) for r in
            examples.where(drawn).dropDuplicates().mapInArrow(run, "places array<int>, counts array<float>, lang string").collect()]
    rows.sort(key=lambda r: (r[2], len(r[0]), r[1].tobytes()))
    fit, spare = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    model.weights = train_ftrl(fit or rows, len(languages))
    logits, truth = np.array([v @ model.weights[p] for p, v, _ in spare]), [r[2] for r in spare]
    model.temperature = min(np.geomspace(0.05, 5, 60), key=lambda t: -np.log(
        softmax(logits / t)[range(len(truth)), truth] + 1e-12).mean())
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its text alone.

    A text that is NULL or has no letter, and any text if the model knows no language, is
    ``und`` with score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: F.Column) -> F.Column:
    """Every fifth document by a checksum of its id; these are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out ones."""
    docs = read_table(spark, base_dir, "documents")
    found = identify(docs, train(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
