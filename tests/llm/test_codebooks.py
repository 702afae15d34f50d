"""Codes from metric trees against plain rounds over all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import codebooks
from tidemark.llm.neighbours import whole_steps


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks, codes and errors, looking at every vector in every round."""
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        far = np.stack([((cut[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)], 1)
        codes = far.argmin(2)
        for p in range(parts if step < rounds else 0):
            for e in set(codes[:, p]):
                mine = cut[codes[:, p] == e, p]
                books[p, e] = mine.sum(0) // len(mine)
    return books, codes, far.min(2).sum(1)


@pytest.fixture(scope="module")
def vectors():
    """Clouds of different density, many equal vectors, and ties between entries."""
    draw = np.random.default_rng(3)
    centres = draw.integers(-900, 900, (30, 8))
    clouds = centres[draw.integers(0, 30, 2500)] + draw.integers(-40, 40, (2500, 8))
    return np.concatenate([clouds, np.tile(centres[0], (900, 1)), draw.integers(-3, 3, (900, 8))])


@pytest.mark.parametrize("tasks", [1, 7])
def test_codes_equal_plain_rounds(spark, vectors, tasks):
    rows = [(i, i % 3 or None, v.tolist()) for i, v in enumerate(vectors)]
    data = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").repartition(tasks)
    coded, books = codebooks.compress(data, parts=2, entries=40, rounds=4)
    expected_books, codes, errors = plain_codes(vectors, 2, 40, 4)
    assert np.array_equal(books, expected_books)
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == {
        i: (c.tolist(), e) for i, (c, e) in enumerate(zip(codes, errors))}


def test_most_balls_are_owned_whole(vectors):
    points = vectors.astype(float)
    nodes, order = codebooks.flatten(codebooks.grow(points, np.arange(len(points))), 8)
    assert sorted(order) == list(range(len(points)))
    found = list(codebooks.owners(nodes, points[order], np.unique(points, axis=0)[::150]))
    assert sum(node["size"] for node, _ in found) == len(points)
    assert sum(node["size"] for node, entry in found if isinstance(entry, int)) > len(points) / 3


def test_odd_rows(spark):
    rows = [(4, [1.0, 2.0], 1), (2, [0.5, -0.0001], None), (3, None, 1), (None, [1.0, 1.0], 1), (5, [float("nan"), 1.0], 1),
            (6, [1.0], 1), (7, [None, 1.0], 1), (2, [0.5, -0.0001], None)]
    data = spark.createDataFrame(rows, "vec_id long, vector array<double>, label int").withColumn("codes", F.lit("clash"))
    data = data.withColumn("vector", whole_steps(F.col("vector"), 1024))
    coded, books = codebooks.compress(data, parts=2)
    assert sorted((r.vec_id, r.codes, r.error) for r in coded.collect()) == [(2, [0, 0], 0), (2, [0, 0], 0), (4, [2, 2], 0)]
    assert books.tolist() == [[[512], [512], [1024]], [[-1], [-1], [2048]]]
    assert codebooks.compress(data.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        codebooks.compress(data, parts=3)


def test_all_embeddings(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").toPandas().sort_values("vec_id")
    _, codes, errors = plain_codes(np.floor(np.stack(table.embedding).astype(float) * 1024).astype(np.int64), 4, 256, 4)
    got = codebooks.embedding_codes(spark, small_dir).toPandas().sort_values("vec_id")
    assert got.code.tolist() == ["".join(f"{c:02x}" for c in row) for row in codes]
    assert got.error.tolist() == errors.tolist()
    by_label = table.assign(error=errors).groupby("label").error.sum()
    assert got.label_error.tolist() == by_label[table.label].tolist() and got.codebooks_sha256.nunique() == 1
