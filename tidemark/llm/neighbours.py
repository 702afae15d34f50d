"""Exact top-k search by inner product as a Voronoi join.

One extra coordinate gives all vectors equal length, after which the highest inner product
is the smallest distance. Queries are grouped by their nearest pivot; summaries of the cells
bound how far a group's neighbours can be, and only vectors within that bound travel to the
group. Each group is solved in blocks of bounded size with exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import keep
from tidemark.sources.tables import read_table

PIVOTS = 64
BLOCK = 20_000  # vectors that a task compares at once
QUERY_BLOCK = 2_000


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled with zeros."""
    lengths = np.asarray(pa.compute.list_value_length(lists))
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _distances(points: np.ndarray, pivots: np.ndarray, reach: float, query: bool) -> np.ndarray:
    """Distances to the pivots after lifting all vectors but queries to length ``reach``."""
    def lift(rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(reach**2 - (rows.astype(float) ** 2).sum(1), 0))

    extra = np.zeros(len(points)) if query else lift(points)
    squares = ((points.astype(float) ** 2).sum(1) + extra**2)[:, None] + reach**2
    inner = points.astype(float) @ pivots.T.astype(float) + np.outer(extra, lift(pivots))
    return np.sqrt(np.maximum(squares - 2 * inner, 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def top_k(data: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows of ``data`` with the highest inner product for each query.

    Both have ``vec_id`` and ``vector`` (array of long; a shorter vector counts as filled with
    zeros). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, a row with the query's own id is no candidate, and repeated rows count once.
    Rows with NULL in either column take no part.
    """
    data, queries = (keep(d.select("vec_id", "vector").dropna().dropDuplicates(["vec_id"])) for d in (data, queries))
    names = "query_id long, vec_id long, score long"
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size = data.agg(F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    width = max(size[1] or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    if not size[0]:
        return data.sparkSession.createDataFrame([], f"query_id long, rank int, {names[15:]}")
    reach = size[2]
    chosen = data.orderBy(F.xxhash64("vec_id")).limit(pivots).select("vector").toArrow().column(0).combine_chunks()
    centres = np.unique(_matrix(chosen, width), axis=0)

    def cells(frame: DataFrame, query: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                far = _distances(_matrix(batch.column(1), width), centres, reach, query)
                near = far.argmin(1)
                yield pa.record_batch([*batch.columns, pa.array(near.astype(np.int32)),
                                       pa.array(far[np.arange(len(far)), near])], ["vec_id", "vector", "cell", "far"])

        return frame.mapInArrow(run, "vec_id long, vector array<long>, cell int, far double")

    near = Window.partitionBy("cell").orderBy("far")
    closest = (cells(data, False).select("cell", "far").withColumn("n", F.row_number().over(near))
               .where(F.col("n") <= k + 1).collect())  # k + 1 rows a pivot, as one may be the query itself
    grouped = keep(cells(queries, True))
    groups = {r[0]: (r[1], -(-r[2] // QUERY_BLOCK)) for r in
              grouped.groupBy("cell").agg(F.max("far"), F.count("*")).collect()}
    between = _distances(centres, centres, reach, False)
    bounds = {}
    for cell, (radius, _) in groups.items():
        known = sorted(radius + between[cell, r["cell"]] + r["far"] for r in closest)
        bounds[cell] = (radius + known[k] if len(known) > k else np.inf) * (1 + 1e-9) + 1e-3
    parts = -(-size[0] // BLOCK)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_matrix(batch.column(1), width), centres, reach, False)
            for cell, bound in bounds.items():
                rows = batch.filter(pa.array(far[:, cell] <= bound))
                yield pa.record_batch([*rows.columns, pa.array(np.full(len(rows), cell, np.int32))], ["vec_id", "vector", "cell"])

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        if left.num_rows and right.num_rows:
            ids = left["vec_id"].to_numpy()
            points, asked = (_matrix(t["vector"].combine_chunks(), width) for t in (left, right))
            exact = float(np.abs(points).max()) * float(np.abs(asked).max()) * width < 2**53
            kind = np.float64 if exact else np.int64  # doubles hold such sums exactly and multiply faster
            points = points.astype(kind)
            for query, vector in zip(right["vec_id"].to_numpy(), asked.astype(kind)):
                scores, others = (points @ vector).astype(np.int64), ids != query
                best = _best(scores[others], ids[others], k)
                found.append((np.full(len(best), query), ids[others][best], scores[others][best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    shares = F.create_map(*(F.lit(x) for cell, (_, n) in groups.items() for x in (cell, n))) if groups else F.create_map(F.lit(0), F.lit(1))
    share = shares[F.col("cell")]
    sent = (data.mapInArrow(route, "vec_id long, vector array<long>, cell int")
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
            .withColumn("share", F.explode(F.sequence(F.lit(0), share - 1))))
    asked = (grouped.withColumn("share", F.pmod(F.xxhash64("vec_id"), share).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))
    keys = ["cell", "share", "part"]
    solved = sent.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(solve, names)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (solved.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_steps(vector: F.Column, steps: int = 256) -> F.Column:
    """A vector in whole steps of 1/256; NULL if a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long")))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    rows = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), whole_steps(F.col("embedding")).alias("vector"))
    return top_k(rows, rows.where("vec_id % 50 = 0"))
