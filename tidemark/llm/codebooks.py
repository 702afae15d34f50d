"""Compress vectors to short codes, one codebook entry for each part of a vector.

Codebooks are fitted by rounds of assigning every part to its nearest entry and moving the
entries to the means. Chunks of parts are first arranged in metric trees: anchors split a chunk
into about as many balls as each ball has parts, the balls are merged upwards and split
downwards, and each ball caches its sum and count. A round hands a ball only the entries that
may still own some of it; once one is left, the cached sum is used and no part is looked at.
All sums are whole numbers, so neither chunks nor partitions change the result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.neighbours import whole_steps
from tidemark.llm.texts import keep
from tidemark.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, STEPS = 4, 256, 4, 1024
CHUNK = 4096  # vectors of one set of trees
LEAF = 64  # balls of so many parts are not split


def anchor_groups(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Deal points to at most ``count`` anchors, each to its nearest.

    The point farthest from its anchor becomes the next anchor. It can only win points whose
    distance to their own anchor is over half the distance between the two anchors.
    """
    anchors, owner = [0], np.zeros(len(points), np.int64)
    far = np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(anchors) < count and far.max() > 0:
        new = int(far.argmax())
        between = np.sqrt(((points[anchors] - points[new]) ** 2).sum(1))
        maybe = np.flatnonzero(far > between[owner] / 2)
        reach = np.sqrt(((points[maybe] - points[new]) ** 2).sum(1))
        won = reach < far[maybe]
        owner[maybe[won]], far[maybe[won]] = len(anchors), reach[won]
        anchors.append(new)
    return [rows for rows in (np.flatnonzero(owner == i) for i in range(len(anchors))) if len(rows)]


class Ball:
    """Some rows of a chunk, with their cached sum, centre and radius."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, halves: tuple[Ball, ...] = ()):
        self.rows, self.halves = rows, halves
        self.total = points[rows].sum(0)
        self.centre = self.total / len(rows)
        self.radius = float(np.sqrt(((points[rows] - self.centre) ** 2).sum(1).max()))


def grow(points: np.ndarray, rows: np.ndarray) -> Ball:
    """The metric tree of some rows, built from the middle outwards."""
    if len(rows) <= LEAF:
        return Ball(points, rows)
    groups = anchor_groups(points[rows], math.ceil(math.sqrt(len(rows))))
    if len(groups) == 1:
        return Ball(points, rows)
    balls = [grow(points, rows[g]) for g in groups]
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    width = np.sqrt(((centres[:, None] - centres) ** 2).sum(2)) + radii + radii[:, None]
    np.fill_diagonal(width, np.inf)
    for _ in balls[1:]:  # merge the two whose common ball is smallest
        i, j = sorted(np.unravel_index(width.argmin(), width.shape))
        ball = balls[i] = Ball(points, np.concatenate([balls[i].rows, balls[j].rows]), (balls[i], balls[j]))
        centres[i], radii[i] = ball.centre, ball.radius
        gone = np.isinf(width[i])
        gone[j] = True
        width[i] = np.where(gone, np.inf, np.sqrt(((centres - ball.centre) ** 2).sum(1)) + radii + ball.radius)
        width[:, i], width[j], width[:, j] = width[i], np.inf, np.inf
    return balls[0]


def _node_type(width: int) -> np.dtype:
    return np.dtype([("first", "i4"), ("size", "i4"), ("left", "i4"), ("right", "i4"), ("radius", "f8"), ("total", "i8", (width,))])


def flatten(root: Ball, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A tree as an array of nodes, the root first, and the order of rows that they refer to."""
    nodes, order, waiting = [], [], [(root, 0)]
    while waiting:
        ball, first = waiting.pop(0)
        at = len(nodes) + len(waiting) + 1  # where the halves of this ball will stand
        nodes.append((first, len(ball.rows), *((at, at + 1) if ball.halves else (0, 0)), ball.radius, ball.total))
        if ball.halves:
            left, right = ball.halves
            waiting += [(left, first), (right, first + len(left.rows))]
        else:
            order.append((first, ball.rows))
    rows = np.concatenate([r for _, r in sorted(order, key=lambda o: o[0])])
    return np.array(nodes, _node_type(width)), rows.astype(np.int32)


def owners(nodes: np.ndarray, points: np.ndarray, book: np.ndarray) -> Iterator[tuple[np.void, int | np.ndarray]]:
    """Balls that cover all points, each with the entry that owns it or the entry of every point.

    ``points`` stand in the order of the tree. Ties go to the lower entry.
    """
    lengths = (book**2).sum(1)
    waiting = [(0, np.arange(len(book)))]
    while waiting:
        at, entries = waiting.pop()
        node = nodes[at]
        if node["radius"] == 0:
            yield node, int(entries[(lengths[entries] - 2 * book[entries] @ points[node["first"]]).argmin()])
            continue
        centre, near = node["total"] / node["size"], book[entries]
        far = ((near - centre) ** 2).sum(1)
        best = far.argmin()
        # An entry can own a part of the ball only if its bisector with the nearest entry cuts the ball.
        lead = far - far[best] - 2 * node["radius"] * np.sqrt(((near - near[best]) ** 2).sum(1))
        entries = entries[lead <= 1e-3 + 1e-9 * far]
        if len(entries) == 1:
            yield node, int(entries[0])
        elif node["left"]:
            waiting += [(node["left"], entries), (node["right"], entries)]
        else:
            inside = points[node["first"]:node["first"] + node["size"]]
            yield node, entries[(lengths[entries] - 2 * inside @ book[entries].T).argmin(1)]


def _plant(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """Chunks of vectors with one tree for each part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), CHUNK):
                some = batch.slice(first, CHUNK)
                values = some.column(2).flatten().to_numpy().reshape(len(some), width).astype(np.int32)
                trees = []
                for part in np.split(values.astype(float), parts, 1):
                    nodes, order = flatten(grow(part, np.arange(len(part))), width // parts)
                    trees += [nodes.tobytes(), order.tobytes()]
                yield pa.record_batch([pa.array([c], pa.list_(pa.int64())) for c in (some.column(0), some.column(1))]
                                      + [pa.array([values.tobytes()]), pa.array([trees], pa.list_(pa.binary()))],
                                      ["vec_ids", "labels", "components", "trees"])

    return vectors.select("vec_id", "label", "vector").mapInArrow(
        run, "vec_ids array<long>, labels array<long>, components binary, trees array<binary>")


def _read(batch: pa.RecordBatch, width: int, parts: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunk, part, nodes, order of rows, and components in that order, of all trees in a batch."""
    for chunk, (values, trees) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
        cut = np.split(np.frombuffer(values, np.int32).reshape(-1, width), parts, 1)
        for part, points in enumerate(cut):
            order = np.frombuffer(trees[2 * part + 1], np.int32)
            yield chunk, part, np.frombuffer(trees[2 * part], _node_type(width // parts)), order, points[order].astype(float)


def _sums(planted: DataFrame, books: np.ndarray) -> DataFrame:
    """Count and componentwise sum of the parts nearest to each entry, per task."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for _, part, nodes, _, points in _read(batch, parts * width, parts):
                for node, entry in owners(nodes, points, books[part].astype(float)):
                    if isinstance(entry, int):
                        counts[part, entry] += node["size"]
                        sums[part, entry] += node["total"]
                    else:
                        inside = points[node["first"]:node["first"] + node["size"]].astype(np.int64)
                        np.add.at(counts[part], entry, 1)
                        np.add.at(sums[part], entry, inside)
        part, entry = np.nonzero(counts)
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                               pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    return planted.mapInArrow(run, "part long, entry long, n long, total array<long>")


def _codes(planted: DataFrame, books: np.ndarray) -> DataFrame:
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(ids) for ids in batch.column(0)]
            codes, errors = ([np.zeros((n, parts), np.int64) for n in sizes] for _ in range(2))
            for chunk, part, nodes, order, points in _read(batch, parts * width, parts):
                book = books[part].astype(float)
                for node, entry in owners(nodes, points, book):
                    here = slice(node["first"], node["first"] + node["size"])
                    codes[chunk][order[here], part] = entry
                    errors[chunk][order[here], part] = ((points[here] - book[entry]) ** 2).sum(1)
            for chunk, (code, error) in enumerate(zip(codes, errors)):
                yield pa.record_batch([batch.column(0)[chunk].values, batch.column(1)[chunk].values,
                                       pa.array(list(code), pa.list_(pa.int64())), pa.array(error.sum(1))],
                                      ["vec_id", "label", "codes", "error"])

    return planted.mapInArrow(run, "vec_id long, label long, codes array<long>, error long")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to all ``vectors`` and encode each of them.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (array of long). The codebooks start as
    the parts of the vectors with the smallest ids. Returns a table of ``vec_id``, ``label``,
    ``codes`` (an entry for each part) and ``error`` (squared distance to the decoded vector),
    and the codebooks by part, entry and component. Rows with NULL in ``vec_id`` or ``vector``
    take no part, nor do vectors whose length differs from the first one's; that length must be
    a multiple of ``parts``. Repeated rows count as often as they occur. Distances are exact for
    components below 2**22 in size.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").dropna(subset=["vec_id", "vector"])
    first = vectors.select("vector").orderBy("vec_id", "vector").limit(entries).collect()
    width = len(first[0][0]) if first else parts
    if width % parts or not width:
        raise ValueError(f"vectors of length {width} cannot be cut into {parts} equal parts")
    seeds = np.array([r[0] for r in first if len(r[0]) == width], np.int64).reshape(-1, parts, width // parts)
    books = seeds.transpose(1, 0, 2).copy()
    planted = keep(_plant(vectors.where(F.size("vector") == width), width, parts))
    for _ in range(rounds if first else 0):
        sums = [F.sum(F.col("total")[i]) for i in range(width // parts)]
        for part, entry, n, *total in _sums(planted, books).groupBy("part", "entry").agg(F.sum("n"), *sums).collect():
            books[part, entry] = np.array(total) // n
    return _codes(planted, books), books


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every embedding, in steps of 1/1024, with the error of its whole label."""
    rows = read_table(spark, base_dir, "embeddings").select("vec_id", "label", whole_steps(F.col("embedding"), STEPS).alias("vector"))
    coded, books = compress(rows)
    coded = keep(coded)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
