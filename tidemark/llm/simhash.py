"""Near-duplicate groups from 64-bit SimHash fingerprints.

A fingerprint is embedded as its bit counts over 32 segments of two bits. The Manhattan
distance of two such vectors never exceeds the number of differing bits, so fingerprints
at most three bits apart lie in a common cell of at least one of 20 grids, each of which
leaves out three of six blocks of segments. Candidates of a cell are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.texts import keep
from tidemark.sources.tables import read_table

MAX_BITS = 3
SHINGLE_WORDS = 3
CELL_BLOCK = 1024
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: words between ASCII white space, A-Z in lower case.

    Every shingle of ``shingle`` words counts, repeats included; a shorter text is one
    shingle, a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = map(slice, starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(42)),
                         np.uint64, len(words) - size + 1)
    seen = np.zeros(2048, np.int64)
    for part in np.array_split(hashes, len(hashes) // 1_000_000 + 1):
        places = part.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        seen += np.bincount(places.ravel(), minlength=2048)
    ones = seen.reshape(8, 256) @ _BITS_OF_BYTE.astype(np.int64)
    return int(np.packbits(ones * 2 > len(hashes), axis=1, bitorder="little").tobytes()[::-1].hex(), 16)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, print long")


def _grid_masks() -> list[int]:
    """Bit masks of the grids: every choice of three out of six blocks of segments."""
    edges = [0, 10, 20, 30, 40, 52, 64]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _segment_counts(value: F.Column) -> F.Column:
    """Bit counts of the 32 two-bit segments, packed in two bits each."""
    low = 0x5555555555555555
    upper = F.shiftrightunsigned(value, 1)
    both = upper.bitwiseAND(value).bitwiseAND(F.lit(low))
    return F.shiftleft(both, 1).bitwiseOR(upper.bitwiseXOR(value).bitwiseAND(F.lit(low)))


def forest(values: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that connect all values at most ``max_bits`` apart, one per joined value."""
    links, left = [], values
    while left.size:
        frontier, left = [left[0]], left[1:]
        while frontier and left.size:
            at = frontier.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found = left[near]
                links += zip(repeat(int(at)), found.tolist())
                frontier += list(found)
                left = left[~near]
    return links


def close_links(prints: DataFrame, block: int = CELL_BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most three bits apart.

    A cell with more than ``block`` fingerprints is dealt out in pairs of parts, so a task
    compares at most about two blocks at once and emits a link per fingerprint, not per pair.
    """
    grids = F.array(*(F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell"))
                      for i, m in enumerate(_grid_masks())))
    cells = (prints.withColumn("counts", _segment_counts(F.col("print")))
             .select("print", F.explode(grids).alias("g")).select("print", "g.grid", "g.cell"))
    sizes = cells.groupBy("grid", "cell").count().where("count > 1")
    parts = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    units = (cells.join(sizes, ["grid", "cell"]).withColumn("parts", parts).withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .groupBy("grid", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .agg(F.collect_list("print").alias("prints")).where("size(prints) > 1").select("prints"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prints in batch.column(0):
                if links := forest(prints.values.to_numpy().view(np.uint64)):
                    ends = np.array(links, np.uint64).view(np.int64)
                    yield pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return units.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most three bits.

    Returns one row per input row: ``doc_id``, ``print`` and ``component_id``, the smallest
    ``doc_id`` of the group. NULL texts count as empty; rows without a ``doc_id`` are
    grouped but never name a group. An empty table gives an empty result.
    """
    prints = keep(fingerprints(docs, shingle))
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("first_doc"))
    roots = connected_components(close_links(groups.select("print"))).withColumnRenamed("node", "print")
    linked = roots.join(groups, "print")
    named = linked.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = roots.join(named, "root").select("print", "component_id")
    labels = groups.join(named, "print", "left").select(
        "print", F.coalesce("component_id", "first_doc").alias("component_id"))
    return prints.join(labels, "print").select("doc_id", "print", "component_id")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group and fingerprint (16 hex digits) of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")
