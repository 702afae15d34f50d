"""Helpers shared by the text operators: Arrow blocks, hashed words, kept results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.session import shared_dir

BLOCK_BYTES = 500_000  # larger blocks leave the processor's cache
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and go on from there.

    Later readers neither repeat its work nor depend on executors that may be lost.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint()


def blocks(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a block holds about ``limit`` bytes of ``column``.

    A text longer than that forms a block of its own; no text is cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0), np.int64)
        ends, first = np.cumsum(sizes), 0
        while first < batch.num_rows:
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


_POWERS: dict[int, np.ndarray] = {}  # of each base, as many as the longest block so far needed


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    if len(_POWERS.get(base, ())) < n:
        out = np.full(1 << n.bit_length(), base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.multiply.accumulate(out)
    return _POWERS[base][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span ``values[start:end]``, equal for equal content."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=sums[1:])
    inverse = powers(len(values) + 1, pow(_BASE, -1, 1 << 64))
    out = (sums[ends] - sums[starts]) * inverse[starts]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def hashed_words(texts: pa.Array, lower: bool = True, letters_only: bool = False
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a block of texts at once.

    Words are runs of bytes other than ASCII white space, or with ``letters_only`` runs of
    ASCII letters, digits and non-ASCII bytes. Returns the hashes, each text's first word
    (one entry more than texts) and the words' start and end bytes in the joined block.
    NULL counts as an empty text.
    """
    joined = [(t or "").encode("utf-8", "replace") for t in texts.to_pylist()]
    data = np.frombuffer(b"\n".join(joined) + b"\n", np.uint8)
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    gap = np.zeros(256, bool)
    gap[[9, 10, 11, 12, 13, 32]] = True
    if letters_only:
        gap[:128] = [not chr(i).isalnum() for i in range(128)]
    blank = gap[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if not blank[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in joined])
    firsts = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    hashes = span_hashes(table[data].astype(np.uint64) + np.uint64(1), starts, ends)
    return hashes, firsts, starts, ends
