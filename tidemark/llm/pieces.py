"""SentencePiece encoding and decoding for vocabularies built by merging pairs.

Every stretch of text in which symbols can merge is encoded by an agenda of adjacent symbol
pairs, best score first and leftmost among equals. Stretches repeat a lot, so each task
remembers them. The new ones of a batch are merged side by side, one pair of each at a time,
and compared with the sentencepiece library.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import blocks
from tidemark.sources.tables import read_table

SPACE = "▁"
REMEMBERED = 800_000  # stretches, about 250 bytes each
WIDTHS = (8, 16, 24, 40)  # stretches up to these lengths are merged side by side


class PairTable:
    """Numbers for symbols, which are pieces and their characters, and the pairs that form a piece.

    ``other`` stands for a character in no piece and for the end of a stretch; it merges with nothing.
    """

    def __init__(self, ids: dict[str, int], scores: dict[str, float]):
        names = [*ids, *sorted({c for piece in ids for c in piece} - ids.keys())]
        number = {name: i for i, name in enumerate(names)}
        self.other = len(names)
        self.ids = np.array([*(ids.get(name, -1) for name in names), -1], np.int32)
        self.scores = np.array([*(scores.get(name, -np.inf) for name in names), -np.inf], np.float32)
        self.of_char = np.full(0x110000, self.other, np.int32)
        for name, i in number.items():
            if len(name) == 1:
                self.of_char[ord(name)] = i
        pairs = sorted((number[piece[:k]] * (self.other + 1) + number[piece[k:]], number[piece])
                       for piece in ids for k in range(1, len(piece)) if piece[:k] in number and piece[k:] in number)
        self.keys = np.array([*(key for key, _ in pairs), np.iinfo(np.int64).max], np.int64)
        self.pieces = np.array([*(piece for _, piece in pairs), self.other], np.int32)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, or ``other``."""
        keys = left.astype(np.int64) * (self.other + 1) + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.pieces[at], self.other)


class MergeEncoder:
    """Encode and decode with a merge-type model given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        plain = [i for i in range(lib.get_piece_size())
                 if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = lib.is_byte(self.bytes[0])
        self.pairs = PairTable(self.ids, self.scores)
        self.stretch = re.compile(self._stretch_pattern())
        self.known: dict[str, bytes] = {}  # ids of each stretch as 32-bit integers

    def _stretch_pattern(self) -> str:
        """Pattern of stretches that no piece crosses.

        Non-letters that follow only other such characters in any piece begin a new stretch
        after a letter, and spaces do so after anything else.
        """
        before: dict[str, set[str]] = {}
        for piece in self.ids:
            for left, right in zip(piece, piece[1:]):
                before.setdefault(right, set()).add(left)
        if before.get(SPACE, set()) - {SPACE}:
            return "(?s:.+)"
        marks = {c for piece in self.ids for c in piece if not c.isalpha()} | {"\n", "\t"}
        while wrong := {c for c in marks if before.get(c, set()) - marks}:
            marks -= wrong
        runs: list[list[str]] = []  # ranges may span characters that are in no piece
        mark_before = False
        for c in sorted({c for piece in self.ids for c in piece} | marks):
            if is_mark := c in marks and c != SPACE:
                runs[-1:] = [[runs[-1][0], c]] if mark_before else [*runs[-1:], [c, c]]
            mark_before = is_mark
        inner = "".join(f"{re.escape(a)}-{re.escape(b)}" for a, b in runs)
        return f"{SPACE}*[{inner}]*[^{inner}{SPACE}]*" if inner else f"{SPACE}*[^{SPACE}]*"

    def merge(self, texts: list[str]) -> list[bytes]:
        """Ids of each stretch: merge its best adjacent pair until none forms a piece."""
        merged = [b""] * len(texts)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(lengths, kind="stable")
        *short, long = np.split(order, np.searchsorted(lengths[order], WIDTHS, "right"))
        for group in short:
            if group.size:
                for i, ids in zip(group.tolist(), self._merge_short([texts[i] for i in group.tolist()], lengths[group])):
                    merged[i] = ids
        for i in long.tolist():
            merged[i] = self._ids_of(self._merge_long(texts[i]))
        return merged

    def _ids_of(self, parts: Iterable[str]) -> bytes:
        """Ids of the symbols of a stretch; those that are no piece become bytes or unknown."""
        ids: list[int] = []
        for part in parts:
            if part in self.ids:
                ids.append(self.ids[part])
            elif self.has_bytes:
                ids += [self.bytes[b] for b in part.encode("utf-8")]
            elif not ids or ids[-1] != self.library.unk_id():
                ids.append(self.library.unk_id())
        return array("i", ids).tobytes()

    def _merge_short(self, texts: list[str], lengths: np.ndarray) -> Iterator[bytes]:
        """Ids of stretches of similar length, a row each; every step merges one pair in each row."""
        pairs, width = self.pairs, int(lengths.max()) + 1  # every row ends with ``other``
        inside = np.arange(width) < lengths[:, None]
        symbols = np.full(inside.shape, pairs.other, np.int32)
        symbols[inside] = pairs.of_char[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        symbols = symbols.ravel()
        before, after = np.arange(-1, symbols.size - 1), np.arange(1, symbols.size + 1)
        after[-1] = 0
        formed = pairs.join(symbols, symbols[after])  # by each symbol and the next
        agenda = pairs.scores[formed].reshape(inside.shape)
        scores, starts, rows = agenda.ravel(), inside.ravel(), np.arange(len(texts))
        while rows.size:
            left = rows * width + agenda[rows].argmax(1)
            open_rows = scores[left] > -np.inf
            rows, left = rows[open_rows], left[open_rows]
            right, ahead = after[left], before[left]
            follow = after[right]
            symbols[left], starts[right], scores[right] = formed[left], False, -np.inf
            after[left], before[follow] = follow, left
            for first, second in ((left, follow), (ahead, left)):
                formed[first] = pairs.join(symbols[first], symbols[second])
                scores[first] = pairs.scores[formed[first]]
        ids, starts = pairs.ids[symbols[starts]], starts.reshape(inside.shape)
        ends = np.cumsum(starts.sum(1))
        unknown = set(np.searchsorted(ends, np.flatnonzero(ids < 0), "right").tolist())
        data, begin = ids.tobytes(), 0
        for row, end in enumerate((4 * ends).tolist()):
            if row in unknown:
                cuts = [*np.flatnonzero(starts[row]).tolist(), None]
                yield self._ids_of(texts[row][a:b] for a, b in zip(cuts, cuts[1:]))
            else:
                yield data[begin:end]
            begin = end

    def _merge_long(self, text: str) -> Iterator[str]:
        """Symbols of a long stretch; its agenda is a heap of the pairs that form a piece."""
        scores, parts = self.scores, list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        agenda = [(-scores[p], i, p) for i, p in enumerate(map("".join, zip(parts, parts[1:]))) if p in scores]
        heapq.heapify(agenda)
        while agenda:
            _, left, piece = heapq.heappop(agenda)
            right = after[left] if parts[left] else len(parts)
            if right >= len(parts) or parts[left] + parts[right] != piece:
                continue  # one of the two has merged with another symbol meanwhile
            parts[left], parts[right] = piece, ""
            after[left] = follow = after[right]
            if follow < len(parts):
                before[follow] = left
                if (pair := piece + parts[follow]) in scores:
                    heapq.heappush(agenda, (-scores[pair], left, pair))
            if (ahead := before[left]) >= 0 and (pair := parts[ahead] + piece) in scores:
                heapq.heappush(agenda, (-scores[pair], ahead, pair))
        return filter(None, parts)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts, checked against the library for every stretch not seen before."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        stretches = [self.stretch.findall(self.library.normalize(t)) for t in texts]
        fresh = list(set(chain.from_iterable(stretches)) - known.keys())
        merged = self.merge(fresh)
        # The library puts a space before any text that isn't empty, so those stretches compare.
        spaced = [i for i, s in enumerate(fresh) if s.startswith(SPACE) and s != SPACE]
        for i, given in zip(spaced, self.library.encode([fresh[i][1:] for i in spaced], num_threads=1)):
            if merged[i] != array("i", given).tobytes():
                raise ValueError(f"the library encodes {fresh[i]!r} otherwise")
        known.update(zip(fresh, merged))
        return [np.frombuffer(b"".join(map(known.__getitem__, s)), np.int32) for s in stretches]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist()) if ids.size else ""


def read_model(path: str | None = None) -> bytes:
    """Bytes of a model file; by default the merge-type one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def shared_encoder(model: bytes) -> MergeEncoder:
    """The encoder of this worker process, which keeps its known stretches between tasks."""
    encoders = vars(sentencepiece).setdefault("_merge_encoders", {})
    if model not in encoders:
        encoders.clear()
        encoders[model] = MergeEncoder(model)
    return encoders[model]


def encode_and_decode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``piece_ids`` and ``decoded`` of every document.

    Whole texts are encoded without begin or end ids and decoded again by the library. NULL
    counts as an empty text, which has no ids; repeated rows are encoded each.
    """
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model)
        for batch in blocks(batches, "text"):
            ids = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32), np.concatenate(ids))
            decoded = pa.array(map(encoder.decode, ids), pa.string())
            yield pa.record_batch([batch.column(0), lists, decoded], ["doc_id", "piece_ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece_ids array<int>, decoded string")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text they decode to."""
    pieces = encode_and_decode(read_table(spark, base_dir, "documents"))
    listed = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return pieces.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                         F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
