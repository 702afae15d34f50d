"""Chat formatting on the level of tokens.

A turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. Its parts are encoded one by one and
the two control tokens spliced in by id, so no text can produce them. Control strings that
occur inside a text are escaped with a backslash and come back unchanged.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH = 100_000  # longer texts are encoded in stretches of about so many characters
#: A place where the vocabulary always starts a new piece: before a space that follows a
#: character other than white space and precedes a letter.
BREAK = re.compile(r"(?<=\S)(?= [^\W\d_])")


def escape(text: str) -> str:
    """Put one more backslash into every control string, so that none stands in a text."""
    return re.sub(r"<\|(\\*im_(?:start|end)\|>)", r"<|\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\|\\(\\*im_(?:start|end)\|>)", r"<|\1", text)


class ChatTemplate:
    """Encodes turns and reads them back; ``ranks`` is the content of a rank file."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.start = max(merges.values()) + 1
        self.end = self.start + 1

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, the same as if it were encoded at once."""
        ids, at = [], 0
        while at < len(text):
            place = BREAK.search(text, at + STRETCH)
            end = place.start() if place else len(text)
            ids += self.encoding.encode_ordinary(text[at:end])
            at = end
        return ids

    def turn(self, role: str | None, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a turn and its loss mask, which covers the text of an assistant."""
        name = escape(role or "").replace("\\", "\\\\").replace("\n", "\\n")
        parts = [[self.start], self.encode(name + "\n"), self.encode(escape(text or "")), [self.end], self.encode("\n")]
        counted = [0, 0, int(role == "assistant"), 0, 0]
        edges = np.cumsum([0, *map(len, parts)])
        change = np.zeros(edges[-1] + 1, np.int64)  # +1 where a counted part begins, -1 after it
        np.add.at(change, edges[:-1], counted)
        np.add.at(change, edges[1:], np.negative(counted))
        return np.array([i for p in parts for i in p], np.int32), np.cumsum(change[:-1]).astype(bool)

    def read(self, ids: np.ndarray, loss: np.ndarray) -> tuple[str, str, str, int]:
        """Role, text, text under the mask and number of characters of a formatted turn."""
        end = int(np.flatnonzero(ids == self.end)[0])
        inner, tail = self.encoding.decode(ids[1:end].tolist()), self.encoding.decode(ids[end + 1:].tolist())
        name, text = inner.split("\n", 1)
        role = unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name))
        counted = unescape(self.encoding.decode(ids[loss].tolist()))
        return role, unescape(text), counted, len(START) + len(inner) + len(END) + len(tail)


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def format_chats(turns: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Format conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns a row per turn: ``conv_id``, ``place`` (from 0, by turn; equal turns by role and a digest of the text),
    ``start`` (its first token within the conversation), ``token_ids`` and ``loss_mask``.
    NULL roles and texts count as empty; rows without a ``conv_id`` form one conversation.
    """
    ranks = read_ranks(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(ranks)
        for batch in batches:
            made = [template.turn(r, t) for r, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            lists = [pa.array([m[i] for m in made], pa.list_(kind)) for i, kind in ((0, pa.int32()), (1, pa.bool_()))]
            digests = pa.array([hashlib.sha256((t or "").encode()).hexdigest() for t in batch.column(3).to_pylist()])
            yield pa.record_batch([*batch.columns[:3], digests, *lists],
                                  ["conv_id", "turn", "role", "text_key", "token_ids", "loss_mask"])

    encoded = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                           F.col("text").cast("string")).mapInArrow(
        run, "conv_id long, turn long, role string, text_key string, token_ids array<int>, loss_mask array<boolean>")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text_key")
    before = F.sum(F.size("token_ids")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return encoded.select("conv_id", (F.row_number().over(order) - 1).alias("place"),
                          F.coalesce(before, F.lit(0)).alias("start"), "token_ids", "loss_mask")


def chat_digests(turns: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Format conversations, read them back from their tokens and digest what was read.

    One row per conversation. Turns stream through a task in order, so a conversation may
    have any number of them.
    """
    ranks = read_ranks(ranks_path)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template, now, state = ChatTemplate(ranks), None, None
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

        def result(done: list) -> list:
            return [done[0], done[1], done[2].hexdigest(), done[3], done[4].hexdigest(), done[5]]

        for batch in batches:
            finished = []
            for conv_id, ids, loss in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if state is None or conv_id != now:
                    finished += [result(state)] if state else []
                    now, state = conv_id, [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, counted, size = template.read(
                    ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False))
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(counted)
                state[4].update(counted.encode())
                state[5] += size
            if finished:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*finished), kinds)], names)
        if state:
            yield pa.record_batch([pa.array([c], k) for c, k in zip(result(state), kinds)], names)

    ordered = format_chats(turns, ranks_path).sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "token_ids", "loss_mask").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
