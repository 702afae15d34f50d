"""SimHash groups against fingerprints and links computed one by one."""

import random
import re

import numpy as np
import pytest
import xxhash

from tidemark.llm import simhash
from tidemark.llm.components import connected_components


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a B c d", "É a\xa0b c\x0bd", "x " * 500])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_groups_equal_all_pairs(spark):
    # Made-up words; each family of texts differs by single words in the middle.
    draw = random.Random(3)
    texts = [None, "", "same words here", "same words here"]
    for _ in range(8):
        words = [f"w{draw.randrange(10**6)}" for _ in range(300)]
        for _ in range(6):
            words[draw.randrange(300)] = f"v{draw.randrange(10**6)}"
            texts.append(" ".join(words))
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert got == root and len(set(root.values())) < len(root) - 3


def test_crowded_cells_are_compared_in_parts(spark):
    base = np.uint64(0x0F0F0F0F0F0F0F0F)
    values = np.unique([base ^ np.uint64((1 << a) | (1 << b)) for a in range(20) for b in range(20)])
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print long")
    nodes = connected_components(simhash.close_links(frame, block=16)).collect()
    assert len(nodes) == len(values) and len({r.root for r in nodes}) == 1


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "x long, y long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
