"""MinHash groups against all pairs of plain shingle sets."""

import random
import re

import pytest

from tidemark.llm import minhash


def plain_set(text, size=2):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def plain_groups(texts):
    """Smallest reachable id of every document, by comparing all pairs."""
    sets = {i: plain_set(t) for i, t in texts.items()}
    near = {i: [j for j, t in sets.items() if s and t and 100 * len(s & t) >= 80 * len(s | t)] for i, s in sets.items()}
    root = {i: i for i in sets}
    for _ in sets:
        root = {i: min([root[i], *(root[j] for j in near[i])]) for i in sets}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in families whose members differ by more and more words."""
    draw = random.Random(4)
    out = [None, "", " \n", "One", "one", "ONE two", "one two", "one two one two", "É\xa0x y", "x " * 400, "x x",
           "a b c d e", "a b c d e f", "a b c d e g"]
    for length in (12, 60, 300):
        for _ in range(6):
            words = [f"w{draw.randrange(10**6)}" for _ in range(length)]
            for _ in range(9):
                words[draw.randrange(length)] = f"v{draw.randrange(10**6)}"
                out.append(" ".join(words))
    return {i * 7 % 997: t for i, t in enumerate(out)}


def found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in frame.collect()}


def test_groups_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, node string, bucket int")
    expected = plain_groups(texts)
    assert found(minhash.near_duplicates(docs)) == expected
    assert 10 < len({root for _, root, _ in expected.values()}) < len(expected) - 40


def test_crowds_without_links_are_compared_to_the_end(spark):
    # All texts share three quarters of their words, so they meet in buckets; only the last two are alike enough.
    common = " ".join(f"c{i}" for i in range(150))
    texts = {i: f"{common} " + " ".join(f"d{i}x{n}" for n in range(24)) for i in range(40)}
    texts[40] = texts[39].replace("d39x5", "other")
    got = found(minhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert got == plain_groups(texts) and not got[40][2]


def test_a_large_group_of_near_copies(spark):
    words = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join([*words[:i % 80], f"v{i}", *words[i % 80 + 1:]])) for i in range(600)]
    got = found(minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {root for _, root, _ in got.values()} == {0} and sum(kept for *_, kept in got.values()) == 1


def test_odd_rows(spark):
    rows = [(None, "a b c"), (5, "a b c"), (3, "a b c"), (3, "a b c"), (None, "only here"), (None, None), (7, "y" * 200_000)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0, r.component_id, r.kept) for r in got), key=repr) == sorted(
        [(0, 3, False), (5, 3, False), (3, 3, True), (3, 3, True), (0, None, False), (0, None, False), (7, 7, True)], key=repr)
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
