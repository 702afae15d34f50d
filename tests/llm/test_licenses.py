"""License scans against a plain search, and whole license texts with changes made up for the tests."""

import random
import re

from tidemark.llm import licenses


def test_phrases_equal_a_plain_search(spark, scratch_dir):
    draw = random.Random(4)
    parts = ["CC", "by", "cc-BY", "General", "public License", "GENERAL PUBLIC, license", "all", "rights reserved.", "All rights", "x1", "é", "K", "Ünder", "\n"]
    texts = [None, "", " -- ", "cc", *(draw.choice(" ,-").join(draw.choice(parts) for _ in range(draw.randrange(1, 60))) for _ in range(80))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    expected = []
    for number, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words, found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower), []
        for phrase, label in licenses.PHRASES.items():
            size = len(phrase.split())
            found += [(at, label) for at in range(len(words)) if words[at:at + size] == phrase.split()]
        expected.append((number, len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None,
                         ",".join(sorted({label for _, label in found}))))
    rows = licenses.document_licenses(spark, scratch_dir).collect()
    assert sorted(tuple(r)[:6] for r in rows) == expected and sum(e[2] for e in expected) > 50
    for row in rows:
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert (row.score == 1) >= (row.n_base > 0)


def test_whole_license_texts(spark):
    draw = random.Random(5)
    mit, bsd = licenses.TEXTS["mit"], licenses.TEXTS["bsd-2-clause"]
    prose = " ".join(draw.choice(mit.split() + bsd.split()) for _ in range(4000))  # their words in no order
    named = bsd.replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "The Regents of the Invented University of Nowhere")
    texts = [f"Some code.\n{mit}\nint main", f"{prose} {named} {prose}", prose, mit[:len(mit) // 2], f"{bsd} {mit} {bsd}", "the software " * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_notices(docs, phrases={}, notices={}).collect()
    assert sorted((r.doc_id, r.label) for r in found) == [(0, "mit"), (1, "bsd-2-clause"), (4, "bsd-2-clause"), (4, "bsd-2-clause"), (4, "mit")]
    places = {(r.doc_id, r.start): r.coverage for r in found}
    assert places[0, 2] == 1 and places[1, 4000 + sum("-" in w or "/" in w for w in prose.split())] > 0.9


def test_templates_of_any_length(spark):
    draw = random.Random(6)
    words = [f"w{draw.randrange(900)}" for _ in range(3000)]
    docs = spark.createDataFrame([(1, "a b " + " ".join(words)), (2, " ".join(words[:2000]))], "doc_id long, text string")
    found = licenses.find_notices(docs, {}, {"a b": "short"}, {"long": " ".join(words)}).collect()
    assert sorted(map(tuple, found)) == [(1, "long", False, 2, 1.0), (1, "short", False, 0, 1.0)]
