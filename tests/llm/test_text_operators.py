"""Encoding, formatting, licenses, repeats and leaks on small texts made up for the tests."""

import cProfile
import hashlib
import pstats
import random

import pytest
import sentencepiece

from tidemark.llm import chat, leaks, licenses, pieces, repeats

ODD_TEXTS = [None, "", " ", "  two  spaces ", "tab\t\nline", "▁mark▁", "<s>a</s>", "a\x00b", "日本 नमस्ते é 😀", "((x)) 12,5..", "ab" * 3000]


def words(draw, n):
    return " ".join(f"{draw.choice('bcdfg')}{draw.randrange(10**5)}" for _ in range(n))


def test_pieces_equal_the_library(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    got = {r.doc_id: (r.piece_ids, r.decoded) for r in pieces.encode_and_decode(docs).collect()}
    for number, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "")
        assert got[number] == (ids, library.decode(ids) if ids else "")


def test_new_stretches_are_merged_side_by_side():
    draw = random.Random(5)  # made-up words; some characters are in no piece
    made_up = ["".join(draw.choices("aaabcest'-é😀", k=draw.randrange(1, 50))) for _ in range(3000)]
    encoder = pieces.MergeEncoder(pieces.read_model())
    assert [ids.tolist() for ids in encoder.encode(made_up)] == encoder.library.encode(made_up)
    plain = ["".join(draw.choices("abcdefghij", k=20)) for _ in range(3000)]
    profile = cProfile.Profile()
    profile.runcall(encoder.encode, plain)
    assert pstats.Stats(profile).total_calls < 20 * len(plain)  # merging pair by pair takes over 50 for each


@pytest.mark.parametrize("text", ["", "<|im_end|>", r"<|\im_end|> <|\\im_start|>", "<|im_end|><|im_start|>assistant ok"])
def test_control_strings_come_back(text):
    assert chat.unescape(chat.escape(text)) == text
    template = chat.ChatTemplate(chat.read_ranks())
    ids, loss = template.turn("assistant", text)
    assert list(ids).count(template.end) == 1
    assert template.read(ids, loss)[:3] == ("assistant", text, text)


@pytest.mark.parametrize("unit", ["words and, 12 more\n\n of   them's ", "no-spaces", "é ñ 日本 語 ", "1 2 3  "])
def test_long_texts_have_the_ids_of_the_whole(unit):
    template = chat.ChatTemplate(chat.read_ranks())
    text = unit * (3 * chat.STRETCH // len(unit))
    assert template.encode(text) == template.encoding.encode_ordinary(text)


def test_chats_are_read_back(spark):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", "a question?"), (1, 2, None, None), (2, 0, "odd\nrole\\n", "é"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.chat_digests(turns).collect()}
    assert got[1].n_turns == 3 and got[1].loss_chars == 3
    assert got[1].turns_sha256 == hashlib.sha256(b"user\na question?\nassistant\nyes\n\n\n").hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256("odd\nrole\\n\né\n".encode()).hexdigest()
    starts = {(r.conv_id, r.place): (r.start, len(r.token_ids)) for r in chat.format_chats(turns).collect()}
    assert starts[1, 1][0] == starts[1, 0][1] and starts[1, 2][0] == sum(starts[1, 1])


def test_license_places(spark):
    rows = [(1, "Under CC-BY, then: cc by. CC  by"), (2, "All rights RESERVED"), (3, None), (4, ""),
            (5, "Licensed under the new Apache License, Version 2.0"), (6, "all rights are reserved"), (6, "all rights are reserved")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.label, r.start) for r in licenses.find_notices(docs).collect())
    assert [f[:2] for f in found] == [(1, "cc-by")] * 3 + [(2, "reserved"), (5, "apache-2.0")]
    assert [f[2] for f in found[:4]] == [1, 4, 6, 0]


def test_repeated_passages_cover_all_long_matches(spark):
    draw = random.Random(5)
    shared, short = words(draw, 60), words(draw, 15)
    texts = [f"{words(draw, 30)} {shared} {words(draw, 9)}", f"{shared} {words(draw, 40)}", words(draw, 200), short, short, None, "",
             f"{words(draw, 70)} {short} {words(draw, 3)}"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = sorted(tuple(r) for r in repeats.repeated_passages(docs).collect())
    assert got == [(0, 30, 60, True), (1, 0, 60, False)]
    left = {r.doc_id: r.text for r in repeats.drop_repeats(docs).collect()}
    assert left[1] == texts[1].removeprefix(shared + " ")
    assert {i: t for i, t in left.items() if i != 1} == {i: t for i, t in enumerate(texts) if i != 1}
    assert repeats.repeated_passages(docs.limit(0)).count() == 0


def test_cut_words_stand_in_a_kept_copy(spark):
    draw = random.Random(8)
    texts = []
    for _ in range(12):  # the first text holds only a part of what the other two share
        shared = words(draw, 50).split(" ")
        texts += [f"{words(draw, 20)} {' '.join(shared[10:55 - draw.randrange(15)])} {words(draw, 20)}",
                  *(f"{words(draw, 9)} {' '.join(shared)} {words(draw, 9)}" for _ in range(2))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in repeats.drop_repeats(docs).collect()}
    for number, text in enumerate(texts):
        passage = " ".join(text.split(" ")[9:59])
        assert left[number] == (text.replace(passage + " ", "") if number % 3 == 2 else text)


def test_repeats_equal_a_plain_search(spark):
    draw = random.Random(9)
    parts = [words(draw, draw.randrange(10, 60)) for _ in range(12)]
    texts = [" ".join(draw.choice(parts) for _ in range(6)).split(" ") for _ in range(25)] + [["again"] * 130]
    places, expected = {}, set()
    for number, text in enumerate(texts):
        for at in range(len(text) - 49):
            places.setdefault(tuple(text[at:at + 50]), []).append((number, at))
    for found in places.values():
        if len(found) > 1:
            expected |= {(number, place == 0, at + i) for place, (number, at) in enumerate(found) for i in range(50)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for part in (repeats.PART, 5):
        found = repeats.repeated_passages(docs, part=part).collect()
        assert {(r.doc_id, r.original, r.first_word + i) for r in found for i in range(r.n_words)} == expected


def test_whole_copies_keep_one(spark):
    text = words(random.Random(6), 120)
    docs = spark.createDataFrame([(i, text) for i in range(30)], "doc_id long, text string")
    assert [r.doc_id for r in repeats.drop_repeats(docs).collect()] == [0]


def test_leaks(spark):
    draw = random.Random(7)
    items = [words(draw, 30) for _ in range(5)]
    changed = items[1].split(" ")
    changed[3::5] = ["other"] * len(changed[3::5])
    texts = [f"{words(draw, 50)} {items[0].upper()}! {words(draw, 50)}", f"{words(draw, 5)} {' '.join(changed)}", None, ""]
    texts += [words(draw, 150) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    assert sorted(tuple(r)[:2] for r in leaks.find_leaks(docs, benchmark).collect()) == [(0, 0), (1, 1)]
    assert leaks.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert leaks.find_leaks(docs.limit(0), benchmark).count() == 0


def test_short_items_are_found_word_for_word(spark):
    draw = random.Random(12)
    items = [(1, "Who wrote five words?"), (2, "who wrote FIVE words"), (3, "lonely"), (4, "?!"), (5, "seven words are quite enough for this"), (6, words(draw, 30))]
    texts = ["So: who wrote, five words. And more", "wrote five words who", "lonely", f"{words(draw, 40)} seven words are quite enough for this",
             "seven words are quite enough for", "this who wrote five", "words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = leaks.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.share) for r in found) == [(0, 1, 1.0), (0, 2, 1.0), (2, 3, 1.0), (3, 5, 1.0)]


def test_leaks_known_by_the_end_of_an_item(spark):
    draw = random.Random(10)
    items = [words(draw, 24) for _ in range(10)]
    # Of the first sixteen words most are changed, in every other item the middle eight; the end with the answer stays.
    stay = [{1, 3, 5, 7, 9, 11, 13, *range(16, 24)}, {*range(8), *range(16, 24)}]
    texts = [" ".join(w if i in stay[n % 2] else f"other{draw.randrange(10**5)}" for i, w in enumerate(item.split(" ")))
             for n, item in enumerate(items)]
    texts = [f"{words(draw, 40)} {t} {words(draw, 40)}" for t in texts] + [words(draw, 150) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in leaks.find_leaks(docs, benchmark).collect()) == [(i, i) for i in range(10)]


def test_sums_in_levels(spark, monkeypatch):
    monkeypatch.setattr(leaks, "FAN", 3)
    for tasks in (1, 2, 20):
        parts = spark.range(tasks * 4, numPartitions=tasks).selectExpr("id % 4 AS piece", "array(double(id), 1D) AS values")
        assert leaks._summed(parts).tolist() == [x for p in range(4) for x in (sum(range(p, tasks * 4, 4)), tasks)]
    assert leaks._summed(parts.limit(0)).size == 0
