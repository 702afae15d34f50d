"""License notices in texts, found by votes on diagonals.

Every pair of neighbouring words, and every run of six, is joined to its places in the
templates. A template that occurs in a text lines up many of them at the same offset (a
diagonal); neighbouring diagonals belong to one notice with words added or missing. Everything
runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: Phrases that must stand word for word, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Usual notices, with their labels; a few words may be added, changed or missing.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
}

#: Whole license texts, with their labels; names and a few other words may differ.
TEXTS = {
    "mit": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "isc": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
""",
    "bsd-2-clause": """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
""",
}

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_COVERAGE = 0.8
PAIR_WORDS = 64  # longer templates vote by runs of WIDE words, as their pairs are frequent in any text
WIDE = 6
SLACK, WIDE_SLACK = 2, 8  # diagonals so far apart still belong together


def words_of(text: F.Column) -> F.Column:
    """Lower-case words of a text: runs of a-z, 0-9 and all characters beyond ASCII."""
    # The Kelvin sign is the one other character whose lower case is an ASCII letter alone.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("å")))
    return F.array_remove(F.split(plain, GAP), "")


def word_runs(rows: DataFrame, *carried: str) -> DataFrame:
    """Each word of ``words`` with its place, its successor and the hashes of the pair and the wide run it begins.

    At the end of a text, where fewer words are left, the hashes cover those.
    """
    following = [F.slice("words", F.lit(n + 1), F.size("words")).alias(f"w{n}") for n in range(1, WIDE)]
    runs = rows.select(*carried, F.posexplode(F.arrays_zip(F.col("words").alias("w0"), *following)).alias("pos", "run"))
    return runs.select(*carried, "pos", F.col("run.w0").alias("left"), F.col("run.w1").alias("right"),
                       F.xxhash64("run.w0", "run.w1").alias("pair"), F.xxhash64(*(f"run.w{n}" for n in range(WIDE))).alias("wide"))


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str], texts: dict[str, str]) -> DataFrame:
    """One row per vote that each template has to give: a pair of words, or a wide run in long templates.

    ``phrases`` and ``notices`` map a template to its label, ``texts`` a label to its template.
    """
    named = [*((t, label, True) for t, label in phrases.items()), *((t, label, False) for t, label in notices.items()),
             *((t, label, False) for label, t in texts.items())]
    rows = F.array(*(F.struct(F.lit(n).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
                     for n, (text, label, exact) in enumerate(named)))
    templates = spark.range(1).select(F.inline(rows)).withColumn("words", words_of(F.col("text"))).withColumn("size", F.size("words"))
    long = ~F.col("exact") & (F.col("size") > PAIR_WORDS)
    votes = F.col("size") - F.when(long, WIDE).otherwise(2) + 1
    return (word_runs(templates.withColumn("long", long).withColumn("votes", votes), "template", "label", "exact", "long", "votes")
            .where("pos < votes").withColumn("hash", F.when(F.col("long"), F.col("wide")).otherwise(F.col("pair")))
            .select("template", "label", "exact", "long", "votes", F.col("pos").alias("place"), "left", "right", "hash"))


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                 texts: dict[str, str] = TEXTS) -> DataFrame:
    """Every place of a template: ``doc_id``, ``label``, ``exact``, ``start`` (word, from 0), ``coverage``.

    Phrases need all their word pairs on one diagonal. Notices and whole texts, which may have
    any length from two words on, need ``MIN_COVERAGE`` of their votes on neighbouring
    diagonals. ``doc_id`` names a document; rows that repeat one with the same text change
    nothing, rows without one are left out.
    """
    words = docs.where("doc_id is not null").select("doc_id", words_of(F.col("text")).alias("words"))
    own = word_runs(words, "doc_id").select("doc_id", "pos", F.col("left").alias("own_left"), F.col("right").alias("own_right"), "pair", "wide")
    templates = template_runs(docs.sparkSession, phrases, notices, texts)  # as many rows as the templates have words

    def voted(hashed: str, long: bool) -> F.Column:
        return F.struct(F.col(hashed).alias("hash"), F.lit(long).alias("long"))

    votes = (own.select("doc_id", "pos", "own_left", "own_right", F.inline(F.array(voted("pair", False), voted("wide", True))))
             .join(F.broadcast(templates), ["hash", "long"]).where("own_left = left and own_right = right")
             # The places that voted are bits of numbers, of which long templates have several.
             .groupBy("doc_id", "template", "label", "exact", "long", "votes", (F.col("pos") - F.col("place")).alias("diagonal"),
                      F.floor(F.col("place") / 64).alias("part"))
             .agg(F.expr("bit_or(shiftleft(1L, place % 64))").alias("bits")))
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    slack = F.when(F.col("exact"), 0).when(F.col("long"), WIDE_SLACK).otherwise(SLACK)
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > slack
    spot = ["doc_id", "template", "label", "exact", "votes", "spot"]
    merged = (votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("spot", F.sum("new").over(along))
              .groupBy(*spot, "part").agg(F.bit_or("bits").alias("bits"), F.min("diagonal").alias("start"))
              .groupBy(*spot).agg(F.sum(F.bit_count("bits")).alias("given"), F.min("start").alias("start")))
    return (merged.withColumn("coverage", F.col("given") / F.col("votes"))
            .where(F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(MIN_COVERAGE))
            .select("doc_id", "label", "exact", F.greatest("start", F.lit(0)).cast("long").alias("start"), "coverage"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places and labels of license phrases and notices in every document."""
    docs = read_table(spark, base_dir, "documents")
    exact = F.col("exact")

    def joined(labels: F.Column) -> F.Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    found = find_notices(docs).groupBy("doc_id").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("start"))).alias("first_word"),
        F.max(F.when(exact, F.col("start"))).alias("last_word"), joined(F.when(exact, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("coverage").alias("score"))
    sizes = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
