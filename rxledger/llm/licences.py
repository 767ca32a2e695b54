"""Licence notices and texts by exact set-similarity join.

A text's words are cut into overlapping blocks, so that a notice lies whole in one of
them however its lines are broken. Each block is a set of words. A licence template is
found in a block that holds at least 80 of 100 of its words, among them those that
name the licence. Words of all templates are put in one global order, rarest in the
corpus first. A block that meets the threshold must hold one of the template's first
words (prefix filter), be large enough itself (length filter), and leave enough words on
both sides of a common one (positional filter). Only pairs that pass are compared in full.

Three short phrases are also reported wherever their words stand side by side. Words
are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z read
as a-z. Null and empty texts have no words; every row is looked at by itself, repeated
rows too, and no rows give no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.licence_texts import LICENCES
from rxledger.llm.running import bound, running
from rxledger.llm.tables import documents
from rxledger.session import stage_table

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
THRESHOLD_PERCENT = 80
#: Templates of up to this many words are looked for in blocks of twice as many, one
#: starting every so many words.
STRIDES = (32, 256)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _count_words(text: Column) -> Column:
    return F.size(F.split(text, f"{WORD}+", -1)) - 1


def _places(text: Column) -> Column:
    """``struct<label, at>`` of every phrase, ``at`` counting words from 0."""
    found = []
    for phrase, label in PHRASES.items():
        gap = rf"(?!{WORD})(?:(?!{WORD})[\s\S])+"
        pattern = rf"(?i)(?<!{WORD}){gap.join(phrase.split())}(?!{WORD})"
        size = len(phrase.split())
        # Words in the gaps before each place, plus the words of the places before it.
        before = running(F.transform(F.split(text, pattern, -1), _count_words), lambda a, b: a + b)
        places = F.transform(before, lambda at, k: F.struct(F.lit(label).alias("label"), (at + k * size).alias("at")))
        places = bound(places, lambda all_gaps: F.slice(all_gaps, F.lit(1), F.size(all_gaps) - 1))
        found.append(F.when(text.rlike(pattern), places).otherwise(F.array().cast("array<struct<label:string,at:int>>")))
    return F.concat(*found)


class Template(NamedTuple):
    """Distinct words of one licence text, and how many of them a block must hold."""

    label: str
    names: list[str]
    words: list[str]
    needed: int
    stride: int


def templates(licences: Sequence[tuple[str, str, str]] = LICENCES) -> list[Template]:
    """Templates from rows of label, naming words and text."""
    out = []
    for label, names, text in licences:
        words = text.replace(".", " ").split()
        distinct = sorted(set(words))
        out.append(Template(label, names.split(), distinct, -(-THRESHOLD_PERCENT * len(distinct) // 100), next(s for s in STRIDES if s >= len(words))))
    return out


def _blocks(words: Column, stride: int, known: list[Template]) -> Column:
    """Template words of every block that names a licence."""
    vocabulary = F.array(*map(F.lit, sorted({word for own in known for word in own.words})))
    names = F.array(*map(F.lit, sorted({own.names[0] for own in known})))
    starts = F.sequence(F.lit(0), F.floor(F.size(words) / stride).cast("int"))
    held = F.transform(starts, lambda k: F.array_intersect(F.slice(words, k * stride + 1, 2 * stride), vocabulary))
    named = F.filter(held, lambda own: F.arrays_overlap(own, names))
    return F.transform(named, lambda own: F.struct(F.lit(stride).alias("stride"), own.alias("words")))


def find_licences(docs: DataFrame, licences: Sequence[tuple[str, str, str]] = LICENCES) -> DataFrame:
    """``doc_id, n_words, places`` (of phrases) and ``notices``, an array of
    ``struct<label, containment>`` of the licences found, for every row."""
    known = templates(licences)
    text = F.coalesce(F.col("text"), F.lit(""))
    by_stride = {stride: [own for own in known if own.stride == stride] for stride in STRIDES}
    words = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"({WORD}+)"), F.lit(1))
    held = bound(words, lambda own: F.struct(F.size(own).alias("n_words"), F.concat(*[_blocks(own, *group) for group in by_stride.items() if group[1]]).alias("blocks")))
    scanned = stage_table(docs.select("doc_id", _places(text).alias("places"), held.alias("held")).withColumn("key", F.monotonically_increasing_id()))

    # One row per template word.
    blocks = scanned.select("key", F.explode("held.blocks").alias("block")).select("key", "block.*")
    frequency = {row.word: row["count"] for row in blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = sorted({word for own in known for word in own.words}, key=lambda word: (frequency.get(word, 0), word))
    rank = {word: at for at, word in enumerate(order)}
    prefixes = []
    for label, names, distinct, needed, stride in known:
        ranked = sorted(distinct, key=rank.__getitem__)
        prefixes += [(word, stride, label, at, needed, names, ranked) for at, word in enumerate(ranked[: len(ranked) - needed + 1])]
    table = scanned.sparkSession.createDataFrame(prefixes, "word string, stride int, label string, at int, needed int, names array<string>, template array<string>")

    ordered = blocks.select("key", "stride", F.array_intersect(F.array(*map(F.lit, order)), "words").alias("words"))
    # The templates are a fixed list of a few hundred rows.
    pairs = ordered.select("*", F.posexplode("words").alias("place", "word")).join(F.broadcast(table), ["stride", "word"])
    length, size = F.size("template"), F.size("words")
    most = F.least("at", "place") + F.least(length - F.col("at"), size - F.col("place"))
    near = pairs.filter((size >= F.col("needed")) & (most >= F.col("needed")))
    shared = F.size(F.array_intersect("words", "template"))
    found = near.filter((shared >= F.col("needed")) & (F.size(F.array_except("names", "words")) == 0))
    notices = found.groupBy("key", "label").agg(F.max(shared / length).alias("containment"))
    # At most one entry per licence.
    by_text = notices.groupBy("key").agg(F.collect_list(F.struct("label", "containment")).alias("notices"))
    none = F.array().cast("array<struct<label:string,containment:double>>")
    return scanned.join(by_text, "key", "left").select("doc_id", "held.n_words", "places", F.coalesce("notices", none).alias("notices"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document. The score is 1 where a phrase
    stands, else the largest share of a template's words found in one block."""
    labels = lambda column: F.transform(column, lambda x: x["label"])
    listed = lambda values: F.array_join(F.array_sort(F.array_distinct(values)), ",")
    starts = F.transform("places", lambda x: x["at"])
    best = F.coalesce(F.array_max(F.transform("notices", lambda x: x["containment"])), F.lit(0.0))
    return find_licences(documents(spark, root)).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        listed(labels("places")).alias("base_labels"),
        listed(F.concat(labels("places"), labels("notices"))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"),
    )
