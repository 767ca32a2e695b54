"""Names found in free text, and the part of the text that belongs to each.

A name stands in a text where no letter, digit or underscore touches it, in either
case. A mention that overlaps a longer one is none: "insulin glargine" does not mention
"insulin".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}_]"


def _keys(text: Column) -> Column:
    """Every word of a text, and every other visible character."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(rf"{WORD}+|[^\p{{L}}\p{{Nd}}_\s]"), F.lit(0)))


def _key(name: Column) -> Column:
    """The longest word of a name, or its first character if it has no word. A text
    that mentions the name has the same among its keys."""
    words = F.regexp_extract_all(name, F.lit(f"{WORD}+"), F.lit(0))
    longest = F.array_max(F.transform(words, lambda word: F.struct(F.length(word).alias("size"), word.alias("word"))))["word"]
    return F.coalesce(longest, F.substring(name, 1, 1))


def _starts(text: Column, name: Column) -> Column:
    """Where ``name`` stands in ``text``, both lower-cased, from 0."""
    quoted = F.regexp_replace(name, r"([^\p{L}\p{N}\s])", r"\\$1")
    # Cuts the text before each mention, so mentions start where pieces end. The added
    # space leaves a piece before a mention at the very start.
    pieces = F.split(F.concat(F.lit(" "), text), F.concat(F.lit(rf"(?<!{WORD})(?="), quoted, F.lit(rf"(?!{WORD}))")))
    none = F.struct(F.array().cast("array<int>").alias("starts"), F.lit(-1).alias("at"))

    def add(found: Column, piece: Column) -> Column:
        at = found["at"] + F.length(piece)
        return F.struct(F.concat(found["starts"], F.array(at)).alias("starts"), at.alias("at"))

    return F.aggregate(F.slice(pieces, F.lit(1), F.size(pieces) - 1), none, add)["starts"]


def named_parts(texts: DataFrame, names: DataFrame) -> DataFrame:
    """For each lower-cased ``text`` of ``texts`` and each ``name`` of ``names`` that it
    mentions, the ``part`` from the name's first mention to the next mention of another
    name, or to the end. The first part begins where the text does.

    Both tables hold each value once; null and empty ones are ignored. Names meet only
    texts that share their longest word.
    """
    known = names.filter("name != ''").select("name", F.lower("name").alias("_name")).withColumn("_key", _key(F.col("_name")))
    words = texts.filter("text != ''").select("text", F.explode(_keys(F.col("text"))).alias("_key"))
    met = words.join(known, "_key").filter(F.contains("text", "_name"))
    found = met.select("text", "name", F.length("_name").alias("size"), F.explode(_starts(F.col("text"), F.col("_name"))).alias("start"))
    mentions = found.groupBy("text").agg(F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end"), "size", "name")).alias("all"))

    def is_longest(one: Column) -> Column:
        return ~F.exists("all", lambda other: (other["size"] > one["size"]) & (other["start"] < one["end"]) & (other["end"] > one["start"]))

    kept = mentions.select("text", F.filter("all", is_longest).alias("kept"))
    each = kept.select("text", "kept", F.explode(F.array_distinct(F.transform("kept", lambda one: one["name"]))).alias("name"))
    own = F.transform(F.filter("kept", lambda one: one["name"] == F.col("name")), lambda one: one["start"])
    first = each.withColumn("first", F.array_min(own)).withColumn("begin", F.when(F.col("first") > F.array_min("kept")["start"], F.col("first")).otherwise(0))
    others = F.filter("kept", lambda one: (one["name"] != F.col("name")) & (one["start"] > F.col("first")))
    end = F.coalesce(F.array_min(others)["start"], F.length("text"))
    return first.select("text", "name", F.substring(F.col("text"), F.col("begin") + 1, end - F.col("begin")).alias("part"))
