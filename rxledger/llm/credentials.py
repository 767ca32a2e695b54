"""Secrets in texts, with weak candidates linked into whole credentials.

Three strong patterns are reported wherever they match: assignments of a password
or token, access key ids and long hexadecimal numbers. Logins, bare random-looking
strings and endpoints are *weak*: each is common by itself, so it is reported only
where its complement stands in the same scope of ``SCOPE`` characters. A secret
needs an access identifier or an endpoint beside it; those two need a secret.

The link is an interval join on (text, stretch of ``SCOPE`` characters): each part
lies in every stretch from its start to its end, and looks one further on either side.
It asks whether a complement exists, so many parts in one place don't multiply. All matching is done
by Spark's own functions.

Null and empty texts hold nothing. Spans are in characters with exclusive ends;
every row is looked at by itself, repeated rows and rows without an id too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.running import bound, chunks, running
from rxledger.llm.tables import documents
from rxledger.session import stage_table

SCOPE = 200

#: Kind, pattern, group that holds the secret, its least length. A-Z and a-z are
#: equal in the names of assignments only.
STRONG = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
WEAK = (
    ("login", r"""(?i:\b(user(?:name)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 2, 3),
    ("random", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}", 0, 24),
    ("endpoint", r"\b[a-z][a-z0-9+]*://[A-Za-z0-9.-]+(?::[0-9]+)?", 0, 8),
)
KINDS = [kind for kind, *_ in (*STRONG, *WEAK)]
SECRETS = ["assign", "hex", "random"]


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of the non-overlapping matches from left to right. Splitting at the
    pattern gives the gaps between them, and so their places."""
    lengths = lambda values: F.transform(values, lambda value: F.length(value))
    found = lambda which: lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(which)))
    parts = F.arrays_zip(lengths(F.split(text, pattern, -1)).alias("gap"), found(0).alias("match"), found(group).alias("value"))

    def spans(parts: Column) -> Column:
        # The last gap has no match behind it.
        ends = running(F.transform(parts, lambda part: part["gap"] + F.coalesce(part["match"], F.lit(0))), lambda a, b: a + b)
        placed = F.zip_with(parts, ends, lambda part, end: F.struct(F.lit(kind).alias("kind"), (end - part["match"]).alias("start"), end.alias("end"), part["value"].alias("value")))
        long_enough = F.filter(placed, lambda span: F.coalesce(span["value"] >= least, F.lit(False)))
        return F.transform(long_enough, lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end")))

    return F.when(text.rlike(pattern), bound(parts, spans)).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int>>"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` by start, then by the order of kinds, joined by commas."""
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s["end"], s["kind"]))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, *keep: str) -> DataFrame:
    """``strong`` and ``spans`` (strong and linked weak ones) of every row of
    ``docs``, as arrays of ``struct<kind, start, end>``, and a struct ``row`` with
    the columns ``keep``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    strong, weak = (F.concat(*[_matches(text, *kind) for kind in kinds]) for kinds in (STRONG, WEAK))
    found = stage_table(docs.select(F.struct(*keep).alias("row"), strong.alias("strong"), weak.alias("weak")).withColumn("key", F.monotonically_increasing_id()))

    parts = found.filter(F.size("weak") > 0).select("key", F.explode(F.concat("strong", "weak")).alias("part"))
    parts = parts.select("key", "part", F.col("part.kind").isin(SECRETS).alias("secret"))
    stretches = lambda wider: F.explode(F.sequence(F.floor(F.col("part.start") / SCOPE) - wider, F.floor(F.col("part.end") / SCOPE) + wider)).alias("stretch")
    weak_parts = parts.filter(F.col("part.kind").isin([kind for kind, *_ in WEAK])).select("*", stretches(1))
    parts = parts.select("*", stretches(0))
    a, b = weak_parts.alias("a"), parts.alias("b")
    near = F.greatest("a.part.start", "b.part.start") - F.least("a.part.end", "b.part.end") <= SCOPE
    linked = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.stretch") == F.col("b.stretch")) & (F.col("a.secret") != F.col("b.secret")) & near, "left_semi")
    # A text's weak parts are few next to the text itself.
    added = linked.select("key", "part").distinct().groupBy("key").agg(F.collect_list("part").alias("linked"))
    spans = F.when(F.col("linked").isNull(), F.col("strong")).otherwise(F.concat("strong", "linked"))
    return found.join(added, "key", "left").select("row", "strong", spans.alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets;
    where spans overlap, the first one names the whole stretch."""
    found = find_secrets(docs, *docs.columns)
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    text = F.col("row.text")

    def cuts(spans: Column) -> Column:
        """Where the text before each replaced span starts and ends, and what stands for the span."""
        ends = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        before = F.slice(F.concat(F.array(F.lit(0)), ends), F.lit(1), F.size(spans))
        placed = F.zip_with(spans, before, lambda s, done: F.struct(done.alias("from"), s["start"].alias("to"), F.concat(F.lit("["), s["kind"], F.lit("]")).alias("mark")))
        return F.filter(placed, lambda cut: cut["to"] >= cut["from"])

    def rewritten(part: Column) -> Column:
        """The text of one chunk of cuts. Cutting the chunk out first keeps the search for each place short."""
        base = part[0]["from"]
        own = F.substring(text, base + 1, part[F.size(part) - 1]["to"] - base)
        pieces = lambda own: F.transform(part, lambda cut: F.concat(F.substring(own, cut["from"] - base + 1, cut["to"] - cut["from"]), cut["mark"]))
        return F.array_join(bound(own, pieces), "")

    rest = F.substring(text, F.array_max(F.transform("spans", lambda s: s["end"])) + 1, F.length(text))
    clean = F.concat(F.array_join(F.transform(bound(bound(ordered, cuts), chunks), rewritten), ""), rest)
    kept = {name: F.col("row")[name] for name in docs.columns} | {"text": F.when(F.size("spans") > 0, clean).otherwise(text)}
    return found.select(*[value.alias(name) for name, value in kept.items()])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the strong kinds, a digest of their
    spans, and all spans with the linked weak ones."""
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(documents(spark, root), "doc_id").select(
        "row.doc_id",
        *[count(kind).alias(f"n_{kind}") for kind, *_ in STRONG],
        F.sha2(_listed(F.col("strong")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
