"""Fact extraction from free text: dose, route, schedule and organ system.

Rules are ordered. For routes, schedules and organ systems the first rule that
matches anywhere in the text wins, whatever its position in the text; this is
expressed as a ``CASE WHEN`` chain so evaluation stops at the first hit.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger import vocab
from rxledger.functions.text import _col, shortest_decimal, strip_ws

# (?U) makes \s, \b and \w Unicode-aware, so a no-break space separates words
# and Greek letters count as letters.
_DOSE_RE_TEMPLATE = r"(?U)([0-9]+\.?[0-9]*)\s*({units})\b"


def dose_pattern(units: Sequence[str] = vocab.DOSE_UNITS) -> str:
    return _DOSE_RE_TEMPLATE.format(units="|".join(re.escape(u) for u in units))


def whole_word_pattern(phrases: Sequence[str]) -> str:
    return r"(?U)\b(" + "|".join(re.escape(p) for p in phrases) + r")\b"


def dose_text(c: Column | str) -> Column:
    """The text the dose rules read: lower-cased and stripped; empty becomes null."""
    return F.nullif(strip_ws(F.lower(_col(c))), F.lit(""))


def extract_dose_amount(text: Column, units: Sequence[str] = vocab.DOSE_UNITS) -> Column:
    """Leftmost number followed by a dose unit, as a double; null without a match."""
    pat = dose_pattern(units)
    number = F.nullif(F.regexp_extract(text, pat, 1), F.lit(""))
    return number.try_cast("double")


def extract_dose_unit(text: Column, units: Sequence[str] = vocab.DOSE_UNITS) -> Column:
    """Unit of the leftmost dose, as written in the lower-cased text."""
    pat = dose_pattern(units)
    return F.nullif(F.regexp_extract(text, pat, 2), F.lit(""))


def first_rule(text: Column, rules) -> Column:
    """Label of the first rule whose whole-word phrases occur in the text."""
    out = None
    for label, phrases in rules:
        cond = text.rlike(whole_word_pattern(phrases))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def extract_route(text: Column, rules=vocab.ROUTE_RULES) -> Column:
    return first_rule(text, rules)


def extract_frequency(text: Column, rules=vocab.FREQUENCY_RULES) -> Column:
    return first_rule(text, rules)


def dose_summary(amount: Column, unit: Column, route: Column, frequency: Column) -> Column:
    """'<amount> <unit>, <route>, <frequency>' from the parts present; null if none."""
    dose = F.when(
        amount.isNotNull() | unit.isNotNull(),
        F.concat_ws(" ", shortest_decimal(amount), unit),
    )
    return F.nullif(F.concat_ws(", ", dose, route, frequency), F.lit(""))


def organ_text(name: Column | str) -> Column:
    """The text the organ keywords are matched against: lower-cased and stripped."""
    return strip_ws(F.lower(_col(name)))


def organ_of_text(text: Column | str, rules=vocab.ORGAN_SYSTEM_KEYWORDS) -> Column:
    """First organ system with a keyword occurring in ``text`` (see ``organ_text``).

    Each organ is one pattern that finds any of its keywords as a literal
    substring, so the rule chain stays small: thirteen tests per name rather
    than one per keyword, which keeps the generated code compact.
    """
    text = _col(text)
    out = None
    for organ, keywords in rules:
        cond = text.rlike("|".join(re.escape(k) for k in keywords))
        out = F.when(cond, F.lit(organ)) if out is None else out.when(cond, F.lit(organ))
    return out


def with_organ_system(df: DataFrame, name_col: str, out_col: str = "organ_system",
                      rules=vocab.ORGAN_SYSTEM_KEYWORDS) -> DataFrame:
    """Add the organ system of ``name_col``, normalising the name once."""
    return (
        df.withColumn("_organ_text", organ_text(name_col))
        .withColumn(out_col, organ_of_text("_organ_text", rules))
        .drop("_organ_text")
    )


def organs_of_list(names: Column | str, sep: str = ";") -> Column:
    """Organ systems of the names in a ``sep``-joined list, in their order, without those
    that no rule classes."""
    organs = F.transform(F.split(_col(names), re.escape(sep)), lambda name: organ_of_text(organ_text(name)))
    return F.filter(organs, lambda organ: organ.isNotNull())


def primary_organ_by_group(names: DataFrame, key: str, names_col: str, sep: str = ";",
                           rules=vocab.ORGAN_SYSTEM_KEYWORDS) -> DataFrame:
    """Most frequent organ system among the names of each row's ``sep``-joined
    list, one vote per listed name; ties go to the organ seen first.

    The lists are exploded to one row per listed name so that the keyword rules
    run in generated code; the votes are then counted per (key, organ). Both
    aggregations keep the partitioning on ``key``, so no further shuffle is
    needed when ``names`` is already partitioned by it.
    """
    parts = names.select(key, F.posexplode(F.split(F.col(names_col), re.escape(sep))).alias("_pos", "_name"))
    organs = with_organ_system(parts, "_name", "_organ", rules).filter(F.col("_organ").isNotNull())
    votes = organs.groupBy(key, "_organ").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    return votes.groupBy(key).agg(
        F.min_by("_organ", F.struct(-F.col("_n"), F.col("_first"))).alias("primary_toxic_organ_system")
    )
