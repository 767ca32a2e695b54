"""Adverse-event cleaning and the per-study event profile.

Events are the largest table, and a single study may hold a large share of
them. Every per-study summary here is either a partial (map-side combined)
aggregate or a ranking with a small literal limit, which Spark applies per
partition before the shuffle; no study's events are ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger import vocab
from rxledger.functions import clean, extract
from rxledger.functions.aggregates import most_frequent
from rxledger.functions.text import lenient_number
from rxledger.session import stage_table
from rxledger.sources.tables import is_absent


def _dtype(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def event_rows(events: DataFrame) -> DataFrame:
    """Row-level facts: cleaned name, frequency, numeric grade and serious flag.
    The flag is null when the export has no seriousness column at all."""
    serious = F.lit(None).cast("boolean") if is_absent(events, "serious") else clean.serious_flag("serious")
    return events.select(
        "*",
        clean.clean_event_name("adverse_event_name").alias("ae_name_clean"),
        clean.event_frequency(
            lenient_number("num_affected", _dtype(events, "num_affected")),
            lenient_number("num_at_risk", _dtype(events, "num_at_risk")),
        ).alias("frequency_pct"),
        lenient_number("severity", _dtype(events, "severity")).alias("severity_grade"),
        serious.alias("is_serious"),
    )


def truncated(grade: str) -> Column:
    """The whole part of a number, however large."""
    return F.when(F.col(grade) < 0, F.ceil(grade)).otherwise(F.floor(grade))


def event_cells(rows: DataFrame) -> DataFrame:
    """Event rows of each study counted by cleaned name and whole grade: ``_n`` rows,
    ``_s`` serious ones, first at ``_o``. The rows are combined before they travel, so
    even a study with a large share of all events becomes a few rows here."""
    return (
        rows.filter(F.col("study_id").isNotNull())
        .groupBy("study_id", "ae_name_clean", truncated("severity_grade").alias("_g"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("is_serious").cast("long")).alias("_s"), F.min("_ord").alias("_o"))
    )


def study_event_names(rows: DataFrame, cap: int = vocab.STUDY_EVENT_NAME_CAP) -> DataFrame:
    """First ``cap`` distinct cleaned names per study in row order, and the
    uncapped number of distinct names."""
    return _names(event_cells(rows), cap)


def _listed(cells: DataFrame, cap: int, about: DataFrame | None = None) -> DataFrame:
    """Per study: its first ``cap`` distinct names in row order as ``_l`` and the number of
    all its names. ``about`` may hold more columns for each name, which then stand beside it."""
    firsts = cells.groupBy("study_id", "ae_name_clean").agg(F.min("_o").alias("_o"))
    more = []
    if about is not None:
        firsts = firsts.join(about, "ae_name_clean", "left")
        more = [c for c in about.columns if c != "ae_name_clean"]
    w = Window.partitionBy("study_id").orderBy(F.col("ae_name_clean").isNull(), F.col("_o"))
    item = F.when(F.col("ae_name_clean").isNotNull() & (F.col("_r") <= cap), F.struct("_o", F.col("ae_name_clean").alias("v"), *more))
    # Items beyond the cap are null, and collect_list leaves nulls out.
    return (
        firsts.withColumn("_r", F.row_number().over(w))
        .groupBy("study_id")
        .agg(F.array_sort(F.collect_list(item)).alias("_l"), F.count("ae_name_clean").alias("ae_count"))
    )


def _joined_names() -> Column:
    return F.array_join(F.transform("_l", lambda e: e["v"]), "; ").alias("adverse_event_names")


def _names(cells: DataFrame, cap: int = vocab.STUDY_EVENT_NAME_CAP) -> DataFrame:
    return _listed(cells, cap).select("study_id", _joined_names(), "ae_count")


def _names_with_organ(cells: DataFrame, cap: int = vocab.STUDY_EVENT_NAME_CAP) -> DataFrame:
    """Like ``_names``, with the most frequent organ system among the listed names. The
    keyword rules run once per distinct name of the whole table, not per study."""
    organs = stage_table(
        cells.select("ae_name_clean").filter(F.col("ae_name_clean").isNotNull()).distinct().withColumn("_organs", extract.organs_of_list("ae_name_clean"))
    )
    listed = _listed(cells, cap, organs).withColumn("_organs", F.flatten(F.transform("_l", lambda e: e["_organs"])))
    return listed.select("study_id", _joined_names(), "ae_count", most_frequent("_organs").alias("primary_toxic_organ_system"))


def study_grade_stats(rows: DataFrame) -> DataFrame:
    """Per study: JSON histogram of rows per truncated grade, serious row count
    and the high-grade flag."""
    return _grade_stats(event_cells(rows))


def _grade_stats(cells: DataFrame) -> DataFrame:
    by_grade = cells.groupBy("study_id", "_g").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
    hist = F.array_sort(F.collect_list(F.when(F.col("_g").isNotNull(), F.struct("_g", "_n"))))
    entries = F.transform(hist, lambda e: F.struct(F.concat(F.lit("grade_"), e["_g"].cast("string")), e["_n"]))
    return by_grade.groupBy("study_id").agg(
        F.when(F.size(hist) > 0, F.to_json(F.map_from_entries(entries))).alias("severity_grades"),
        F.sum("_s").alias("serious_ae_count"),
        F.bool_or(F.col("_g") >= 3).alias("has_high_grade"),
    )


def study_top_events(rows: DataFrame, cap: int = vocab.STUDY_TOP_EVENT_CAP) -> DataFrame:
    """Per study: JSON list of the ``cap`` rows with the highest frequency
    (earlier rows first on ties) with name and truncated grade."""
    w = Window.partitionBy("study_id").orderBy(F.col("frequency_pct").desc(), F.col("_ord"))
    top = (
        rows.filter(F.col("study_id").isNotNull() & F.col("frequency_pct").isNotNull())
        .select("study_id", "_ord", "frequency_pct", "ae_name_clean", "severity_grade")
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= cap)
    )
    item = F.struct(
        F.col("_r"),
        F.struct(
            F.col("ae_name_clean").alias("name"),
            F.col("frequency_pct").alias("frequency_pct"),
            truncated("severity_grade").alias("grade"),
        ).alias("e"),
    )
    return top.groupBy("study_id").agg(
        F.to_json(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["e"])).alias("ae_frequency_data")
    )


# Row-level event facts that the per-study summaries read.
EVENT_FACTS = ("study_id", "_ord", "ae_name_clean", "frequency_pct", "severity_grade", "is_serious")


def staged_event_rows(events: DataFrame) -> DataFrame:
    """Row-level event facts, computed once and written as a stage table in the
    shared checkpoint folder. The per-study summaries read the event rows
    several times (names, grades, top frequencies); reading the stage table
    avoids working out every row again for each of them and cuts the lineage.

    Most rows repeat a term of one vocabulary, so the rows are written with the
    reported name, and each distinct name is cleaned once."""
    own = [c for c in EVENT_FACTS if c != "ae_name_clean"]
    rows = stage_table(event_rows(events).select("adverse_event_name", *own))
    reported = rows.select("adverse_event_name").distinct()
    names = stage_table(reported.withColumn("ae_name_clean", clean.clean_event_name("adverse_event_name")))
    return rows.join(names, "adverse_event_name", "left").select(*EVENT_FACTS)


def study_event_profile(events: DataFrame, with_organ: bool = False, rows: DataFrame | None = None) -> DataFrame:
    """Names, distinct count, top frequencies, grade histogram, serious count and
    high-grade flag for every study with events; with ``with_organ``, also the
    primary organ system voted from the listed names. ``rows`` may hold the
    event facts already computed (see ``staged_event_rows``).

    Names, grades and the organ vote are derived from the same cells, which are written
    once, so events travel only as combined counts.
    """
    rows = event_rows(events) if rows is None else rows
    cells = stage_table(event_cells(rows))
    stats, names = _grade_stats(cells), _names_with_organ(cells) if with_organ else _names(cells)
    out = stats.join(names, "study_id", "left").join(study_top_events(rows), "study_id", "left")
    cols = [
        "study_id",
        "adverse_event_names",
        "ae_count",
        "ae_frequency_data",
        "severity_grades",
        "serious_ae_count",
        "has_high_grade",
    ]
    if with_organ:
        cols.append("primary_toxic_organ_system")
    return out.select(*cols)
