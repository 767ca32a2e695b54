"""How values spread over the cleaned tables, and how often each field is filled.

Most numbers here are counts of drug rows by a fact of their study. Drug rows are
first reduced to one count per study, so a study or drug with many rows is a single
row in every join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions import clean
from rxledger.functions.text import round_half_even, shortest_decimal
from rxledger.operators import adverse_events as ae
from rxledger.operators import drugs as dr
from rxledger.operators import quality as qa
from rxledger.operators import studies as st
from rxledger.plans.drug_table import enriched_trials
from rxledger.plans.trials import study_attributes
from rxledger.sources.tables import load_tables, read_table


def _drug_rows_per_study(drugs: DataFrame) -> DataFrame:
    """``study_id`` (also null) and ``n``: its drug rows with a usable name."""
    named = drugs.filter(dr.cleaned_name(drugs).isNotNull())
    return named.groupBy("study_id").agg(F.count(F.lit(1)).alias("n"))


def _value_counts(rows: DataFrame, fields: dict[str, Column], n: Column) -> DataFrame:
    """``field, value, row_count`` of every non-null value of ``fields``, with
    ``n`` rows standing behind each row."""
    entries = F.array(*[F.struct(F.lit(name).alias("field"), value.alias("value")) for name, value in fields.items()])
    stacked = rows.select(n.alias("n"), F.inline(entries)).filter(F.col("value").isNotNull())
    return stacked.groupBy("field", "value").agg(F.sum("n").cast("long").alias("row_count"))


def trial_value_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Every value of phase, status (raw and normalised), sex and event grade with its row count."""
    first = st.first_study_rows(read_table(spark, root, "studies"), ("phase", "status", "gender"))
    rows = _drug_rows_per_study(read_table(spark, root, "drugs")).join(first, "study_id")
    of_trials = {
        "phase": F.col("phase"),
        "status": F.col("status"),
        "trial_phase": clean.normalize_phase("phase"),
        "current_status": clean.normalize_status("status"),
        "sex": clean.normalize_sex("gender"),
    }
    grades = ae.event_rows(read_table(spark, root, "adverse_events")).groupBy("severity_grade").agg(F.count(F.lit(1)).alias("n"))
    grade = {"severity_grade": shortest_decimal(F.col("severity_grade"), -400, 400)}
    return _value_counts(rows, of_trials, F.col("n")).unionByName(_value_counts(grades, grade, F.col("n")))


def _fill_rates(rows: DataFrame, n: Column, fields: list[tuple[str, str]]) -> DataFrame:
    """``stage, field, total, filled, pct`` of each (stage, field): the rows with a
    value, for booleans with a true one, out of all rows."""
    types = dict(rows.dtypes)
    full = {name: F.col(name) if types[name] == "boolean" else F.col(name).isNotNull() for _, name in fields}
    counts = [F.coalesce(F.sum(F.when(full[name], n)), F.lit(0)).cast("long").alias(name) for _, name in fields]
    totals = rows.agg(F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total"), *counts)
    entries = F.array(*[F.struct(F.lit(stage).alias("stage"), F.lit(name).alias("field"), F.col(name).alias("filled")) for stage, name in fields])
    pct = F.when(F.col("total") > 0, round_half_even(F.lit(100.0) * F.col("filled") / F.col("total"), 1))
    return totals.select("total", F.inline(entries)).select("stage", "field", "total", "filled", pct.alias("pct"))


def enrichment_fill_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per build stage and derived field, how many rows have it filled or true."""
    t = load_tables(spark, root)
    events = ae.staged_event_rows(t["adverse_events"])
    rows = (
        _drug_rows_per_study(t["drugs"])
        .withColumn("nct_id", clean.nct_id("study_id"))
        .join(study_attributes(t["studies"]), "study_id", "left")
        .join(st.study_conditions(t["conditions"]), "study_id", "left")
        .join(st.study_dosage(t["disposition"]), "study_id", "left")
        .join(st.study_publications(t["relations"]), "study_id", "left")
        .join(ae.study_event_names(events), "study_id", "left")
        .join(ae.study_grade_stats(events), "study_id", "left")
    )
    of_trials = {
        "trial": ["nct_id", "trial_phase", "current_status"],
        "event": ["adverse_event_names"],
        "cohort": ["disease_indications", "age_range", "sex", "sample_size"],
        "dosage": ["dose_amount", "dose_unit", "route", "frequency", "dose_summary", "is_combination"],
        "toxicity": ["has_high_grade", "pmid_or_doi"],
    }
    of_events = [("event", name) for name in ("frequency_pct", "severity_grade", "is_serious")]
    trials = _fill_rates(rows, F.col("n"), [(stage, name) for stage, names in of_trials.items() for name in names])
    return trials.unionByName(_fill_rates(events, F.lit(1), of_events))


def derived_value_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Drug-trial rows per primary toxic organ system, and drugs per completeness score."""
    trials = enriched_trials(spark, root)
    parts = [(trials, "primary_toxic_organ_system"), (dr.drug_rollup(trials), "completeness_score")]
    organs, scores = (
        qa.value_distribution(df, name).select(F.lit(name).alias("field"), F.col("value").cast("string").alias("value"), F.col("count").alias("row_count"))
        for df, name in parts
    )
    return organs.unionByName(scores)
