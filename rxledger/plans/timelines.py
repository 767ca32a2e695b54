"""Analyses over time: event reports per month, drugs moving through trial
phases, and the state of a study when an event was posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger import vocab
from rxledger.functions import clean
from rxledger.operators import adverse_events as ae
from rxledger.operators import drugs as dr
from rxledger.operators import studies as st
from rxledger.session import utc_session
from rxledger.sources.tables import read_table

MONTHS_BEFORE = 12


def event_reporting_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each month's reports of every event beside its mean over the twelve months before."""
    events = read_table(spark, root, "adverse_events")
    with utc_session(spark):
        month = lambda at: F.year(at) * 12 + F.month(at)
        rows = events.select(
            clean.clean_event_name("adverse_event_name").alias("event_name"),
            F.date_trunc("month", "posted_at").alias("month_start"),
            month("posted_at").alias("_month"),
        )
        first = events.select(month(F.min("posted_at"))).scalar()
        counts = rows.filter(F.col("event_name").isNotNull()).groupBy("event_name", "month_start", "_month").agg(F.count(F.lit(1)).alias("event_rows"))
        # One row per calendar month of a name, however many reports there are.
        before = Window.partitionBy("event_name").orderBy("_month").rangeBetween(-MONTHS_BEFORE, -1)
        earlier = F.coalesce(F.sum("event_rows").over(before), F.lit(0)) / F.lit(float(MONTHS_BEFORE))
        trend = counts.withColumn("prior_mean", F.when(F.col("_month") >= first + MONTHS_BEFORE, earlier))
        ratio = F.when(F.col("prior_mean") > 0, F.col("event_rows") / F.col("prior_mean"))
        return trend.select("event_name", "month_start", "event_rows", "prior_mean", ratio.alias("ratio"))


def phase_transition_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per trial phase and year: drugs that entered it, how many went on to a
    higher phase in that year or later, and the median wait in years."""
    first = st.first_study_rows(read_table(spark, root, "studies"), ("phase", "start_year"))
    ranked = first.select("study_id", "start_year", clean.phase_rank(clean.normalize_phase("phase")).alias("rank")).dropna()
    drugs = read_table(spark, root, "drugs")
    listed = drugs.select("study_id", dr.cleaned_name(drugs).alias("drug_name")).filter(F.col("drug_name") != "")
    # At most one row per drug, phase and calendar year from here on.
    active = listed.join(ranked, "study_id").select("drug_name", "rank", "start_year").distinct()
    entries = active.groupBy("drug_name", "rank").agg(F.min("start_year").alias("entry_year"))
    later = active.select("drug_name", F.col("rank").alias("higher"), "start_year")
    moved = entries.join(later, "drug_name").filter((F.col("higher") > F.col("rank")) & (F.col("start_year") >= F.col("entry_year")))
    waits = moved.groupBy("drug_name", "rank").agg(F.min(F.col("start_year") - F.col("entry_year")).alias("wait"))
    phases = F.array(*map(F.lit, vocab.PHASE_ORDER))
    return (
        entries.join(waits, ["drug_name", "rank"], "left")
        .groupBy(F.element_at(phases, F.col("rank")).alias("trial_phase"), "entry_year")
        .agg(F.count(F.lit(1)).alias("drugs_entered"), F.count("wait").alias("drugs_advanced"), F.median("wait").alias("median_years"))
        .select("trial_phase", "entry_year", "drugs_entered", "drugs_advanced", (F.col("drugs_advanced") / F.col("drugs_entered")).alias("advance_rate"), "median_years")
    )


def event_study_status(spark: SparkSession, root: str) -> DataFrame:
    """Each adverse event row with the study status in force when it was posted."""
    versions = (
        read_table(spark, root, "studies")
        .groupBy("study_id", F.col("last_update").alias("version_from"))
        .agg(F.max_by(clean.normalize_status("status"), "_ord").alias("current_status"))
    )
    # A study has a handful of versions; each is in force until the next begins.
    following = F.lead("version_from").over(Window.partitionBy("study_id").orderBy("version_from"))
    v = versions.withColumn("until", following).alias("v")
    e = read_table(spark, root, "adverse_events").select("_ord", "study_id", "posted_at").alias("e")
    in_force = (F.col("e.posted_at") >= F.col("v.version_from")) & (F.col("v.until").isNull() | (F.col("e.posted_at") < F.col("v.until")))
    return e.join(v, (F.col("e.study_id") == F.col("v.study_id")) & in_force, "left").select("e._ord", "e.study_id", "e.posted_at", "current_status", "version_from")


def registry_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How many studies had each status at the end of every month, as the registry
    stood then. Only changes are counted, then summed up over the months, so a study
    costs no row in months without an update."""
    studies = read_table(spark, root, "studies").filter("study_id is not null")
    with utc_session(spark):
        month = F.date_trunc("month", "last_update").alias("month_start")
        latest = F.max_by(clean.normalize_status("status"), F.struct("last_update", "_ord")).alias("current_status")
        states = studies.groupBy("study_id", month).agg(latest)
        own = Window.partitionBy("study_id").orderBy("month_start")
        entered = F.struct(F.col("current_status").alias("status"), F.lit(1).alias("n"))
        left = F.when(F.row_number().over(own) > 1, F.struct(F.lag("current_status").over(own).alias("status"), F.lit(-1).alias("n")))
        moves = states.select("month_start", F.array(entered, left).alias("moves")).select("month_start", F.explode("moves").alias("m")).filter("m is not null")
        changes = moves.groupBy("month_start", F.col("m.status").alias("current_status")).agg(F.sum("m.n").alias("n"))
        # From here on there is one row per status and month.
        last = studies.agg(F.max(month)).scalar()
        months = changes.groupBy("current_status").agg(F.min("month_start").alias("first"))
        months = months.select("current_status", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month_start"))
        every = changes.unionByName(months.withColumn("n", F.lit(0))).groupBy("month_start", "current_status").agg(F.sum("n").alias("n"))
        so_far = Window.partitionBy("current_status").orderBy("month_start")
        counted = every.withColumn("num_studies", F.sum("n").over(so_far))
        return counted.filter("num_studies > 0").select("month_start", "current_status", "num_studies")
