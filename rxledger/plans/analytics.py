"""Cross-table analyses of drugs, events, conditions and study records.

Joins between drugs and events go through the study id. Each side is first
reduced to distinct (study, item) pairs or per-(study, item) partial sums, so
the join sees one row per study and item however many raw rows stand behind
it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger import vocab
from rxledger.functions import clean
from rxledger.functions.text import lenient_number, strip_ws
from rxledger.operators import adverse_events as ae
from rxledger.operators import drugs as dr
from rxledger.operators import studies as st
from rxledger.operators.nearest import most_similar
from rxledger.operators.pairs import group_products, shared_group_pairs
from rxledger.session import stage_table
from rxledger.sources.tables import read_table


def _drug_studies(spark: SparkSession, root: str, non_empty: bool = False) -> DataFrame:
    """Distinct (study_id, drug_name) of cleaned names with a study."""
    drugs = dr.clean_drug_identity(read_table(spark, root, "drugs"))
    rows = drugs.filter(F.col("study_id").isNotNull())
    if non_empty:
        rows = rows.filter(F.col("drug_name") != "")
    return rows.select("study_id", "drug_name").distinct()


def _event_rows(spark: SparkSession, root: str) -> DataFrame:
    return ae.event_rows(read_table(spark, root, "adverse_events")).filter(
        F.col("study_id").isNotNull() & F.col("ae_name_clean").isNotNull()
    )


def drug_event_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per (drug, event) reported in the same studies: shared studies, event
    rows, affected subjects and the pooled percentage affected."""
    events = read_table(spark, root, "adverse_events")
    rows = _event_rows(spark, root)
    affected = lenient_number("num_affected", events.schema["num_affected"].dataType.simpleString())
    at_risk = lenient_number("num_at_risk", events.schema["num_at_risk"].dataType.simpleString())
    usable = affected.isNotNull() & (at_risk > 0)
    per_study = rows.groupBy("study_id", F.col("ae_name_clean").alias("event_name")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(affected).alias("_affected"),
        F.sum(F.when(usable, affected)).alias("_num"),
        F.sum(F.when(usable, at_risk)).alias("_den"),
        F.count_if(usable).alias("_usable"),
    )
    joined = group_products(stage_table(_drug_studies(spark, root)), stage_table(per_study), "study_id")
    agg = joined.groupBy("drug_name", "event_name").agg(
        F.count(F.lit(1)).alias("num_studies"),
        F.sum("_rows").alias("event_rows"),
        F.coalesce(F.sum("_affected"), F.lit(0.0)).cast("long").alias("affected_total"),
        F.sum("_num").alias("_num"),
        F.sum("_den").alias("_den"),
        F.sum("_usable").alias("_usable"),
    )
    return agg.select(
        "drug_name",
        "event_name",
        "num_studies",
        "event_rows",
        "affected_total",
        F.when(F.col("_usable") > 0, F.lit(100.0) * F.col("_num") / F.col("_den")).alias("pooled_pct"),
    )


class StudyCounts(NamedTuple):
    """Studies that both list a drug and report an event: how many there are, per
    drug (``drug_studies``), per event (``event_studies``) and per pair (``a_studies``)."""

    total: Column
    drugs: DataFrame
    events: DataFrame
    pairs: DataFrame


def drug_event_counts(spark: SparkSession, root: str) -> StudyCounts:
    ds = stage_table(_drug_studies(spark, root))
    es = stage_table(_event_rows(spark, root).select("study_id", F.col("ae_name_clean").alias("event_name")).distinct())
    universe = ds.select("study_id").distinct().join(es.select("study_id").distinct(), "study_id")
    ds_u = ds.join(universe, "study_id", "left_semi")
    es_u = es.join(universe, "study_id", "left_semi")
    return StudyCounts(
        universe.select(F.count(F.lit(1))).scalar(),
        ds_u.groupBy("drug_name").agg(F.count(F.lit(1)).alias("drug_studies")),
        es_u.groupBy("event_name").agg(F.count(F.lit(1)).alias("event_studies")),
        group_products(ds_u, es_u, "study_id").groupBy("drug_name", "event_name").agg(F.count(F.lit(1)).alias("a_studies")),
    )


def drug_event_signal(spark: SparkSession, root: str, min_studies: int = 3) -> DataFrame:
    """Proportional reporting ratio of each event among studies of each drug
    versus all other studies, for pairs seen in at least ``min_studies``."""
    n, drugs, events, pairs = drug_event_counts(spark, root)
    out = pairs.filter(F.col("a_studies") >= min_studies).join(drugs, "drug_name").join(events, "event_name")
    a_, d_, e_ = (F.col(c).cast("double") for c in ("a_studies", "drug_studies", "event_studies"))
    prr = F.when(
        (F.col("event_studies") != F.col("a_studies")) & (n != F.col("drug_studies")),
        (a_ / d_) / ((e_ - a_) / (n.cast("double") - d_)),
    )
    return out.select("drug_name", "event_name", "a_studies", "drug_studies", "event_studies", prr.alias("prr"))


def similar_drugs_by_events(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each drug the ``k`` drugs whose studies report the most similar events.
    An event weighs more the more studies of the drug report it and the fewer
    studies report it overall."""
    n, _, events, pairs = drug_event_counts(spark, root)
    rarity = F.log(n.cast("double") / F.col("event_studies"))
    weights = pairs.join(events, "event_name").select(F.col("drug_name").alias("item"), F.col("event_name").alias("feature"), (F.col("a_studies") * rarity).alias("weight"))
    return most_similar(weights, k).select(F.col("item").alias("drug_name"), "rank", F.col("neighbour").alias("similar_drug"), "similarity")


def drug_event_signal_by_year(spark: SparkSession, root: str, min_studies: int = 3) -> DataFrame:
    """Proportional reporting ratio of each event among studies of each drug
    versus all other studies started in the same year, per start year (of the
    study's first studies row), for pairs seen in at least ``min_studies``
    studies of that year. Studies without a start year are left out."""
    years = (
        st.first_study_rows(read_table(spark, root, "studies"), ("start_year",))
        .filter(F.col("start_year").isNotNull())
        .select("study_id", "start_year")
    )
    ds = stage_table(_drug_studies(spark, root).join(years, "study_id"))
    es = stage_table(
        _event_rows(spark, root)
        .select("study_id", F.col("ae_name_clean").alias("event_name"))
        .distinct()
        .join(years, "study_id")
    )
    universe = ds.select("study_id", "start_year").distinct().join(es.select("study_id").distinct(), "study_id")
    n = universe.groupBy("start_year").agg(F.count(F.lit(1)).alias("_n"))
    ds_u = ds.join(universe.select("study_id"), "study_id", "left_semi")
    es_u = es.join(universe.select("study_id"), "study_id", "left_semi")
    d_sizes = ds_u.groupBy("start_year", "drug_name").agg(F.count(F.lit(1)).alias("drug_studies"))
    e_sizes = es_u.groupBy("start_year", "event_name").agg(F.count(F.lit(1)).alias("event_studies"))
    a = (
        group_products(ds_u, es_u.drop("start_year"), "study_id")
        .groupBy("start_year", "drug_name", "event_name")
        .agg(F.count(F.lit(1)).alias("a_studies"))
        .filter(F.col("a_studies") >= min_studies)
    )
    out = a.join(d_sizes, ["start_year", "drug_name"]).join(e_sizes, ["start_year", "event_name"]).join(n, "start_year")
    a_, d_, e_, n_ = (F.col(c).cast("double") for c in ("a_studies", "drug_studies", "event_studies", "_n"))
    prr = F.when(
        (F.col("event_studies") != F.col("a_studies")) & (F.col("_n") != F.col("drug_studies")),
        (a_ / d_) / ((e_ - a_) / (n_ - d_)),
    )
    return out.select(
        "start_year", "drug_name", "event_name", "a_studies", "drug_studies", "event_studies", prr.alias("prr")
    )


def drug_cotrial_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of different drugs listed in the same studies, with the number of shared studies."""
    pairs = shared_group_pairs(stage_table(_drug_studies(spark, root, non_empty=True)), "study_id", "drug_name")
    return pairs.groupBy(F.col("item_a").alias("drug_a"), F.col("item_b").alias("drug_b")).agg(
        F.count(F.lit(1)).alias("shared_studies")
    )


def condition_drug_trials(spark: SparkSession, root: str) -> DataFrame:
    """Number of studies testing each drug for each condition."""
    conditions = read_table(spark, root, "conditions")
    cond = (
        conditions.select("study_id", F.lower(strip_ws("condition_name")).alias("condition"))
        .filter(F.col("study_id").isNotNull() & F.col("condition").isNotNull() & (F.col("condition") != ""))
        .distinct()
    )
    joined = group_products(stage_table(cond), stage_table(_drug_studies(spark, root)), "study_id")
    return joined.groupBy("condition", "drug_name").agg(F.count(F.lit(1)).alias("num_studies"))


def drug_max_phase(spark: SparkSession, root: str) -> DataFrame:
    """Highest development phase each drug reached and how many of its studies have an ordered phase."""
    first = st.first_study_rows(read_table(spark, root, "studies"), ("phase",))
    phases = first.select("study_id", clean.phase_rank(clean.normalize_phase("phase")).alias("_rank"))
    drugs = dr.clean_drug_identity(read_table(spark, root, "drugs")).select("study_id", "drug_name")
    joined = drugs.join(phases, "study_id", "left")
    order = F.array(*[F.lit(p) for p in vocab.PHASE_ORDER])
    agg = joined.groupBy("drug_name").agg(
        F.max("_rank").alias("_max"),
        F.count_distinct(F.when(F.col("_rank").isNotNull(), F.col("study_id"))).alias("phase_studies"),
    )
    return agg.select("drug_name", F.try_element_at(order, F.col("_max")).alias("max_phase"), "phase_studies")


def registry_phase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Studies and participants per registry and normalised phase."""
    first = st.first_study_rows(read_table(spark, root, "studies"), ("phase", "enrollment"))
    rows = first.select(
        clean.registry_label("study_id").alias("study_source"),
        clean.normalize_phase("phase").alias("trial_phase"),
        st.sample_size_of(first).alias("sample_size"),
    )
    return rows.groupBy("study_source", "trial_phase").agg(
        F.count(F.lit(1)).alias("num_studies"),
        F.coalesce(F.sum("sample_size"), F.lit(0.0)).alias("total_sample_size"),
    )


def start_year_trend(spark: SparkSession, root: str) -> DataFrame:
    """Studies started per year and type, with how many were terminated or withdrawn."""
    first = st.first_study_rows(read_table(spark, root, "studies"), ("start_year", "study_type", "status"))
    return first.groupBy("start_year", "study_type").agg(
        F.count(F.lit(1)).alias("num_studies"),
        F.count_if(F.col("status").isin(*vocab.STOPPED_STATUSES)).alias("num_stopped"),
    )


def orphan_drug_rows(spark: SparkSession, root: str) -> DataFrame:
    """Drug rows without a study id or whose study id has no studies row."""
    drugs = read_table(spark, root, "drugs").select("_ord", "study_id", "drug_name")
    known = read_table(spark, root, "studies").select("study_id").filter(F.col("study_id").isNotNull()).distinct()
    # A null id never matches in an anti join, so rows without an id are kept too.
    return drugs.join(known, "study_id", "left_anti").select("_ord", "study_id", "drug_name")


def duplicate_study_rows(spark: SparkSession, root: str) -> DataFrame:
    """Studies exported more than once: rows, distinct versions and first order."""
    studies = read_table(spark, root, "studies")
    content = [c for c in studies.columns if c not in ("_ord", "study_id")]
    versions = studies.groupBy("study_id", *content).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_ord").alias("_first")
    )
    per_study = versions.groupBy("study_id").agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("_first").alias("first_ord"),
    )
    return per_study.filter(F.col("row_count") >= 2)


def drug_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings and rows behind each cleaned drug name."""
    drugs = read_table(spark, root, "drugs")
    per_raw = drugs.groupBy("drug_name").agg(F.count(F.lit(1)).alias("_rows"))
    cleaned = per_raw.select(dr.cleaned_name(per_raw).alias("clean"), "drug_name", "_rows").filter(
        F.col("clean").isNotNull()
    )
    return cleaned.groupBy(F.col("clean").alias("drug_name")).agg(
        F.count(F.lit(1)).alias("raw_variants"),
        F.sum("_rows").cast("long").alias("num_rows"),
    )


def drug_mechanism_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct drugs and studies per mechanism of action."""
    moa = read_table(spark, root, "drug_moa")
    drugs = read_table(spark, root, "drugs")
    rows = drugs.select("drug_moa_id", dr.cleaned_name(drugs).alias("name"), "study_id").filter(
        F.col("drug_moa_id").isNotNull()
    )
    per_moa = rows.groupBy("drug_moa_id").agg(
        F.count_distinct("name").alias("num_drugs"),
        F.count_distinct("study_id").alias("num_studies"),
    )
    return moa.join(per_moa, "drug_moa_id", "left").select(
        "drug_moa_id",
        "moa_name",
        "target_class",
        F.coalesce("num_drugs", F.lit(0)).alias("num_drugs"),
        F.coalesce("num_studies", F.lit(0)).alias("num_studies"),
    )
