"""Jobs at event, intervention and study grain.

Each job takes a session and the folder holding the registry tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions import clean, extract
from rxledger.operators import adverse_events as ae
from rxledger.operators import drugs as dr
from rxledger.operators import studies as st
from rxledger.plans import trials
from rxledger.session import output_path_for
from rxledger.sources.sinks import write_parquet
from rxledger.sources.tables import load_tables, read_raw, read_table

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- studies rows


def normalize_phase(spark: SparkSession, root: str) -> DataFrame:
    """Roman-numeral phase of every studies row; unmapped spellings are kept."""
    studies = read_table(spark, root, "studies")
    return studies.select("_ord", "study_id", clean.normalize_phase("phase").alias("trial_phase"))


def normalize_status(spark: SparkSession, root: str) -> DataFrame:
    """Display status of every studies row; unmapped codes are kept."""
    studies = read_table(spark, root, "studies")
    return studies.select("_ord", "study_id", clean.normalize_status("status").alias("current_status"))


def study_registry(spark: SparkSession, root: str) -> DataFrame:
    """NCT id and registry label of every distinct study id."""
    ids = read_table(spark, root, "studies").select("study_id").filter(F.col("study_id").isNotNull()).distinct()
    return ids.select(
        "study_id",
        clean.nct_id("study_id").alias("nct_id"),
        clean.registry_label("study_id").alias("study_source"),
    )


def clean_patient_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Age range, normalised sex and numeric sample size of every study."""
    first = st.first_study_rows(read_table(spark, root, "studies"), ("minimum_age", "maximum_age", "gender", "enrollment"))
    return st.study_cohort(first)


# ----------------------------------------------------------- adverse events


def _event_rows(spark: SparkSession, root: str) -> DataFrame:
    return ae.event_rows(read_table(spark, root, "adverse_events"))


def clean_event_names(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned name of every adverse event row."""
    return _event_rows(spark, root).select("_ord", "study_id", "ae_name_clean")


def event_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of at-risk subjects affected, per adverse event row."""
    return _event_rows(spark, root).select("_ord", "study_id", "frequency_pct")


def severity_grade(spark: SparkSession, root: str) -> DataFrame:
    """Numeric severity grade of every adverse event row."""
    return _event_rows(spark, root).select("_ord", "study_id", "severity_grade")


def serious_flag(spark: SparkSession, root: str) -> DataFrame:
    """Seriousness of every adverse event row."""
    return _event_rows(spark, root).select("_ord", "study_id", "is_serious")


def classify_organ_system(spark: SparkSession, root: str) -> DataFrame:
    """Organ system of every adverse event row from keyword rules on its cleaned name."""
    rows = _event_rows(spark, root).select("_ord", "study_id", "ae_name_clean")
    return extract.with_organ_system(rows, "ae_name_clean")


def _event_study_ids(spark: SparkSession, root: str) -> DataFrame:
    return (
        read_table(spark, root, "adverse_events")
        .select("study_id")
        .filter(F.col("study_id").isNotNull())
        .distinct()
    )


def study_event_names(spark: SparkSession, root: str) -> DataFrame:
    """First 30 distinct cleaned event names per study and the uncapped distinct count."""
    return ae.study_event_names(_event_rows(spark, root))


def study_severity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """JSON count of event rows per truncated grade, per study."""
    return ae.study_grade_stats(_event_rows(spark, root)).select("study_id", "severity_grades")


def study_serious_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of serious event rows per study."""
    return ae.study_grade_stats(_event_rows(spark, root)).select("study_id", "serious_ae_count")


def study_high_grade(spark: SparkSession, root: str) -> DataFrame:
    """Whether each study reported an event of grade three or higher."""
    return ae.study_grade_stats(_event_rows(spark, root)).select("study_id", "has_high_grade")


def study_top_events(spark: SparkSession, root: str) -> DataFrame:
    """JSON list of each study's twenty most frequent event rows; null when none has a frequency."""
    top = ae.study_top_events(_event_rows(spark, root))
    return _event_study_ids(spark, root).join(top, "study_id", "left")


def primary_organ_system(spark: SparkSession, root: str) -> DataFrame:
    """Each study's most frequent organ system among its first 30 distinct event names."""
    names = ae.study_event_names(_event_rows(spark, root))
    organs = extract.primary_organ_by_group(names, "study_id", "adverse_event_names")
    return names.join(organs, "study_id", "left").select("study_id", "adverse_event_names", "primary_toxic_organ_system")


# ----------------------------------------------------- interventions, relations


def _drug_study_ids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "drugs").select("study_id").filter(F.col("study_id").isNotNull()).distinct()


def _disposition_text(spark: SparkSession, root: str) -> DataFrame:
    disp = read_table(spark, root, "disposition")
    return disp.select("_ord", "study_id", extract.dose_text("intervention_name").alias("_t"))


def extract_dose(spark: SparkSession, root: str) -> DataFrame:
    """First dose amount and unit in each intervention text."""
    rows = _disposition_text(spark, root)
    return rows.select(
        "_ord",
        "study_id",
        extract.extract_dose_amount(F.col("_t")).alias("dose_amount"),
        extract.extract_dose_unit(F.col("_t")).alias("dose_unit"),
    )


def extract_route(spark: SparkSession, root: str) -> DataFrame:
    """Administration route named in each intervention text, by rule priority."""
    rows = _disposition_text(spark, root)
    return rows.select("_ord", "study_id", extract.extract_route(F.col("_t")).alias("route"))


def extract_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Dosing schedule named in each intervention text, by rule priority."""
    rows = _disposition_text(spark, root)
    return rows.select("_ord", "study_id", extract.extract_frequency(F.col("_t")).alias("frequency"))


def dose_summary(spark: SparkSession, root: str) -> DataFrame:
    """Readable dose string of each intervention text."""
    disp = read_table(spark, root, "disposition").select("_ord", "study_id", "intervention_name")
    return st.parse_dose_text(disp, "intervention_name").select("_ord", "study_id", "dose_summary")


def study_interventions(spark: SparkSession, root: str) -> DataFrame:
    """First five distinct drug intervention texts per study, joined by ' | '."""
    return st.study_interventions(read_table(spark, root, "disposition"))


def study_conditions(spark: SparkSession, root: str) -> DataFrame:
    """First ten distinct condition names and MeSH ids per study."""
    return st.study_conditions(read_table(spark, root, "conditions"))


def combination_flag(spark: SparkSession, root: str) -> DataFrame:
    """Distinct drug arms per study listed in drugs, and whether it tests a combination."""
    arms = st.study_arm_counts(read_table(spark, root, "disposition"))
    return (
        _drug_study_ids(spark, root)
        .join(arms, "study_id", "left")
        .select("study_id", "num_drug_arms", F.coalesce("is_combination", F.lit(False)).alias("is_combination"))
    )


def source_type(spark: SparkSession, root: str) -> DataFrame:
    """First publication link of each study listed in drugs and its source type."""
    pubs = st.study_publications(read_table(spark, root, "relations"))
    joined = _drug_study_ids(spark, root).join(pubs, "study_id", "left")
    return joined.select("study_id", "pmid_or_doi", st.source_type(F.col("pmid_or_doi")).alias("source_type"))


# ------------------------------------------------------------ drug-trial rows


def flatten_trials(spark: SparkSession, root: str) -> DataFrame:
    """Every drugs row with study metadata and per-study summaries."""
    return trials.flatten_trials(load_tables(spark, root))


def clean_drug_identity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleaned drug rows, written as a table (overwriting). The number of rows
    dropped for having no usable name is logged and written beside the table
    as ``<table>_report``; both counts come from Parquet metadata, so the
    report costs no extra pass over the data."""
    drugs = read_table(spark, root, "drugs")
    path = out or output_path_for(spark, "clean_drug_identity", root)
    write_parquet(dr.clean_drug_identity(drugs), path)
    cleaned = spark.read.parquet(path)
    rows_in = read_raw(spark, root, "drugs").count()
    report = spark.createDataFrame(
        [(rows_in, rows_in - cleaned.count())], "rows_in bigint, rows_dropped_no_name bigint"
    )
    write_parquet(report, f"{path}_report")
    log.info("clean_drug_identity: %s", report.first().asDict())
    return cleaned


def clean_trial_info(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned drug rows with NCT id, registry, normalised phase and display status."""
    drugs = dr.clean_drug_identity(read_table(spark, root, "drugs"))
    info = st.study_trial_info(st.first_study_rows(read_table(spark, root, "studies"), ("phase", "status")))
    return drugs.join(info, "study_id", "left").select(
        "_ord",
        "study_id",
        "drug_name",
        clean.nct_id("study_id").alias("nct_id"),
        clean.registry_label("study_id").alias("study_source"),
        "trial_phase",
        "current_status",
    )


def study_event_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned drug rows with the six-column event profile of their study."""
    drugs = dr.clean_drug_identity(read_table(spark, root, "drugs")).select("_ord", "study_id", "drug_name")
    events = read_table(spark, root, "adverse_events")
    profile = ae.study_event_profile(events, rows=ae.staged_event_rows(events))
    return drugs.join(profile, "study_id", "left")


def clean_dosage(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned drug rows with their study's parsed dose, route, schedule, arm
    count, combination flag and dose summary."""
    drugs = dr.clean_drug_identity(read_table(spark, root, "drugs")).select("_ord", "study_id", "drug_name")
    dosage = st.study_dosage(read_table(spark, root, "disposition"))
    joined = drugs.join(dosage, "study_id", "left")
    return joined.withColumn("is_combination", F.coalesce("is_combination", F.lit(False)))


def derive_toxicity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned drug rows with primary organ system, high-grade flag, source
    type, publication link and the empty literature columns."""
    drugs = dr.clean_drug_identity(read_table(spark, root, "drugs")).select("_ord", "study_id", "drug_name")
    tox = trials.study_toxicity(read_table(spark, root, "adverse_events")).select(
        "study_id", "primary_toxic_organ_system", "has_high_grade"
    )
    pubs = st.study_publications(read_table(spark, root, "relations"))
    joined = trials.finish_trial_columns(drugs.join(tox, "study_id", "left").join(pubs, "study_id", "left"))
    return dr.add_placeholders(joined).drop("has_high_grade", "nct_id", "study_source")


def study_versions_with_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Every studies row with its enrollment as a number, ``sample_size``, whatever
    names and types the shards give their columns."""
    studies = read_table(spark, root, "studies")
    size = st.sample_size_of(studies).alias("sample_size")
    return studies.select("_ord", *[size if name == "enrollment" else name for name in studies.columns if name != "_ord"])
