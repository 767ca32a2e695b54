"""Drug-trial table: every drug row with the facts of its study.

``flatten_trials`` attaches raw study metadata and per-study summaries of
conditions, drug interventions and publications to each ``drugs`` row.
``enrich_trials`` then applies every cleaning and extraction rule and adds the
adverse-event profile, giving the table the drug roll-up reads.

All study facts are derived at study grain first and joined to the drug spine
with left equi-joins on ``study_id``; the drug spine keeps its row count and
its ``_ord``. A drug whose study is missing from ``studies`` still receives
its conditions, interventions, publications and events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions import clean
from rxledger.operators import adverse_events as ae
from rxledger.operators import drugs as dr
from rxledger.operators import studies as st


def study_attributes(studies: DataFrame) -> DataFrame:
    """Cleaned attributes of each study from its first studies row."""
    first = st.first_study_rows(studies, ("phase", "status", "minimum_age", "maximum_age", "gender", "enrollment"))
    return first.select(
        "study_id",
        clean.normalize_phase("phase").alias("trial_phase"),
        clean.normalize_status("status").alias("current_status"),
        clean.age_range("minimum_age", "maximum_age").alias("age_range"),
        clean.normalize_sex("gender").alias("sex"),
        st.sample_size_of(first).alias("sample_size"),
    )


def study_toxicity(events: DataFrame) -> DataFrame:
    """Event profile per study plus its primary organ system, from event facts
    computed once."""
    return ae.study_event_profile(events, with_organ=True, rows=ae.staged_event_rows(events))


def flatten_trials(tables: dict[str, DataFrame]) -> DataFrame:
    """Each drugs row with its study's first studies row and per-study summaries
    of conditions, drug interventions (with arm count) and publications."""
    studies = st.first_study_rows(tables["studies"]).drop("_ord")
    return (
        tables["drugs"]
        .join(studies, "study_id", "left")
        .join(st.study_conditions(tables["conditions"]), "study_id", "left")
        .join(st.study_interventions(tables["disposition"]), "study_id", "left")
        .join(st.study_arm_counts(tables["disposition"]).drop("is_combination"), "study_id", "left")
        .join(st.study_publications(tables["relations"]), "study_id", "left")
    )


def finish_trial_columns(df: DataFrame) -> DataFrame:
    """Fields computed after the joins, because they must exist even for drug
    rows whose study has no summary row."""
    cols = {}
    if "study_id" in df.columns:
        cols["nct_id"] = clean.nct_id("study_id")
        cols["study_source"] = clean.registry_label("study_id")
    if "num_drug_arms" in df.columns:
        cols["is_combination"] = F.coalesce(F.col("is_combination"), F.lit(False))
    if "has_high_grade" in df.columns:
        cols["high_grade_toxicity_present"] = F.col("has_high_grade")
    if "pmid_or_doi" in df.columns:
        cols["source_type"] = st.source_type(F.col("pmid_or_doi"))
    return df.withColumns(cols)


def enrich_trials(tables: dict[str, DataFrame], whole_relations: DataFrame | None = None) -> DataFrame:
    """The cleaned drug-trial table: one row per drugs row with a usable drug
    name, carrying identity, trial, cohort, dosage, event, toxicity and source
    fields, plus the empty literature placeholders.

    ``whole_relations`` is the full relations table when ``tables`` holds only
    part of it; the publication fallback is decided over the full table.
    """
    drugs = dr.clean_drug_identity(tables["drugs"])
    joined = (
        drugs.join(study_attributes(tables["studies"]), "study_id", "left")
        .join(st.study_conditions(tables["conditions"]), "study_id", "left")
        .join(st.study_dosage(tables["disposition"]), "study_id", "left")
        .join(st.study_publications(tables["relations"], whole_relations), "study_id", "left")
        .join(study_toxicity(tables["adverse_events"]), "study_id", "left")
    )
    return dr.add_placeholders(finish_trial_columns(joined))
