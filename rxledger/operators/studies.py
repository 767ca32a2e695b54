"""Study-grain summaries of the registry tables.

Every function reduces a child table to at most one row per non-null
``study_id``. Summaries are built before they are joined to drug rows, so the
text rules run once per study rather than once per drug listed in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger import vocab
from rxledger.functions import clean, extract
from rxledger.functions.aggregates import first_distinct, first_non_null
from rxledger.functions.text import lenient_number
from rxledger.sources.tables import is_absent

STUDY_COLUMNS = (
    "phase",
    "status",
    "minimum_age",
    "maximum_age",
    "gender",
    "enrollment",
    "start_year",
    "title",
    "brief_summary",
    "study_type",
    "sponsor_type",
    "last_update",
)


def first_study_rows(studies: DataFrame, columns=STUDY_COLUMNS) -> DataFrame:
    """One row per study id: the columns of its studies row with the smallest
    ``_ord``. ``min_by`` aggregates partially on the map side, so repeated
    versions of a study never travel together."""
    cols = [c for c in columns if c in studies.columns]
    picked = F.min_by(F.struct(*[F.col(c) for c in cols], F.col("_ord")), F.col("_ord"))
    return (
        studies.filter(F.col("study_id").isNotNull())
        .groupBy("study_id")
        .agg(picked.alias("_s"))
        .select("study_id", *[F.col(f"_s.{c}").alias(c) for c in [*cols, "_ord"]])
    )


def sample_size_of(studies: DataFrame) -> F.Column:
    """Enrollment as a number: numbers pass through, text must be a plain decimal."""
    return lenient_number("enrollment", studies.schema["enrollment"].dataType.simpleString())


def study_cohort(first_rows: DataFrame) -> DataFrame:
    """Age range, normalised sex and numeric sample size of each study."""
    return first_rows.select(
        "study_id",
        clean.age_range("minimum_age", "maximum_age").alias("age_range"),
        clean.normalize_sex("gender").alias("sex"),
        sample_size_of(first_rows).alias("sample_size"),
    )


def study_trial_info(first_rows: DataFrame) -> DataFrame:
    """Normalised phase and display status of each study."""
    return first_rows.select(
        "study_id",
        clean.normalize_phase("phase").alias("trial_phase"),
        clean.normalize_status("status").alias("current_status"),
    )


def study_conditions(conditions: DataFrame) -> DataFrame:
    """First ten distinct condition names and MeSH ids per study, in row order."""
    return first_distinct(
        conditions.filter(F.col("study_id").isNotNull()),
        ["study_id"],
        [
            ("condition_name", "disease_indications", vocab.STUDY_CONDITION_CAP, "; "),
            ("condition_mesh_id", "condition_mesh_ids", vocab.STUDY_CONDITION_CAP, "; "),
        ],
    )


def drug_interventions(disposition: DataFrame) -> DataFrame:
    """Disposition rows that are drug arms; all rows when the export does not
    say what kind of intervention each one is."""
    rows = disposition.filter(F.col("study_id").isNotNull())
    return rows if is_absent(disposition, "intervention_type") else rows.filter(clean.is_drug_intervention("intervention_type"))


def study_interventions(disposition: DataFrame) -> DataFrame:
    """First five distinct drug intervention texts per study, joined by ' | '."""
    return first_distinct(
        drug_interventions(disposition),
        ["study_id"],
        [("intervention_name", "intervention_descriptions", vocab.STUDY_INTERVENTION_CAP, " | ")],
    )


def study_arm_counts(disposition: DataFrame) -> DataFrame:
    """Distinct drug intervention names per study (uncapped) and the combination flag."""
    return (
        drug_interventions(disposition)
        .groupBy("study_id")
        .agg(F.count_distinct("intervention_name").alias("num_drug_arms"))
        .withColumn("is_combination", F.col("num_drug_arms") > 1)
    )


def parse_dose_facts(df: DataFrame, text_col: str) -> DataFrame:
    """Add dose amount, unit, route and schedule parsed from ``text_col``."""
    text = extract.dose_text(text_col)
    parsed = df.withColumn("_dose_text", text).select(
        "*",
        extract.extract_dose_amount(F.col("_dose_text")).alias("dose_amount"),
        extract.extract_dose_unit(F.col("_dose_text")).alias("dose_unit"),
        extract.extract_route(F.col("_dose_text")).alias("route"),
        extract.extract_frequency(F.col("_dose_text")).alias("frequency"),
    )
    return parsed.drop("_dose_text")


def add_dose_summary(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "dose_summary",
        extract.dose_summary(F.col("dose_amount"), F.col("dose_unit"), F.col("route"), F.col("frequency")),
    )


def parse_dose_text(df: DataFrame, text_col: str) -> DataFrame:
    """Add dose amount, unit, route, schedule and a readable summary parsed from ``text_col``."""
    return add_dose_summary(parse_dose_facts(df, text_col))


def study_dosage(disposition: DataFrame) -> DataFrame:
    """Per study: joined drug intervention text, its parsed dose facts, the
    number of distinct drug arms and the combination flag."""
    # The texts are parsed before the join and summed up after it, which keeps the
    # generated code of each step shorter.
    texts = parse_dose_facts(study_interventions(disposition), "intervention_descriptions")
    arms = study_arm_counts(disposition)
    joined = texts.join(arms, "study_id", "full")
    facts = ("dose_amount", "dose_unit", "route", "frequency")
    return add_dose_summary(joined.select("study_id", "intervention_descriptions", "num_drug_arms", "is_combination", *facts))


def publication_rows(relations: DataFrame, whole_table: DataFrame | None = None) -> DataFrame:
    """Relations rows that link publications. When no row of the whole table
    (``whole_table``, by default ``relations`` itself) is a publication link,
    every row counts as one. The table-wide test is a scalar subquery,
    evaluated once."""
    hit = clean.is_publication("relation_type")
    scope = relations if whole_table is None else whole_table
    any_hit = scope.select(F.coalesce(F.bool_or(hit), F.lit(False))).scalar()
    return relations.filter(hit | ~any_hit)


def study_publications(relations: DataFrame, whole_table: DataFrame | None = None) -> DataFrame:
    """First non-null publication id per study, in row order."""
    return (
        publication_rows(relations, whole_table)
        .filter(F.col("study_id").isNotNull())
        .groupBy("study_id")
        .agg(first_non_null("related_id").alias("pmid_or_doi"))
    )


def source_type(pmid: F.Column) -> F.Column:
    return F.when(pmid.isNotNull(), F.lit("literature_linked")).otherwise(F.lit("registry_only"))
