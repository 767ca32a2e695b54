"""Drug-level jobs: the roll-up, its ranking, the gold table and the leaderboard.

The full run writes each stage as a Parquet table under an output folder:
``drug_trials`` (enriched drug-trial rows), ``drug_table`` (every drug, with
its completeness score) and ``gold`` (the top drugs, validated). Writing the
stages cuts the lineage, lets any stage be re-run from the previous one, and
means a lost executor only costs the current stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger import vocab
from rxledger.operators import adverse_events as ae
from rxledger.operators import drugs as dr
from rxledger.operators import quality as qa
from rxledger.operators import studies as st
from rxledger.plans import trials
from rxledger.session import output_path_for, stage_table
from rxledger.sources.sinks import write_csv, write_parquet
from rxledger.sources.tables import load_tables, read_table

log = logging.getLogger(__name__)

STAGES = ("drug_trials", "drug_table", "gold")


def _clean_drugs(spark: SparkSession, root: str) -> DataFrame:
    return dr.clean_drug_identity(read_table(spark, root, "drugs"))


def drug_trial_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct studies listing each cleaned drug name."""
    return _clean_drugs(spark, root).groupBy("drug_name").agg(F.count_distinct("study_id").alias("num_trials"))


def _with_sample_size(spark: SparkSession, root: str) -> DataFrame:
    attrs = trials.study_attributes(read_table(spark, root, "studies")).select("study_id", "sample_size")
    return _clean_drugs(spark, root).join(attrs, "study_id", "left")


def drug_total_enrollment(spark: SparkSession, root: str) -> DataFrame:
    """Participants summed over every row listing each drug; 0 when none is known."""
    return (
        _with_sample_size(spark, root)
        .groupBy("drug_name")
        .agg(F.coalesce(F.sum("sample_size"), F.lit(0.0)).alias("total_sample_size"))
    )


def drug_any_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per drug: approved by each regulator on any row, used in a combination
    study, linked to high-grade toxicity."""
    arms = st.study_arm_counts(read_table(spark, root, "disposition")).select("study_id", "is_combination")
    grades = ae.study_grade_stats(ae.event_rows(read_table(spark, root, "adverse_events"))).select(
        "study_id", "has_high_grade"
    )
    rows = _clean_drugs(spark, root).join(arms, "study_id", "left").join(grades, "study_id", "left")
    return rows.groupBy("drug_name").agg(
        *[F.bool_or(c).alias(c) for c in ("fda_approved", "ema_approved", "pmda_approved")],
        F.coalesce(F.bool_or("is_combination"), F.lit(False)).alias("is_used_in_combination"),
        F.bool_or("has_high_grade").alias("high_grade_toxicity_present"),
    )


def drug_dose_range(spark: SparkSession, root: str) -> DataFrame:
    """Range of dose amounts parsed from each drug's study intervention texts."""
    dosage = st.study_dosage(read_table(spark, root, "disposition")).select("study_id", "dose_amount")
    rows = _clean_drugs(spark, root).join(dosage, "study_id", "left")
    return rows.groupBy("drug_name").agg(dr.dose_range(F.col("dose_amount")).alias("dose_range"))


def drug_dose_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Per drug and dose unit: the studies whose drug intervention text gives a
    dose in that unit, and the smallest and largest such dose. Unlike the
    single dose range of the drug table, amounts in different units are never
    mixed."""
    dosage = (
        st.study_dosage(read_table(spark, root, "disposition"))
        .select("study_id", "dose_amount", "dose_unit")
        .filter(F.col("dose_unit").isNotNull())
    )
    rows = _clean_drugs(spark, root).select("study_id", "drug_name").join(dosage, "study_id")
    return rows.groupBy("drug_name", "dose_unit").agg(
        F.count_distinct("study_id").alias("num_studies"),
        F.min("dose_amount").alias("min_dose"),
        F.max("dose_amount").alias("max_dose"),
    )


def enriched_trials(spark: SparkSession, root: str) -> DataFrame:
    """The enriched drug-trial table, written once as a stage table: the
    roll-up reads it in two branches (scalar columns and list columns)."""
    return stage_table(trials.enrich_trials(load_tables(spark, root)))


def drug_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Every drug with the 34 published columns and its completeness score."""
    return dr.drug_rollup(enriched_trials(spark, root))


def drug_first_values(spark: SparkSession, root: str) -> DataFrame:
    """First non-null value in drug row order of thirteen columns per drug."""
    return dr.drug_scalars(enriched_trials(spark, root)).select("drug_name", *dr.FIRST_VALUE_COLUMNS)


def drug_value_lists(spark: SparkSession, root: str) -> DataFrame:
    """First N distinct per-study values in drug row order for eleven list columns."""
    return dr.drug_lists(enriched_trials(spark, root))


def drug_modal_organ(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent primary organ system over each drug's rows; ties to the smallest name."""
    rows = enriched_trials(spark, root)
    return rows.groupBy("drug_name").agg(
        F.mode("primary_toxic_organ_system", deterministic=True).alias("primary_toxic_organ_system")
    )


def completeness_score(spark: SparkSession, root: str) -> DataFrame:
    """How many of the eight key gold fields each drug fills."""
    return drug_rollup(spark, root).select("drug_name", "completeness_score")


def rank_drugs(spark: SparkSession, root: str) -> DataFrame:
    """All drugs sorted by completeness, trial count and name, keeping the score."""
    return dr.rank_drugs(drug_rollup(spark, root))


def top_drugs(spark: SparkSession, root: str, n: int = vocab.TARGET_DRUG_COUNT) -> DataFrame:
    """The first ``n`` ranked drugs without the score."""
    return dr.top_drugs(drug_rollup(spark, root), n)


# ------------------------------------------------------------------ full run


def run_gold(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    n: int = vocab.TARGET_DRUG_COUNT,
    start_at: str = "drug_trials",
) -> dict[str, str]:
    """Run the whole build, writing each stage under ``out``; stages before
    ``start_at`` are read from their earlier output. Returns the stage paths."""
    if start_at not in STAGES:
        raise ValueError(f"start_at must be one of {STAGES}")
    base = out or output_path_for(spark, "gold_run", root)
    paths = {s: f"{base}/{s}" for s in STAGES}
    first = STAGES.index(start_at)
    if first <= 0:
        write_parquet(trials.enrich_trials(load_tables(spark, root)), paths["drug_trials"])
    if first <= 1:
        write_parquet(dr.drug_rollup(spark.read.parquet(paths["drug_trials"])), paths["drug_table"])
    if first <= 2:
        gold, _ = qa.validate_gold(dr.ranked_top(spark.read.parquet(paths["drug_table"]), n))
        # At most n rows, kept in one file so that it reads in rank order.
        write_parquet(gold.repartition(1).sortWithinPartitions("gold_rank"), paths["gold"])
        gold_df = spark.read.parquet(paths["gold"])
        write_csv(gold_df.repartition(1).sortWithinPartitions("gold_rank"), f"{base}/gold_csv")
        write_csv(qa.coverage_report(gold_df.drop("gold_rank", "completeness_score")), f"{base}/coverage_report")
    return paths


def gold_drug_table(spark: SparkSession, root: str, out: str | None = None, n: int = vocab.TARGET_DRUG_COUNT) -> DataFrame:
    """The whole run, from the six registry tables to the validated top drugs
    in rank order, with ``gold_rank`` and the completeness score."""
    paths = run_gold(spark, root, out, n)
    return spark.read.parquet(paths["gold"]).orderBy("gold_rank")


def drug_trial_leaderboard(
    spark: SparkSession, root: str, out: str | None = None, n: int = vocab.TARGET_DRUG_COUNT
) -> DataFrame:
    """Drugs ranked by number of trials, then total participants, then name;
    ranks up to ``n`` are written as a table (overwriting) and returned."""
    per_drug = (
        _with_sample_size(spark, root)
        .groupBy("drug_name")
        .agg(
            F.count_distinct("study_id").alias("num_trials"),
            F.coalesce(F.sum("sample_size"), F.lit(0.0)).alias("total_sample_size"),
        )
    )
    order = [F.col("num_trials").desc(), F.col("total_sample_size").desc(), F.col("drug_name").asc()]
    # The cut comes first as a distributed top-k (each partition keeps its best
    # n rows, then n rows per partition are merged), so the ranking window only
    # ever sees n rows.
    top = per_drug.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    result = ranked.select("rank", "drug_name", "num_trials", "total_sample_size")
    path = out or output_path_for(spark, "drug_trial_leaderboard", root)
    write_parquet(result, path)
    return spark.read.parquet(path)
