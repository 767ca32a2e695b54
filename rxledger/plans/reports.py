"""Ingest, profiling, validation and coverage jobs."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger import vocab
from rxledger.functions import clean
from rxledger.operators import adverse_events as ae
from rxledger.operators import drugs as dr
from rxledger.operators import quality as qa
from rxledger.operators import studies as st
from rxledger.plans import drug_table, trials
from rxledger.session import output_path_for, stage_table, utc_session
from rxledger.sources.sinks import write_csv, write_json_lines, write_parquet
from rxledger.sources.tables import ALL_TABLES, load_tables, read_table

log = logging.getLogger(__name__)


def ingest_profile_tables(
    spark: SparkSession, root: str, out: str | None = None, names=ALL_TABLES
) -> DataFrame:
    """Read every registry table with its declared schema (aliases resolved,
    NaN as null, shards appended in order, further columns kept), store it as a raw table, and
    profile each column. The profile is also written as JSON Lines, one record
    per table. A missing table raises before anything is written."""
    base = out or output_path_for(spark, "raw", root)
    tables = {n: read_table(spark, root, n, keep_extra=True) for n in names}
    profiles = []
    for name, df in tables.items():
        write_parquet(df, f"{base}/{name}")
        with utc_session(spark):
            profiles.append(qa.profile_table(spark.read.parquet(f"{base}/{name}"), name))
    profile = profiles[0]
    for p in profiles[1:]:
        profile = profile.unionByName(p)
    write_parquet(profile, f"{base}/_profile")
    result = spark.read.parquet(f"{base}/_profile")
    per_table = result.groupBy("table_name").agg(
        F.first("row_count").alias("row_count"),
        F.array_sort(
            F.collect_list(
                F.struct("column_name", "null_pct", "distinct_count", "data_type", "sample_value")
            )
        ).alias("columns"),
    )
    write_json_lines(per_table, f"{base}/_profile_json")
    return result


def _gold(spark: SparkSession, root: str, n: int = vocab.TARGET_DRUG_COUNT) -> DataFrame:
    return dr.top_drugs(drug_table.drug_rollup(spark, root), n)


def validate_gold(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate names, null names and enrollment outliers in the gold table."""
    _, issues = qa.validate_gold(dr.ranked_top(drug_table.drug_rollup(spark, root)))
    return issues


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of every gold column with source, phase and band."""
    return qa.coverage_report(_gold(spark, root))


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Phase-one columns above 50% coverage and phase-two placeholder columns."""
    return qa.coverage_summary(coverage_report(spark, root))


def toxicity_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Fill rate of the toxicity and source columns at drug-trial grain."""
    return qa.fill_rates(trials.enrich_trials(load_tables(spark, root)), qa.TOXICITY_COLUMNS)


def validate_and_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order gold columns, report missing and extra ones, repair duplicate and
    null names, count outliers, and export the gold table (Parquet and CSV),
    the coverage report, the issue summary, the first 50 ranked drugs and the
    first five with a parsed dose. Returns the issue summary."""
    base = out or output_path_for(spark, "export", root)
    # The top drugs are computed once; the repaired table, the issue summary
    # and the reports all read this stage.
    ordered = stage_table(qa.order_gold_columns(dr.ranked_top(drug_table.drug_rollup(spark, root)), [*dr.GOLD_COLUMNS]))
    ranking = ("gold_rank", "completeness_score")
    write_parquet(qa.schema_check(ordered.drop(*ranking), [*dr.GOLD_COLUMNS]), f"{base}/schema_check")
    gold, issues = qa.validate_gold(ordered)
    # At most 5,000 rows, kept in one file so that it reads in rank order.
    write_parquet(gold.repartition(1).sortWithinPartitions("gold_rank"), f"{base}/gold")
    gold = spark.read.parquet(f"{base}/gold")
    write_csv(gold.repartition(1).sortWithinPartitions("gold_rank"), f"{base}/gold_csv")
    write_csv(qa.coverage_report(gold.drop(*ranking)), f"{base}/coverage_report")
    write_csv(qa.preview_rows(gold, "gold_rank", 50), f"{base}/sample")
    write_csv(qa.preview_rows(gold, "gold_rank", 5, filled="dose_range"), f"{base}/dose_sample")
    write_parquet(issues, f"{base}/issues")
    return spark.read.parquet(f"{base}/issues")


def stage_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the main build stages as tables and report on each: rows, rows dropped,
    distinct drugs and studies, filled and true counts. The counts read the columns
    they need from the written tables, so no stage is computed just to be counted."""
    base = out or output_path_for(spark, "stages", root)
    t = load_tables(spark, root)
    stages = {"flatten_trials": trials.flatten_trials(t), "clean_drug_identity": dr.clean_drug_identity(t["drugs"]), "enrich_trials": trials.enrich_trials(t)}
    for name, df in stages.items():
        write_parquet(df, f"{base}/{name}")
    written = {name: spark.read.parquet(f"{base}/{name}") for name in stages}
    parts = [
        qa.stage_metrics("flatten_trials", written["flatten_trials"], ["disease_indications", "intervention_descriptions", "pmid_or_doi"]),
        qa.stage_metrics(
            "clean_drug_identity", written["clean_drug_identity"], ["rx_normalized_name", "drugbank_id_clean"],
            ["fda_approved", "ema_approved", "pmda_approved"], rows_before=t["drugs"],
        ),
        qa.stage_metrics(
            "enrich_trials", written["enrich_trials"],
            ["trial_phase", "current_status", "age_range", "sample_size", "dose_amount", "route",
             "frequency", "adverse_event_names", "primary_toxic_organ_system", "pmid_or_doi"],
            ["is_combination", "high_grade_toxicity_present"],
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def stage_row_counts(spark: SparkSession, root: str, n: int = vocab.TARGET_DRUG_COUNT) -> DataFrame:
    """Rows that enter and leave every stage of the drug table run, and how many each
    stage drops from the drug rows (``main``) or from a table it joins to them. A joined
    row is dropped when no drug row has its study; of a study's versions only the first
    is used."""
    drugs = read_table(spark, root, "drugs").select("study_id", clean.clean_drug_name("drug_name").alias("name"))
    main = stage_table(drugs.agg(F.count(F.lit(1)).alias("listed"), F.count("name").alias("named"), F.count_distinct("name").alias("drugs")))
    listed, named, names = (main.select(c).scalar() for c in ("listed", "named", "drugs"))
    chosen, none = F.least(names, F.lit(n)), F.lit(0).cast("long")
    steps = [
        ("flatten", listed, none, listed),
        ("identity", listed, listed - named, named),
        *[(stage, named, none, named) for stage in ("trial", "event", "cohort", "dosage", "toxicity")],
        ("rollup", named, none, names),
        ("select", names, names - chosen, chosen),
        ("export", chosen, none, chosen),
    ]
    columns = ("stage", "table_name", "rows_in", "rows_dropped", "rows_out")
    entry = lambda stage, *counts: F.struct(*[c.alias(name) for c, name in zip((F.lit(stage), F.lit("main"), *counts), columns)])
    parts = [spark.range(1).select(F.inline(F.array(*[entry(*step) for step in steps])))]

    by_study = stage_table(drugs.filter("study_id is not null").groupBy("study_id").agg((F.count("name") > 0).alias("named")))
    joined = [("flatten", table, listed) for table in ("studies", "conditions", "disposition", "relations")]
    for stage, table, rows_out in [*joined, ("event", "adverse_events", named), ("cohort", "studies", named)]:
        # One row per study, with its number of rows, before matching.
        rows = read_table(spark, root, table).groupBy("study_id").agg(F.count(F.lit(1)).alias("rows"))
        met = F.col("named").isNotNull() if stage == "flatten" else F.coalesce("named", F.lit(False))
        used = F.sum(F.when(met, F.lit(1) if table == "studies" else F.col("rows")))
        total = F.coalesce(F.sum("rows"), none)
        counts = rows.join(by_study, "study_id", "left").agg(total.alias("rows_in"), (total - F.coalesce(used, none)).alias("rows_dropped"))
        parts.append(counts.select(F.lit(stage).alias("stage"), F.lit(table).alias("table_name"), "rows_in", "rows_dropped", rows_out.alias("rows_out")))
    return reduce(DataFrame.unionByName, parts)


def study_link_metrics(spark: SparkSession, root: str) -> DataFrame:
    """For each child table: rows, rows without a study id, distinct studies,
    and rows and studies missing from studies."""
    known = read_table(spark, root, "studies").select("study_id").filter(F.col("study_id").isNotNull()).distinct()
    known = known.withColumn("_known", F.lit(True))
    parts = []
    for name in ("drugs", "conditions", "disposition", "relations", "adverse_events"):
        ids = read_table(spark, root, name).select("study_id")
        # Reduce to one row per study id (with its row count) before matching,
        # so a study holding many rows is a single row in the join.
        per_study = ids.groupBy("study_id").agg(F.count(F.lit(1)).alias("_rows"))
        linked = per_study.join(known, "study_id", "left")
        parts.append(
            linked.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("study_id").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias(
                    "null_study_rows"
                ),
                F.count("study_id").alias("distinct_studies"),
                F.coalesce(
                    F.sum(F.when(F.col("study_id").isNotNull() & F.col("_known").isNull(), F.col("_rows"))), F.lit(0)
                ).cast("long").alias("orphan_rows"),
                F.count_if(F.col("study_id").isNotNull() & F.col("_known").isNull()).alias("orphan_studies"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def registry_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct studies per registry label."""
    ids = read_table(spark, root, "studies").select("study_id").filter(F.col("study_id").isNotNull()).distinct()
    return ids.groupBy(clean.registry_label("study_id").alias("study_source")).agg(
        F.count(F.lit(1)).alias("num_studies")
    )


def event_name_distribution(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The ``k`` most frequent cleaned event names by row count, ranked from 1."""
    rows = ae.event_rows(read_table(spark, root, "adverse_events"))
    top = qa.value_distribution(rows, "ae_name_clean", k)
    ranked = top.withColumn(
        "event_rank",
        # At most k rows reach this single-partition ranking.
        F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("value"))),
    )
    return ranked.select("event_rank", F.col("value").alias("event_name"), F.col("count").alias("row_count"))


def enrollment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Study count, known sizes, exact median and maximum enrollment, outliers."""
    first = st.first_study_rows(read_table(spark, root, "studies"), ("enrollment",))
    sizes = first.select(st.sample_size_of(first).alias("s"))
    return sizes.agg(
        F.count(F.lit(1)).alias("num_studies"),
        F.count("s").alias("studies_with_size"),
        F.median("s").alias("median_sample_size"),
        F.max("s").alias("max_sample_size"),
        F.count_if(F.col("s") > vocab.ENROLLMENT_OUTLIER).alias("over_million"),
    )
