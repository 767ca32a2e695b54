"""Incremental refresh of the drug table when new shards arrive.

A full build recomputes every drug. When only some studies change, only the
drugs listed in those studies can change: their rows in the drug-trial table
are rebuilt from the studies' complete records, and only those drugs are
rolled up again. Unaffected rows of both tables are carried over unchanged.

The stored state is two tables under one folder: ``drug_trials`` (the enriched
drug-trial rows) and ``drug_table`` (one row per drug, with its completeness score).
Both are split into buckets by a hash of the drug name, and a refresh reads and
rewrites only the buckets of drugs that change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions import clean
from rxledger.operators import drugs as dr
from rxledger.operators import versions as ver
from rxledger.plans import trials
from rxledger.session import stage_table
from rxledger.sources.tables import REGISTRY_TABLES

DRUG = ["drug_name"]


def build_state(spark: SparkSession, tables: dict[str, DataFrame], state: str) -> None:
    """Full build of both state tables from ``tables``."""
    written = ver.write_state(spark, trials.enrich_trials(tables), f"{state}/drug_trials", DRUG)
    ver.write_state(spark, dr.drug_rollup(spark.read.parquet(written).drop("state_bucket")), f"{state}/drug_table", DRUG)


def affected_studies(new_rows: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null study ids touched by any new row."""
    ids = [df.select("study_id") for df in new_rows.values()]
    return reduce(DataFrame.unionByName, ids).filter(F.col("study_id").isNotNull()).distinct()


def first_publications(relations: DataFrame, added: DataFrame) -> bool:
    """Whether ``added`` brings the first publication links of the whole table.
    Until then every relation counts as one, so all links change at once."""
    links = clean.is_publication("relation_type")
    if added.filter(links).isEmpty():
        return False
    return relations.join(added.select("_ord"), "_ord", "left_anti").filter(links).isEmpty()


def refresh(spark: SparkSession, tables: dict[str, DataFrame], new_rows: dict[str, DataFrame], state: str) -> None:
    """Bring the state up to date after ``new_rows`` were added to ``tables``.

    ``tables`` are the complete registry tables, new rows included;
    ``new_rows`` holds only the rows added since the last build or refresh.
    """
    touched = dict(new_rows)
    if "relations" in new_rows and first_publications(tables["relations"], new_rows["relations"]):
        touched["relations"] = tables["relations"]
    studies = stage_table(affected_studies(touched))
    scoped = {n: tables[n].join(studies, "study_id", "left_semi") for n in REGISTRY_TABLES}
    # New drug rows without a study id still change their drug's roll-up.
    if "drugs" in new_rows:
        scoped["drugs"] = scoped["drugs"].unionByName(new_rows["drugs"].filter(F.col("study_id").isNull()))
    fresh_trials = stage_table(trials.enrich_trials(scoped, whole_relations=tables["relations"]))

    def replace_trials(before: DataFrame | None, rows: DataFrame) -> DataFrame:
        # Every earlier row of a touched study comes again, under the same drug.
        return rows if before is None else before.join(studies, "study_id", "left_anti").unionByName(rows.select(*before.columns))

    def replace_drugs(before: DataFrame | None, rows: DataFrame) -> DataFrame:
        return rows if before is None else before.join(rows, "drug_name", "left_anti").unionByName(rows.select(*before.columns))

    written = ver.update_state(spark, fresh_trials, f"{state}/drug_trials", DRUG, replace_trials, stored=True)
    if written is None:
        return
    # The new version holds all rows of every bucket with a changed drug.
    candidates = spark.read.parquet(written).drop("state_bucket")
    changed = stage_table(fresh_trials.select("drug_name").distinct())
    ver.update_state(spark, dr.drug_rollup(candidates.join(changed, "drug_name", "left_semi")), f"{state}/drug_table", DRUG, replace_drugs)


def current_drug_table(spark: SparkSession, state: str) -> DataFrame:
    return ver.read_state(spark, f"{state}/drug_table")
