"""Alerts when several studies of a drug report the same adverse event.

The state keeps, for each drug and event, the first studies that reported the event,
up to the number an alert needs. A batch can only fill places that are still free, so
an alert never changes once it stands. The state is one small row per place, split
into hash buckets of the drug and event; a batch rewrites the buckets it touches as a
new version. Merging the same batch twice gives the same state, so a batch that is
replayed after a stop neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.operators import adverse_events as ae
from rxledger.operators import drugs as dr
from rxledger.operators import versions as ver
from rxledger.session import output_path_for, stage_table
from rxledger.sources.tables import read_table
from rxledger.streaming.sources import for_each_load

STUDIES_NEEDED = 3
PAIR = ["drug_name", "event_name"]


def study_reports(events: DataFrame, drug_studies: DataFrame) -> DataFrame:
    """The first row of ``events`` in which each study reports each event, once for
    every drug that the study lists."""
    rows = ae.event_rows(events).filter("study_id is not null and ae_name_clean != ''")
    first = rows.groupBy("study_id", F.col("ae_name_clean").alias("event_name")).agg(F.min(F.struct("_ord", "posted_at")).alias("first"))
    return first.join(drug_studies, "study_id").select(*PAIR, "study_id", "first._ord", "first.posted_at")


def fill_places(before: DataFrame | None, reports: DataFrame, needed: int = STUDIES_NEEDED) -> DataFrame:
    """The first ``needed`` reporting studies of each pair with their ``place`` from
    1. Studies that already hold a place keep it."""
    rows = reports.withColumn("place", F.lit(needed + 1))
    if before is not None:
        rows = before.select(*rows.columns).unionByName(rows)
    by_study = rows.groupBy(*PAIR, "study_id").agg(F.min(F.struct("place", "_ord", "posted_at")).alias("first"))
    order = Window.partitionBy(*PAIR).orderBy("first.place", "first._ord", "study_id")
    ranked = by_study.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= needed)
    return ranked.select(*PAIR, "study_id", "first._ord", "first.posted_at", F.col("rank").alias("place"))


def read_alerts(spark: SparkSession, state: str, needed: int = STUDIES_NEEDED) -> DataFrame:
    """Alerts raised so far, each with the report that completed it."""
    if ver.state_bucket_paths(spark, state):
        rows = ver.read_state(spark, state)
    else:
        rows = spark.createDataFrame([], "drug_name string, event_name string, study_id string, _ord long, posted_at timestamp, place int")
    return rows.filter(F.col("place") == needed).select(
        *PAIR, F.col("_ord").alias("alert_ord"), F.col("study_id").alias("alert_study_id"), F.col("posted_at").alias("alert_posted_at")
    )


def run_signal_alerts(spark: SparkSession, root: str, state: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Take in every event shard available now, then stop. Re-running with the same
    checkpoint continues after the last finished batch."""
    drugs = dr.clean_drug_identity(read_table(spark, root, "drugs")).filter("study_id is not null and drug_name != ''")
    drug_studies = stage_table(drugs.select("study_id", "drug_name").distinct())

    def take_in(events: DataFrame, batch_id: int) -> None:
        ver.update_state(spark, study_reports(events, drug_studies), state, PAIR, fill_places)

    for_each_load(spark, root, "adverse_events", take_in, checkpoint, max_files_per_trigger)


def stream_signal_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raise an alert once three studies of a drug have reported the same event."""
    base = out or output_path_for(spark, "stream_signal_alerts", root)
    run_signal_alerts(spark, root, f"{base}/state", f"{base}/_checkpoint")
    return read_alerts(spark, f"{base}/state")
