"""Streaming ingest of adverse-event rows.

Each micro-batch is validated: rows without a study id, with a blank event
name or a negative affected count go to a quarantine table with a reason.
Good rows that repeat an earlier row in every column but ``_ord`` are dropped,
keeping the earliest. Batches are written to their own folder
(``batch=<id>``) with overwrite, so a batch replayed after a failure replaces
its earlier partial output instead of adding to it; together with the query
checkpoint this gives exactly-once results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.text import strip_ws
from rxledger.session import output_path_for, utc_session
from rxledger.streaming.sources import for_each_load

EVENT_COLUMNS = (
    "study_id",
    "adverse_event_name",
    "meddra_id",
    "severity",
    "num_affected",
    "num_at_risk",
    "serious",
    "posted_at",
    "_ord",
)


def bad_row_reason(df: DataFrame) -> F.Column:
    """Why a row cannot be ingested, or null for a good row."""
    return (
        F.when(F.col("study_id").isNull(), F.lit("missing study_id"))
        .when(F.coalesce(strip_ws("adverse_event_name"), F.lit("")) == "", F.lit("blank adverse_event_name"))
        .when(F.col("num_affected") < 0, F.lit("negative num_affected"))
    )


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def ingest_batch(batch: DataFrame, batch_id: int, target: str, quarantine: str) -> None:
    """Validate, de-duplicate and append one micro-batch.

    A repeat has the same ``posted_at`` as the row it repeats, so only history
    rows of the posting months present in the batch can match. Every batch's
    output is sorted by posting month, so the month filter is pushed into the
    Parquet scan and skips the row groups of all other months: the cost of a
    batch grows with the months it touches rather than with the whole history.
    """
    spark = batch.sparkSession
    checked = batch.withColumn("_reason", bad_row_reason(batch))
    content = [c for c in EVENT_COLUMNS if c != "_ord"]
    (
        checked.filter(F.col("_reason").isNotNull())
        .withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .parquet(f"{quarantine}/batch={batch_id}")
    )
    good = (
        checked.filter(F.col("_reason").isNull())
        .groupBy(*content)
        .agg(F.min("_ord").alias("_ord"))
        .withColumn("posted_month", F.to_date(F.date_trunc("month", "posted_at")))
    )
    if _path_exists(spark, target):
        # One entry per month touched by the batch: a short list.
        months = [r[0] for r in good.select("posted_month").distinct().collect()]
        in_months = F.col("posted_month").isin([m for m in months if m is not None])
        if None in months:
            in_months = in_months | F.col("posted_month").isNull()
        earlier = spark.read.parquet(target).filter(in_months & (F.col("batch") < batch_id)).select(*content)
        same = reduce(lambda a, b: a & b, [good[c].eqNullSafe(earlier[c]) for c in content])
        good = good.join(earlier, same, "left_anti")
    # Each batch owns its folder; overwriting it makes a replayed batch replace
    # its own earlier output instead of adding to it.
    (
        good.select(*EVENT_COLUMNS, "posted_month")
        .sortWithinPartitions("posted_month")
        .write.mode("overwrite")
        .parquet(f"{target}/batch={batch_id}")
    )


def run_event_ingest(
    spark: SparkSession,
    root: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every event shard available now, then stop. Re-running with the
    same checkpoint continues after the last committed batch."""
    with utc_session(spark):
        take_in = lambda rows, batch_id: ingest_batch(rows.select(*EVENT_COLUMNS), batch_id, target, quarantine)
        for_each_load(spark, root, "adverse_events", take_in, checkpoint, max_files_per_trigger)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*EVENT_COLUMNS)


def stream_event_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the adverse-event table as a stream and return the ingested rows."""
    base = out or output_path_for(spark, "stream_event_ingest", root)
    run_event_ingest(spark, root, f"{base}/events", f"{base}/quarantine", f"{base}/_checkpoint")
    return read_ingested(spark, f"{base}/events")
