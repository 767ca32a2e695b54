"""Monthly adverse-event counts from a stream that includes late rows.

The counts are a streaming aggregation keyed by the calendar month of
``posted_at``. Its state lives in the query checkpoint, so a restart neither
loses nor double-counts rows. No watermark is set: late rows must still be
counted, and the state is one small row per month, so it stays bounded by the
number of months rather than the number of rows. Each micro-batch rewrites
the small result table with the updated months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions import clean
from rxledger.functions.text import lenient_number
from rxledger.session import output_path_for, utc_session
from rxledger.sources.sinks import write_parquet
from rxledger.streaming.sources import stream_table


def monthly_counts(events: DataFrame) -> DataFrame:
    affected = lenient_number("num_affected", events.schema["num_affected"].dataType.simpleString())
    return events.groupBy(F.date_trunc("month", F.col("posted_at")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.count_if(clean.serious_flag("serious")).alias("serious_rows"),
        F.coalesce(F.sum(affected), F.lit(0.0)).cast("long").alias("affected_total"),
    )


def _write_result(batch: DataFrame, batch_id: int, table: str) -> None:
    write_parquet(batch, table)


def run_monthly_counts(
    spark: SparkSession, root: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Fold every event shard available now into the monthly counts, then stop."""
    with utc_session(spark):
        events = stream_table(spark, root, "adverse_events", max_files_per_trigger)
        query = (
            monthly_counts(events)
            .writeStream.outputMode("complete")
            .foreachBatch(lambda df, bid: _write_result(df, bid, table))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def stream_monthly_event_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Monthly counts of posted event rows, serious rows and affected subjects."""
    base = out or output_path_for(spark, "stream_monthly_event_counts", root)
    run_monthly_counts(spark, root, f"{base}/counts", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/counts")
