"""Events whose reported seriousness the safety reviewers overturn.

Adverse events and reviewers' verdicts arrive as two streams, and either may come
first. Spark keeps the rows of both sides that wait for their partner as state of the
query. A review can follow its event by any time, so no watermark drops state; only
the few columns that the result needs are kept. For large streams give the session the
RocksDB state store, which holds state on the executors' disks instead of in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions import clean
from rxledger.session import output_path_for
from rxledger.streaming.sources import stream_table


def overturned(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per decided review that disagrees with the event row it belongs to."""
    reported = events.select("_ord", "study_id", "adverse_event_name", "posted_at", F.coalesce(clean.serious_flag("serious"), F.lit(False)).alias("reported_serious"))
    decided = reviews.filter("event_ord is not null and confirmed_serious is not null").select("event_ord", "confirmed_serious")
    matched = decided.join(reported, (F.col("event_ord") == F.col("_ord")) & (F.col("confirmed_serious") != F.col("reported_serious")))
    return matched.select("event_ord", "study_id", "adverse_event_name", "posted_at", "reported_serious", "confirmed_serious")


def run_corrections(spark: SparkSession, root: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Match every event and review available now, then stop. The file sink records
    finished batches, so a restart neither loses nor repeats a correction."""
    events, reviews = (stream_table(spark, root, name, max_files_per_trigger) for name in ("adverse_events", "event_reviews"))
    query = (
        overturned(events, reviews)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_seriousness_corrections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reported seriousness that reviewers overturn, from the streams of both."""
    base = out or output_path_for(spark, "stream_seriousness_corrections", root)
    run_corrections(spark, root, f"{base}/corrections", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/corrections")
