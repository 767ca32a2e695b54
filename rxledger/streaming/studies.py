"""Streaming upsert of study versions into a current-state table.

Each micro-batch is merged into the state table by study id, keeping the row
with the greatest ``last_update`` (then ``_ord``). Only the hash buckets of
the state that the batch touches are read and rewritten, as a new immutable
version. The merge is idempotent, so a batch replayed after a failure yields
the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import versions as ver
from rxledger.session import output_path_for
from rxledger.streaming.sources import for_each_load


def run_study_upsert(
    spark: SparkSession, root: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Merge every study shard available now into ``table``, then stop."""
    for_each_load(spark, root, "studies", lambda rows, _: ver.upsert_state(spark, rows, table), checkpoint, max_files_per_trigger)


def stream_study_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep the current state of every study from a stream of study versions."""
    base = out or output_path_for(spark, "stream_study_upsert", root)
    run_study_upsert(spark, root, f"{base}/state", f"{base}/_checkpoint")
    return ver.read_state(spark, f"{base}/state")
