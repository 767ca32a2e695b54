"""Jobs that keep study versions: the current-state table and the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import versions as ver
from rxledger.session import output_path_for
from rxledger.sources.sinks import write_parquet
from rxledger.sources.tables import read_table


def study_current_state(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert every studies row into the current-state table keyed by study id
    and return the resulting state. Re-running on the same input leaves the
    state unchanged."""
    target = table or output_path_for(spark, "study_current_state", root)
    ver.upsert_state(spark, read_table(spark, root, "studies"), target)
    return ver.read_state(spark, target)


def study_status_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the validity history of every study version, replacing the table
    whole, and return it."""
    path = out or output_path_for(spark, "study_status_history", root)
    write_parquet(ver.status_history(read_table(spark, root, "studies")), path)
    return spark.read.parquet(path)


def study_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """For every study version after the first, which tracked fields changed
    from the previous version and when."""
    return ver.version_changes(read_table(spark, root, "studies"))
