"""Reading the corpus tables, with the columns a job needs and no others."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def read(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Columns of ``<root>/<name>.parquet``, a file or a folder of shards.

    Python workers look for this package where the driver process has it, also
    when the session was started from another folder."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)
    table = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return table.select(*columns) if columns else table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "documents", "doc_id", "text")
