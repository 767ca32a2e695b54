"""Streaming reads of registry tables.

A table is a Parquet file or a folder of Parquet shards. New shards landing in the
folder become new micro-batches; Spark's file source records which files it has
processed in the query checkpoint, so a restarted query picks up where the stopped one
left off.

``for_each_load`` streams the names of new shards and reads each one by its own
columns, so shards may name and type them differently. ``stream_table`` gives a
streaming DataFrame for queries that keep state in Spark; its shards may leave out
columns, but those they have must agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rxledger.sources.tables import TABLES, MissingTableError, _exists, conform, read_shards, table_path

FILE_NAMES = "path string, modificationTime timestamp, length long, content binary"


def _located(spark: SparkSession, reader: DataStreamReader, path: str) -> tuple[DataStreamReader, str]:
    """The reader and folder that find the table at ``path``, one file or many."""
    jvm = spark.sparkContext._jvm
    table = jvm.org.apache.hadoop.fs.Path(path)
    if table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory():
        return reader, path
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name), folder


def _reader(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None) -> tuple[DataStreamReader, str]:
    path = table_path(root, name)
    if not _exists(spark, path):
        raise MissingTableError(f"table {name!r} not found at {path}")
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _located(spark, reader, path)


def for_each_load(
    spark: SparkSession,
    root: str,
    name: str,
    take_in: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Hand the rows of every shard available now to ``take_in(rows, batch_id)``, batch
    by batch, then stop. After a stop, a batch that had not finished comes again with
    the same shards and number."""

    def load(files: DataFrame, batch_id: int) -> None:
        # The names of one batch of shards.
        take_in(read_shards(spark, sorted(row.path for row in files.collect()), name), batch_id)

    reader, folder = _reader(spark, root, name, max_files_per_trigger)
    query = (
        reader.format("binaryFile")
        .schema(FILE_NAMES)
        .load(folder)
        .select("path")
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over table ``name`` under ``root``, conformed to its
    logical schema, with the columns of all shards already present."""
    reader, folder = _reader(spark, root, name, max_files_per_trigger)
    schema = spark.read.option("mergeSchema", True).parquet(table_path(root, name)).schema
    return conform(reader.schema(schema).parquet(folder), TABLES[name])
