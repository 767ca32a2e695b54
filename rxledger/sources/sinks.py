"""Writing result tables: Parquet tables, CSV exports and JSON Lines.

A new version of a table is written beside the old one and takes its place only when it
is complete. So a job that stops halfway leaves the old table readable, and a job may
read the table that it replaces. Nothing is deleted: the version before stays beside
the new one as ``_<name>.before-<id>`` until its owner removes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


class NotATableError(FileExistsError):
    """The output folder exists but does not hold a table written by Spark."""


@contextmanager
def _published(df: DataFrame, path: str) -> Iterator[str]:
    """A new folder to write to, which becomes ``path`` once the write is done.

    Only an empty location, a complete Spark output (marked by ``_SUCCESS``) or the
    remains of a write that never finished may be replaced; anything else is left alone.
    """
    sc = df.sparkSession.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs.Path
    target, run = hadoop(path), uuid.uuid4().hex[:12]
    fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
    if fs.exists(target):
        names = [x.getPath().getName() for x in fs.listStatus(target)] if fs.getFileStatus(target).isDirectory() else [path]
        if "_SUCCESS" not in names and any(name != "_temporary" for name in names):
            raise NotATableError(f"{path} exists and is not an earlier output of a Spark job; not replacing it")
    fresh = hadoop(target.getParent(), f"_{target.getName()}.new-{run}")
    yield fresh.toString()
    if fs.exists(target) and not fs.rename(target, hadoop(target.getParent(), f"_{target.getName()}.before-{run}")):
        raise OSError(f"{path} could not be moved aside; the new version is at {fresh.toString()}")
    if not fs.rename(fresh, target):
        raise OSError(f"{fresh.toString()} could not be moved to {path}")


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` (an earlier output or nothing)."""
    with _published(df, path) as fresh:
        df.write.parquet(fresh)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a CSV export with a header. Quotes are escaped by doubling,
    empty strings stay distinguishable from nulls and values are not trimmed."""
    with _published(df, path) as fresh:
        (
            df.write.option("header", True)
            .option("escape", '"')
            .option("emptyValue", '""')
            .option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(fresh)
        )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Replace a JSON Lines export, one record per row."""
    with _published(df, path) as fresh:
        df.write.option("ignoreNullFields", False).json(fresh)
