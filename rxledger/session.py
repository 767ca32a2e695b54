"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import uuid
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.rxledger.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "rxledger") -> SparkSession:
    """A session tuned for the jobs: adaptive execution (partition coalescing
    and skew-join splitting), UTC timestamps, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Coalesced partitions stay small enough that CPU-heavy text rules after
        # a shuffle still use every core on modest inputs; on large inputs the
        # advisory partition size governs as usual.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "128k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local-mode session (tests, a laptop) a
    fresh folder is created and registered; on a cluster the setting must be
    given, since a machine-local folder would not survive the loss of an
    executor.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(named)
        return named.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    path = tempfile.mkdtemp(prefix="rxledger-ckpt-")
    sc.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs publish: ``spark.rxledger.output.dir`` when
    set, else a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/rxledger-output-v3"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def source_key(root: str) -> str:
    """Short stable name for an input folder, so that default outputs of
    different inputs never mix."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def output_path_for(spark: SparkSession, name: str, root: str) -> str:
    """Default output folder of job ``name`` run over the tables in ``root``."""
    return output_path(spark, name, source_key(root))


@contextmanager
def utc_session(spark: SparkSession) -> Iterator[SparkSession]:
    """Resolve time-zone-aware expressions (month boundaries, timestamp text)
    in UTC while building a plan, then restore the caller's setting."""
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, "UTC")
    try:
        yield spark
    finally:
        spark.conf.set(key, before)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers find this package where the driver process has it, also when
    the session was started from another folder."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[1]))


def stage_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint
    folder and return the table read back. This cuts the lineage like
    ``checkpoint()``, but the columnar files are faster to read than
    checkpointed rows and can be pruned by column."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/rxledger-stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
