"""Study versions: current state and validity history.

A study is published in versions; a version is a studies row with a
``last_update`` stamp. Rows can arrive out of order and be exported twice, so
the current version is chosen by content (greatest ``last_update``, then
greatest ``_ord``), never by arrival.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def latest_versions(rows: DataFrame, key: str = "study_id") -> DataFrame:
    """One row per key: the row with the greatest (``last_update``, ``_ord``).
    ``max_by`` combines partially on the map side."""
    cols = [c for c in rows.columns if c != key]
    picked = F.max_by(F.struct(*cols), F.struct("last_update", "_ord"))
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(picked.alias("_v")).select(key, *[f"_v.{c}" for c in cols])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    """(number, path, complete) of every version folder ``v=N`` under ``table``."""
    jvm, path, fs = _fs(spark, table)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v="):
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(name[2:]), status.getPath().toString(), done))
    return sorted(found)


# Current-state tables are split into this many buckets by a hash of the key.
STATE_BUCKETS = 64


# A file named like this beside the versions says that version N holds the whole table.
WHOLE = "_whole="


def _whole_versions(spark: SparkSession, table: str) -> list[int]:
    _, path, fs = _fs(spark, table)
    names = [x.getPath().getName() for x in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(name[len(WHOLE) :]) for name in names if name.startswith(WHOLE))


def _next_version(spark: SparkSession, table: str) -> int:
    """A number after every existing version, complete or not, so a write never lands
    in the folder of an interrupted earlier attempt."""
    return 1 + max([0, *_whole_versions(spark, table), *(number for number, _, _ in _versions(spark, table))])


def _bucket_of(key: Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def state_bucket_paths(spark: SparkSession, table: str) -> dict[int, str]:
    """For every bucket, the folder holding it in the newest complete version
    that rewrote it, from the newest version that holds the whole table on."""
    jvm, _, fs = _fs(spark, table)
    newest: dict[int, str] = {}
    whole = _whole_versions(spark, table)
    for number, version, done in _versions(spark, table):
        if not done:
            continue
        if number in whole:
            newest.clear()
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(version)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("state_bucket="):
                newest[int(name.split("=", 1)[1])] = status.getPath().toString()
    return newest


def _write_version(spark: SparkSession, rows: DataFrame, table: str, key: Sequence[str], buckets: int, whole: bool = False) -> str:
    number = _next_version(spark, table)
    target = f"{table.rstrip('/')}/v={number:08d}"
    if whole:
        # Written first: it counts for nothing until the version is complete.
        jvm, path, fs = _fs(spark, table)
        fs.create(jvm.org.apache.hadoop.fs.Path(path, f"{WHOLE}{number}"), False).close()
    # One task per bucket, unless it is large enough to be split.
    placed = rows.withColumn("state_bucket", _bucket_of(key, buckets)).hint("rebalance", "state_bucket")
    placed.write.partitionBy("state_bucket").parquet(target)
    return target


def write_state(spark: SparkSession, rows: DataFrame, table: str, key: Sequence[str], buckets: int = STATE_BUCKETS) -> str:
    """Make ``rows`` the whole content of the state table; returns the version written."""
    return _write_version(spark, rows, table, key, buckets, whole=True)


def update_state(
    spark: SparkSession,
    updates: DataFrame,
    table: str,
    key: Sequence[str],
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    buckets: int = STATE_BUCKETS,
    stored: bool = False,
) -> str | None:
    """Merge ``updates`` into the state table at ``table``.

    The state is split into hash buckets of ``key``. ``merge(before, updates)`` gets
    the rows of the buckets that the updates touch (None if there are none) and
    returns what those buckets hold from now on. Only they are read and rewritten, as
    a new immutable version folder (``v=N/state_bucket=K``); readers take, per bucket,
    the newest complete version that holds it. Returns the version written, or None
    when there was nothing to merge.

    The updates are read twice. They are kept in memory or on disk for that, unless
    they are ``stored`` as a table already.
    """
    if not stored:
        updates = updates.persist()
    try:
        # One entry per touched bucket: at most ``buckets`` values.
        touched = sorted(r[0] for r in updates.select(_bucket_of(key, buckets)).distinct().collect())
        if not touched:
            return None
        current = state_bucket_paths(spark, table)
        prior = [current[b] for b in touched if b in current]
        before = spark.read.parquet(*prior) if prior else None
        return _write_version(spark, merge(before, updates), table, key, buckets)
    finally:
        if not stored:
            updates.unpersist()


def upsert_state(
    spark: SparkSession, updates: DataFrame, table: str, key: str = "study_id", buckets: int = STATE_BUCKETS
) -> str | None:
    """Merge ``updates`` into the current-state table at ``table`` by ``key``,
    keeping per key the row with the greatest (``last_update``, ``_ord``). An older
    row arriving later never replaces a newer one, and merging the same input twice
    gives the same state."""

    def newest(before: DataFrame | None, rows: DataFrame) -> DataFrame:
        return latest_versions(rows if before is None else before.unionByName(rows.select(*before.columns)), key)

    return update_state(spark, updates.filter(F.col(key).isNotNull()), table, [key], newest, buckets)


def read_state(spark: SparkSession, table: str) -> DataFrame:
    """The current-state table: the newest complete version of every bucket."""
    paths = list(state_bucket_paths(spark, table).values())
    if not paths:
        raise FileNotFoundError(f"no complete state under {table}")
    return spark.read.parquet(*paths)


def status_history(studies: DataFrame) -> DataFrame:
    """One row per distinct version of each study (``_ord`` ignored, nulls
    equal): version number by ``last_update`` then first ``_ord``, raw status
    and phase, validity interval and whether it is current."""
    content = [c for c in studies.columns if c != "_ord"]
    versions = (
        studies.filter(F.col("study_id").isNotNull())
        .groupBy(*content)
        .agg(F.min("_ord").alias("_first"))
    )
    w = Window.partitionBy("study_id").orderBy("last_update", "_first")
    nxt = F.lead("last_update").over(w)
    return versions.select(
        "study_id",
        F.row_number().over(w).alias("version_no"),
        "status",
        "phase",
        F.col("last_update").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead("_first").over(w).isNull().alias("is_current"),
    )


# Study fields whose changes between versions are reported.
TRACKED_FIELDS = (
    "phase",
    "status",
    "minimum_age",
    "maximum_age",
    "gender",
    "enrollment",
    "start_year",
    "title",
    "brief_summary",
    "study_type",
    "sponsor_type",
)


def version_changes(studies: DataFrame, fields=TRACKED_FIELDS) -> DataFrame:
    """One row per distinct version of each study (numbered as in
    ``status_history``) after the first: the tracked fields whose value differs
    from the previous version, nulls comparing equal, joined by ', '."""
    content = [c for c in studies.columns if c != "_ord"]
    versions = (
        studies.filter(F.col("study_id").isNotNull())
        .groupBy(*content)
        .agg(F.min("_ord").alias("_first"))
    )
    w = Window.partitionBy("study_id").orderBy("last_update", "_first")
    present = [f for f in fields if f in versions.columns]
    changed = F.concat_ws(
        ", ", *[F.when(~F.col(f).eqNullSafe(F.lag(f).over(w)), F.lit(f)) for f in present]
    )
    numbered = versions.select(
        "study_id",
        F.row_number().over(w).alias("version_no"),
        F.col("last_update").alias("changed_at"),
        changed.alias("changed_fields"),
    )
    return numbered.filter(F.col("version_no") > 1)
