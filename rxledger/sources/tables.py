"""Reading registry tables with a declared schema.

Registry exports drift: the same logical column appears under different names
and with different types, also between the shards of one table. ``read_table``
groups the shards that are built alike, resolves each logical column to the first
alias present in a group, casts it to the declared type, turns NaN into null, and
appends the groups. It guarantees an ``_ord`` column that fixes row order for every
order-dependent rule downstream.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger.functions.text import shortest_decimal

ORD = "_ord"
ABSENT = "absent"


@dataclass(frozen=True)
class Field:
    """A logical column: its name, declared type and other accepted names.

    ``dtype=None`` keeps the source type; rules that accept several types
    (approval flags, counts written as text) dispatch on it.
    """

    name: str
    dtype: str | None = "string"
    aliases: tuple[str, ...] = ()


def _approval(name: str) -> Field:
    return Field(name, None, (name.replace("_", ""), name.upper(), name.replace("approved", "approval")))


# Logical schema of each registry table; the first present name wins.
TABLES: dict[str, tuple[Field, ...]] = {
    "studies": (
        Field("study_id"),
        Field("phase", "string", ("study_phase", "trial_phase")),
        Field("status", "string", ("overall_status", "recruitment_status", "study_status")),
        Field("minimum_age", "string", ("min_age", "eligibility_min_age")),
        Field("maximum_age", "string", ("max_age", "eligibility_max_age")),
        Field("gender", "string", ("sex", "eligible_gender", "eligible_sex")),
        Field(
            "enrollment",
            None,
            ("enrollment_count", "sample_size", "number_of_participants", "total_enrollment", "target_size"),
        ),
        Field("start_year", "int"),
        Field("title"),
        Field("brief_summary"),
        Field("study_type"),
        Field("sponsor_type"),
        Field("last_update", "timestamp"),
    ),
    "drugs": (
        Field("study_id"),
        Field("drug_name", "string", ("name", "drug")),
        Field("rx_norm_name", "string", ("rxnorm_name", "rx_normalized_name", "rxcui")),
        _approval("fda_approved"),
        _approval("ema_approved"),
        _approval("pmda_approved"),
        Field("drugbank_id", "string", ("drugbank", "db_id")),
        Field("drug_moa_id", "string", ("moa", "mechanism_of_action", "drug_moa")),
        Field("drug_description", "string", ("description",)),
    ),
    "conditions": (
        Field("study_id"),
        Field("condition_name", "string", ("condition", "name", "mesh_term")),
        Field("condition_mesh_id", "string", ("mesh_id", "condition_id")),
    ),
    "disposition": (
        Field("study_id"),
        Field("intervention_name", "string", ("name", "arm_group_label")),
        Field("intervention_type", "string", ("type",)),
        Field("group_type"),
        Field("description"),
    ),
    "relations": (
        Field("study_id"),
        Field("relation_type", "string", ("type", "link_type")),
        Field("related_id", "string", ("pmid", "doi", "target_id", "reference_id")),
    ),
    "adverse_events": (
        Field("study_id"),
        Field(
            "adverse_event_name",
            "string",
            ("ae_name", "event_name", "name", "term", "adverse_event_term", "ae_term"),
        ),
        Field("meddra_id", "string", ("meddra_code", "ae_meddra_id")),
        Field("severity", None, ("grade", "ctcae_grade", "severity_grade", "ae_grade")),
        Field("num_affected", None, ("num_events", "count", "n_affected", "subjects_affected", "event_count")),
        Field("num_at_risk", None, ("total_subjects", "n_at_risk", "subjects_at_risk", "total", "group_total")),
        Field("serious", None, ("is_serious", "sae", "serious_event")),
        Field("posted_at", "timestamp"),
    ),
    "drug_moa": (
        Field("drug_moa_id"),
        Field("moa_name"),
        Field("target_class"),
    ),
    "event_reviews": (
        Field("event_ord", "bigint"),
        Field("confirmed_serious", "boolean"),
    ),
    "arm_doses": (
        Field("study_id"),
        Field("arm_name"),
        Field("drug_name"),
        Field("dose_amount", "double"),
        Field("dose_unit"),
        Field("num_treated", "bigint"),
        Field("num_dlt", "bigint"),
    ),
}

REGISTRY_TABLES = ("studies", "drugs", "conditions", "disposition", "relations", "adverse_events")
ALL_TABLES = REGISTRY_TABLES + ("drug_moa",)


class MissingTableError(FileNotFoundError):
    """A required input table is not present under the given root."""


def table_path(root: str, name: str) -> str:
    """Location of a table under ``root``: ``<name>.parquet`` (a file or a folder of shards)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _null_nan(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def conform(df: DataFrame, fields: Sequence[Field], keep_extra: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` onto the logical schema ``fields``.

    Each logical column takes the first of its name and aliases present in
    ``df`` (matched case-sensitively); an absent column becomes a typed null
    that ``is_absent`` recognises. NaN becomes null. ``_ord`` is kept when
    present, so are the columns ``keep``, and with ``keep_extra`` every column that
    was not taken.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols, taken = [], {ORD}
    for fld in fields:
        src = next((n for n in (fld.name, *fld.aliases) if n in types), None)
        if src is None:
            cols.append(F.lit(None).cast(fld.dtype or "string").alias(fld.name, metadata={ABSENT: True}))
            continue
        taken.add(src)
        c = _null_nan(F.col(f"`{src}`"), types[src])
        if fld.dtype is not None and types[src].simpleString() != fld.dtype:
            c = c.try_cast(fld.dtype) if fld.dtype != "string" else c.cast("string")
        cols.append(c.alias(fld.name))
    if ORD in types:
        cols.append(F.col(ORD).cast("bigint").alias(ORD))
    if keep_extra:
        cols.extend(_null_nan(F.col(f"`{n}`"), types[n]).alias(n) for n in types if n not in taken and n not in keep)
    cols.extend(keep)
    return df.select(*cols)


def is_absent(df: DataFrame, name: str) -> bool:
    """Whether the export had no column for ``name``, as opposed to empty values."""
    return df.schema[name].metadata.get(ABSENT, False)


def with_row_order(df: DataFrame) -> DataFrame:
    """Replace the places ``_file`` and ``_row`` of rows by an ``_ord`` made from them:
    shard index (files in name order) in the high bits, row index within the shard
    in the low bits."""
    # One row per shard, so this window stays small.
    shards = df.select("_file").distinct().withColumn("_shard", F.row_number().over(Window.orderBy("_file")))
    order = F.col("_shard").cast("bigint") * F.lit(1 << 40) + F.col("_row")
    return df.join(shards, "_file").withColumn(ORD, order).drop("_file", "_row", "_shard")


class ShardGroup(NamedTuple):
    """Files of a table that have the same columns and types."""

    files: list[str]
    schema: T.StructType


# What is known of each table path, with the file listing it was found in. Footers are
# read once per session unless files come, go or change.
_KNOWN: dict[str, tuple[list, list[ShardGroup]]] = {}
FOOTER_READERS = 16


def _listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of the data files at ``path``; nested folders count as one."""
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(table).isFile():
        files = [fs.getFileStatus(table)]
    else:
        files = [x for x in fs.listStatus(table) if not x.getPath().getName().startswith(("_", "."))]
    nested = any(x.isDirectory() for x in files)
    return [] if nested else sorted((x.getPath().toString(), x.getLen(), x.getModificationTime()) for x in files)


def _footer_columns(spark: SparkSession, file: str) -> str:
    """The column names and types in a Parquet file's footer, as text."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        return reader.getFileMetaData().getSchema().toString()
    finally:
        reader.close()


def shard_groups(spark: SparkSession, path: str) -> list[ShardGroup]:
    """The table at ``path`` in groups of like files. Only footers are read, several at
    a time."""
    listing = _listing(spark, path)
    known = _KNOWN.get(path)
    if known is None or known[0] != listing or not listing:
        groups = defaultdict(list)
        if len(listing) > 1:
            names = [file for file, _, _ in listing]
            with ThreadPoolExecutor(FOOTER_READERS) as pool:
                for file, columns in zip(names, pool.map(lambda file: _footer_columns(spark, file), names)):
                    groups[columns].append(file)
        files = list(groups.values()) if len(groups) > 1 else [[path]]
        known = _KNOWN[path] = listing, [ShardGroup(own, spark.read.parquet(*own).schema) for own in files]
    return known[1]


def _as_text(df: DataFrame, name: str) -> Column:
    """A column as text that reads back as the same number."""
    value = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return shortest_decimal(value.cast("double"), smallest=-324, largest=308)
    return value.cast("string")


def append_all(parts: Sequence[DataFrame]) -> DataFrame:
    """The rows of all ``parts``, with the columns of any of them. Where numbers of
    several types meet, Spark widens them; other types meet as text."""
    if len(parts) == 1:
        return parts[0]
    types, absent = defaultdict(set), defaultdict(lambda: True)
    for df in parts:
        for field in df.schema.fields:
            gap = field.metadata.get(ABSENT, False)
            absent[field.name] &= gap
            if not gap:
                types[field.name].add(field.dataType)
    mixed = {name for name, found in types.items() if len(found) > 1 and not all(isinstance(x, T.NumericType) for x in found)}

    def alike(df: DataFrame) -> DataFrame:
        columns = []
        for field in df.schema.fields:
            value = F.col(f"`{field.name}`")
            if field.name in mixed:
                value = _as_text(df, field.name)
            elif field.metadata.get(ABSENT, False) and len(types[field.name]) == 1:
                value = F.lit(None).cast(next(iter(types[field.name])))
            columns.append(value.alias(field.name))
        return df.select(*columns)

    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(alike, parts))
    return rows.select(*[F.col(f"`{name}`").alias(name, metadata={ABSENT: True} if absent[name] else {}) for name in rows.columns])


def _read_groups(spark: SparkSession, groups: Sequence[ShardGroup], fields: Sequence[Field] | None, keep_extra: bool = False) -> DataFrame:
    """Read groups of like files, conform each to ``fields`` if given, and append them."""
    parts = [spark.read.schema(group.schema).parquet(*group.files) for group in groups]
    ordered = all(ORD in df.columns for df in parts)
    out = []
    for df in parts:
        place = [] if ordered else [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
        df = df if ordered else df.select(*[F.col(f"`{name}`") for name in df.columns if name != ORD], *place)
        out.append(df if fields is None else conform(df, fields, keep_extra, keep=() if ordered else ("_file", "_row")))
    return append_all(out) if ordered else with_row_order(append_all(out))


def _table_groups(spark: SparkSession, root: str, name: str) -> list[ShardGroup]:
    path = table_path(root, name)
    if not _exists(spark, path):
        raise MissingTableError(f"required table {name!r} not found at {path}")
    return shard_groups(spark, path)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table as stored, with the columns of all its shards and ``_ord``
    guaranteed; missing tables raise."""
    return _read_groups(spark, _table_groups(spark, root, name), None)


def read_table(spark: SparkSession, root: str, name: str, keep_extra: bool = False) -> DataFrame:
    """Read a registry table and conform it to its logical schema."""
    return _read_groups(spark, _table_groups(spark, root, name), TABLES[name], keep_extra)


def read_shards(spark: SparkSession, files: Sequence[str], name: str) -> DataFrame:
    """The rows of some shards of a registry table, conformed to its logical schema.
    Their place in the whole table is unknown, so they must carry ``_ord``."""
    groups = [ShardGroup([file], spark.read.parquet(file).schema) for file in files]
    for group in groups:
        if ORD not in group.schema.names:
            raise ValueError(f"{group.files[0]} has no {ORD} column; shards that arrive one by one need it")
    return _read_groups(spark, groups, TABLES[name])


def load_tables(spark: SparkSession, root: str, names: Iterable[str] = REGISTRY_TABLES) -> dict[str, DataFrame]:
    """Conformed DataFrames for the named tables under ``root``."""
    return {n: read_table(spark, root, n) for n in names}
