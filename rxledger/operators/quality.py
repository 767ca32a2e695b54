"""Profiles, validation and coverage reports as DataFrames.

Fill rates of all columns are one aggregate over the table, turned into one row per
column with ``inline``. Profiles, which count distinct values exactly, take one column
at a time: a row is then never copied once per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxledger import vocab
from rxledger.functions.text import round_half_even
from rxledger.operators.drugs import EXTRA_SOURCES, GOLD_SOURCES, LITERATURE

# Toxicity and source columns whose fill rate decides what registry data covers.
TOXICITY_COLUMNS = (
    "primary_toxic_organ_system",
    "high_grade_toxicity_present",
    "has_dlt",
    "dlt_description",
    "mtd_value",
    "rp2d_value",
    "dose_toxicity_pattern",
    "source_type",
    "pmid_or_doi",
)


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        whole = F.unix_micros(c) % 1_000_000 == 0
        return F.when(whole, F.date_format(c, "yyyy-MM-dd HH:mm:ss")).otherwise(
            F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        )
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def _non_missing(c: Column, dtype: T.DataType) -> Column:
    """Null, and NaN for floating columns, count as missing."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def profile_column(df: DataFrame, field: T.StructField, order: str = "_ord") -> DataFrame:
    """One row about one column: rows, filled rows, exact distinct values, type, and
    the first value in row order as text cut to 100 characters. Only that column and
    the order are read, and equal values are combined before they travel."""
    value = _non_missing(F.col(f"`{field.name}`"), field.dataType)
    values = df.groupBy(value.alias("v")).agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first"))
    filled = F.col("v").isNotNull()
    return values.agg(
        F.lit(field.name).alias("column_name"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"),
        F.count("v").alias("distinct_count"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.substring(F.min_by(_as_text(F.col("v"), field.dataType), F.when(filled, F.col("first"))), 1, 100).alias("sample_value"),
    )


def profile_table(df: DataFrame, name: str, order: str = "_ord") -> DataFrame:
    """One row per column: row count, null percentage (one decimal, NaN counts
    as null), exact distinct non-null count, Spark type name and the first
    non-null value in row order as text cut to 100 characters."""
    rows = reduce(DataFrame.unionByName, [profile_column(df, field, order) for field in df.schema.fields])
    null_pct = F.when(
        F.col("row_count") > 0,
        round_half_even((F.col("row_count") - F.col("filled")) * F.lit(100.0) / F.col("row_count"), 1),
    )
    return rows.select(F.lit(name).alias("table_name"), "column_name", "row_count", null_pct.alias("null_pct"), "distinct_count", "data_type", "sample_value")


def value_distribution(df: DataFrame, column: str, k: int | None = None) -> DataFrame:
    """Non-null values of ``column`` with their row counts: the top ``k`` by
    count (ties by value), or all of them in value order when ``k`` is None."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
    if k is None:
        return counts.orderBy("value")
    return counts.orderBy(F.col("count").desc(), F.col("value")).limit(k)


def preview_rows(df: DataFrame, order: str, n: int, filled: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order``, only those with a value in ``filled`` if given."""
    rows = df if filled is None else df.filter(F.col(filled).isNotNull())
    return rows.orderBy(order).limit(n)


def order_gold_columns(df: DataFrame, target: Sequence[str]) -> DataFrame:
    """Target columns first, in order; other columns after them. Missing target
    columns are not added."""
    present = [c for c in target if c in df.columns]
    extra = [c for c in df.columns if c not in target]
    return df.select(*present, *extra)


def schema_check(df: DataFrame, target: Sequence[str]) -> DataFrame:
    """Target columns missing from ``df`` and columns of ``df`` outside the target."""
    missing = [c for c in target if c not in df.columns]
    extra = [c for c in df.columns if c not in target]
    spark = df.sparkSession
    return spark.createDataFrame(
        [("missing", c) for c in missing] + [("extra", c) for c in extra],
        "issue string, column_name string",
    )


def validate_gold(gold: DataFrame, order: str = "gold_rank") -> tuple[DataFrame, DataFrame]:
    """Repair and describe a gold table.

    Returns the repaired table (the best-ranked row kept per drug name, rows
    without a name dropped) and a one-row issue summary: duplicate names, null
    names, drugs whose total participants exceed one million, the median and
    largest trial counts, and the lowest completeness score kept.
    """
    w = Window.partitionBy("drug_name").orderBy(order)
    with_rank = gold.withColumn("_dup_rank", F.row_number().over(w))
    repaired = with_rank.filter((F.col("_dup_rank") == 1) & F.col("drug_name").isNotNull()).drop("_dup_rank")
    issues = with_rank.agg(
        F.count_if(F.col("drug_name").isNotNull() & (F.col("_dup_rank") > 1)).alias("duplicate_names"),
        F.count_if(F.col("drug_name").isNull()).alias("null_names"),
        F.count_if((F.col("_dup_rank") == 1) & (F.col("total_sample_size") > vocab.ENROLLMENT_OUTLIER)).alias(
            "enrollment_outliers"
        ),
        F.count(F.lit(1)).alias("rows_checked"),
        F.median("num_trials").alias("median_trials"),
        F.max("num_trials").alias("max_trials"),
        F.min("completeness_score").alias("lowest_score"),
    )
    return repaired, issues


def coverage_report(gold: DataFrame) -> DataFrame:
    """Per column: filled rows, total rows, percentage (one decimal), source
    table, build phase and band (good above 50%, middling above 10%, else low).

    A boolean column with no nulls counts its true values; any other column
    counts non-null values.
    """
    fields = gold.schema.fields
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"_n{i}"))
        if isinstance(f.dataType, T.BooleanType):
            aggs.append(F.count_if(c).alias(f"_t{i}"))
    stats = gold.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        filled = F.col(f"_n{i}")
        if isinstance(f.dataType, T.BooleanType):
            filled = F.when(F.col(f"_n{i}") == F.col("_total"), F.col(f"_t{i}")).otherwise(filled)
        source = (GOLD_SOURCES | EXTRA_SOURCES).get(f.name, "other")
        entries.append(
            F.struct(
                F.lit(f.name).alias("column"),
                filled.cast("long").alias("filled"),
                F.lit(source).alias("source"),
                F.lit("Phase 2" if source == LITERATURE else "Phase 1").alias("phase"),
            )
        )
    rows = stats.select(F.col("_total").alias("total"), F.inline(F.array(*entries)))
    pct = F.when(F.col("total") > 0, F.col("filled") * F.lit(100.0) / F.col("total"))
    return rows.select(
        "column",
        "filled",
        "total",
        round_half_even(pct, 1).alias("coverage_pct"),
        "source",
        "phase",
        F.when(pct > 50, "good").when(pct > 10, "middling").otherwise("low").alias("band"),
    )


def coverage_summary(report: DataFrame) -> DataFrame:
    """Phase-one columns above 50% coverage and the phase-two placeholder columns."""
    return report.agg(
        F.count_if((F.col("coverage_pct") > 50) & (F.col("phase") == "Phase 1")).alias("phase1_columns_above_50"),
        F.count_if(F.col("phase") == "Phase 2").alias("phase2_columns"),
    )


def fill_rates(df: DataFrame, columns: Sequence[str], threshold_pct: float = 5.0) -> DataFrame:
    """Filled rows and percentage of each column; above ``threshold_pct`` the
    column is covered by registry data (phase one), else it needs phase two."""
    present = [c for c in columns if c in df.columns]
    stats = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count(c).alias(f"_n{i}") for i, c in enumerate(present)])
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("filled")) for i, c in enumerate(present)])
    rows = stats.select(F.col("_total").alias("total"), F.inline(entries))
    pct = F.when(F.col("total") > 0, F.col("filled") * F.lit(100.0) / F.col("total"))
    return rows.select(
        "column",
        "filled",
        "total",
        round_half_even(pct, 1).alias("fill_pct"),
        F.when(pct > threshold_pct, "Phase 1").otherwise("Phase 2").alias("phase"),
    )


def stage_metrics(name: str, df: DataFrame, filled: Sequence[str] = (), true_counts: Sequence[str] = (),
                  rows_before: DataFrame | None = None) -> DataFrame:
    """One row describing a stage table: rows, distinct drugs and studies,
    filled and true counts with percentages, and rows dropped versus
    ``rows_before``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if "drug_name" in df.columns:
        aggs.append(F.count_distinct("drug_name").alias("distinct_drugs"))
    else:
        aggs.append(F.lit(None).cast("long").alias("distinct_drugs"))
    aggs.append(F.count_distinct("study_id").alias("distinct_studies"))
    metrics = []
    for c in filled:
        aggs.append(F.count(c).alias(f"_f_{c}"))
        metrics.append((c, "filled", f"_f_{c}"))
    for c in true_counts:
        aggs.append(F.count_if(F.col(c)).alias(f"_t_{c}"))
        metrics.append((c, "true", f"_t_{c}"))
    stats = df.agg(*aggs)
    if rows_before is not None:
        dropped = rows_before.select(F.count(F.lit(1))).scalar() - F.col("rows")
    else:
        dropped = F.lit(0).cast("long")
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.lit(kind).alias("measure"), F.col(a).cast("long").alias("value"))
          for c, kind, a in metrics]
    ) if metrics else F.array().cast("array<struct<column:string,measure:string,value:bigint>>")
    return stats.select(
        F.lit(name).alias("stage"),
        "rows",
        "distinct_drugs",
        "distinct_studies",
        dropped.alias("rows_dropped"),
        F.transform(
            entries,
            lambda e: F.struct(
                e["column"].alias("column"),
                e["measure"].alias("measure"),
                e["value"].alias("value"),
                F.when(F.col("rows") > 0, round_half_even(e["value"] * F.lit(100.0) / F.col("rows"), 1)).alias("pct"),
            ),
        ).alias("measures"),
    )

