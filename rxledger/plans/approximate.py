"""Approximate summaries for dashboards over very large registries.

Each uses a mergeable sketch, so partial results combine on the map side and
the memory per group is fixed by the sketch size, not by the data:
HyperLogLog for distinct counts, a quantile summary for percentiles and a
frequent-items sketch for the top event names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions import clean
from rxledger.functions.text import strip_ws
from rxledger.operators import adverse_events as ae
from rxledger.operators import studies as st
from rxledger.sources.tables import read_table

# HyperLogLog register count is 2^HLL_LG_K; 2^16 registers give about 0.4%
# relative standard error, and small sets are counted exactly in the sketch's
# list mode.
HLL_LG_K = 16
# Relative rank accuracy of the quantile summary is 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch; counts are exact for any item
# whose frequency exceeds total / FREQUENT_ITEMS_CAPACITY.
FREQUENT_ITEMS_CAPACITY = 10_000


def approx_distinct_studies_per_condition(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct studies per condition (stripped, lower-cased)."""
    conditions = read_table(spark, root, "conditions")
    rows = conditions.select(F.lower(strip_ws("condition_name")).alias("condition"), "study_id").filter(
        F.col("condition").isNotNull() & (F.col("condition") != "")
    )
    return rows.groupBy("condition").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("study_id", HLL_LG_K)).cast("double").alias("approx_studies")
    )


def approx_enrollment_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of study enrollment per normalised phase."""
    first = st.first_study_rows(read_table(spark, root, "studies"), ("phase", "enrollment"))
    rows = first.select(
        clean.normalize_phase("phase").alias("trial_phase"), st.sample_size_of(first).alias("sample_size")
    ).filter(F.col("sample_size").isNotNull())
    pct = F.percentile_approx("sample_size", [0.5, 0.9], PERCENTILE_ACCURACY)
    return rows.groupBy("trial_phase").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p")).select(
        "trial_phase", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90")
    )


def approx_top_event_names(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Approximately the ``k`` most reported cleaned event names with row counts."""
    rows = ae.event_rows(read_table(spark, root, "adverse_events")).filter(F.col("ae_name_clean").isNotNull())
    top = rows.agg(
        F.call_function("approx_top_k", F.col("ae_name_clean"), F.lit(k), F.lit(FREQUENT_ITEMS_CAPACITY)).alias("_t")
    )
    return top.select(F.inline("_t")).select(F.col("item").alias("event_name"), F.col("count").alias("approx_rows"))
