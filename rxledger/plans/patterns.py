"""Adverse events that studies report together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions import clean
from rxledger.session import stage_table
from rxledger.sources.tables import read_table

#: A set is frequent when at least one study in this many reports all of it.
ONE_IN = 5


def frequent_event_sets(spark: SparkSession, root: str, one_in: int = ONE_IN) -> DataFrame:
    """Sets of two or more events that many studies report together, with support and lift."""
    events = read_table(spark, root, "adverse_events")
    reported = events.select("study_id", clean.clean_event_name("adverse_event_name").alias("event")).filter(F.col("study_id").isNotNull() & (F.col("event") != ""))
    studies = stage_table(reported.groupBy("study_id").agg(F.collect_set("event").alias("items")))
    # Slightly below the share, so that rounding loses no set; the exact test follows.
    found = stage_table(FPGrowth(itemsCol="items", minSupport=1 / one_in - 1e-9).fit(studies).freqItemsets)
    n = studies.select(F.count(F.lit(1))).scalar()
    alone = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / n).alias("share"))
    sets = found.filter((F.size("items") > 1) & (F.col("freq") * one_in >= n)).select(F.array_sort("items").alias("items"), "freq")
    expected = sets.select("items", "freq", F.explode("items").alias("item")).join(alone, "item").groupBy("items", "freq").agg(F.product("share").alias("expected"))
    support = F.col("freq") / n
    return expected.select(
        F.array_join("items", " | ").alias("event_names"),
        F.size("items").alias("num_events"),
        F.col("freq").alias("num_studies"),
        support.alias("support"),
        (support / F.col("expected")).alias("lift"),
    )
