"""Dose-limiting toxicity by dose, and the maximum tolerated dose of each drug."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.text import strip_ws
from rxledger.operators.drugs import cleaned_name
from rxledger.sources.tables import read_table

#: A dose is tolerated while at most this share of patients has dose-limiting toxicity.
TOLERATED_RATE = 1 / 3


def rising_rates(treated: list[int], dlt: list[int]) -> list[float]:
    """The never-falling rates closest to ``dlt / treated``, weighted by
    ``treated``: neighbours that fall are pooled until none do."""
    pools: list[tuple[int, int, int]] = []
    for n, hits in zip(treated, dlt):
        size = 1
        while pools and pools[-1][1] * n >= hits * pools[-1][0]:
            n, hits, size = n + pools[-1][0], hits + pools[-1][1], size + pools[-1][2]
            pools.pop()
        pools.append((n, hits, size))
    return [hits / n for n, hits, size in pools for _ in range(size)]


def _fitted(doses: pd.DataFrame) -> pd.DataFrame:
    doses = doses.sort_values("dose_amount", ignore_index=True)
    doses["fitted_rate"] = rising_rates(doses.treated.tolist(), doses.dlt.tolist())
    tolerated = doses.index[doses.fitted_rate <= TOLERATED_RATE + 1e-9]
    doses["is_mtd"] = doses.index == (tolerated.max() if len(tolerated) else -1)
    return doses


def drug_dose_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity rate per drug, unit and dose, fitted to rise with the dose, and the maximum tolerated dose."""
    arms = read_table(spark, root, "arm_doses").drop("_ord").distinct()
    usable = (
        (F.col("drug_name") != "") & (F.col("dose_unit") != "") & (F.col("dose_amount") > 0) & (F.col("dose_amount") < float("inf"))
        & (F.col("num_treated") > 0) & F.col("num_dlt").between(0, F.col("num_treated"))
    )
    cleaned = arms.withColumns({"drug_name": cleaned_name(arms), "dose_unit": F.lower(strip_ws("dose_unit"))}).filter(usable)
    # One row per dose reaches the fit, however many arms gave it.
    doses = cleaned.groupBy("drug_name", "dose_unit", "dose_amount").agg(
        F.count_distinct("study_id").alias("num_studies"), F.sum("num_treated").alias("treated"), F.sum("num_dlt").alias("dlt")
    )
    schema = "drug_name string, dose_unit string, dose_amount double, num_studies long, treated long, dlt long, fitted_rate double, is_mtd boolean"
    return doses.groupBy("drug_name", "dose_unit").applyInPandas(_fitted, schema)
