"""Drug identity cleaning and the roll-up to one row per drug.

The roll-up groups by the cleaned drug name, a key with heavy skew (a few
names cover a large share of all rows). Scalar columns use partial aggregates
(``min_by``, ``bool_or``, ``sum``, ``mode``) that combine on the map side;
the order-dependent list columns are chosen by hashes of their texts, which are
read for the chosen rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger import vocab
from rxledger.functions import clean
from rxledger.functions.aggregates import first_distinct_texts, first_non_null
from rxledger.functions.text import one_decimal, strip_ws

# Columns of the gold drug table in published order, each with the registry table
# that fills it. Placeholders wait for the literature.
LITERATURE = "literature"
GOLD_SOURCES = {
    "drug_name": "drugs",
    "drug_moa_id": "drugs",
    "drug_description": "drugs",
    "rx_normalized_name": "drugs",
    "fda_approved": "drugs",
    "ema_approved": "drugs",
    "pmda_approved": "drugs",
    "nct_ids": "drugs",
    "trial_phases": "studies",
    "num_trials": "drugs",
    "current_statuses": "studies",
    "disease_indications": "conditions",
    "age_range": "studies",
    "sex": "studies",
    "total_sample_size": "studies",
    "dose_range": "disposition",
    "dose_unit": "disposition",
    "routes": "disposition",
    "frequencies": "disposition",
    "is_used_in_combination": "disposition",
    "adverse_event_names": "adverse_events",
    "ae_frequency_data": "adverse_events",
    "severity_grades": "adverse_events",
    "primary_toxic_organ_system": "adverse_events",
    "high_grade_toxicity_present": "adverse_events",
    "has_dlt": LITERATURE,
    "dlt_description": LITERATURE,
    "mtd_value": LITERATURE,
    "rp2d_value": LITERATURE,
    "dose_toxicity_pattern": LITERATURE,
    "source_type": "relations",
    "pmid_or_doi": "relations",
}
GOLD_COLUMNS = tuple(GOLD_SOURCES)
# Columns the roll-up adds after the published ones.
EXTRA_SOURCES = {"drugbank_id_clean": "drugs", "study_source": "drugs"}
GOLD_EXTRAS = tuple(EXTRA_SOURCES)

# Literature fields that registry data cannot fill; they stay null until a
# literature source provides them.
PLACEHOLDERS = (
    ("has_dlt", "boolean"),
    ("dlt_description", "string"),
    ("mtd_value", "string"),
    ("rp2d_value", "string"),
    ("dose_toxicity_pattern", "string"),
)

# Fields whose presence makes a drug record useful; their count ranks drugs.
COMPLETENESS_FIELDS = (
    "adverse_event_names",
    "dose_range",
    "disease_indications",
    "primary_toxic_organ_system",
    "nct_ids",
    "trial_phases",
    "routes",
    "total_sample_size",
)

FIRST_VALUE_COLUMNS = (
    "drug_moa_id",
    "drug_description",
    "rx_normalized_name",
    "drugbank_id_clean",
    "age_range",
    "dose_unit",
    "ae_frequency_data",
    "severity_grades",
    *[name for name, _ in PLACEHOLDERS],
)


def cleaned_name(drugs: DataFrame) -> F.Column:
    return clean.clean_drug_name("drug_name")


def clean_drug_identity(drugs: DataFrame) -> DataFrame:
    """Cleaned name, identity columns and approval flags; rows without a usable
    name are dropped."""
    dtype = {f.name: f.dataType.simpleString() for f in drugs.schema.fields}
    return drugs.select(
        "_ord",
        "study_id",
        clean.clean_drug_name("drug_name").alias("drug_name"),
        strip_ws("rx_norm_name").alias("rx_normalized_name"),
        strip_ws("drugbank_id").alias("drugbank_id_clean"),
        "drug_moa_id",
        "drug_description",
        *[clean.approval_flag(f, dtype[f]).alias(f) for f in ("fda_approved", "ema_approved", "pmda_approved")],
    ).filter(F.col("drug_name").isNotNull())


def add_placeholders(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(None).cast(t) for name, t in PLACEHOLDERS})


def dose_range(amount: F.Column) -> list[F.Column]:
    """Aggregates giving '<min> - <max>' to one decimal, or one value when min
    and max are equal; null when no amount is non-zero."""
    lo, hi = F.min(amount), F.max(amount)
    text = F.when(lo != hi, F.concat(one_decimal(lo), F.lit(" - "), one_decimal(hi))).otherwise(one_decimal(lo))
    return F.when(F.bool_or(amount != 0), text)


def drug_scalars(trials: DataFrame) -> DataFrame:
    """Per drug: first values, any-flags, trial count, enrollment, dose range and modal organ.

    Trials are counted apart from the rest: a distinct count in the same aggregation would
    send the long texts once per drug and study, not once per drug."""
    counts = trials.groupBy("drug_name").agg(F.count_distinct("study_id").alias("num_trials"))
    scalars = trials.groupBy("drug_name").agg(
        *[first_non_null(c).alias(c) for c in FIRST_VALUE_COLUMNS],
        *[F.bool_or(c).alias(c) for c in ("fda_approved", "ema_approved", "pmda_approved")],
        F.bool_or("is_combination").alias("is_used_in_combination"),
        F.bool_or("high_grade_toxicity_present").alias("high_grade_toxicity_present"),
        F.coalesce(F.sum("sample_size"), F.lit(0.0)).alias("total_sample_size"),
        dose_range(F.col("dose_amount")).alias("dose_range"),
        F.mode("primary_toxic_organ_system", deterministic=True).alias("primary_toxic_organ_system"),
    )
    return scalars.join(counts, "drug_name", "left")


def drug_lists(trials: DataFrame, caps=vocab.DRUG_LIST_CAPS) -> DataFrame:
    """Per drug: first N distinct per-study values in drug row order for each list column."""
    return first_distinct_texts(trials, "drug_name", [(src, out, cap, "; ") for src, out, cap in caps])


def completeness_score(df: DataFrame, fields=COMPLETENESS_FIELDS) -> F.Column:
    score = F.lit(0)
    for f in fields:
        if f in df.columns:
            score = score + F.col(f).isNotNull().cast("int")
    return score


def drug_rollup(trials: DataFrame) -> DataFrame:
    """One row per cleaned drug name with the published columns, the extras and
    the completeness score."""
    scalars = drug_scalars(trials)
    lists = drug_lists(trials)
    rolled = scalars.join(lists, "drug_name", "left")
    ordered = rolled.select(*GOLD_COLUMNS, *GOLD_EXTRAS)
    return ordered.withColumn("completeness_score", completeness_score(ordered))


def rank_order(score: str = "completeness_score") -> list[F.Column]:
    return [F.col(score).desc(), F.col("num_trials").desc(), F.col("drug_name").asc()]


def rank_drugs(drug_table: DataFrame) -> DataFrame:
    """Sort by completeness, then trial count, then name; the score is kept."""
    return drug_table.orderBy(*rank_order())


def ranked_top(drug_table: DataFrame, n: int = vocab.TARGET_DRUG_COUNT) -> DataFrame:
    """The first ``n`` ranked drugs with their score and ``gold_rank`` from 1.
    The cut is a distributed top-k, so the ranking window sees ``n`` rows."""
    position = F.row_number().over(Window.orderBy(*rank_order()))
    return rank_drugs(drug_table).limit(n).withColumn("gold_rank", position)


def top_drugs(drug_table: DataFrame, n: int = vocab.TARGET_DRUG_COUNT) -> DataFrame:
    """The first ``n`` ranked drugs without the score. ``orderBy().limit()``
    plans as a distributed top-k: each partition keeps its best ``n`` rows."""
    return drug_table.orderBy(*rank_order()).limit(n).drop("completeness_score")

