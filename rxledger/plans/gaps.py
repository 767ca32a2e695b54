"""Where research is missing: untested uses of drugs, and people no trial admits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger import vocab
from rxledger.functions import clean
from rxledger.functions.text import strip_ws
from rxledger.operators import drugs as dr
from rxledger.operators import studies as st
from rxledger.operators import versions as ver
from rxledger.operators.pairs import group_products
from rxledger.session import stage_table
from rxledger.sources.tables import read_table

LATE_PHASES = ("III", "IV")
OLDEST = 100
#: How many of each unit make a year.
UNITS_PER_YEAR = {"year": 1, "month": 12, "week": 52, "day": 365}


def study_condition_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``study_id, condition`` with stripped, lower-cased names."""
    conditions = read_table(spark, root, "conditions").select("study_id", F.lower(strip_ws("condition_name")).alias("condition"))
    return conditions.filter("condition != ''").distinct()


def repurposing_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Conditions a drug was never tested for, although other drugs with the same
    mechanism reached late-phase trials there: how many such drugs, in how many studies."""
    drugs = dr.clean_drug_identity(read_table(spark, root, "drugs")).filter("drug_name != ''")
    tested = stage_table(drugs.filter("study_id is not null").select("study_id", "drug_name").distinct())
    conditions = stage_table(study_condition_names(spark, root).filter("study_id is not null"))
    first = st.first_study_rows(read_table(spark, root, "studies"), ("phase",))
    late = first.filter(clean.normalize_phase("phase").isin(*LATE_PHASES)).select("study_id")

    known = read_table(spark, root, "drug_moa").select("drug_moa_id").distinct()
    mechanisms = stage_table(drugs.select("drug_moa_id", "drug_name").distinct().join(known, "drug_moa_id"))
    # Late tests are first gathered per mechanism, so drugs meet conditions and not each other.
    late_tests = stage_table(group_products(tested.join(late, "study_id", "left_semi"), conditions, "study_id"))
    by_mechanism = stage_table(late_tests.join(mechanisms, "drug_name").select("drug_moa_id", F.col("drug_name").alias("peer"), "condition", "study_id"))
    wanted = mechanisms.join(by_mechanism.select("drug_moa_id", "condition").distinct(), "drug_moa_id")
    untested = wanted.join(group_products(tested, conditions, "study_id").select("drug_name", "condition").distinct(), ["drug_name", "condition"], "left_anti")
    # A drug that was never tested for the condition isn't among its own peers here.
    return untested.join(by_mechanism, ["drug_moa_id", "condition"]).groupBy("drug_name", "condition").agg(
        F.count_distinct("peer").alias("num_peers"), F.count_distinct("study_id").alias("num_studies")
    )


def _age_bound(name: str) -> tuple[Column, Column]:
    """An age in years (null if the text sets no bound), and whether it can be read."""
    text = F.lower(strip_ws(name))
    unbounded = F.col(name).isNull() | strip_ws(name).isin(*vocab.AGE_SENTINELS)
    amount = F.regexp_extract(text, r"^([0-9]+)\s+(year|month|week|day)s?$", 1).try_cast("double")
    unit = F.regexp_extract(text, r"^([0-9]+)\s+(year|month|week|day)s?$", 2)
    per_year = F.lit(None).cast("double")
    for word, count in UNITS_PER_YEAR.items():
        per_year = F.when(unit == word, float(count)).otherwise(per_year)
    return F.when(~unbounded, amount / per_year), unbounded | amount.isNotNull()


def trial_eligibility_gaps(spark: SparkSession, root: str) -> DataFrame:
    """For each condition and sex, the longest ranges of ages from 0 to 100 that no
    recruiting study accepts."""
    current = ver.latest_versions(read_table(spark, root, "studies"))
    (lowest, low_known), (highest, high_known) = _age_bound("minimum_age"), _age_bound("maximum_age")
    sex = F.lower(strip_ws("gender"))
    admitted = F.when(sex == "male", F.array(F.lit("Male"))).when(sex == "female", F.array(F.lit("Female"))).otherwise(F.array(F.lit("Female"), F.lit("Male")))
    # Age a is accepted when lowest < a + 1 and highest >= a.
    first, last = F.greatest(F.floor(F.coalesce(lowest, F.lit(0.0))), F.lit(0)), F.least(F.floor(F.coalesce(highest, F.lit(float(OLDEST)))), F.lit(OLDEST))
    recruiting = current.filter((clean.normalize_status("status") == "Recruiting") & low_known & high_known).select(
        "study_id", F.explode(admitted).alias("sex"), first.alias("first"), last.alias("last")
    )
    conditions = stage_table(study_condition_names(spark, root))
    accepted = conditions.join(recruiting.filter("first <= last"), "study_id").select("condition", "sex", "first", "last").distinct()
    # A closing entry past the last age shows the gap at the end, and one entry per
    # condition and sex is there even without a study.
    edge = conditions.select("condition").distinct().select("condition", F.explode(F.array(F.lit("Female"), F.lit("Male"))).alias("sex"), F.lit(OLDEST + 1).alias("first"), F.lit(OLDEST + 1).alias("last"))
    before = Window.partitionBy("condition", "sex").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    reached = accepted.unionByName(edge).withColumn("age_from", F.coalesce(F.max("last").over(before) + 1, F.lit(0)))
    gaps = reached.filter("first > age_from")
    return gaps.select("condition", "sex", F.col("age_from").cast("int").alias("age_from"), (F.col("first") - 1).cast("int").alias("age_to"))
