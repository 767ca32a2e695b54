"""Hand-worked cases for the cleaning and extraction rules."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from rxledger import vocab
from rxledger.functions import clean, extract
from rxledger.operators import adverse_events as ae
from rxledger.operators import drugs as dr
from rxledger.operators import studies as st
from rxledger.session import stage_table
from tests.helpers import rows_of


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_dose_text_rules(spark):
    texts = [
        "Pembrolizumab 200mg IV every 3 weeks",
        "2.5 mg/kg tablet twice daily",
        "oral then infusion, 75 mg/m2 bid",
        "1,000 mg biweekly",
        ".5 mg sc once",
        "10-20 units, take it monthly",
        "5 grams",
        "250 µg\xa0daily",
        "x 3\xa0mg",
        None,
        "   ",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    df = df.select("i", extract.dose_text("t").alias("x"))
    got = df.orderBy("i").select(
        extract.extract_dose_amount(F.col("x")),
        extract.extract_dose_unit(F.col("x")),
        extract.extract_route(F.col("x")),
        extract.extract_frequency(F.col("x")),
    ).collect()
    assert [tuple(r) for r in got] == [
        (200.0, "mg", "IV", "Q3W"),
        (2.5, "mg/kg", "Oral", "QD (daily)"),
        (75.0, "mg/m2", "IV", "BID"),
        (0.0, "mg", None, "Q2W"),
        (5.0, "mg", "Subcutaneous", "Single dose"),
        (20.0, "units", "Intrathecal", "Q4W"),
        (None, None, None, None),
        (250.0, "µg", None, "QD (daily)"),
        (3.0, "mg", None, None),
        (None, None, None, None),
        (None, None, None, None),
    ]


def test_dose_summary(spark):
    df = spark.createDataFrame(
        [(1, 200.0, "mg", "IV", "Q3W"), (2, None, None, "Oral", None), (3, None, None, None, None), (4, 0.25, "mg", None, None)],
        "i int, a double, u string, r string, f string",
    )
    got = [r[0] for r in df.orderBy("i").select(extract.dose_summary(F.col("a"), F.col("u"), F.col("r"), F.col("f"))).collect()]
    assert got == ["200.0 mg, IV, Q3W", "Oral", None, "0.25 mg"]


def test_drug_names(spark):
    values = [" 5-fluorouracil ", "n/a", "PLACEBO", None, "placebo tablet", "", "nan", "None", "Not specified", "isotaprazole\t"]
    assert _one_col(spark, values, clean.clean_drug_name) == [
        "5-Fluorouracil", None, None, None, "Placebo Tablet", "", None, None, None, "Isotaprazole",
    ]


def test_event_names(spark):
    values = ["  nausea ", "NAUSEA", "Nausea; vomiting", "nan", "None", None]
    assert _one_col(spark, values, clean.clean_event_name) == ["Nausea", "Nausea", "Nausea; Vomiting", None, "None", None]


def test_approval_flags(spark):
    text = ["Approved", "YES", "y", " yes", "true", "1", "0", "pending", None]
    assert _one_col(spark, text, lambda c: clean.approval_flag(c, "string")) == [
        True, True, False, False, True, True, False, False, False,
    ]
    nums = [2.0, 0.0, float("nan"), None, 1.0]
    assert _one_col(spark, nums, lambda c: clean.approval_flag(c, "double"), "double") == [True, False, False, False, True]


def test_registry_and_nct(spark):
    ids = ["NCT01", "nct01", None, "ChiCTR-1", "PACTR2", "KCT9", "EUCTR2010"]
    assert _one_col(spark, ids, clean.registry_label) == [
        "clinicaltrials.gov", "other", "unknown", "china_registry", "other", "korea_registry", "eu_clinical_trials",
    ]
    assert _one_col(spark, ids, clean.nct_id) == ["NCT01", None, None, None, None, None, None]


def test_phase_status_sex(spark):
    assert _one_col(spark, ["PHASE1/PHASE2", "NA", "phase1", "Early Phase 1", None, "NOT_APPLICABLE"], clean.normalize_phase) == [
        "I/II", "NA", "phase1", "Early I", None, "NOT_APPLICABLE",
    ]
    assert _one_col(spark, ["COMPLETED", "completed ", "Unknown", "UNKNOWN_STATUS"], clean.normalize_status) == [
        "Completed", "completed ", "Unknown", "Unknown",
    ]
    assert _one_col(spark, ["ALL", "ALL ", "both", "FEMALE", None], clean.normalize_sex) == ["All", "ALL ", "both", "Female", None]


def test_event_frequency(spark):
    df = spark.createDataFrame(
        [(1, 1, 3.0), (2, 1, 32.0), (3, 12, 10.0), (4, 5, 0.0), (5, 0, 0.0), (6, None, 10.0), (7, -1, 0.0), (8, -1, 10.0)],
        "i int, a long, r double",
    )
    got = [r[0] for r in df.orderBy("i").select(clean.event_frequency(F.col("a"), F.col("r"))).collect()]
    assert got == [33.33, 3.12, 100.0, 100.0, None, None, None, -10.0]


def test_age_range(spark):
    df = spark.createDataFrame(
        [(1, "18 Years", "65 Years"), (2, "N/A", "65 Years"), (3, None, ""), (4, " nan ", "None"), (5, "6 Months ", None)],
        "i int, lo string, hi string",
    )
    got = [r[0] for r in df.orderBy("i").select(clean.age_range("lo", "hi")).collect()]
    assert got == ["18 Years - 65 Years", "65 Years", None, None, "6 Months"]


def test_organ_system_and_vote(spark):
    names = ["Abdominal Pain", "Back Pain", "Chest Pain", "Adrenal Insufficiency", "Fall"]
    named = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    assert [r.organ_system for r in extract.with_organ_system(named, "n").orderBy("i").collect()] == [
        "Gastrointestinal", "Musculoskeletal", "General/Constitutional", "Renal/Urinary", None,
    ]
    lists = spark.createDataFrame(
        [("a", "Rash; Nausea"), ("b", "Rash; Nausea; Vomiting"), ("c", "Fall"), ("d", "")],
        "study_id string, names string",
    )
    votes = extract.primary_organ_by_group(lists, "study_id", "names")
    got = dict(lists.join(votes, "study_id", "left").select("study_id", "primary_toxic_organ_system").collect())
    assert got == {"a": "Skin/Subcutaneous", "b": "Gastrointestinal", "c": None, "d": None}


def test_study_event_summaries(spark):
    # Made-up event rows for two studies; study "s2" has no usable grade.
    events = spark.createDataFrame(
        [
            ("s1", "Nausea", "3", 1, "10", "Yes", 1),
            ("s1", "nausea ", "1", 5, "10", "no", 2),
            ("s1", "Rash", "1", 5, "10", "y", 3),
            ("s1", None, None, 0, "0", None, 4),
            ("s2", "Fatigue", "Grade 3", 2, "x", "serious", 5),
        ],
        "study_id string, adverse_event_name string, severity string, num_affected long, num_at_risk string,"
        " serious string, _ord long",
    )
    rows = ae.event_rows(events)
    stats = {r.study_id: r for r in ae.study_grade_stats(rows).collect()}
    assert json.loads(stats["s1"].severity_grades) == {"grade_1": 2, "grade_3": 1}
    assert stats["s1"].has_high_grade is True and stats["s1"].serious_ae_count == 2
    assert stats["s2"].severity_grades is None and stats["s2"].has_high_grade is None
    assert stats["s2"].serious_ae_count == 1
    names = {r.study_id: (r.adverse_event_names, r.ae_count) for r in ae.study_event_names(rows).collect()}
    assert names == {"s1": ("Nausea; Rash", 2), "s2": ("Fatigue", 1)}
    top = {r.study_id: r.ae_frequency_data for r in ae.study_top_events(rows).collect()}
    assert json.loads(top["s1"]) == [
        {"name": "Nausea", "frequency_pct": 50.0, "grade": 1},
        {"name": "Rash", "frequency_pct": 50.0, "grade": 1},
        {"name": "Nausea", "frequency_pct": 10.0, "grade": 3},
    ]
    assert "s2" not in top


def test_publication_fallback(spark):
    rel = spark.createDataFrame(
        [("s1", "PubMed", "111", 1), ("s1", "PubMed", "112", 2), ("s2", "related", "221", 3), ("s3", "pubmed", None, 4)],
        "study_id string, relation_type string, related_id string, _ord long",
    )
    got = dict(st.study_publications(rel).collect())
    assert got == {"s1": "111", "s3": None}
    # No publication type anywhere: every row counts as one.
    none = rel.withColumn("relation_type", F.lit("related"))
    assert dict(st.study_publications(none).collect()) == {"s1": "111", "s2": "221", "s3": None}


def test_dose_range(spark):
    df = spark.createDataFrame(
        [("a", 5.0), ("a", 200.0), ("b", 5.0), ("b", 5.0), ("c", 0.0), ("c", 0.0), ("d", 0.0), ("d", 5.0),
         ("e", 0.25), ("f", None)],
        "drug_name string, dose_amount double",
    )
    got = dict(df.groupBy("drug_name").agg(dr.dose_range(F.col("dose_amount"))).collect())
    assert got == {"a": "5.0 - 200.0", "b": "5.0", "c": None, "d": "0.0 - 5.0", "e": "0.2", "f": None}


def test_each_event_name_is_cleaned_and_classed_once(spark, monkeypatch):
    # Made-up events: 600 rows with six spellings, one of them a list of two names.
    spellings = [" nausea", "NAUSEA", "rash; vomiting", "headache", "nan", None]
    rows = [(f"S{i % 7}", spellings[(i * i + i // 7) % 6], "2", "1", "10", "yes", i) for i in range(600)]
    events = spark.createDataFrame(rows, "study_id string, adverse_event_name string, severity string, num_affected string, num_at_risk string, serious string, _ord long")
    staged = []

    def watched(df):
        table = stage_table(df)
        staged.append((df._jdf.queryExecution().optimizedPlan().toString(), table.count()))
        return table

    monkeypatch.setattr(ae, "stage_table", watched)
    profile = ae.study_event_profile(events, with_organ=True, rows=ae.staged_event_rows(events))
    organ = vocab.ORGAN_SYSTEM_KEYWORDS[0][0]
    for rule in ("initcap", organ):
        assert [n for plan, n in staged if rule in plan] and all(n <= len(spellings) for plan, n in staged if rule in plan)
        assert rule not in profile._jdf.queryExecution().optimizedPlan().toString()

    names = ae.study_event_names(ae.event_rows(events))
    voted = names.join(extract.primary_organ_by_group(names, "study_id", "adverse_event_names"), "study_id", "left")
    assert rows_of(profile, *voted.columns) == rows_of(voted)
