"""Jobs over a registry of a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rxledger.operators import quality as qa
from rxledger.plans import distributions, dosing, drug_table, gaps, models, reports, search, study_jobs, timelines

TABLES = {
    "studies": (
        "study_id string, phase string, status string, minimum_age string, gender string, enrollment string, start_year int, title string, last_update timestamp_ntz",
        [
            ("NCT1", "PHASE2", "COMPLETED", "18 Years", "ALL", "100", 2010, "One", None),
            ("NCT2", "PHASE3", "TERMINATED", None, "FEMALE", "50", 2012, "Two", None),
        ],
    ),
    "drugs": (
        "study_id string, drug_name string, rx_norm_name string, fda_approved boolean, drug_moa_id string",
        [
            ("NCT1", " aspirin ", None, True, None),
            ("NCT2", "ASPIRIN", "aspirin", False, "M1"),
            ("NCT2", "ibuprofen", None, None, None),
            ("NCT9", "placebo", None, None, None),
            ("NCT9", "zinc", None, None, None),
        ],
    ),
    "conditions": (
        "study_id string, condition_name string, condition_mesh_id string",
        [("NCT1", "Pain", "D1"), ("NCT1", "Pain", "D1"), ("NCT1", "Fever", None), ("NCT1", None, None), ("NCT2", "Gout", "D2")],
    ),
    "disposition": (
        "study_id string, intervention_name string, intervention_type string, group_type string",
        [
            ("NCT1", "Aspirin 100 mg oral daily", "DRUG", None),
            ("NCT1", "Sham", "DEVICE", None),
            ("NCT2", "Ibuprofen 200 mg iv", "drug", None),
            ("NCT2", "Aspirin 50 mg", "Drug", None),
        ],
    ),
    "relations": ("study_id string, relation_type string, related_id string", [("NCT1", "PubMed", "111"), ("NCT2", "related", "222")]),
    "adverse_events": (
        "study_id string, adverse_event_name string, severity string, num_affected long, num_at_risk string, serious string, posted_at timestamp_ntz",
        [
            ("NCT1", "nausea", "3", 3, "10", "yes", None),
            ("NCT1", "VOMITING", "1", 1, "10", "no", None),
            ("NCT2", "headache", "2", 5, "10", None, None),
        ],
    ),
    "arm_doses": (
        "study_id string, arm_name string, drug_name string, dose_amount double, dose_unit string, num_treated long, num_dlt long",
        [
            ("NCT1", "low", "aspirin", 10.0, " MG ", 10, 1),
            ("NCT1", "low", "aspirin", 10.0, " MG ", 10, 1),
            ("NCT2", "mid", "Aspirin", 20.0, "mg", 10, 0),
            ("NCT2", "high", "Aspirin", 30.0, "mg", 10, 6),
            ("NCT2", "bad", "Aspirin", 40.0, "mg", 3, 4),
        ],
    ),
}


def write_tables(spark, folder, without=()):
    for name, (schema, rows) in TABLES.items():
        numbered = [(*row, k) for k, row in enumerate(rows, 1)]
        df = spark.createDataFrame(numbered, f"{schema}, _ord long").drop(*without)
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("registry")))


def test_drug_trial_rows(spark, root):
    flat = {r._ord: r for r in study_jobs.flatten_trials(spark, root).collect()}
    assert len(flat) == 5 and flat[5].title is None
    first = flat[1]
    assert (first.title, first.disease_indications, first.intervention_descriptions, first.num_drug_arms, first.pmid_or_doi) == (
        "One", "Pain; Fever", "Aspirin 100 mg oral daily", 1, "111",
    )
    events = {r._ord: r for r in study_jobs.study_event_profile(spark, root).collect()}
    assert (events[1].adverse_event_names, events[1].ae_count, events[1].serious_ae_count, events[1].has_high_grade) == ("Nausea; Vomiting", 2, 1, True)
    doses = {r._ord: (r.dose_amount, r.dose_unit, r.is_combination) for r in study_jobs.clean_dosage(spark, root).collect()}
    assert doses[1] == (100.0, "mg", False) and doses[2] == (200.0, "mg", True) and doses[5] == (None, None, False)
    toxicity = {r._ord: (r.primary_toxic_organ_system, r.source_type) for r in study_jobs.derive_toxicity_profile(spark, root).collect()}
    assert toxicity[1] == ("Gastrointestinal", "literature_linked") and toxicity[3] == ("Nervous System", "registry_only")


def test_organ_systems(spark, root):
    organs = {r.ae_name_clean: r.organ_system for r in study_jobs.classify_organ_system(spark, root).collect()}
    assert organs == {"Nausea": "Gastrointestinal", "Vomiting": "Gastrointestinal", "Headache": "Nervous System"}
    primary = {r.study_id: r.primary_toxic_organ_system for r in study_jobs.primary_organ_system(spark, root).collect()}
    assert primary == {"NCT1": "Gastrointestinal", "NCT2": "Nervous System"}
    learned = {r.event_name: (r.organ_system, r.organ_source) for r in models.event_organ_classifier(spark, root).collect()}
    assert learned == {name: (organ, "rule") for name, organ in organs.items()}


def test_organ_classifier_reads_the_event_rows_once(spark, scratch):
    events = [("nausea", 1), ("NAUSEA ", 2), ("headache", 3), (None, 4)]
    spark.createDataFrame(events, "adverse_event_name string, _ord long").write.parquet(f"{scratch}/adverse_events.parquet")
    learned = models.event_organ_classifier(spark, scratch)
    assert {r.event_name: r.event_rows for r in learned.collect()} == {"Nausea": 2, "Headache": 1}
    assert not [file for file in learned.inputFiles() if "adverse_events" in file]


def test_serious_model_trains_on_rows_written_once(spark, scratch, monkeypatch):
    write_tables(spark, scratch)
    reviews = [(1, True), (2, False), (3, None)]
    spark.createDataFrame(reviews, "event_ord long, confirmed_serious boolean").write.parquet(f"{scratch}/event_reviews.parquet")
    pipeline, seen = models.serious_pipeline(), []

    class Watched:
        def fit(self, rows):
            seen.append(rows)
            return pipeline.fit(rows)

    monkeypatch.setattr(models, "serious_pipeline", Watched)
    assert models.serious_event_model(spark, scratch).count() == 3
    assert [rows.count() for rows in seen] == [2]
    assert not [file for file in seen[0].inputFiles() if "adverse_events" in file]


def test_drug_rollup(spark, root):
    aspirin = drug_table.drug_rollup(spark, root).filter("drug_name = 'Aspirin'").first()
    assert (aspirin.num_trials, aspirin.total_sample_size, aspirin.trial_phases, aspirin.nct_ids) == (2, 150.0, "II; III", "NCT1; NCT2")
    assert (aspirin.disease_indications, aspirin.dose_range, aspirin.fda_approved, aspirin.completeness_score) == ("Pain; Fever; Gout", "100.0 - 200.0", True, 8)
    firsts = drug_table.drug_first_values(spark, root).filter("drug_name = 'Aspirin'").first()
    assert (firsts.rx_normalized_name, firsts.drug_moa_id, firsts.age_range, firsts.has_dlt) == ("aspirin", "M1", "18 Years", None)
    lists = drug_table.drug_value_lists(spark, root).filter("drug_name = 'Aspirin'").first()
    assert lists.disease_indications == "Pain; Fever; Gout"
    modal = {r.drug_name: r.primary_toxic_organ_system for r in drug_table.drug_modal_organ(spark, root).collect()}
    assert modal == {"Aspirin": "Gastrointestinal", "Ibuprofen": "Nervous System", "Zinc": None}
    assert {tuple(r) for r in drug_table.completeness_score(spark, root).collect()} == {("Aspirin", 8), ("Ibuprofen", 8), ("Zinc", 2)}


def test_ranking_and_gold_table(spark, root, scratch):
    ranked = ["Aspirin", "Ibuprofen", "Zinc"]
    assert [r.drug_name for r in drug_table.rank_drugs(spark, root).collect()] == ranked
    top = drug_table.top_drugs(spark, root, 2)
    assert [r.drug_name for r in top.collect()] == ranked[:2] and "completeness_score" not in top.columns
    gold = drug_table.gold_drug_table(spark, root, f"{scratch}/gold").collect()
    assert [(r.gold_rank, r.drug_name, r.completeness_score) for r in gold] == [(1, "Aspirin", 8), (2, "Ibuprofen", 8), (3, "Zinc", 2)]
    issues = reports.validate_and_export(spark, root, f"{scratch}/export").first()
    assert issues == reports.validate_gold(spark, root).first()
    assert (issues.duplicate_names, issues.null_names, issues.rows_checked, issues.lowest_score) == (0, 0, 3, 2)
    read = lambda name: [r.drug_name for r in spark.read.option("header", True).csv(f"{scratch}/export/{name}").collect()]
    assert read("sample") == ranked and read("dose_sample") == ranked[:2]


def test_best_row_of_a_repeated_name_stays(spark):
    rows = [("A", 2, 5.0, 1, 3), ("A", 1, 2e6, 9, 8), (None, 3, 1.0, 1, 1)]
    gold = spark.createDataFrame(rows, "drug_name string, gold_rank int, total_sample_size double, num_trials long, completeness_score int")
    kept, issues = qa.validate_gold(gold)
    assert [r.gold_rank for r in kept.collect()] == [1]
    assert issues.select("duplicate_names", "null_names", "enrollment_outliers").first() == (1, 1, 1)


def test_coverage(spark, root):
    report = {r.column: r for r in reports.coverage_report(spark, root).collect()}
    assert (report["trial_phases"].filled, report["trial_phases"].coverage_pct, report["trial_phases"].source, report["trial_phases"].band) == (2, 66.7, "studies", "good")
    assert (report["has_dlt"].filled, report["has_dlt"].phase, report["has_dlt"].band) == (0, "Phase 2", "low")
    assert reports.coverage_summary(spark, root).first().phase2_columns == 5
    toxicity = {r.column: (r.filled, r.fill_pct) for r in reports.toxicity_coverage(spark, root).collect()}
    assert toxicity["primary_toxic_organ_system"] == (3, 75.0) and toxicity["pmid_or_doi"] == (1, 25.0)
    stages = {r.stage: (r.rows, r.distinct_drugs, r.distinct_studies, r.rows_dropped) for r in reports.stage_metrics(spark, root).collect()}
    assert stages["clean_drug_identity"] == (4, 3, 3, 1) and stages["enrich_trials"] == (4, 3, 3, 0)


def test_rows_through_the_stages(spark, root):
    found = {(r.stage, r.table_name): (r.rows_in, r.rows_dropped, r.rows_out) for r in reports.stage_row_counts(spark, root, n=2).collect()}
    assert found == {
        ("flatten", "main"): (5, 0, 5), ("flatten", "studies"): (2, 0, 5), ("flatten", "conditions"): (5, 0, 5),
        ("flatten", "disposition"): (4, 0, 5), ("flatten", "relations"): (2, 0, 5), ("identity", "main"): (5, 1, 4),
        ("trial", "main"): (4, 0, 4), ("event", "main"): (4, 0, 4), ("event", "adverse_events"): (3, 0, 4),
        ("cohort", "main"): (4, 0, 4), ("cohort", "studies"): (2, 0, 4), ("dosage", "main"): (4, 0, 4), ("toxicity", "main"): (4, 0, 4),
        ("rollup", "main"): (4, 0, 3), ("select", "main"): (3, 1, 2), ("export", "main"): (2, 0, 2),
    }


def test_rows_that_meet_no_drug_are_counted(spark, scratch):
    # Made-up tables: study s2 has only a placebo, s3 no drug at all, s1 two versions.
    tables = {
        "drugs": ("study_id string, drug_name string", [("s1", "zinc"), ("s2", "placebo"), (None, "iron")]),
        "studies": ("study_id string", [("s1",), ("s1",), ("s2",), ("s3",)]),
        **{name: ("study_id string", [("s1",), ("s2",), ("s3",), (None,)]) for name in ("conditions", "disposition", "relations", "adverse_events")},
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame([(*row, k) for k, row in enumerate(rows)], f"{schema}, _ord long").write.parquet(f"{scratch}/{name}.parquet")
    found = {(r.stage, r.table_name): (r.rows_in, r.rows_dropped, r.rows_out) for r in reports.stage_row_counts(spark, scratch).collect() if r.table_name != "main"}
    assert found == {
        ("flatten", "studies"): (4, 2, 3), ("flatten", "conditions"): (4, 2, 3), ("flatten", "disposition"): (4, 2, 3),
        ("flatten", "relations"): (4, 2, 3), ("event", "adverse_events"): (4, 3, 2), ("cohort", "studies"): (4, 3, 2),
    }


def test_distributions(spark, root):
    rates = {(r.stage, r.field): (r.filled, r.total, r.pct) for r in distributions.enrichment_fill_rates(spark, root).collect()}
    assert len(rates) == 19
    assert rates["trial", "nct_id"] == (4, 4, 100.0) and rates["cohort", "age_range"] == (1, 4, 25.0)
    assert rates["dosage", "is_combination"] == (2, 4, 50.0) and rates["toxicity", "has_high_grade"] == (1, 4, 25.0)
    assert rates["event", "is_serious"] == (1, 3, 33.3) and rates["event", "adverse_event_names"] == (3, 4, 75.0)
    derived = {tuple(r) for r in distributions.derived_value_distributions(spark, root).collect()}
    organs = {("primary_toxic_organ_system", "Gastrointestinal", 1), ("primary_toxic_organ_system", "Nervous System", 2)}
    assert derived == organs | {("completeness_score", "2", 1), ("completeness_score", "8", 2)}


def test_dose_toxicity(spark, root):
    got = sorted(tuple(r) for r in dosing.drug_dose_toxicity(spark, root).collect())
    assert got == [
        ("Aspirin", "mg", 10.0, 1, 10, 1, 0.05, False),
        ("Aspirin", "mg", 20.0, 1, 10, 0, 0.05, True),
        ("Aspirin", "mg", 30.0, 1, 10, 6, 0.6, False),
    ]


def test_study_documents(spark, root, scratch):
    found = {r.study_id: r for r in search.study_documents(spark, root, scratch).collect()}
    one = found["NCT1"].asDict(recursive=True)
    assert set(found) == {"NCT1", "NCT2"} and found["NCT2"].publications == []
    assert one == {
        "study_id": "NCT1", "title": "One", "trial_phase": "II", "current_status": "Completed", "drugs": ["Aspirin"], "publications": ["111"],
        "conditions": [{"name": "Pain", "mesh_id": "D1"}, {"name": "Fever", "mesh_id": None}],
        "interventions": [
            {"name": "Aspirin 100 mg oral daily", "type": "DRUG", "group_type": None}, {"name": "Sham", "type": "DEVICE", "group_type": None},
        ],
    }


def test_absent_columns_differ_from_empty_ones(spark, scratch):
    root = write_tables(spark, scratch, without=("intervention_type", "serious"))
    arms = {r.study_id: r.num_drug_arms for r in study_jobs.combination_flag(spark, root).collect()}
    assert arms == {"NCT1": 2, "NCT2": 2, "NCT9": None}
    assert {r.is_serious for r in study_jobs.serious_flag(spark, root).collect()} == {None}
    assert {r.serious_ae_count for r in study_jobs.study_serious_count(spark, root).collect()} == {None}


def test_undeclared_columns_reach_the_raw_tables(spark, root, scratch):
    source = write_tables(spark, f"{scratch}/in")
    spark.read.parquet(f"{root}/conditions.parquet").selectExpr("*", "'x' AS site").write.mode("overwrite").parquet(f"{source}/conditions.parquet")
    profile = reports.ingest_profile_tables(spark, source, f"{scratch}/out", names=("conditions",))
    assert profile.filter("column_name = 'site'").select("row_count", "distinct_count", "sample_value").first() == (5, 1, "x")


def test_untested_uses_and_missing_ages(spark, scratch):
    # Made-up tables. Ade and Bex share a mechanism; Cid's is unknown.
    tables = {
        "drugs": ("study_id string, drug_name string, drug_moa_id string", [("s1", "ade", "M1"), ("s2", " BEX", "M1"), ("s3", "bex", None), ("s2", "cid", "M9"), ("s4", "bex", "M1")]),
        "drug_moa": ("drug_moa_id string, moa_name string", [("M1", "one")]),
        "conditions": ("study_id string, condition_name string", [("s1", "Gout"), ("s2", "Pain "), ("s3", "pain"), ("s4", "Flu"), ("s2", "gout")]),
        "studies": (
            "study_id string, phase string, status string, minimum_age string, maximum_age string, gender string, last_update timestamp",
            [
                ("s1", "PHASE2", "RECRUITING", "18 Years", "N/A", "ALL", dt.datetime(2020, 1, 5)),
                ("s2", "PHASE3", "RECRUITING", "6 Months", "10 years", "FEMALE", dt.datetime(2020, 1, 31)),
                ("s3", "PHASE3", "COMPLETED", None, None, None, dt.datetime(2020, 3, 1)),
                ("s4", "PHASE1", "RECRUITING", "old", None, None, dt.datetime(2020, 3, 2)),
                ("s1", "PHASE2", "COMPLETED", None, None, None, dt.datetime(2019, 12, 1)),
            ],
        ),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame([(*row, k) for k, row in enumerate(rows)], f"{schema}, _ord long").write.parquet(f"{scratch}/{name}.parquet")
    assert [(*r,) for r in gaps.repurposing_candidates(spark, scratch).collect()] == [("Ade", "pain", 1, 2)]
    found = sorted((*r,) for r in gaps.trial_eligibility_gaps(spark, scratch).collect())
    assert found == [
        ("flu", "Female", 0, 100), ("flu", "Male", 0, 100), ("gout", "Female", 11, 17), ("gout", "Male", 0, 17), ("pain", "Female", 11, 100), ("pain", "Male", 0, 100),
    ]
    months = sorted((f"{r.month_start:%Y-%m}", r.current_status, r.num_studies) for r in timelines.registry_status_by_month(spark, scratch).collect())
    assert months == [
        ("2019-12", "Completed", 1), ("2020-01", "Recruiting", 2), ("2020-02", "Recruiting", 2), ("2020-03", "Completed", 1), ("2020-03", "Recruiting", 3),
    ]
