"""Drifting exports: alias column names, absent optional columns, missing
row order and empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rxledger.operators import drugs as dr
from rxledger.plans import reports, study_jobs, trials
from rxledger.operators import adverse_events as ae
from rxledger.sources.sinks import NotATableError, write_parquet
from rxledger.sources.tables import TABLES, MissingTableError, conform, load_tables, read_raw, read_table
from rxledger.streaming.sources import for_each_load


def test_aliases_resolve_to_logical_names(spark):
    raw = spark.createDataFrame(
        [("NCT1", " aspirin ", "yes", 1.0, "DB00001", 7)],
        "study_id string, name string, pmda_approved string, EMA_APPROVED double, drugbank string, _ord long",
    )
    drugs = conform(raw, TABLES["drugs"])
    assert drugs.columns == [f.name for f in TABLES["drugs"]] + ["_ord"]
    row = dr.clean_drug_identity(drugs).first()
    assert (row.drug_name, row.pmda_approved, row.ema_approved, row.drugbank_id_clean) == ("Aspirin", True, True, "DB00001")
    assert row.fda_approved is False and row.rx_normalized_name is None


def test_first_present_alias_wins(spark):
    raw = spark.createDataFrame([("s", "Headache", "Nausea", 1)], "study_id string, term string, ae_name string, _ord long")
    assert conform(raw, TABLES["adverse_events"]).first().adverse_event_name == "Nausea"


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(MissingTableError):
        read_raw(spark, scratch, "studies")


def test_empty_tables_give_empty_results(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    for name in ("studies", "drugs", "conditions", "disposition", "relations", "adverse_events"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    enriched = trials.enrich_trials(load_tables(spark, scratch))
    assert enriched.count() == 0
    assert dr.drug_rollup(enriched).count() == 0


def test_null_study_ids_never_join(spark, data_root):
    tables = load_tables(spark, f"{data_root}/odd")
    enriched = trials.enrich_trials(tables)
    orphans = enriched.filter(F.col("study_id").isNull())
    assert orphans.filter(F.col("trial_phase").isNotNull() | F.col("adverse_event_names").isNotNull()).count() == 0


def test_shards_with_different_columns_are_read_whole(spark, scratch):
    path = f"{scratch}/conditions.parquet"
    spark.createDataFrame([("s1", "b"), ("s1", "a")], "study_id string, condition_name string").coalesce(1).write.parquet(path)
    later = spark.createDataFrame([("s1", "c", "D1")], "study_id string, condition_name string, condition_mesh_id string")
    later.coalesce(1).write.mode("append").parquet(path)
    rows = conform(read_raw(spark, scratch, "conditions"), TABLES["conditions"]).collect()
    assert {row.condition_name for row in rows} == {"a", "b", "c"} and len({row._ord for row in rows}) == 3
    assert [row.condition_mesh_id for row in rows if row.condition_name == "c"] == ["D1"]


def test_interrupted_write_is_replaced_and_foreign_folder_kept(spark, scratch):
    bad = spark.range(3).select(F.raise_error(F.lit("stopped")).alias("x"))
    with pytest.raises(Exception, match="stopped"):
        write_parquet(bad, f"{scratch}/out")
    os.makedirs(f"{scratch}/out/_temporary", exist_ok=True)
    write_parquet(spark.range(3), f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == 3
    os.makedirs(f"{scratch}/foreign/data")
    with pytest.raises(NotATableError):
        write_parquet(spark.range(3), f"{scratch}/foreign")


def test_odd_numbers_in_events(spark):
    rows = [("s", "Rash", "3\n", 1), ("s", "Rash", "99999999999", 2), ("s", "Rash", "2.5", 3)]
    events = conform(spark.createDataFrame(rows, "study_id string, adverse_event_name string, severity string, _ord long"), TABLES["adverse_events"])
    found = ae.study_grade_stats(ae.event_rows(events)).first()
    assert found.severity_grades == '{"grade_2":1,"grade_99999999999":1}' and found.has_high_grade


def test_stopped_write_leaves_the_old_table(spark, scratch):
    write_parquet(spark.range(4), f"{scratch}/table")
    with pytest.raises(Exception, match="stopped"):
        write_parquet(spark.range(3).select(F.raise_error(F.lit("stopped")).alias("id")), f"{scratch}/table")
    assert spark.read.parquet(f"{scratch}/table").count() == 4
    write_parquet(spark.read.parquet(f"{scratch}/table").filter("id > 0"), f"{scratch}/table")
    assert spark.read.parquet(f"{scratch}/table").count() == 3


def write_drifted_shards(spark, folder):
    """Made-up shards of three tables that name and type their columns differently."""
    shards = {
        "studies": [
            ("_ord long, study_id string, enrollment string, start_year int", [(1, "s1", "1,200", 2001), (2, "s2", "45.0", None)]),
            ("_ord long, study_id string, enrollment_count double, start_year string", [(3, "s3", 12345678.5, "2003"), (4, "s4", None, "2004")]),
            ("_ord long, study_id string, title string", [(5, "s5", "Five")]),
        ],
        "conditions": [
            ("_ord long, study_id string, condition_name string", [(1, "s1", "Pain")]),
            ("_ord long, study_id string, condition string, condition_mesh_id long", [(2, "s1", "Gout", 7)]),
        ],
        "adverse_events": [
            ("_ord long, study_id string, adverse_event_name string, num_affected long, serious string", [(1, "s1", "Rash", 2, "yes")]),
            ("_ord long, study_id string, term string, num_affected string, is_serious boolean", [(2, "s1", "Nausea", "3", True)]),
        ],
    }
    for name, parts in shards.items():
        for schema, rows in parts:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_shards_with_other_names_and_types_lose_no_value(spark, scratch):
    write_drifted_shards(spark, scratch)
    studies = {r._ord: (r.study_id, r.sample_size, r.start_year, r.title) for r in study_jobs.study_versions_with_sizes(spark, scratch).collect()}
    assert studies == {1: ("s1", None, 2001, None), 2: ("s2", 45.0, None, None), 3: ("s3", 12345678.5, 2003, None), 4: ("s4", None, 2004, None), 5: ("s5", None, None, "Five")}
    found = study_jobs.study_conditions(spark, scratch).first()
    assert found.disease_indications == "Pain; Gout"
    profile = {r.column_name: r for r in reports.ingest_profile_tables(spark, scratch, f"{scratch}/out", names=("studies", "conditions")).collect()}
    assert profile["condition_name"].distinct_count == 2 and profile["enrollment"].null_pct == 40.0 and profile["enrollment"].distinct_count == 3


def test_drifted_shards_arrive_whole_as_a_stream(spark, scratch):
    write_drifted_shards(spark, scratch)
    flags = {r._ord: (r.adverse_event_name, r.is_serious) for r in ae.event_rows(read_table(spark, scratch, "adverse_events")).collect()}
    assert flags == {1: ("Rash", True), 2: ("Nausea", True)}
    loaded = []
    for_each_load(spark, scratch, "adverse_events", lambda rows, _: loaded.extend(rows.collect()), f"{scratch}/ckpt")
    assert sorted((r._ord, r.adverse_event_name, r.num_affected) for r in loaded) == [(1, "Rash", "2"), (2, "Nausea", "3")]
