"""Streaming jobs over shards that land in two waves, with a restart between."""

from __future__ import annotations

import datetime as dt

from rxledger.operators import versions as ver
from rxledger.streaming.alerts import read_alerts, run_signal_alerts
from rxledger.streaming.corrections import run_corrections
from rxledger.streaming.events import read_ingested, run_event_ingest
from rxledger.streaming.monthly import run_monthly_counts
from rxledger.streaming.studies import run_study_upsert

EVENT_SCHEMA = (
    "study_id string, adverse_event_name string, meddra_id string, severity string, num_affected long,"
    " num_at_risk string, serious string, posted_at timestamp, _ord long"
)
STUDY_SCHEMA = (
    "study_id string, phase string, status string, minimum_age string, maximum_age string, gender string,"
    " enrollment string, start_year int, title string, brief_summary string, study_type string,"
    " sponsor_type string, last_update timestamp, _ord long"
)


def _ts(y, m, d):
    return dt.datetime(y, m, d, 12, 0, tzinfo=dt.timezone.utc)


def _write_shard(spark, rows, schema, folder, name, shard):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}_{shard}")
    # Move the single part file into the table folder as a new shard.
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(f"{folder}/_tmp_{name}_{shard}")
    fs = src.getFileSystem(conf)
    part = [s.getPath() for s in fs.listStatus(src) if s.getPath().getName().endswith(".parquet")][0]
    dst = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet/shard-{shard:03d}.parquet")
    fs.mkdirs(dst.getParent())
    fs.rename(part, dst)


# Made-up adverse-event rows: a repeat within the first wave, a repeat arriving
# in the second wave, bad rows of each kind and a late row for an old month.
WAVE_1 = [
    ("s1", "Nausea", "m1", "2", 3, "10", "yes", _ts(2020, 1, 5), 1),
    ("s1", "Nausea", "m1", "2", 3, "10", "yes", _ts(2020, 1, 5), 2),
    (None, "Rash", None, "1", 1, "10", "no", _ts(2020, 1, 6), 3),
    ("s2", "  ", None, "1", 1, "10", "no", _ts(2020, 2, 1), 4),
    ("s2", "Rash", None, None, -1, "10", "Y", _ts(2020, 2, 2), 5),
    ("s2", "Fatigue", None, None, None, None, None, _ts(2020, 2, 3), 6),
]
WAVE_2 = [
    ("s1", "Nausea", "m1", "2", 3, "10", "yes", _ts(2020, 1, 5), 7),
    ("s3", "Headache", None, "3", 4, "8", "serious", _ts(2020, 3, 1), 8),
    ("s3", "Headache", None, "3", 4, "8", "serious", _ts(2019, 12, 31), 9),
]


def test_event_ingest_restarts_without_loss_or_repeats(spark, scratch):
    tables, out = f"{scratch}/tables", f"{scratch}/out"
    _write_shard(spark, WAVE_1, EVENT_SCHEMA, tables, "adverse_events", 1)
    run_event_ingest(spark, tables, f"{out}/events", f"{out}/quarantine", f"{out}/ckpt", max_files_per_trigger=1)
    first = sorted(r._ord for r in read_ingested(spark, f"{out}/events").collect())
    assert first == [1, 6]
    _write_shard(spark, WAVE_2, EVENT_SCHEMA, tables, "adverse_events", 2)
    run_event_ingest(spark, tables, f"{out}/events", f"{out}/quarantine", f"{out}/ckpt", max_files_per_trigger=1)
    # Running again with nothing new changes nothing.
    run_event_ingest(spark, tables, f"{out}/events", f"{out}/quarantine", f"{out}/ckpt", max_files_per_trigger=1)
    final = sorted(r._ord for r in read_ingested(spark, f"{out}/events").collect())
    assert final == [1, 6, 8, 9]
    reasons = sorted((r._ord, r._reason) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == [(3, "missing study_id"), (4, "blank adverse_event_name"), (5, "negative num_affected")]


def test_monthly_counts_take_late_rows(spark, scratch):
    tables, out = f"{scratch}/tables", f"{scratch}/out"
    _write_shard(spark, WAVE_1, EVENT_SCHEMA, tables, "adverse_events", 1)
    run_monthly_counts(spark, tables, f"{out}/counts", f"{out}/ckpt", max_files_per_trigger=1)
    _write_shard(spark, WAVE_2, EVENT_SCHEMA, tables, "adverse_events", 2)
    run_monthly_counts(spark, tables, f"{out}/counts", f"{out}/ckpt", max_files_per_trigger=1)
    got = sorted(
        (r.month_start.strftime("%Y-%m"), r.event_rows, r.serious_rows, r.affected_total)
        for r in spark.read.parquet(f"{out}/counts").collect()
    )
    assert got == [("2019-12", 1, 1, 4), ("2020-01", 4, 3, 10), ("2020-02", 3, 1, 0), ("2020-03", 1, 1, 4)]


def _study(sid, status, when, ord_):
    return (sid, "PHASE2", status, None, None, "ALL", "100", 2020, "t", "b", "INTERVENTIONAL", "INDUSTRY", when, ord_)


def test_study_upsert_keeps_newest_version(spark, scratch):
    tables, out = f"{scratch}/tables", f"{scratch}/out"
    _write_shard(
        spark,
        [_study("s1", "RECRUITING", _ts(2020, 1, 1), 1), _study("s1", "COMPLETED", _ts(2021, 1, 1), 2),
         _study("s2", "RECRUITING", _ts(2020, 1, 1), 3)],
        STUDY_SCHEMA, tables, "studies", 1,
    )
    run_study_upsert(spark, tables, f"{out}/state", f"{out}/ckpt", max_files_per_trigger=1)
    # An older version of s1 arrives late; a newer version of s2 arrives.
    _write_shard(
        spark,
        [_study("s1", "RECRUITING", _ts(2019, 6, 1), 4), _study("s2", "TERMINATED", _ts(2022, 1, 1), 5)],
        STUDY_SCHEMA, tables, "studies", 2,
    )
    run_study_upsert(spark, tables, f"{out}/state", f"{out}/ckpt", max_files_per_trigger=1)
    state = {r.study_id: (r.status, r._ord) for r in ver.read_state(spark, f"{out}/state").collect()}
    assert state == {"s1": ("COMPLETED", 2), "s2": ("TERMINATED", 5)}


def _event(study, name, ord_, serious=None, posted=None):
    return (study, name, None, None, None, None, serious, posted or _ts(2020, 1, ord_), ord_)


def test_alerts_stand_from_the_third_study_on(spark, scratch):
    tables, state, ckpt = f"{scratch}/tables", f"{scratch}/state", f"{scratch}/ckpt"
    # Made-up drugs: four studies of Aspirin, one also lists Zinc.
    drugs = [(f"s{k}", " aspirin ", k) for k in (1, 2, 3, 4)] + [("s1", "ASPIRIN", 5), ("s2", "zinc", 6), ("s9", "", 7), (None, "zinc", 8)]
    spark.createDataFrame(drugs, "study_id string, drug_name string, _ord long").write.parquet(f"{tables}/drugs.parquet")
    run = lambda: run_signal_alerts(spark, tables, state, ckpt, max_files_per_trigger=1)
    found = lambda: sorted((r.drug_name, r.event_name, r.alert_ord, r.alert_study_id) for r in read_alerts(spark, state).collect())

    _write_shard(spark, [_event("s1", "nausea", 1), _event("s1", "NAUSEA", 2), _event("s2", "Nausea ", 3), _event("s2", "rash", 4), _event(None, "nausea", 5)], EVENT_SCHEMA, tables, "adverse_events", 1)
    run()
    assert found() == []
    _write_shard(spark, [_event("s1", "nausea", 6), _event("s4", "nausea", 8, posted=_ts(2001, 1, 1)), _event("s3", "nausea", 9)], EVENT_SCHEMA, tables, "adverse_events", 2)
    run()
    assert found() == [("Aspirin", "Nausea", 8, "s4")]
    # A later shard with a smaller order number finds all places taken.
    _write_shard(spark, [_event("s3", "nausea", 7), _event("s3", "rash", 10), _event("s4", "rash", 11)], EVENT_SCHEMA, tables, "adverse_events", 3)
    run()
    run()
    assert found() == [("Aspirin", "Nausea", 8, "s4"), ("Aspirin", "Rash", 11, "s4")]


def test_corrections_match_whichever_side_comes_first(spark, scratch):
    tables, out, ckpt = f"{scratch}/tables", f"{scratch}/out", f"{scratch}/ckpt"
    reviews = lambda rows, shard: _write_shard(spark, [(k, *row) for k, row in enumerate(rows, 10 * shard)], "_ord long, event_ord long, confirmed_serious boolean", tables, "event_reviews", shard)
    run = lambda: run_corrections(spark, tables, out, ckpt, max_files_per_trigger=1)
    found = lambda: sorted((r.event_ord, r.study_id, r.reported_serious, r.confirmed_serious) for r in spark.read.parquet(out).collect())

    _write_shard(spark, [_event("s1", "a", 1, "yes"), _event("s1", "b", 2, None), _event(None, "c", 3, "no")], EVENT_SCHEMA, tables, "adverse_events", 1)
    reviews([(1, False), (2, False), (5, True), (3, None)], 1)
    run()
    assert found() == [(1, "s1", True, False)]
    _write_shard(spark, [_event("s2", "d", 5, "0"), _event("s2", "e", 6, "Y")], EVENT_SCHEMA, tables, "adverse_events", 2)
    reviews([(6, True), (99, True)], 2)
    run()
    run()
    assert found() == [(1, "s1", True, False), (5, "s2", False, True)]


def test_sinks_refuse_to_replace_foreign_folders(spark, scratch):
    import os

    import pytest

    from rxledger.sources.sinks import NotATableError, write_parquet

    foreign = os.path.join(scratch, "notes")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as fh:
        fh.write("not a table")
    with pytest.raises(NotATableError):
        write_parquet(spark.range(3), foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))
    table = os.path.join(scratch, "table")
    write_parquet(spark.range(3), table)
    write_parquet(spark.range(5), table)
    assert spark.read.parquet(table).count() == 5
