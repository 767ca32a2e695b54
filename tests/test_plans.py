"""Physical plans stay in the JVM, never pair every row with every row, and
read only the columns a job needs."""

from __future__ import annotations

import re

import pytest

from rxledger.plans import analytics, drug_table, reports, study_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")

JOBS = {
    "drug_trial_count": drug_table.drug_trial_count,
    "drug_any_flags": drug_table.drug_any_flags,
    "drug_dose_range": drug_table.drug_dose_range,
    "source_type": study_jobs.source_type,
    "study_event_names": study_jobs.study_event_names,
    "study_top_events": study_jobs.study_top_events,
    "clean_trial_info": study_jobs.clean_trial_info,
    "drug_event_signal": analytics.drug_event_signal,
    "drug_cotrial_pairs": analytics.drug_cotrial_pairs,
    "start_year_trend": analytics.start_year_trend,
    "study_link_metrics": reports.study_link_metrics,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cross_product(spark, data_root, name):
    plan = _plan(JOBS[name](spark, f"{data_root}/sf0.001"))
    assert not [node for node in FORBIDDEN if node in plan]


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(drug_table.drug_trial_count(spark, f"{data_root}/sf0.001"))
    assert re.findall(r"ReadSchema: struct<[^>]*>", plan) == ["ReadSchema: struct<study_id:string,drug_name:string>"]
    trend = _plan(analytics.start_year_trend(spark, f"{data_root}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", trend)
    assert schemas and all("brief_summary" not in s and "title" not in s for s in schemas)


def test_top_events_limit_runs_before_the_shuffle(spark, data_root):
    df = study_jobs.study_top_events(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "WindowGroupLimit" in _plan(df)
