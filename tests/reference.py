"""Runs a job and its reference SQL over the same tables and compares them."""

from __future__ import annotations

import datetime as dt
import inspect
import math

import duckdb

from rxledger.plans import analytics, distributions, drug_table, evidence, reports, study_jobs, timelines, versions
from rxledger.plans.sql import reference_sql
from rxledger.sources.tables import ALL_TABLES
from rxledger.streaming import alerts, corrections, events, monthly, studies

JOB_MODULES = (study_jobs, drug_table, evidence, reports, analytics, distributions, timelines, versions, alerts, corrections, events, monthly, studies)


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def run_job(spark, name, root, scratch):
    fn = job(name)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "out" in params:
        kwargs["out"] = f"{scratch}/{name}"
    if "table" in params:
        kwargs["table"] = f"{scratch}/{name}"
    return fn(spark, root, **kwargs)


def run_sql(name, root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*ALL_TABLES, "event_reviews"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def compare(spark_df, sql_cols, sql_rows, rel=1e-9):
    """Differences between the two results (empty when they agree)."""
    problems = []
    if list(spark_df.columns) != list(sql_cols):
        problems.append(f"columns differ: {spark_df.columns} vs {sql_cols}")
        return problems
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    problems.append(f"{a} vs {b}")
                    break
            elif x != y:
                problems.append(f"{a} vs {b}")
                break
        if len(problems) > 5:
            break
    return problems
