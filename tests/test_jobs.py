"""Jobs without reference SQL, checked against brute-force versions, exact
round trips or held-out accuracy on the given tables."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rxledger.functions import clean
from rxledger.operators import adverse_events as ae
from rxledger.operators import drugs as dr
from rxledger.operators import studies as st
from rxledger.operators import versions as ver
from rxledger.operators.nearest import most_similar
from rxledger.plans import analytics, approximate, dosing, drug_table, graph, incremental, models, patterns, reports, trials, versions
from rxledger.sources.tables import REGISTRY_TABLES, load_tables, read_table


def test_incremental_refresh_equals_full_build(spark, data_root, scratch):
    root = f"{data_root}/odd"
    tables = load_tables(spark, root, REGISTRY_TABLES)
    later = F.col("_ord") % 7 == 3
    incremental.build_state(spark, {n: df.filter(~later) for n, df in tables.items()}, scratch)
    incremental.refresh(spark, tables, {n: df.filter(later) for n, df in tables.items()}, scratch)
    refreshed = incremental.current_drug_table(spark, scratch)
    full = dr.drug_rollup(trials.enrich_trials(tables))
    assert refreshed.count() == full.count()
    assert refreshed.exceptAll(full.select(*refreshed.columns)).count() == 0


def test_refresh_rewrites_only_buckets_of_changed_drugs(spark, data_root, scratch):
    tables = load_tables(spark, f"{data_root}/sf0.001", REGISTRY_TABLES)
    new = F.col("_ord") == tables["disposition"].agg(F.max("_ord")).scalar()
    incremental.build_state(spark, tables | {"disposition": tables["disposition"].filter(~new)}, scratch)
    before = ver.state_bucket_paths(spark, f"{scratch}/drug_table")
    incremental.refresh(spark, tables, {"disposition": tables["disposition"].filter(new)}, scratch)
    after = ver.state_bucket_paths(spark, f"{scratch}/drug_table")
    assert set(before) == set(after) and 0 < sum(before[k] != after[k] for k in before) < len(before) / 2
    full, refreshed = dr.drug_rollup(trials.enrich_trials(tables)), incremental.current_drug_table(spark, scratch)
    assert refreshed.count() == full.count() and refreshed.exceptAll(full.select(*refreshed.columns)).count() == 0


def test_similar_drugs_match_all_pairs(spark, data_root):
    draw = np.random.default_rng(4)
    # Made-up weights: three families with features of their own, and a common feature.
    rows = [(f"d{k}", f"f{k % 3}-{x}", float(draw.integers(0, 9))) for k in range(150) for x in draw.choice(12, 5, replace=False)]
    rows += [(f"d{k}", "common", 0.5) for k in range(0, 150, 2)] + [("none", "common", 0.0)]
    found = most_similar(spark.createDataFrame(rows, "item string, feature string, weight double"), k=4, block_rows=20).collect()
    names, features = sorted({r[0] for r in rows if r[2]}), sorted({r[1] for r in rows})
    table = np.zeros((len(names), len(features)))
    for item, feature, weight in rows:
        if weight:
            table[names.index(item), features.index(feature)] = weight
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    cosine = table @ table.T
    np.fill_diagonal(cosine, -1)
    for at, name in enumerate(names):
        own = sorted((r for r in found if r.item == name), key=lambda r: r.rank)
        best = [x for x in sorted(cosine[at], reverse=True)[:4] if x > 1e-12]
        assert [r.rank for r in own] == list(range(1, len(best) + 1)) and len({r.neighbour for r in own} - {name}) == len(best)
        assert np.allclose([r.similarity for r in own], best)
        assert np.allclose([cosine[at, names.index(r.neighbour)] for r in own], best)


def test_similar_drugs_weigh_rare_events(spark, data_root):
    root = f"{data_root}/sf0.001"
    total, _, events, pairs = analytics.drug_event_counts(spark, root)
    studies = {r.event_name: r.event_studies for r in events.collect()}
    n, profile = spark.range(1).select(total).first()[0], {}
    for r in pairs.collect():
        profile.setdefault(r.drug_name, {})[r.event_name] = r.a_studies * math.log(n / studies[r.event_name])
    for r in analytics.similar_drugs_by_events(spark, root).collect():
        a, b = profile[r.drug_name], profile[r.similar_drug]
        assert math.isclose(r.similarity, sum(w * b.get(e, 0) for e, w in a.items()) / math.hypot(*a.values()) / math.hypot(*b.values()), abs_tol=1e-9)


def test_enrichment_keeps_every_named_drug_row(spark, data_root):
    tables = load_tables(spark, f"{data_root}/odd")
    named = dr.clean_drug_identity(tables["drugs"]).count()
    enriched = trials.enrich_trials(tables)
    assert enriched.count() == named
    assert enriched.select("_ord").distinct().count() == named


def test_current_state_rerun_is_unchanged(spark, data_root, scratch):
    root = f"{data_root}/odd"
    first = versions.study_current_state(spark, root, table=scratch)
    again = versions.study_current_state(spark, root, table=scratch)
    assert first.count() == again.count()
    assert first.exceptAll(again).count() == 0


def test_approximate_distinct_within_bounds(spark, data_root):
    root = f"{data_root}/sf0.01"
    approx = {r.condition: r.approx_studies for r in approximate.approx_distinct_studies_per_condition(spark, root).collect()}
    members = {}
    for r in read_table(spark, root, "conditions").select("condition_name", "study_id").collect():
        c = r.condition_name.strip().lower() if r.condition_name is not None else ""
        if c:
            members.setdefault(c, set())
            if r.study_id is not None:
                members[c].add(r.study_id)
    exact = {c: len(ids) for c, ids in members.items()}
    assert set(approx) == set(exact)
    for c, n in exact.items():
        if n < 20:
            assert approx[c] == n
        else:
            assert abs(approx[c] - n) <= 0.05 * n


def test_approximate_percentiles_within_rank_bounds(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = {r.trial_phase: r for r in approximate.approx_enrollment_percentiles(spark, root).collect()}
    first_rows = st.first_study_rows(read_table(spark, root, "studies"))
    sizes = first_rows.select(
        clean.normalize_phase("phase").alias("p"), st.sample_size_of(first_rows).alias("s")
    ).filter(F.col("s").isNotNull())
    by_phase = {}
    for r in sizes.collect():
        by_phase.setdefault(r.p, []).append(r.s)
    assert set(got) == set(by_phase)
    for phase, values in by_phase.items():
        values.sort()
        n = len(values)
        row = got[phase]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(rk - target) <= slack for rk in ranks)


def test_approximate_top_events(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = {r.event_name: r.approx_rows for r in approximate.approx_top_event_names(spark, root).collect()}
    exact = {r.event_name: r.row_count for r in reports.event_name_distribution(spark, root, k=1000).collect()}
    total = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    twentieth = counts[19]
    assert len(got) == min(20, len(exact))
    for name, c in got.items():
        assert abs(c - exact[name]) <= 0.005 * total
        assert exact[name] >= twentieth - 0.01 * total
    for name, c in exact.items():
        if c > twentieth + 0.01 * total:
            assert name in got


def test_network_rank_matches_power_iteration(spark, data_root):
    root = f"{data_root}/sf0.001"
    pairs = analytics.drug_cotrial_pairs(spark, root).collect()
    got = dict(graph.drug_network_rank(spark, root).collect())
    names = sorted({n for p in pairs for n in (p.drug_a, p.drug_b)})
    idx = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for p in pairs:
        w[idx[p.drug_a], idx[p.drug_b]] += p.shared_studies
        w[idx[p.drug_b], idx[p.drug_a]] += p.shared_studies
    transition = w / w.sum(axis=0, keepdims=True)
    r = np.full(len(names), 1 / len(names))
    for _ in range(1000):
        r = 0.15 / len(names) + 0.85 * transition @ r
    assert set(got) == set(names)
    for n in names:
        assert abs(got[n] - r[idx[n]]) <= 1e-3 * r[idx[n]]


def test_identity_clusters_match_union_find(spark, data_root):
    root = f"{data_root}/odd"
    drugs = read_table(spark, root, "drugs")
    rows = drugs.select(
        dr.cleaned_name(drugs).alias("name"), F.trim("drugbank_id").alias("db"), F.lower(F.trim("rx_norm_name")).alias("rx")
    ).collect()
    names = sorted({r.name for r in rows if r.name})
    parent = {n: n for n in names}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    owners = {}
    for r in rows:
        if not r.name:
            continue
        for key in (("db", r.db), ("rx", r.rx)):
            if key[1]:
                other = owners.setdefault(key, r.name)
                a, b = find(other), find(r.name)
                parent[max(a, b)] = min(a, b)
    want = {n: find(n) for n in names}
    got = {r.drug_name: (r.cluster_id, r.cluster_size) for r in graph.drug_identity_clusters(spark, root).collect()}
    assert set(got) == set(names)
    sizes = {}
    for root_name in want.values():
        sizes[root_name] = sizes.get(root_name, 0) + 1
    for n in names:
        assert got[n] == (want[n], sizes[want[n]])


def test_termination_model_scores_every_study(spark, data_root):
    root = f"{data_root}/sf0.1"
    scores = models.trial_termination_model(spark, root)
    studies = read_table(spark, root, "studies").select("study_id").distinct().count()
    assert scores.count() == studies
    assert scores.filter(F.col("p_stop").isNull() | (F.col("p_stop") < 0) | (F.col("p_stop") > 1)).count() == 0
    current = ver.latest_versions(read_table(spark, root, "studies"))
    label = F.when(F.col("status").isin("TERMINATED", "WITHDRAWN"), 1.0).when(F.col("status") == "COMPLETED", 0.0)
    held = scores.join(current.select("study_id", "_ord", label.alias("label")), "study_id").filter(
        F.col("label").isNotNull() & (F.col("_ord") % 5 == 0)
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_stop", labelCol="label").evaluate(held)
    assert auc >= 0.60


def test_leaderboard_ranks_are_dense_and_ordered(spark, data_root, scratch):
    board = drug_table.drug_trial_leaderboard(spark, f"{data_root}/sf0.001", out=scratch).orderBy("rank").collect()
    assert [r.rank for r in board] == list(range(1, len(board) + 1))
    keys = [(-r.num_trials, -r.total_sample_size, r.drug_name) for r in board]
    assert keys == sorted(keys)


def test_first_publication_changes_links_of_untouched_studies(spark, data_root, scratch):
    tables = load_tables(spark, f"{data_root}/sf0.001", REGISTRY_TABLES)
    is_link = clean.is_publication("relation_type")
    shard = {"relations": tables["relations"].filter(is_link)}
    before = tables | {"relations": tables["relations"].filter(~is_link)}
    incremental.build_state(spark, before, scratch)
    incremental.refresh(spark, tables, shard, scratch)
    refreshed = incremental.current_drug_table(spark, scratch)
    full = dr.drug_rollup(trials.enrich_trials(tables))
    assert refreshed.count() == full.count() and refreshed.exceptAll(full.select(*refreshed.columns)).count() == 0


def test_serious_model_ranks_held_out_reviews(spark, data_root):
    root = f"{data_root}/sf0.01"
    reviews = read_table(spark, root, "event_reviews").filter("confirmed_serious is not null")
    label = reviews.select(F.col("event_ord").alias("_ord"), F.col("confirmed_serious").cast("double").alias("label"))
    held = models.serious_event_model(spark, root).filter("held_out").join(label, "_ord")
    assert BinaryClassificationEvaluator(rawPredictionCol="p_serious").evaluate(held) > 0.75


def test_frequent_event_sets_match_counting(spark, data_root):
    root = f"{data_root}/sf0.001"
    reported = {}
    for r in ae.event_rows(read_table(spark, root, "adverse_events")).select("study_id", "ae_name_clean").distinct().collect():
        if r.study_id is not None and r.ae_name_clean:
            reported.setdefault(r.study_id, set()).add(r.ae_name_clean)
    n, support = len(reported), lambda names: sum(set(names) <= own for own in reported.values())
    singles = [name for name in sorted(set().union(*reported.values())) if 5 * support([name]) >= n]
    want, level = {}, [(name,) for name in singles]
    while level:
        level = [(*names, more) for names in level for more in singles if more > names[-1] and 5 * support((*names, more)) >= n]
        want |= {" | ".join(names): support(names) for names in level}
    got = patterns.frequent_event_sets(spark, root).collect()
    assert want and {r.event_names: r.num_studies for r in got} == want and len(got) == len(want)
    for r in got:
        expected = math.prod(support([name]) / n for name in r.event_names.split(" | "))
        assert math.isclose(r.lift, r.num_studies / n / expected)


def test_rising_rates_match_the_min_max_formula():
    rng = np.random.default_rng(5)
    for _ in range(200):
        n = rng.integers(1, 9, rng.integers(1, 8))
        hits = rng.integers(0, n + 1)
        mean = lambda i, k: hits[i : k + 1].sum() / n[i : k + 1].sum()
        want = [max(min(mean(i, k) for k in range(at, len(n))) for i in range(at + 1)) for at in range(len(n))]
        assert np.allclose(dosing.rising_rates(n.tolist(), hits.tolist()), want)
