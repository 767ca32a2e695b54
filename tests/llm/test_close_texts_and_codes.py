"""SimHash groups, vector codes and the comparison of sources, each through its job
and against a plain version that looks at all pairs, entries or terms."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from rxledger.llm import simhash, source_divergence, vector_codes


def plain_groups(numbers):
    """For each number the smallest index reachable over links of four bits or fewer."""
    group = list(range(len(numbers)))
    for a in range(len(numbers)):
        for b in range(a):
            if (numbers[a] ^ numbers[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


@pytest.mark.parametrize("values", [simhash.VALUES, 3000])
def test_all_close_fingerprints_are_linked(monkeypatch, values):
    monkeypatch.setattr(simhash, "VALUES", values)
    draw = np.random.default_rng(1)
    chosen = [int(base) ^ sum(1 << int(bit) for bit in draw.choice(64, draw.integers(0, 6), replace=False)) for base in draw.integers(0, 2**63, 30) for _ in range(8)]
    prints = np.unique(np.array(chosen, np.uint64))
    pairs = np.concatenate(list(simhash.links(prints, np.full(len(prints), 2), 64)), axis=1).view(np.uint64)
    a, b = np.searchsorted(prints, pairs)
    assert simhash._roots(a, b, len(prints)).tolist() == plain_groups(prints.tolist())


def test_simhash_groups_match_all_pairs(spark, corpus, prose, scratch):
    base = prose(41, 400).split()
    texts = [" ".join(["other", *base[k:], *base[:k]]) for k in (0, 3, 9)] + [" ".join(base), " ".join(base).upper() + "\x00", "one two three", "One  TWO\tthree\n", "a b c d e", "É é", "  "]
    rows = [(k, text) for k, text in enumerate(texts, 100)]
    docs = corpus.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = sorted(((*row,) for row in simhash.document_simhash_groups(spark, scratch).collect()), key=repr)
    own = sorted({(row.doc_id, row.text or "") for row in docs.collect() if row.doc_id is not None})
    groups = plain_groups([plain_fingerprint(text) for _, text in own])
    component = {doc_id: own[group][0] for (doc_id, _), group in zip(own, groups)} | {None: None}
    assert found == sorted(((row.doc_id, f"{plain_fingerprint(row.text):016x}", component[row.doc_id]) for row in docs.collect()), key=repr)
    assert len(set(groups)) < len(groups)


def test_simhash_of_no_documents(no_documents):
    assert simhash.simhash_groups(no_documents).count() == 0


def plain_codes(rows):
    kept = sorted((k, [math.floor(x * 4096) for x in vector], label) for k, vector, label in rows if vector is not None and all(x is not None and math.isfinite(x) for x in vector))
    width = len(kept[0][1]) // 8
    cut = lambda vector: [tuple(vector[p * width : (p + 1) * width]) for p in range(8)]
    books = [[cut(vector)[p] for _, vector, _ in kept[:16]] for p in range(8)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(6):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for _, vector, _ in kept:
                members[assign(cut(vector)[p], book)].append(cut(vector)[p])
            for entry, parts in members.items():
                book[entry] = tuple(sum(x) // len(parts) for x in zip(*parts))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    out, by_label = [], Counter()
    for k, vector, label in kept:
        codes = [assign(part, books[p]) for p, part in enumerate(cut(vector))]
        error = sum(distance(part, books[p][code]) for p, (part, code) in enumerate(zip(cut(vector), codes)))
        by_label[label] += error
        out.append((k, "".join(f"{code:02x}" for code in codes), error, label))
    return [(k, code, error, by_label[label], digest) for k, code, error, label in out]


def test_vector_codes_match_plain_k_means(spark, scratch):
    draw = np.random.default_rng(2)
    rows = [(k, [round(float(x), 2) for x in draw.normal(size=16)], int(k % 3) if k % 5 else None) for k in range(90)]
    rows += [(100 + k, rows[7][1], 1) for k in range(40)] + [(200, None, 1), (201, [math.nan] * 16, 1), (202, [math.inf, *[0.0] * 15], 1), (203, [None, *[0.0] * 15], 1), (-4, [0.0] * 16, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    found = sorted((*row,) for row in vector_codes.embedding_codes(spark, scratch).collect())
    assert found == plain_codes(rows)


def test_vectors_that_cannot_be_coded(spark):
    shape = "vec_id long, embedding array<float>, label int, vector string"
    codes, _ = vector_codes.vector_codes(spark.createDataFrame([(1, None, 1, "x")], shape))
    assert codes.count() == 0
    for vectors in ([[0.0] * 8, [0.0] * 16], [[0.0] * 9], [[1e9] * 8]):
        with pytest.raises(ValueError):
            vector_codes.vector_codes(spark.createDataFrame([(k, vector, 1, "x") for k, vector in enumerate(vectors)], shape))
    few, _ = vector_codes.vector_codes(spark.createDataFrame([(1, [0.5] * 8, 1, "x"), (1, [0.5] * 8, 1, "x")], shape))
    assert [row.code for row in few.collect()] == ["00" * 8] * 2


def plain_divergence(rows, least, top):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for lang, source, text in rows]
    out = []
    for lang in {x[0] for x in docs}:
        own = [x for x in docs if x[0] == lang]
        held = Counter(term for _, _, words in own for term in set(words))
        kept = [term for term, n in held.items() if n >= least]
        groups = {source: Counter(term for _, s, words in own if s == source for term in words) for _, source, _ in own}

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 2) // (total + 2 * len(kept)) for term in kept}

        share = {source: shares(count) for source, count in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in share.items():
            pairs = [(other, sum(f(p[t], q[t]) for t in kept)) for other, q in share.items() if other != source]
            terms = [(t, f(p[t], whole[t])) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:last]
                out += [(lang, source, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def test_source_divergence_matches_plain_counts(spark, scratch):
    draw = np.random.default_rng(3)
    words = ["the", "The", "été", "漢", "🙂".encode("utf-16", "surrogatepass").decode("utf-16"), *(f"w{'abcdefghijklmnopqrst'[k]}" for k in range(20))]
    rows = [(["en", "de", None][k % 3], ["a", "b", "ä", None][k * 7 % 4], " ".join(draw.choice(words, draw.integers(0, 40)))) for k in range(240)]
    rows += [rows[5]] * 30 + [("en", "empty", None), ("fr", "a", "once"), ("fr", "b", "1 2 3"), ("fr", None, None)]
    spark.createDataFrame(rows, "lang string, source string, text string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    found = sorted((*row,) for row in source_divergence.document_source_divergence(spark, scratch).collect())
    assert found == plain_divergence(rows, 10, 10)


def test_source_divergence_of_odd_rows(corpus, no_documents):
    assert source_divergence.source_divergence(no_documents).count() == 0
    found = {(*row,) for row in source_divergence.source_divergence(corpus, least_documents=1, top=3).collect()}
    assert found == set(plain_divergence([(row.lang, row.source, row.text) for row in corpus.collect()], 1, 3))


def test_counts_of_terms_are_not_broadcast(spark, prose):
    rows = [("en", f"s{k % 3}", prose(k % 2, 3000)) for k in range(24)]
    found = source_divergence.source_divergence(spark.createDataFrame(rows, "lang string, source string, text string"))
    plan = found.filter("part = 'pair'")._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [re.search(r"\w", line).start() if re.search(r"\w", line) else 0 for line in plan]
    sent = [k for k, line in enumerate(plan) if "BroadcastExchange" in line]
    assert sent
    for k in sent:
        end = next((j for j in range(k + 1, len(plan)) if depth[j] <= depth[k]), len(plan))
        # Terms and their counts come out of a Generate or MapInArrow; the table of sources has neither.
        assert not [line for line in plan[k:end] if "Generate" in line or "MapInArrow" in line]


def test_rare_terms_are_not_shuffled_one_by_one(spark, prose, monkeypatch):
    rows = [("en", f"s{k % 3}", f"common {prose(k, 500)}") for k in range(40)]
    distinct = len({word for *_, text in rows for word in text.split()})
    stage, sent = source_divergence.stage_table, []

    def shuffled(plan):
        own = [plan.metrics().apply("shuffleRecordsWritten").value()] if plan.nodeName() == "Exchange" else []
        return own + [n for k in range(plan.children().size()) for n in shuffled(plan.children().apply(k))]

    def watched(df):
        df.collect()
        sent.extend(shuffled(df._jdf.queryExecution().executedPlan()))
        return stage(df)

    monkeypatch.setattr(source_divergence, "stage_table", watched)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        docs = spark.createDataFrame(rows, "lang string, source string, text string").coalesce(2)
        found = source_divergence.source_divergence(docs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sorted((*row,) for row in found) == plain_divergence(rows, 10, 10)
    assert 0 < max(sent) < distinct / 4
