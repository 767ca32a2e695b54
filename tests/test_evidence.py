"""Drugs named in intervention texts, against a plain search; all texts are made up."""

from __future__ import annotations

import random

from rxledger.operators.mentions import named_parts
from rxledger.plans import evidence


def plain_parts(text, names):
    """The part of each name, from a search of every name at every place."""
    inside = lambda k: 0 <= k < len(text) and (text[k].isalnum() or text[k] == "_")
    found = []
    for name in names:
        low, at = name.lower(), text.find(name.lower())
        while at >= 0:
            if not inside(at - 1) and not inside(at + len(low)):
                found.append((at, at + len(low), name))
            at = text.find(low, at + 1)
    kept = sorted(m for m in found if not any(o[1] - o[0] > m[1] - m[0] and o[0] < m[1] and m[0] < o[1] for o in found))
    parts = {}
    for start, _, name in kept:
        if name not in parts:
            end = min((s for s, _, other in kept if other != name and s > start), default=len(text))
            parts[name] = text[0 if start == kept[0][0] else start : end]
    return parts


def test_parts_match_a_plain_search(spark):
    names = ["Zinc", "Zinc Oxide", "Oxide B", "B B", "(R)-Zinc", "B+", "+", "5-Fu", "É.1", "$1\\E"]
    pieces = ["zinc", "oxide", "b", "(r)-zinc", "b+", "+", "5-fu", "é.1", "$1\\e", "10 mg", "zincs", "_", "-"]
    draw = random.Random(3)
    texts = {"".join(draw.choice(pieces) + draw.choice([" ", " ", " ", "", ", "]) for _ in range(draw.randint(1, 9))) for _ in range(400)}
    texts |= {"", " ", "b b b", "zinc", "zinc " * 300 + "oxide"}
    rows = named_parts(
        spark.createDataFrame([(text,) for text in [*texts, None]], "text string"), spark.createDataFrame([(name,) for name in [*names, "", None]], "name string")
    ).collect()
    found = {}
    for row in rows:
        assert row.name not in found.setdefault(row.text, {})
        found[row.text][row.name] = row.part
    assert found == {text: parts for text in texts if (parts := plain_parts(text, names))}
    assert len(found) > 200


def test_each_drug_has_its_own_dose(spark, scratch):
    tables = {
        "drugs": ("study_id string, drug_name string", [("s1", " ade"), ("s2", "BEX"), (None, "bex forte"), ("s1", "placebo"), ("s3", "")]),
        "disposition": (
            "study_id string, intervention_name string, intervention_type string",
            [("s1", "Oral ADE 5 mg daily, Bex 10 ml iv", "DRUG"), ("s2", "bex forte 2 g", None), (None, "20 mg bex", "x"), ("s1", "Placebo", "DRUG"), ("s1", None, None)],
        ),
        "relations": (
            "study_id string, relation_type string, related_id string",
            [("s1", "PubMed", " 12"), ("s1", "paper", "12"), ("s2", "pmid", "12"), ("s2", "pmid", "10.1/AB"), ("s2", "other", "13"), (None, "pmid", "14"), ("s2", "pmid", " ")],
        ),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame([(*row, k) for k, row in enumerate(rows)], f"{schema}, _ord long").write.parquet(f"{scratch}/{name}.parquet")
    assert sorted(tuple(r) for r in evidence.intervention_drug_doses(spark, scratch).collect()) == [
        (0, "s1", "Ade", True, 5.0, "mg", "Oral", "QD (daily)"),
        (0, "s1", "Bex", False, 10.0, "ml", "IV", None),
        (1, "s2", "Bex Forte", False, 2.0, "g", None, None),
        (2, None, "Bex", False, 20.0, "mg", None, None),
    ]
    links = [("Ade", "12", "pmid", 1), ("Bex", "10.1/ab", "doi", 1), ("Bex", "12", "pmid", 1)]
    assert sorted(tuple(r) for r in evidence.drug_publication_links(spark, scratch, f"{scratch}/links").collect()) == links
    assert spark.read.option("header", True).csv(f"{scratch}/links").count() == len(links)
