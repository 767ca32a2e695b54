"""Secrets and their links against plain Python; all credentials are made up."""

import random
import re
import time

from pyspark.sql import functions as F

from rxledger.llm import credentials


def plain_spans(text):
    found = {}
    for kind, pattern, group, least in (*credentials.STRONG, *credentials.WEAK):
        found[kind] = [(kind, *m.span()) for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
    strong = [span for kind, *_ in credentials.STRONG for span in found[kind]]
    everything = [span for spans in found.values() for span in spans]
    near = lambda a, b: max(a[1], b[1]) - min(a[2], b[2]) <= credentials.SCOPE
    secret = lambda span: span[0] in credentials.SECRETS
    weak = [a for kind, *_ in credentials.WEAK for a in found[kind] if any(secret(a) != secret(b) and near(a, b) for b in everything)]
    return sorted(strong + weak)


def plain_redacted(text, spans):
    out, at = "", 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= at:
            out += f"{text[at:start]}[{kind}]"
        at = max(at, end)
    return out + text[at:]


def test_links_match_plain_python(spark):
    draw = random.Random(8)
    token = lambda n: "aB3" + "".join(draw.choice("abcXYZ019") for _ in range(n))
    parts = [
        lambda: "user: bob99", lambda: "https://db.example.com", lambda: token(draw.choice([22, 190, 450])), lambda: "token=abcdefghijkl123",
        lambda: "é " * draw.randint(1, 120), lambda: "AKIA" + "B" * 14, lambda: "0123456789abcdef" * draw.randint(1, 30),
    ]
    texts = [" ".join(draw.choice(parts)() for _ in range(draw.randint(0, 9))) for _ in range(150)]
    texts += [token(450) + " 12345678 https://db.example.com", texts[0], texts[0]]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").repartition(4)
    found = credentials.find_secrets(docs, "text").collect()
    assert sorted(row.row.text for row in found) == sorted(texts)
    for row in found:
        assert sorted(tuple(span) for span in row.spans) == plain_spans(row.row.text)
    assert sorted(row.text for row in credentials.redacted(docs).collect()) == sorted(plain_redacted(text, plain_spans(text)) for text in texts)


def test_many_keys_in_one_text(spark):
    count = 100_000
    docs = spark.range(1).select(F.repeat(F.lit("0123456789abcdef é "), count).alias("text"))
    began = time.monotonic()
    (row,) = credentials.redacted(docs).collect()
    assert row.text == "[hex] é " * count
    assert time.monotonic() - began < 60
