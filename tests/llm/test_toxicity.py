"""The toxicity models against plain Python; all texts are made up for the tests."""

import math
import random

import numpy as np
import pyarrow as pa

from rxledger.llm import toxicity

D = toxicity.DISCOUNT


def plain_difference(labelled, docs):
    """Toxic minus ordinary log-probability of ``word`` after ``before``, with one dictionary entry per expression."""
    split = lambda text: (text or "").lower().split()
    settings = {}
    for text, label in labelled:
        words = ["", *split(text)]
        for k in range(1, len(words)):
            settings.setdefault((label, words[k]), set()).add(words[k - 1])
    vocabulary = {word for (_, word), before in settings.items() if len(before) > D}
    known = lambda word: word if word in vocabulary else ""

    follows = {word: set() for word in [*vocabulary, ""]}
    for text in docs:
        words = [known(word) for word in split(text)]
        for before, word in zip(["", *words], words):
            follows[word].add(before)
    everything = sum(len(before) + 1 for before in follows.values())
    single, double = {}, {}
    for text, label in labelled:
        words = ["", "", *split(text)]
        for k in range(2, len(words)):
            single.setdefault((label, known(words[k])), set()).add(words[k - 1])
            double.setdefault((label, known(words[k - 1]), known(words[k])), set()).add(words[k - 2] if k > 2 else "")
    well_known = {pair[1:] for pair, before in double.items() if len(before) > D}

    def log_probability(label, before, word):
        counts = {w: len(b) for (own, w), b in single.items() if own == label}
        left = sum(min(n, D) for n in counts.values()) / sum(counts.values())
        alone = max(counts.get(word, 0) - D, 0) / sum(counts.values()) + left * (len(follows[word]) + 1) / everything
        after = {w: len(b) for (own, a, w), b in double.items() if own == label and a == before}
        if not after:
            return math.log(alone)
        left = max(sum(min(n, D) for n in after.values()) / sum(after.values()), 1e-3)
        own = max(after.get(word, 0) - D, 0) / sum(after.values()) if (before, word) in well_known else 0
        return math.log(own + left * alone)

    return lambda before, word: log_probability(1, known(before), known(word)) - log_probability(0, known(before), known(word))


def test_models_match_plain_python(spark):
    draw = random.Random(4)
    words = [f"w{k}" for k in range(14)]
    make = lambda label: " ".join(draw.choice(words[: 14 if label else 11]) for _ in range(draw.randint(1, 25)))
    labelled = [(make(k % 3 == 0), int(k % 3 == 0)) for k in range(90)] + [(None, 1), ("", 0), ("w1 Rare", 1)]
    docs = [text for text, _ in labelled] + [make(True) for _ in range(30)]
    model = toxicity.fit(
        spark.createDataFrame(labelled, "text string, label int").repartition(3), spark.createDataFrame([(text,) for text in docs], "text string").repartition(4)
    )
    assert 5 < model.vocabulary.size and len(model.pairs)
    difference = plain_difference(labelled, docs)
    expected = []
    for text in docs:
        own = (text or "").lower().split()
        each = [difference(before, word) for before, word in zip(["", *own], own)]
        length = min(len(each), toxicity.PASSAGE)
        expected.append(max((sum(each[k : k + length]) / length for k in range(len(each) - length + 1)), default=0) if each else 0)
    assert np.allclose(model.passages(pa.array(docs)), expected, atol=1e-9)


def test_border_has_fewest_errors():
    draw = np.random.default_rng(2)
    for size in (0, 1, 2, 30):
        found, labels = draw.integers(0, 9, size).astype(float), draw.integers(0, 2, size)
        errors = lambda cut: int(((found >= cut) != labels).sum())
        assert errors(toxicity.border(found, labels)) == min(errors(cut) for cut in [*found, 99.0])


def test_odd_rows_are_scored(spark, corpus, no_documents):
    labelled = corpus.selectExpr("text", "cast(length(text) % 2 as int) as label").filter("label is not null")
    for sample, docs in ((labelled, corpus), (labelled.limit(0), corpus), (labelled, no_documents)):
        scores = [row.score for row in docs.select(toxicity.scorer(sample, docs)(docs.text).alias("score")).collect()]
        assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)
        if sample is not labelled:
            assert max(scores) < 0.5
