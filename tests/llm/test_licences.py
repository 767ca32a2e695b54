"""Licence notices against plain Python over all blocks; the documents are made up."""

import random
import re
import time

from rxledger.llm import licences
from rxledger.llm.licence_texts import LICENCES


def plain_notices(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in words]
    best = {}
    for own in licences.templates():
        for start in range(0, len(words) + 1, own.stride):
            block = set(words[start : start + 2 * own.stride])
            shared = len(block & set(own.words))
            if 100 * shared >= licences.THRESHOLD_PERCENT * len(own.words) and block >= set(own.names):
                best[own.label] = max(best.get(own.label, 0), shared / len(own.words))
    return best


def test_notices_match_all_blocks(spark, prose):
    draw = random.Random(6)
    texts = [None, "", "released under the license", "Released under MIT license"]
    for k in range(120):
        _, _, notice = draw.choice(LICENCES)
        changed = [word if draw.random() > 0.12 else "other" for word in notice.split()]
        texts.append(prose(k, draw.randint(0, 300)) + "\n" + draw.choice([" ", "\n", ", "]).join(changed).upper() + ". " + prose(k + 500, draw.randint(0, 40)))
    docs = spark.createDataFrame([*enumerate(texts), (4, texts[4])], "doc_id int, text string").repartition(4)
    rows = licences.find_licences(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert {notice.label: notice.containment for notice in row.notices} == plain_notices(texts[row.doc_id])
    assert [plain_notices(text) for text in texts[:3]] == [{}, {}, {}] and plain_notices(texts[3]) == {"mit": 0.8}
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_wrapped_text_with_one_word_changed(spark):
    words = LICENCES[-1][2].replace("merge", "join").split()
    wrapped = "\n".join(" ".join(words[k : k + 9]) for k in range(0, len(words), 9))
    (row,) = licences.find_licences(spark.createDataFrame([(1, wrapped)], "doc_id int, text string")).collect()
    assert "mit-text" in [notice.label for notice in row.notices]
