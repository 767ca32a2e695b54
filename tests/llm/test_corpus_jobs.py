"""Corpus jobs against brute force, exact round trips and held-out accuracy."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxledger.llm import byte_pairs, contamination, credentials, curve_shards, fingerprints, licences
from rxledger.llm import near_duplicates, quality, token_files, toxicity
from rxledger.llm.huffman import STRIDE, Code, code_lengths
from rxledger.llm.textblocks import PieceIds, blocks


def texts_of(df):
    return sorted(((row.doc_id, row.text or "") for row in df.select("doc_id", "text").collect()), key=repr)


def test_hilbert_curve_visits_neighbouring_cells(spark):
    cells = spark.range(512).select(*[F.floor(F.col("id") / 8**k % 8).alias(name) for k, name in enumerate("abc")])
    rows = cells.select("a", "b", "c", curve_shards.curve_index([F.col(x) for x in "abc"], 3).alias("at")).orderBy("at").collect()
    assert [row.at for row in rows] == list(range(512))
    assert all(sum(abs(p[k] - q[k]) for k in range(3)) == 1 for p, q in zip(rows, rows[1:]))


def test_shards_hold_equal_numbers_of_rows(corpus, no_documents):
    rows = curve_shards.curve_shards(corpus, ["lang", "source", "n_chars"], ["doc_id", "text"], shards=4).collect()
    slots = {shard: sorted(row.slot for row in rows if row.shard == shard) for shard in range(4)}
    assert sorted(map(len, slots.values())) == [3, 3, 4, 4]
    assert all(found == list(range(len(found))) for found in slots.values())
    assert curve_shards.curve_shards(no_documents, ["lang", "n_chars"], ["doc_id"]).count() == 0


def test_shards_are_written_whole(spark, corpus, scratch):
    sharded = curve_shards.curve_shards(corpus, ["source", "n_chars"], ["doc_id", "text"], shards=3)
    curve_shards.write_shards(sharded, f"{scratch}/shards")
    assert texts_of(spark.read.parquet(f"{scratch}/shards")) == texts_of(corpus)


def test_passages_match_a_plain_scan(spark, prose):
    item = prose(11, 20)
    benchmark = spark.createDataFrame([(1, item), (2, "Short one!"), (2, item), (None, "no id here"), (4, None), (5, "...")], "item_id long, text string")
    docs = [item.upper(), f"x {' '.join(item.split()[3:16])} y", " ".join(item.split()[:12]), "a SHORT, one b short one", "no id here", None, ""]
    find = contamination.passage_finder(benchmark, block_bytes=100)
    found = [row.found for row in spark.createDataFrame(enumerate(docs), "doc_id long, text string").select("doc_id", find(F.col("text")).alias("found")).orderBy("doc_id").collect()]
    assert [(x.n_words, [tuple(s) for s in x.spans], x["items"]) for x in found] == [
        (20, [(0, 20)], [1, 2]), (15, [(1, 14)], [1, 2]), (12, [], []), (6, [(1, 3), (4, 6)], [2]), (3, [(0, 3)], []), (0, [], []), (0, [], []),
    ]


def test_secrets_and_their_weak_parts(spark):
    # Made-up credentials.
    rows = [(1, "user: bob99 x token=abcdefghijkl123 end", "q"), (2, None, None), (3, "user: bob99", ""), (4, "é https://db.example.com " + "Zx9" + "aB3" * 9, ""), (4, "token=secret=short AKIA" + "B" * 14, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {row.row.text: [tuple(s) for s in row.spans] for row in credentials.find_secrets(docs, "text").collect()}
    assert sorted(found[rows[0][1]]) == [("assign", 14, 35), ("login", 0, 11)]
    assert found[None] == [] and found["user: bob99"] == []
    assert sorted(kind for kind, *_ in found[rows[3][1]]) == ["endpoint", "random"]
    assert [kind for kind, *_ in found[rows[4][1]]] == ["assign", "access"]
    clean = {row.text for row in credentials.redacted(docs).collect()}
    assert clean == {"[login] x [assign] end", None, "user: bob99", "é [endpoint] [random]", "[assign] [access]"}
    assert credentials.redacted(docs.limit(0)).count() == 0


def test_quality_and_toxicity_on_held_out_labels(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    for job, label, least in ((quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)):
        rows = job(spark, root).filter("held_out").join(labels, "doc_id").select("score", F.col(label).alias("label")).toPandas()
        ranks, positive = rows.score.rank(), rows.label == 1
        assert (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum() > least


def test_huffman_round_trip():
    draw = np.random.default_rng(3)
    for size in (0, 1, STRIDE, STRIDE + 1, 5000):
        ids = (draw.pareto(0.5, size) * 3).clip(0, 900).astype(np.int32)
        code = Code(code_lengths(np.bincount(ids, minlength=901)))
        bits, checkpoints = code.encode(ids)
        assert (code.decode(bits, checkpoints, size) == ids).all()
    steep = code_lengths(np.array([2**k for k in range(40)]))
    assert steep.max() <= 18 and sum(2.0 ** -steep.astype(float)) <= 1


def test_token_files_hold_what_the_library_gives(spark, corpus, no_documents, scratch):
    tokenizer = Tokenizer.from_file(token_files.vocabulary_file())
    tokenizer.encode_special_tokens = True
    token_files.write_tokens(corpus, f"{scratch}/tokens")
    found = sorted(((row.doc_id, row.token_ids) for row in token_files.read_tokens(spark, f"{scratch}/tokens").collect()), key=repr)
    assert found == sorted(((k, [*tokenizer.encode(text, add_special_tokens=False).ids, 2]) for k, text in texts_of(corpus)), key=repr)
    index = token_files.token_index(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [row.start for row in index] == [sum(row.n_tokens for row in index[:k]) for k in range(len(index))]
    token_files.write_tokens(no_documents, f"{scratch}/none")
    assert token_files.token_index(spark, f"{scratch}/none").count() == 0


def test_pieces_are_forgotten_without_changing_ids():
    texts = ["one two, three", "two four don't", "", None, "three two 5x \u00e9 one"]
    ids = PieceIds(lambda pieces: [list(piece) for piece in pieces], limit=2)
    for block in [*blocks(pa.array(texts), size=1), *blocks(pa.array(texts))]:
        found, starts = ids(block)
        rows = [bytes(found[a:b].tolist()).decode() for a, b in zip(starts[:-1], starts[1:])]
        assert rows == [text or "" for text in texts[block.first : block.first + len(rows)]]


def test_byte_pairs_match_the_library_and_decode(corpus):
    ranks = byte_pairs.codec(byte_pairs.rank_file())._transducer.ranks
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode_texts(corpus)
    found = sorted(((row.doc_id, row.token_ids) for row in encoded.collect()), key=repr)
    assert found == sorted(((k, library.encode_ordinary(text)) for k, text in texts_of(corpus)), key=repr)
    assert texts_of(byte_pairs.decode_texts(encoded)) == texts_of(corpus)


def test_near_duplicates_match_all_pairs(spark, prose):
    # A family of made-up texts with scattered edits: few of its pairs are linked.
    words = prose(21, 120).split()
    draw = np.random.default_rng(5)
    texts = [" ".join("edit%d" % draw.integers(99) if draw.random() < 0.035 else word for word in words) for _ in range(60)]
    texts += [texts[0], texts[0].upper(), None, "", "two words", "Two  words", prose(22, 3000)]
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, bucket string")
    found = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id, row.kept) for row in found] == [(len(s), g, g == k) for k, (s, g) in enumerate(zip(sets, group))]


def test_near_duplicates_of_odd_rows(corpus, no_documents):
    found = near_duplicates.near_duplicates(corpus).collect()
    assert len(found) == corpus.count()
    assert {row.component_id for row in found if row.doc_id in (0, 1, 2)} == {0}
    assert all(row.component_id is None and row.kept for row in found if row.doc_id is None)
    assert near_duplicates.near_duplicates(no_documents).count() == 0


def test_fingerprints_follow_edits(corpus, no_documents, prose):
    a, b = prose(31, 300), prose(32, 300)
    swapped = " ".join([*a.split()[150:], *a.split()[:150]])
    own, same, moved, other = fingerprints.fingerprints(pa.array([a, a, swapped, b]))
    assert fingerprints.likeness(own, same) == 1 > fingerprints.likeness(own, moved) > fingerprints.likeness(own, other)
    rows = fingerprints.compare_with_next(corpus).collect()
    assert sorted(row.n_chars for row in rows) == sorted(len(text) for _, text in texts_of(corpus))
    assert fingerprints.compare_with_next(no_documents).count() == 0


def test_licence_places_and_notices(spark):
    texts = ["x CC-BY y\nReleased under the MIT License.", "All rights  reserved, ALL RIGHTS RESERVED", None, "", "released under the license", "éall rights reserved"]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, places string")
    rows = licences.find_licences(docs).orderBy("doc_id").collect()
    assert [row.n_words for row in rows] == [9, 6, 0, 0, 4, 3]
    assert [[tuple(place) for place in row.places] for row in rows] == [[("cc-by", 1)], [("reserved", 0), ("reserved", 3)], [], [], [], []]
    assert [[notice.label for notice in row.notices] for row in rows] == [["mit"], [], [], [], [], []]


@pytest.mark.parametrize("name", ["sf0.001"])
def test_pipeline_runs_over_all_stages(spark, data_root, name):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, os.path.join(data_root, name))
    assert result.columns == ["doc_id", "token_ids"]
    assert 0 < result.count() < spark.read.parquet(f"{data_root}/{name}/documents.parquet").count()
