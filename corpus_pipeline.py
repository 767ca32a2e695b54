"""From raw documents to token ids, in five stages.

Each stage takes the session, the documents the stage before it kept, and the folder
of input tables. All but the last return documents with the columns they came with.
Rows without an id are never dropped as duplicates, since nothing tells them apart
from rows that are meant to repeat. Rows that share an id but not the text are
documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm import byte_pairs, contamination, credentials, near_duplicates, quality
from rxledger.llm.tables import read
from rxledger.session import stage_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the quality model takes for good."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality.scored(rows, quality.document_model(spark, root)).filter(F.col("score") >= quality.GOOD_SCORE).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    kept = near_duplicates.near_duplicates(docs).filter("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(*docs.columns).unionByName(docs.filter("doc_id is null"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a notable part comes from benchmark items."""
    find = contamination.passage_finder(read(spark, root, "benchmark", "item_id", "text"))
    rows = docs.select(F.struct("*").alias("row"), find(F.col("text")).alias("found"))
    return rows.filter(~contamination.is_contaminated(F.col("found"))).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    return credentials.redacted(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document that is left."""
    return byte_pairs.encode_texts(docs)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scans", redact_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``, each written and read again."""
    docs = read(spark, root, "documents")
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, root))
    return docs
