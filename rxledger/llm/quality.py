"""Text quality with a factorisation machine.

Each text gives hashed words and statistics of its structure: how much of it is
letters, capitals, digits, marks and line breaks, how long words are and how often
they repeat. The machine learns a weight per feature and, through a short vector
per feature, a weight for every pair of features; the sum over all pairs is
computed in linear time as half of (square of sums minus sum of squares).

Only the text is looked at. Null and empty texts have no words and all statistics
at 0, and are scored like any other. Labels without a document, or without a
value, are ignored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.tables import documents, read
from rxledger.session import stage_table

WORD_CELLS = 1 << 12
FACTORS = 4
#: The model is fitted on at most about this many labelled texts, drawn by a hash
#: of their id; more do not change it.
TRAINING_ROWS = 12_000
GOOD_SCORE = 0.7

STATISTICS = {
    "letters": r"[^\p{L}]",
    "capitals": r"[^\p{Lu}]",
    "digits": r"[^0-9]",
    "marks": r"[\p{L}\p{N}\s]",
    "breaks": r"[^\n]",
}


def features(df: DataFrame) -> DataFrame:
    """``df`` with the columns the machine reads, all derived from ``text``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.col("_words")
    count = F.greatest(F.size(words), F.lit(1))
    shares = {f"_{name}": F.length(F.regexp_replace(text, F.lit(other), F.lit(""))) / size for name, other in STATISTICS.items()}
    return (
        df.withColumn("_words", F.filter(F.split(F.lower(text), r"\s+"), lambda word: word != ""))
        .withColumns(shares)
        .withColumns({"_distinct": F.size(F.array_distinct(words)) / count, "_length": F.least(F.length(text) / count / 20, F.lit(1.0)), "_few": 1 / count})
    )


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the machine on rows of ``text`` and ``label`` (0 or 1)."""
    names = [f"_{name}" for name in STATISTICS] + ["_distinct", "_length", "_few"]
    stages = [
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_CELLS),
        Normalizer(inputCol="_counts", outputCol="_hashed"),
        VectorAssembler(inputCols=["_hashed", *names], outputCol="_features"),
        FMClassifier(featuresCol="_features", labelCol="label", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_predicted", factorSize=FACTORS, stepSize=0.1, maxIter=25, regParam=1e-3, initStd=0.05, seed=7),
    ]
    rows = features(labelled).cache()
    try:
        return Pipeline(stages=stages).fit(rows)
    finally:
        rows.unpersist()


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from training to measure the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_model(spark: SparkSession, root: str) -> PipelineModel:
    """The quality model of the labelled documents under ``root``."""
    labels = read(spark, root, "labels", "doc_id", F.col("quality").cast("double").alias("label")).filter("label is not null and doc_id is not null")
    usable = labels.filter(~held_out(F.col("doc_id")))
    share = min(1.0, TRAINING_ROWS / max(1, usable.count()))
    drawn = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return train(stage_table(documents(spark, root).join(F.broadcast(drawn), "doc_id").select("text", "label")))


def scored(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good. Columns of the
    same name are replaced."""
    added = model.transform(features(docs)).withColumn("score", vector_to_array("_probability")[1])
    return added.select(*[name for name in docs.columns if name != "score"], "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, and whether it was kept from training."""
    return scored(documents(spark, root), document_model(spark, root)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
