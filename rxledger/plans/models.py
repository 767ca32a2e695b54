"""Learned models over registry data, trained and applied with Spark ML.

Training and scoring are distributed (feature hashing, one-hot encoding and
logistic regression or naive Bayes fit by tree aggregation), so the models
train on the whole tables rather than on a sample pulled to one machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    Imputer,
    IndexToString,
    NGram,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger import vocab
from rxledger.functions import clean, extract
from rxledger.functions.text import lenient_number
from rxledger.operators import adverse_events as ae
from rxledger.operators import versions as ver
from rxledger.session import stage_table
from rxledger.sources.tables import read_table

HASH_FEATURES = 1 << 12


def _holdout(ord_col: str = "_ord", every: int = 5) -> F.Column:
    """Rows set aside for evaluation: those whose order number is a multiple of ``every``."""
    return (F.col(ord_col) % every) == 0


def study_features(studies: DataFrame) -> DataFrame:
    """Current version of each study with model-ready columns."""
    current = ver.latest_versions(studies)
    dtype = current.schema["enrollment"].dataType.simpleString()
    size = lenient_number("enrollment", dtype)
    return current.select(
        "study_id",
        "_ord",
        "status",
        F.coalesce(clean.normalize_phase("phase"), F.lit("missing")).alias("f_phase"),
        F.coalesce(clean.normalize_sex("gender"), F.lit("missing")).alias("f_sex"),
        F.coalesce("study_type", F.lit("missing")).alias("f_type"),
        F.coalesce("sponsor_type", F.lit("missing")).alias("f_sponsor"),
        F.log1p(F.greatest(size, F.lit(0.0))).alias("f_log_size"),
        size.isNull().cast("double").alias("f_size_missing"),
        F.col("start_year").cast("double").alias("f_year"),
        F.col("start_year").isNull().cast("double").alias("f_year_missing"),
        F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("brief_summary", F.lit(""))).alias("f_text"),
    )


def termination_pipeline() -> Pipeline:
    cats = ["f_phase", "f_sex", "f_type", "f_sponsor"]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=[c + "_i" for c in cats], handleInvalid="keep"),
            OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_v" for c in cats], handleInvalid="keep"),
            Imputer(inputCols=["f_year", "f_log_size"], outputCols=["f_year_f", "f_log_size_f"], strategy="median"),
            RegexTokenizer(inputCol="f_text", outputCol="f_tokens", pattern=r"\W+", minTokenLength=3),
            HashingTF(inputCol="f_tokens", outputCol="f_tf", numFeatures=HASH_FEATURES),
            VectorAssembler(
                inputCols=[c + "_v" for c in cats]
                + ["f_year_f", "f_log_size_f", "f_size_missing", "f_year_missing", "f_tf"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01, elasticNetParam=0.0),
        ]
    )


def trial_termination_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each study stops early (terminated or withdrawn).

    Trained on completed and stopped studies, leaving out those whose current
    ``_ord`` is a multiple of five so they can measure held-out accuracy.
    """
    feats = study_features(read_table(spark, root, "studies"))
    label = (
        F.when(F.col("status").isin(*vocab.STOPPED_STATUSES), F.lit(1.0))
        .when(F.col("status") == "COMPLETED", F.lit(0.0))
    )
    data = feats.withColumn("label", label)
    train = data.filter(F.col("label").isNotNull() & ~_holdout())
    model = termination_pipeline().fit(train)
    scored = model.transform(data)
    return scored.select("study_id", vector_to_array("probability")[1].alias("p_stop"))


def organ_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="rule_organ", outputCol="label"),
            RegexTokenizer(inputCol="_chars", outputCol="_c", pattern="", gaps=True, toLowercase=True),
            NGram(n=3, inputCol="_c", outputCol="_tri"),
            RegexTokenizer(inputCol="event_name", outputCol="_words", pattern=r"[^\p{L}]+", toLowercase=True),
            HashingTF(inputCol="_tri", outputCol="_tri_tf", numFeatures=HASH_FEATURES),
            HashingTF(inputCol="_words", outputCol="_word_tf", numFeatures=HASH_FEATURES),
            VectorAssembler(inputCols=["_tri_tf", "_word_tf"], outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5),
        ]
    )


def event_organ_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Organ system of every distinct cleaned event name: from the keyword rules
    where they match, otherwise from a model trained on the names they match
    (character trigrams and words)."""
    # Each spelling is cleaned once, however many rows have it.
    spellings = read_table(spark, root, "adverse_events").groupBy("adverse_event_name").agg(F.count(F.lit(1)).alias("_n"))
    cleaned = spellings.select(clean.clean_event_name("adverse_event_name").alias("event_name"), "_n").filter(F.col("event_name").isNotNull())
    names = cleaned.groupBy("event_name").agg(F.sum("_n").alias("event_rows"))
    names = extract.with_organ_system(names, "event_name", "rule_organ").select(
        "event_name",
        "event_rows",
        "rule_organ",
        F.concat(F.lit(" "), F.lower("event_name"), F.lit(" ")).alias("_chars"),
    )
    # Training and scoring read the names several times, the event rows only once.
    names = stage_table(names)
    train = names.filter(F.col("rule_organ").isNotNull())
    model = organ_pipeline().fit(train)
    labels = model.stages[0].labelsArray[0]
    scored = IndexToString(inputCol="prediction", outputCol="model_organ", labels=labels).transform(
        model.transform(names)
    )
    return scored.select(
        "event_name",
        "event_rows",
        "rule_organ",
        F.coalesce("rule_organ", "model_organ").alias("organ_system"),
        F.when(F.col("rule_organ").isNotNull(), F.lit("rule")).otherwise(F.lit("model")).alias("organ_source"),
        F.array_max(vector_to_array("probability")).alias("model_confidence"),
    )


def serious_pipeline() -> Pipeline:
    """Name, grade and their combination are hashed, so no list of event names
    is ever gathered; counts enter on a log scale."""
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=["f_name", "f_grade", "f_both"], outputCol="f_hashed", numFeatures=HASH_FEATURES),
            VectorAssembler(inputCols=["f_hashed", "f_freq", "f_freq_missing", "f_log_affected", "f_log_at_risk"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    )


def serious_features(events: DataFrame, *columns: str) -> DataFrame:
    """What the seriousness model reads of each event row, beside ``columns``."""
    affected = lenient_number("num_affected", events.schema["num_affected"].dataType.simpleString())
    at_risk = lenient_number("num_at_risk", events.schema["num_at_risk"].dataType.simpleString())
    name = F.coalesce("ae_name_clean", F.lit("missing"))
    grade = F.coalesce(F.col("severity_grade").cast("string"), F.lit("missing"))
    return ae.event_rows(events).select(
        *columns,
        name.alias("f_name"),
        grade.alias("f_grade"),
        F.concat_ws(" ", name, grade).alias("f_both"),
        F.log1p(F.greatest(F.coalesce("frequency_pct", F.lit(0.0)), F.lit(0.0))).alias("f_freq"),
        F.col("frequency_pct").isNull().cast("double").alias("f_freq_missing"),
        F.log1p(F.greatest(F.coalesce(affected, F.lit(0.0)), F.lit(0.0))).alias("f_log_affected"),
        F.log1p(F.greatest(F.coalesce(at_risk, F.lit(0.0)), F.lit(0.0))).alias("f_log_at_risk"),
    )


def serious_event_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that reviewers confirm an adverse event row as serious.

    Learned from the reviewed rows by cleaned name, grade, frequency and counts;
    every row is scored. Rows whose ``_ord`` is a multiple of five are held out
    of training; ``held_out`` marks them."""
    events = read_table(spark, root, "adverse_events")
    reviews = read_table(spark, root, "event_reviews").select(F.col("event_ord").alias("_ord"), F.col("confirmed_serious").cast("double").alias("label"))
    # Events meet their reviews as reported, since features are wider. Training reads the
    # result several times, so it is written once.
    reviewed = events.join(reviews.filter("label is not null"), "_ord").filter(~_holdout())
    model = serious_pipeline().fit(stage_table(serious_features(reviewed, "label")))
    return model.transform(serious_features(events, "_ord", "study_id", "is_serious")).select(
        "_ord",
        "study_id",
        "is_serious",
        vector_to_array("probability")[1].alias("p_serious"),
        _holdout().alias("held_out"),
    )
