"""Nested study documents for a search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions import clean
from rxledger.operators import studies as st
from rxledger.operators import versions as ver
from rxledger.operators.drugs import cleaned_name
from rxledger.session import output_path_for
from rxledger.sources.sinks import write_json_lines
from rxledger.sources.tables import load_tables


def listed(rows: DataFrame, element: Column, name: str) -> DataFrame:
    """Per study, the distinct non-null ``element`` values by first appearance.
    Repeats are merged before a study's values come together."""
    firsts = rows.select("study_id", "_ord", element.alias("v")).filter(F.col("v").isNotNull()).groupBy("study_id", "v").agg(F.min("_ord").alias("o"))
    ordered = F.array_sort(F.collect_list(F.struct("o", "v")))
    return firsts.groupBy("study_id").agg(F.transform(ordered, lambda x: x["v"]).alias(name))


def _record(**fields: str) -> Column:
    """A struct of columns under new names; null when all of them are."""
    return F.when(F.coalesce(*fields.values()).isNotNull(), F.struct(*[F.col(c).alias(name) for name, c in fields.items()]))


def study_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One nested document per study with its drugs, conditions, interventions and publications, written as JSON lines."""
    t = load_tables(spark, root)
    lists = {
        "drugs": listed(t["drugs"], F.nullif(cleaned_name(t["drugs"]), F.lit("")), "drugs"),
        "conditions": listed(t["conditions"], _record(name="condition_name", mesh_id="condition_mesh_id"), "conditions"),
        "interventions": listed(t["disposition"], _record(name="intervention_name", type="intervention_type", group_type="group_type"), "interventions"),
        "publications": listed(st.publication_rows(t["relations"]), F.col("related_id"), "publications"),
    }
    documents = ver.latest_versions(t["studies"]).select(
        "study_id", "title", clean.normalize_phase("phase").alias("trial_phase"), clean.normalize_status("status").alias("current_status")
    )
    for name, values in lists.items():
        documents = documents.join(values, "study_id", "left").withColumn(name, F.coalesce(name, F.array().cast(values.schema[name].dataType)))
    path = out or output_path_for(spark, "study_documents", root)
    write_json_lines(documents, path)
    return spark.read.schema(documents.schema).json(path)
