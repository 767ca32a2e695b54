"""What texts and papers say about each drug: its own dose in an intervention text that
names several drugs, and the publications of its studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.text import strip_ws
from rxledger.operators import drugs as dr
from rxledger.operators import studies as st
from rxledger.operators.mentions import named_parts
from rxledger.operators.pairs import group_products
from rxledger.session import output_path_for, stage_table
from rxledger.sources.sinks import write_csv
from rxledger.sources.tables import read_table


def _study_drugs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``study_id, drug_name`` with cleaned names."""
    return dr.clean_drug_identity(read_table(spark, root, "drugs")).select("study_id", "drug_name").filter("drug_name != ''").distinct()


def intervention_drug_doses(spark: SparkSession, root: str) -> DataFrame:
    """Every drug that an intervention text names, with the dose, route and schedule
    given for it there, and whether the study lists that drug.

    Each different text is searched once, however many rows repeat it.
    """
    listed = stage_table(_study_drugs(spark, root))
    rows = read_table(spark, root, "disposition").select("_ord", "study_id", F.lower("intervention_name").alias("text"))
    parts = named_parts(rows.select("text").distinct(), listed.select(F.col("drug_name").alias("name")).distinct())
    doses = st.parse_dose_text(parts, "part").drop("part", "dose_summary").withColumnRenamed("name", "drug_name")
    found = rows.join(doses, "text").join(listed.withColumn("is_listed", F.lit(True)), ["study_id", "drug_name"], "left")
    return found.select(
        "_ord", "study_id", "drug_name", F.coalesce("is_listed", F.lit(False)).alias("is_listed"), "dose_amount", "dose_unit", "route", "frequency"
    )


def drug_publication_links(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every publication of each drug's studies, with the number of studies that link the
    two: a reading list for what registries don't record. Also written as CSV."""
    drugs = stage_table(_study_drugs(spark, root).filter("study_id is not null"))
    papers = st.publication_rows(read_table(spark, root, "relations")).select("study_id", F.lower(strip_ws("related_id")).alias("publication_id"))
    papers = stage_table(papers.filter("study_id is not null and publication_id != ''").distinct())
    paper = F.col("publication_id")
    kind = F.when(paper.rlike(r"^[0-9]+\z"), "pmid").when(paper.startswith("10."), "doi").otherwise("other")
    shared = group_products(drugs, papers, "study_id").groupBy("drug_name", "publication_id").agg(F.count(F.lit(1)).alias("num_studies"))
    links = stage_table(shared.select("drug_name", "publication_id", kind.alias("id_type"), "num_studies"))
    write_csv(links, out or output_path_for(spark, "drug_publication_links", root))
    return links
