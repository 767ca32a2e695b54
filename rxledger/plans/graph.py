"""Graph analyses over drugs: identity clusters and co-trial centrality.

Both are iterative DataFrame computations. Every few rounds the working
table is checkpointed to the shared checkpoint folder, which cuts the lineage
so plans stay small and a lost executor only repeats the rounds since the last
checkpoint.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.text import strip_ws
from rxledger.operators import drugs as dr
from rxledger.plans import analytics
from rxledger.session import checkpoint_root
from rxledger.sources.tables import read_table

CHECKPOINT_EVERY = 4


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def identity_links(drugs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (non-empty cleaned names) and edges linking names that share a
    DrugBank id or an RxNorm name. Each shared id links its names to the
    smallest of them (a star), never all pairs, so an id shared by many names
    adds as many edges as names."""
    named = drugs.select(
        dr.cleaned_name(drugs).alias("name"),
        F.nullif(strip_ws("drugbank_id"), F.lit("")).alias("_db"),
        F.nullif(F.lower(strip_ws("rx_norm_name")), F.lit("")).alias("_rx"),
    ).filter(F.col("name").isNotNull() & (F.col("name") != ""))
    nodes = named.select("name").distinct()
    keyed = named.select(
        "name",
        F.explode(
            F.array(
                F.when(F.col("_db").isNotNull(), F.concat(F.lit("db:"), "_db")),
                F.when(F.col("_rx").isNotNull(), F.concat(F.lit("rx:"), "_rx")),
            )
        ).alias("key"),
    ).filter(F.col("key").isNotNull())
    hub = keyed.groupBy("key").agg(F.min("name").alias("hub"))
    edges = (
        keyed.join(hub, "key")
        .filter(F.col("name") != F.col("hub"))
        .select(F.col("name").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    Each round takes, for every node, the smallest label among itself and its
    neighbours, then jumps each label to its own label (pointer jumping), which
    shortens long chains quickly. Stops when no label changes.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = _checkpointed(both)
    labels = _checkpointed(nodes.select(F.col("name").alias("node"), F.col("name").alias("label")))
    while True:
        offers = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "label"
        )
        hop = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        jumped = (
            hop.alias("a")
            .join(hop.alias("b"), F.col("a.label") == F.col("b.node"), "left")
            .select(F.col("a.node").alias("node"), F.least("a.label", "b.label").alias("label"))
        )
        jumped = _checkpointed(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), "node")
            .filter(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


def drug_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of drug names that share a DrugBank id or RxNorm name, transitively."""
    nodes, edges = identity_links(read_table(spark, root, "drugs"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("drug_name"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """Weighted PageRank on an undirected graph given as ``(a, b, w)`` rows.

    r(i) = (1 - d) / N + d * sum_j r(j) * w(i, j) / W(j), with W(j) the total
    weight of j's edges. Every node has at least one edge, so no rank leaks.
    Iterates until the largest relative change of any score is below ``tol``.
    """
    directed = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )
    totals = directed.groupBy("src").agg(F.sum("w").alias("_W"))
    transitions = _checkpointed(
        directed.join(totals, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
    )
    nodes = transitions.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    ranks = _checkpointed(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    base = (1.0 - damping) / n
    settled = ranks
    for round_no in itertools.count(1):
        contrib = (
            transitions.join(ranks.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_c"))
        )
        ranks = contrib.select("node", (F.lit(base) + F.lit(damping) * F.col("_c")).alias("rank"))
        if round_no % CHECKPOINT_EVERY:
            continue
        ranks = _checkpointed(ranks)
        # Stop once no score moved by the share ``tol`` since the last checkpoint.
        delta = (
            ranks.join(settled.withColumnRenamed("rank", "_old"), "node")
            .agg(F.max(F.abs(F.col("rank") / F.col("_old") - 1)))
            .first()[0]
        )
        settled = ranks
        if delta is None or delta < tol:
            return ranks


def drug_network_rank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank of drugs in the network of drugs tested together."""
    pairs = analytics.drug_cotrial_pairs(spark, root)
    edges = pairs.select(F.col("drug_a").alias("a"), F.col("drug_b").alias("b"), F.col("shared_studies").cast("double").alias("w"))
    return pagerank(edges).select(F.col("node").alias("drug_name"), F.col("rank").alias("rank_score"))
