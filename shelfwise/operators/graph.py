"""Product identity resolution: connected components over item codes linked by shared titles.

Links are never expanded into all pairs. The graph is kept bipartite (item code -- title), and
each round moves the smallest label across one title hop with two grouped minimums, then
jumps each label to its own label's label. Labels are checkpointed every round to the shared
checkpoint folder, which cuts the lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import trim_spaces
from shelfwise.session import shared_root


def normalized_title(c: str = "product_name"):
    """Name with spaces trimmed, white-space runs collapsed to one space, lower-cased."""
    return F.lower(F.regexp_replace(trim_spaces(c), r"(?U)\s+", " "))


def item_code_links(raw: DataFrame) -> DataFrame:
    """Distinct (item_code, title) pairs from rows whose URL holds '/dp/'; title may be NULL.

    The item code is the URL text after the first '/dp/' up to '?' or the end, as given.
    """
    url = F.col("product_url")
    rows = raw.where(url.contains("/dp/")).select(
        F.regexp_extract(url, r"/dp/([^?]*)", 1).alias("item_code"),
        normalized_title().alias("title"),
    )
    return rows.withColumn("title", F.when(F.col("title") != "", F.col("title"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node of a bipartite graph with the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``node`` and ``hub`` (here: a title). Two
    nodes are connected when they share a hub, transitively. Labels only ever become smaller, so the
    rounds end by themselves once none changes.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    edges = edges.select("node", "hub").distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        hub_min = edges.join(labels, "node").groupBy("hub").agg(F.min("label").alias("hub_label"))
        pulled = edges.join(hub_min, "hub").groupBy("node").agg(F.min("hub_label").alias("pulled"))
        # Materialized once: it feeds both sides of the pointer jump below.
        stepped = labels.join(pulled, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("pulled", "label")).alias("label")
        ).checkpoint()
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = stepped.join(parent, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("grand", "label")).alias("label")
        ).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("old")).limit(1).count() == 0:
            return labels


def product_identity_resolution(raw: DataFrame) -> DataFrame:
    """Group item codes that share a normalized title, transitively: code, group id and group size."""
    links = item_code_links(raw)
    nodes = links.select(F.col("item_code").alias("node"))
    edges = links.where(F.col("title").isNotNull()).select(F.col("item_code").alias("node"), F.col("title").alias("hub"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("item_code"), F.col("label").alias("product_group"), "group_size"
    )
