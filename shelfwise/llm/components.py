"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id of its component: columns ``id``, ``component``.

    ``links`` has the integer columns ``a`` and ``b``; order, repeats, self-links and nulls do not
    matter, and ids without a link to another id are left out.

    Each round hooks the larger neighbours of an id, then the smaller ones, to its smallest
    neighbour, until only stars around the smallest ids remain. The number of rounds grows with the
    logarithm of the longest path. Minimums are combined before the shuffle, so a hub with very
    many links is no single task's work, and every round is written to the shared checkpoint
    folder, from which a lost executor's work resumes.
    """
    shared_root(links.sparkSession)
    up, down = F.greatest("a", "b"), F.least("a", "b")
    stars = links.where("a <> b").select(up.alias("a"), down.alias("b")).distinct().checkpoint()
    before = None
    while (state := _digest(stars)) != before:
        before = state
        stars = _hook_smaller(_hook_larger(stars)).checkpoint()
    centres = stars.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(centres)


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, equal for equal sets of links."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())


def _hook_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hook_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
