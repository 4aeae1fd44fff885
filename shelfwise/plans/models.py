"""Learned and graph-based jobs: identity resolution, near duplicates, category fill-in,
segments and stratified samples."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import classify, graph, sampling, segments, similarity
from shelfwise.sources.tables import read_table

log = logging.getLogger(__name__)


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transformed_listings")


def product_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item codes grouped into products through shared normalized titles."""
    return graph.product_identity_resolution(read_table(spark, data_dir, "listing_rows"))


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct titles whose word sets overlap by Jaccard 0.8 or more."""
    return similarity.near_duplicate_titles(_cleaned(spark, data_dir), 0.8)


def category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category for each product name that has none; logs held-out accuracy."""
    predictions, metrics = classify.fill_missing_categories(_cleaned(spark, data_dir))
    m = metrics.collect()[0]
    log.info(
        "category model: held-out accuracy %s over %s rows, baseline %s, seen-title accuracy %s",
        m["accuracy"], m["heldout_rows"], m["baseline_accuracy"], m["seen_title_accuracy"],
    )
    return predictions


def category_from_title_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the title classifier against always predicting the top label."""
    return classify.fill_missing_categories(_cleaned(spark, data_dir))[1]


def price_rating_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per price quartile band and rating bucket, with price and rating summaries."""
    return segments.price_rating_segments(_cleaned(spark, data_dir))


def sample_listings_by_category(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One percent of cleaned rows per category, exactly ceil(n / 100), uniformly at random."""
    return sampling.stratified_sample(_cleaned(spark, data_dir), "category", 0.01, seed)
