"""Storage notifications: deduplication and the list of raw listing files to read.

Notifications arrive at least once and out of order. A repeated delivery carries the same
``event_id``; for one key, a larger ``sequencer`` (compared as text) is the later change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schema import CREATED_EVENT_PREFIX, RAW_KEY_PREFIX, RAW_KEY_SUFFIX

EVENT_COLUMNS = ("event_id", "event_name", "object_key", "size_bytes", "event_time", "sequencer")


def dedupe_file_events(events: DataFrame) -> DataFrame:
    """One row per distinct ``event_id`` (repeated deliveries are identical)."""
    return events.select(*EVENT_COLUMNS).dropDuplicates(["event_id"])


def is_listing_key(col: str = "object_key"):
    """Keys of delivered listing files: under ``raw/listings/`` and ending in ``.csv`` (case-sensitive)."""
    key = F.col(col)
    return key.startswith(RAW_KEY_PREFIX) & key.endswith(RAW_KEY_SUFFIX)


def is_created(col: str = "event_name"):
    return F.col(col).startswith(CREATED_EVENT_PREFIX)


def select_new_raw_files(events: DataFrame) -> DataFrame:
    """Listing files that exist: keys whose latest change is a creation, with its size, time and versions."""
    unique = dedupe_file_events(events.where(is_listing_key()))
    latest = unique.groupBy("object_key").agg(
        F.max_by(F.struct("event_name", "size_bytes", "event_time"), "sequencer").alias("_last"),
        F.count(F.when(is_created(), 1)).alias("versions"),
    )
    return latest.where(F.col("_last.event_name").startswith(CREATED_EVENT_PREFIX)).select(
        "object_key", "_last.size_bytes", "_last.event_time", "versions"
    )


def reconcile_files_and_events(events: DataFrame, raw: DataFrame) -> DataFrame:
    """Announced listing keys against keys actually read, with the rows read per key."""
    announced = select_new_raw_files(events).select("object_key", F.lit(True).alias("announced"))
    read = raw.groupBy(F.col("source_file").alias("object_key")).agg(F.count(F.lit(1)).alias("rows"))
    read = read.withColumn("read", F.lit(True))
    joined = announced.join(read, "object_key", "full")
    return joined.select(
        "object_key",
        F.coalesce("announced", F.lit(False)).alias("announced"),
        F.coalesce("read", F.lit(False)).alias("read"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def reuploaded_raw_files(events: DataFrame) -> DataFrame:
    """Listing keys created more than once, with first and last creation time and a size-change flag."""
    created = dedupe_file_events(events.where(is_listing_key() & is_created()))
    return (
        created.groupBy("object_key")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            (F.countDistinct("size_bytes") > 1).alias("size_changed"),
        )
        .where(F.col("versions") >= 2)
    )


def notification_counts(events: DataFrame) -> DataFrame:
    """Per event type: notifications received, distinct notifications, repeats and distinct keys."""
    return (
        events.groupBy("event_name")
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.countDistinct("event_id").alias("distinct_events"),
            F.countDistinct("object_key").alias("keys"),
        )
        .select("event_name", "received", "distinct_events", (F.col("received") - F.col("distinct_events")).alias("repeats"), "keys")
    )
