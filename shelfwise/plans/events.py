"""Reports on storage notifications (``raw_file_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import file_events as ops
from shelfwise.sources.tables import read_table

EVENTS_TABLE = "raw_file_events"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENTS_TABLE)


def dedupe_file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per notification id."""
    return ops.dedupe_file_events(_events(spark, data_dir))


DEDUPE_FILE_EVENTS_SQL = """
SELECT event_id, event_name, object_key, size_bytes, event_time, sequencer
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id) AS rn FROM raw_file_events) AS _r WHERE rn = 1
"""

_LISTING = "object_key LIKE 'raw/listings/%' AND object_key LIKE '%.csv'"


def select_new_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing files that exist and must be read, one row per key."""
    return ops.select_new_raw_files(_events(spark, data_dir))


SELECT_NEW_RAW_FILES_SQL = f"""
WITH u AS (SELECT DISTINCT event_id, event_name, object_key, size_bytes, event_time, sequencer
           FROM raw_file_events WHERE starts_with(object_key, 'raw/listings/') AND ends_with(object_key, '.csv')),
l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY object_key ORDER BY sequencer DESC) AS rn FROM u),
v AS (SELECT object_key, COUNT(*) FILTER (WHERE starts_with(event_name, 'ObjectCreated:')) AS versions FROM u GROUP BY 1)
SELECT l.object_key, l.size_bytes, l.event_time, v.versions FROM l JOIN v USING (object_key)
WHERE l.rn = 1 AND starts_with(l.event_name, 'ObjectCreated:')
"""


def reconcile_files_and_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced listing files against files actually read."""
    return ops.reconcile_files_and_events(_events(spark, data_dir), read_table(spark, data_dir, "listing_rows"))


RECONCILE_FILES_AND_EVENTS_SQL = f"""
WITH a AS ({SELECT_NEW_RAW_FILES_SQL}),
r AS (SELECT source_file AS object_key, COUNT(*) AS n FROM listing_rows GROUP BY 1)
SELECT coalesce(a.object_key, r.object_key) AS object_key, a.object_key IS NOT NULL AS announced,
       r.object_key IS NOT NULL AS "read", coalesce(r.n, 0) AS "rows"
FROM a FULL OUTER JOIN r ON a.object_key = r.object_key
"""


def reuploaded_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing files created more than once under the same key."""
    return ops.reuploaded_raw_files(_events(spark, data_dir))


REUPLOADED_RAW_FILES_SQL = """
WITH u AS (SELECT DISTINCT event_id, object_key, size_bytes, event_time FROM raw_file_events
           WHERE starts_with(event_name, 'ObjectCreated:') AND starts_with(object_key, 'raw/listings/')
             AND ends_with(object_key, '.csv'))
SELECT object_key, COUNT(*) AS versions, MIN(event_time) AS first_event_time, MAX(event_time) AS last_event_time,
       COUNT(DISTINCT size_bytes) > 1 AS size_changed
FROM u GROUP BY object_key HAVING COUNT(*) >= 2
"""


def notification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications received and distinct per event type."""
    return ops.notification_counts(_events(spark, data_dir))


NOTIFICATION_COUNTS_SQL = """
SELECT event_name, COUNT(*) AS received, COUNT(DISTINCT event_id) AS distinct_events,
       COUNT(*) - COUNT(DISTINCT event_id) AS repeats, COUNT(DISTINCT object_key) AS keys
FROM raw_file_events GROUP BY event_name
"""
