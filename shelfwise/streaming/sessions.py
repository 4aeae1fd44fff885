"""User sessions, kept current as events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import clock_micros
from shelfwise.streaming.run import run_stream, setting


def stream_sessions(
    events: DataFrame,
    out_dir: str,
    late_dir: str,
    checkpoint: str,
    gap_hours: int = 6,
    late_after_hours: int = 24,
    trigger: dict | None = None,
    state_partitions: int = 24,
) -> None:
    """Group a stream of user events into sessions: ``user_id, session_start, session_end, events`` in ``out_dir``.

    ``events`` has ``user_id``, ``ts``, when the event happened, and ``arrived_at``. A session ends ``gap_hours`` after its
    last event; one at exactly that time starts the next. An event that arrives more than ``late_after_hours`` after it
    happened is late: it belongs to no session and goes to ``late_dir`` with all its columns. Rows without user or
    time are left out.

    A session is written, once, when no event can join it any more. The clock for that is the latest ``ts`` seen, also of
    rows without a user: such a row, later than all sessions by a day and the gap, closes them.

    Only open sessions are kept between batches. Each of the ``state_partitions`` that hold them is read and stored
    with every batch, however little is in it; their number is fixed by the first run on a checkpoint.
    """
    late = F.coalesce(clock_micros("arrived_at") - clock_micros("ts") > late_after_hours * 3_600_000_000, F.lit(False))
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    # Sessions merge if they touch; one that starts as another ends must not.
    gap = f"{gap_hours * 3_600_000_000 - 1} microseconds"
    timed = events.where(~late).withColumn("at", F.timestamp_micros(clock_micros("ts"))).withWatermark("at", f"{late_after_hours} hours")
    # The condition names the time, so that Spark applies it after the clock has seen the row.
    users = timed.where(F.when(F.col("at").isNotNull(), F.col("user_id").isNotNull()))
    sessions = users.groupBy(F.session_window("at", gap), "user_id").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events")
    )
    for name, rows, folder in (("late", events.where(late & known), late_dir), ("sessions", sessions.drop("session_window"), out_dir)):
        writer = rows.writeStream.format("parquet").option("path", folder).option("checkpointLocation", f"{checkpoint}/{name}")
        with setting(events.sparkSession, "spark.sql.shuffle.partitions", state_partitions):
            run_stream(writer.outputMode("append"), trigger)
