"""Streams over small files made here: exact CSV values, sessions and absences, each with a restart."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from shelfwise.schema import RAW_COLUMNS
from shelfwise.streaming.absences import read_absences, stream_absences
from shelfwise.streaming.collect import read_csv_rows, read_quarantine, stream_csv_rows, stream_quarantine
from shelfwise.streaming.sessions import stream_sessions

# Made-up values with everything that a CSV file has to protect.
HARD = ['say "hi"', "a,b", "two\nlines", "cr\r\nlf", "\\", '\\"', 'end\\', "\ttab\t", "日本 😀", "  padded  ", "", "   ", '"', "'", "#x"]


def _csv(path, columns, rows, mtime):
    lines = [",".join(columns)] + [",".join('"' + v.replace('"', '""') + '"' for v in row) for row in rows]
    path.write_bytes(("\n".join(lines) + "\n").encode())
    os.utime(path, (mtime, mtime))


def test_csv_values_arrive_unchanged_over_a_restart(spark, tmp_path):
    (tmp_path / "in").mkdir()
    titles = [c.replace("_", " ").title() for c in RAW_COLUMNS]
    rows = [[HARD[(k + j) % len(HARD)] for j in range(10)] for k in range(len(HARD))]
    _csv(tmp_path / "in" / "a.csv", titles, rows + rows[:2], 1_700_000_000)
    args = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    stream_csv_rows(spark, *args)
    _csv(tmp_path / "in" / "b.csv", [t.upper() for t in titles[::-1]], [r[::-1] for r in rows], 1_700_000_100)
    for _ in range(2):
        stream_csv_rows(spark, *args)
    want = [[v.strip(" ") or None for v in r] for r in [*rows, *rows[:2], *rows]]
    got = read_csv_rows(spark, args[1]).collect()
    assert sorted(repr(list(r)[1:]) for r in got) == sorted(map(repr, want))
    assert sorted(r.source_file.rsplit("/", 1)[1] for r in got) == ["a.csv"] * (len(rows) + 2) + ["b.csv"] * len(rows)

    _csv(tmp_path / "in" / "c.csv", titles[1:], [r[1:] for r in rows], 1_700_000_200)
    with pytest.raises(StreamingQueryException, match="c.csv lacks the columns product_name"):
        stream_csv_rows(spark, *args)
    assert read_csv_rows(spark, args[1]).count() == len(want)


def _batches(spark, folder, frames, start=0):
    """One Parquet file per frame, in order."""
    for k, frame in enumerate(frames, start):
        frame.coalesce(1).write.parquet(f"{folder}/{k}")
        for name in os.listdir(f"{folder}/{k}"):
            os.utime(f"{folder}/{k}/{name}", (1_700_000_000 + k, 1_700_000_000 + k))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*/*.parquet")


def test_quarantine_counts_a_file_once(spark, tmp_path):
    schema = "source_file string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    row = ("f1", "name", "toys", "free", " ", "1.2.3", "12", "yesterday", None, None, None)
    folder, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    _batches(spark, folder, [spark.createDataFrame([row, row], schema)])
    stream_quarantine(_stream(spark, folder, schema), out, checkpoint)
    _batches(spark, folder, [spark.createDataFrame([("f2", *row[1:]), row], schema)], 1)
    for _ in range(2):
        stream_quarantine(_stream(spark, folder, schema), out, checkpoint)
    got = {(r.source_file, r.field, r.raw_text): r.rows for r in read_quarantine(spark, out).collect()}
    texts = {"current_discounted_price": "free", "rating": "1.2.3", "collected_at": "yesterday"}
    assert got == {(f, c, t): n for f, n in (("f1", 3), ("f2", 1)) for c, t in texts.items()}


def test_quarantine_takes_many_files_in_few_tasks(spark, tmp_path, capsys):
    """Finding a batch's files takes no task for each of them, and only the values that are judged are read."""
    schema = "source_file string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    folder, files = str(tmp_path / "in"), 40
    rows = [(f"f{k}", "name", "toys", "free", *["1"] * 4, *["x"] * 3) for k in range(files)]
    spark.createDataFrame(rows, schema).repartitionByRange(files, "source_file").write.parquet(folder)
    stream = spark.readStream.schema(schema).parquet(folder)
    query = stream_quarantine(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(k) for job in tracker.getJobIdsForGroup(str(query.runId)) for k in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) < files
    query.explain()
    plan = capsys.readouterr().out
    assert "collected_at" in plan and "about_product" not in plan
    found = read_quarantine(spark, str(tmp_path / "out")).where("field = 'current_discounted_price'")
    assert {r.source_file: r.rows for r in found.collect()} == {f"f{k}": 1 for k in range(files)}


def test_sessions_end_after_the_gap_and_late_events_stay_out(spark, tmp_path):
    schema = "user_id long, ts timestamp_ntz, arrived_at timestamp_ntz, note string"
    start, hour, tick = datetime(2025, 3, 30), timedelta(hours=1), timedelta(microseconds=1)

    def event(user, at, delay=0 * hour, note="x"):
        return user, start + at, start + at + delay, note

    first = [event(1, 0 * hour), event(1, 6 * hour - tick), event(2, 0 * hour), event(2, 6 * hour), event(2, 6 * hour), event(None, hour), (3, None, start, "x")]
    second = [event(1, 12 * hour - 2 * tick), event(4, 20 * hour), event(4, 18 * hour, 24 * hour), event(4, 19 * hour, 24 * hour + tick, "late")]
    end = [(None, start + 200 * hour, None, None)]
    folder, out, late, checkpoint = (str(tmp_path / x) for x in ("in", "out", "late", "checkpoint"))
    for k, rows in enumerate((first, second, end)):
        _batches(spark, folder, [spark.createDataFrame(rows, schema)], k)
        stream_sessions(_stream(spark, folder, schema), out, late, checkpoint)
    got = {(r.user_id, r.session_start - start, r.session_end - start, r.events) for r in spark.read.parquet(out).collect()}
    assert got == {
        (1, 0 * hour, 12 * hour - 2 * tick, 3), (2, 0 * hour, 0 * hour, 1), (2, 6 * hour, 6 * hour, 2), (4, 18 * hour, 20 * hour, 2),
    }
    assert [tuple(r) for r in spark.read.parquet(late).collect()] == [event(4, 19 * hour, 24 * hour + tick, "late")]


def test_open_sessions_take_few_partitions(spark, tmp_path):
    """Each one costs time with every batch, so their number doesn't follow the session's setting for shuffles."""
    schema = "user_id long, ts timestamp_ntz, arrived_at timestamp_ntz"
    at, checkpoint = datetime(2025, 1, 1), str(tmp_path / "checkpoint")
    _batches(spark, str(tmp_path / "in"), [spark.createDataFrame([(1, at, at)], schema)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        stream_sessions(_stream(spark, str(tmp_path / "in"), schema), str(tmp_path / "out"), str(tmp_path / "late"), checkpoint, state_partitions=3)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([x for x in os.listdir(f"{checkpoint}/sessions/state/0") if x.isdigit()]) == 3


def test_absences_are_reported_while_they_last(spark, tmp_path):
    schema = "product_name string, file_modified_at timestamp"
    start = datetime(2025, 1, 1)

    def file(day, *names):
        return spark.createDataFrame([(n, start + timedelta(days=day)) for n in names], schema)

    folder, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    _batches(spark, folder, [file(0, " a ", "a", "b", "c"), file(0, "d"), file(30, "b", None), file(31, "", None)])
    stream_absences(_stream(spark, folder, schema), out, checkpoint)

    def found():
        rows = read_absences(spark, out).collect()
        return {(r.product_name, (r.last_seen_at - start).days, r.returned_at and (r.returned_at - start).days) for r in rows}

    assert found() == {("a", 0, None), ("c", 0, None), ("d", 0, None)}
    _batches(spark, folder, [file(40, "a", "A"), file(70, "x"), file(71, "A")], 4)
    for _ in range(2):
        stream_absences(_stream(spark, folder, schema), out, checkpoint)
    assert found() == {("a", 0, 40), ("c", 0, None), ("d", 0, None), ("b", 30, None), ("a", 40, None), ("A", 40, 71)}


def test_absences_are_exact_within_and_across_batches(spark, tmp_path):
    """An absence counts from one microsecond over the span, and is reported once, however files are taken together."""
    schema, start, days = "product_name string, file_modified_at timestamp", datetime(2025, 1, 1), timedelta(days=30)
    tick = timedelta(microseconds=1)
    seen = [("a", 0 * days), ("b", tick), ("c", tick), ("a", days + tick), ("b", days + tick), ("c", 2 * days), ("b", 3 * days)]
    want = {("a", start, start + days + tick), ("a", start + days + tick, None), ("b", start + days + tick, start + 3 * days), ("c", start + tick, start + 2 * days)}
    _batches(spark, str(tmp_path / "in"), [spark.createDataFrame([(n, start + at)], schema) for n, at in seen])
    for files in (1, 3, 100):
        out = str(tmp_path / f"out{files}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(f"{tmp_path}/in/*/*.parquet")
        stream_absences(stream, out, str(tmp_path / f"checkpoint{files}"))
        assert {tuple(r) for r in read_absences(spark, out).collect()} == want
        assert spark.read.parquet(out).where("returned IS NULL").groupBy("product_name", "last_seen").count().where("count > 1").isEmpty()
