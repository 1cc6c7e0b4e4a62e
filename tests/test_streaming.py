"""Streaming jobs: same result as the batch jobs, and restarts neither lose nor repeat."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfmark.plans import jobs
from shelfmark.sources.schemas import STATE_TABLES, TABLE_DDL
from shelfmark.sources.tables import read_table, table_path
from shelfmark.streaming import desk_stream

NOW = "2026-07-01 12:00:00"


def split_snapshot(spark, source: str, parts: int) -> tuple[str, list]:
    """A copy of ``source`` whose desk events are split, in arrival order, into ``parts`` files.

    Returns the new snapshot folder and the event files, so a test can release them one by one.
    """
    root = tempfile.mkdtemp(prefix="shelfmark-stream-")
    for name in STATE_TABLES:
        os.symlink(table_path(source, name), table_path(root, name))
    events = read_table(spark, source, "desk_events")
    staged = f"{root}/_parts"
    (
        events.withColumn("__part", F.ntile(parts).over(
            __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ingested_at", "event_id")
        ))
        .write.partitionBy("__part")
        .parquet(staged)
    )
    files = []
    for part in range(1, parts + 1):
        folder = f"{staged}/__part={part}"
        files += [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]
    os.makedirs(table_path(root, "desk_events"))
    return root, files


def release(files, root: str, upto: int) -> None:
    """Copy the first ``upto`` event files into the snapshot, one second apart in mtime.

    The file source orders new files by modification time, so distinct times keep the
    arrival order.
    """
    target = table_path(root, "desk_events")
    base = 1_700_000_000
    for i, f in enumerate(files[:upto]):
        dest = f"{target}/part-{i:05d}.parquet"
        if not os.path.exists(dest):
            shutil.copy(f, dest)
            os.utime(dest, (base + i, base + i))


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_ingest_stream_equals_batch(spark, snapshot):
    from tests.conftest import data_root

    path = f"{data_root()}/{snapshot}"
    out = tempfile.mkdtemp(prefix="shelfmark-ingest-")
    streamed = desk_stream.ingest_stream(spark, path, f"{out}/s")
    batch = jobs.ingest_desk_events(spark, path, out=f"{out}/b")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_ingest_stream_resumes_without_loss_or_repeats(spark, sf001):
    root, files = split_snapshot(spark, sf001, 4)
    out = tempfile.mkdtemp(prefix="shelfmark-ingest-")
    release(files, root, 2)
    first = desk_stream.ingest_stream(spark, root, f"{out}/s", max_files_per_trigger=1)
    release(files, root, len(files))
    resumed = desk_stream.ingest_stream(spark, root, f"{out}/s", max_files_per_trigger=1)
    batch = jobs.ingest_desk_events(spark, sf001, out=f"{out}/b")
    assert first.count() < resumed.count()
    assert resumed.groupBy("event_id").count().where("count > 1").count() == 0
    assert resumed.exceptAll(batch).count() == 0 and batch.exceptAll(resumed).count() == 0


def test_event_stream_single_batch_equals_apply_events(spark, sf001):
    out = tempfile.mkdtemp(prefix="shelfmark-run-")
    streamed = desk_stream.run_event_stream(spark, sf001, f"{out}/s", as_of=NOW)
    applied = jobs.apply_events(spark, sf001, out=f"{out}/b")
    got = streamed.drop("batch_id")
    assert got.exceptAll(applied).count() == 0 and applied.exceptAll(got).count() == 0


@pytest.mark.parametrize("parts", [3])
def test_event_stream_restart_equals_uninterrupted_run(spark, sf001, parts):
    root, files = split_snapshot(spark, sf001, parts)
    release(files, root, len(files))
    out = tempfile.mkdtemp(prefix="shelfmark-run-")
    # The uninterrupted run also merges its small segments after every batch.
    whole = desk_stream.run_event_stream(
        spark, root, f"{out}/whole", max_files_per_trigger=1, compact_after=1
    )

    root2, files2 = split_snapshot(spark, sf001, parts)
    release(files2, root2, 1)
    desk_stream.run_event_stream(spark, root2, f"{out}/restart", max_files_per_trigger=1)
    release(files2, root2, len(files2))
    resumed = desk_stream.run_event_stream(spark, root2, f"{out}/restart", max_files_per_trigger=1)

    assert resumed.select("batch_id").distinct().count() == parts
    # A restarted stateful stream may spend a batch id on an empty watermark batch, so
    # batches are compared by their order, not by their ids.
    order = {"whole": whole, "resumed": resumed}
    ranked = {}
    for key, df in order.items():
        ids = [r[0] for r in df.select("batch_id").distinct().orderBy("batch_id").collect()]
        mapping = spark.createDataFrame([(b, i) for i, b in enumerate(ids)], "batch_id INT, seq INT")
        ranked[key] = df.join(mapping, "batch_id").drop("batch_id")
    assert ranked["whole"].exceptAll(ranked["resumed"]).count() == 0
    assert ranked["resumed"].exceptAll(ranked["whole"]).count() == 0
    # Every distinct event is applied once across all batches.
    assert resumed.groupBy("event_id").count().where("count > 1").count() == 0
    whole_tables = desk_stream.TableVersions(spark, root, f"{out}/whole/state").latest_tables()
    resumed_tables = desk_stream.TableVersions(spark, root2, f"{out}/restart/state").latest_tables()
    for name in ("borrow", "bookcopy", "payment", "reserve"):
        a = getattr(whole_tables, name)
        b = getattr(resumed_tables, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_event_stream_tables_equal_batch_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="shelfmark-run-")
    desk_stream.run_event_stream(spark, sf001, f"{out}/s", as_of=NOW)
    jobs.apply_events(spark, sf001, out=f"{out}/b")
    streamed = desk_stream.TableVersions(spark, sf001, f"{out}/s/state").latest_tables()
    for name in ("borrow", "bookcopy", "payment", "reserve"):
        a = getattr(streamed, name)
        b = read_table(spark, f"{out}/b", name)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_events_that_arrive_days_late_and_out_of_order_are_kept(spark, odd):
    # Made up for the test: reservations of several days, the oldest in the last file, and a copy.
    rows = [(i, "reserve", f"2026-06-{28 - day} 09:00:00") for day in range(3) for i in range(9000000 + day, 9000060, 3)]
    root = tempfile.mkdtemp(prefix="shelfmark-late-")
    for name in STATE_TABLES:
        os.symlink(table_path(odd, name), table_path(root, name))
    target = table_path(root, "desk_events")
    os.makedirs(target)
    member = read_table(spark, odd, "members").agg(F.min("id")).first()[0]
    book = read_table(spark, odd, "book").agg(F.min("id")).first()[0]
    wanted = read_table(spark, odd, "desk_events").schema
    for day in range(3):
        part = [r for r in rows if r[0] % 3 == (9000000 + day) % 3] + rows[:1]
        events = spark.createDataFrame(part, "event_id long, kind string, at string").select(
            "event_id", "kind", F.col("at").cast("timestamp_ntz").alias("ts"), F.col("at").cast("timestamp_ntz").alias("ingested_at"),
            F.lit(member).alias("member_id"), F.lit(None).cast("long").alias("copy_id"),
            F.lit(book).alias("book_id"), F.lit(None).cast("long").alias("employee_id"),
        )
        staged = f"{root}/_day{day}"
        events.select(wanted.names).coalesce(1).write.parquet(staged)
        file = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        shutil.copy(f"{staged}/{file}", f"{target}/part-{day}.parquet")
        os.utime(f"{target}/part-{day}.parquet", (1_700_000_000 + day, 1_700_000_000 + day))
    streamed = desk_stream.ingest_stream(spark, f"file://{root}", f"{root}/s", max_files_per_trigger=1)
    assert sorted(r[0] for r in streamed.select("event_id").collect()) == sorted({r[0] for r in rows})
    applied = desk_stream.run_event_stream(spark, root, f"{root}/r", max_files_per_trigger=1)
    assert sorted(r[0] for r in applied.select("event_id").collect()) == sorted({r[0] for r in rows})


def test_unreadable_commit_log_stops_the_stream(spark, odd):
    out = tempfile.mkdtemp(prefix="shelfmark-log-")
    versions = desk_stream.TableVersions(spark, odd, out)
    assert versions.commits().count() == 0
    os.makedirs(versions.log)
    with open(f"{versions.log}/part-0.parquet", "w") as file:  # made up for the test: a damaged file
        file.write("damaged")
    with pytest.raises(Exception, match="part-0"):
        versions.manifest_before(1)


def test_time_never_runs_backwards(spark, odd):
    """All rows are made up for the test: the older of two files of events arrives last."""
    root = tempfile.mkdtemp(prefix="shelfmark-clock-")
    day = dt.datetime(2026, 6, 1)
    changed = {
        "borrow": [(1, 1, 1, 1, day, day + dt.timedelta(days=14), None, None)],  # overdue from 15 June
        "bookcopy": [(1, 1, None, False, day), (2, 1, None, True, day)],
        "members": [(i, f"Reader {i}", None, None, None, None, True) for i in (1, 2)],
        "book": [(1, "Old Roads", None, None, None, None, None, None, None)],
        "librarian": [(1, "Desk", None, None, None, None)],
    }
    for name in STATE_TABLES:
        if name in changed:
            spark.createDataFrame(changed[name], TABLE_DDL[name]).write.parquet(table_path(root, name))
        else:
            read_table(spark, odd, name).where("false").write.parquet(table_path(root, name))
    out = f"{root}/out"
    for event, arrival, member in ((10, dt.datetime(2026, 6, 20), 2), (11, dt.datetime(2026, 6, 2), 1)):
        row = [(event, "checkout", arrival, arrival, member, 2, None, 1)]
        spark.createDataFrame(row, TABLE_DDL["desk_events"]).write.mode("append").parquet(table_path(root, "desk_events"))
        outcomes = desk_stream.run_event_stream(spark, root, out)
    assert {r["event_id"]: r["outcome"] for r in outcomes.collect()} == {10: "accepted", 11: "rejected"}
