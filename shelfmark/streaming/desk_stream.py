"""The desk event stream as Structured Streaming jobs.

``ingest_stream`` validates events as they arrive and writes them to one Parquet file sink, with
clean and quarantined events in folders of their own. The sink keeps a metadata log next to its
files and the query keeps offsets and deduplication state in its checkpoint, so a restarted query
resumes where it stopped without losing or repeating events.

``run_event_stream`` applies each micro-batch to the lending tables as one batch of desk
actions (reservations, returns, checkouts). The rules need state keyed by member (the
checkout screen) and by book (the reservation queues), which one keyed state store cannot
hold, so the state lives in tables: every batch reads the table versions committed by the
previous batch, writes what changed to a fresh attempt folder, and appends the attempt and
its manifest (the segments that make up each table) to a commit log. Closed loans and
charges are added to, and only merged into larger files now and then. A batch that is replayed after a failure
writes a new attempt; readers take the last committed attempt of each batch, so nothing
is overwritten.

Redelivered events are dropped before they reach the rules: the query keeps the ``event_id``
of every event it has seen, so a copy is recognised however late it comes, and an event that
was held back for days still counts. These ids are kept on disk (RocksDB), where Spark's
default would hold them in executor memory.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.config import new_run_dir, parse_as_of
from shelfmark.functions.joins import bounded
from shelfmark.operators import intake
from shelfmark.plans.desk import IdFloors
from shelfmark.plans.jobs import DeskBatch, run_desk_batch, stage
from shelfmark.sources.events import stream_desk_events
from shelfmark.sources.schemas import TABLE_DDL
from shelfmark.sources.tables import Tables, path_exists, read_tables, table_path, write_table

OVERRIDE_SCHEMA = "id BIGINT, availability BOOLEAN, seq BIGINT"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COMMIT_SCHEMA = "batch_id BIGINT, path STRING, committed_at TIMESTAMP, manifest STRING"


def deduplicated(events: DataFrame) -> DataFrame:
    """Stream of desk events with redelivered copies dropped, whatever their order."""
    conf = events.sparkSession.conf
    if "HDFSBackedStateStoreProvider" in conf.get(STATE_STORE, "HDFSBackedStateStoreProvider"):
        conf.set(STATE_STORE, ROCKSDB)
    return events.dropDuplicates(["event_id"])


def ingest_stream(
    spark: SparkSession,
    path: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate the desk stream into ``<out>/events``, partitioned by ``valid``.

    Runs until the events available now are processed, then returns
    ``event_id, kind, ts, valid, reason`` of all events so far. Calling it again with the same
    ``out`` resumes from the checkpoint.
    """
    out = out.rstrip("/") if out else new_run_dir(spark, "ingest_stream")
    t = read_tables(spark, path)
    events = deduplicated(stream_desk_events(spark, path, max_files_per_trigger))
    checked = intake.validate_events(events, t, check_size=False)
    query = (
        checked.writeStream.format("parquet")
        .partitionBy("valid")
        .option("path", f"{out}/events")
        .option("checkpointLocation", f"{out}/_checkpoints/events")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    written = spark.read.schema(checked.schema).parquet(f"{out}/events")
    return written.select("event_id", "kind", "ts", "valid", "reason")


class TableVersions:
    """Committed versions of the changing lending tables, one per micro-batch.

    A version is a manifest: for each changing table, the list of Parquet folders
    (segments) whose union is the table. Closed loans never change again and charges are
    only appended, so a batch adds one segment of the loans it closed and one of its new
    charges, and rewrites only the open loans (a small share of all loans). Of a copy only
    the shelf flag changes, so a batch adds the flags of the copies its events touched
    as an override segment. Reservations are rewritten whole. Small segments are merged
    every ``compact_after`` batches.
    """

    def __init__(self, spark: SparkSession, snapshot: str, root: str, compact_after: int = 32):
        self.spark = spark
        self.snapshot = snapshot
        self.root = root
        self.log = f"{root}/_commits"
        self.compact_after = compact_after

    def commits(self) -> DataFrame:
        """The commit log; it is only taken as empty if nothing was ever written to it."""
        if not path_exists(self.spark, self.log):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log)

    def manifest_before(self, batch_id: int) -> dict[str, list[str]] | None:
        """Manifest of the last committed attempt of the latest batch before ``batch_id``."""
        row = (
            self.commits()
            .where(F.col("batch_id") < batch_id)
            .orderBy(F.col("batch_id").desc(), F.col("committed_at").desc())
            .select("manifest")
            .first()
        )
        return json.loads(row["manifest"]) if row else None

    def tables_of(self, manifest: dict | None) -> Tables:
        base = read_tables(self.spark, self.snapshot)
        if manifest is None:
            return base
        return base.with_(
            **{
                name: self.spark.read.schema(TABLE_DDL[name]).parquet(*manifest[name])
                for name in ("borrow", "payment", "reserve")
            },
            bookcopy=self.copies(manifest["bookcopy_base"], manifest["bookcopy_changes"]),
        )

    def copies(self, base: list[str], changes: list[str]) -> DataFrame:
        """The copy table: the base segment with the latest availability override applied.

        Only availability changes, so batches store ``(id, availability, seq)`` overrides
        instead of rewriting every copy; the latest override of a copy wins.
        """
        table = self.spark.read.schema(TABLE_DDL["bookcopy"]).parquet(*base)
        if not changes:
            return table
        latest = (
            self.spark.read.schema(OVERRIDE_SCHEMA)
            .parquet(*changes)
            .groupBy("id")
            .agg(F.max_by("availability", "seq").alias("__flag"))
            .withColumnRenamed("id", "__copy")
        )
        joined = table.join(latest, table["id"] == latest["__copy"], "left")
        flag = F.when(F.col("__copy").isNotNull(), F.col("__flag")).otherwise(
            F.col("availability")
        )
        return joined.select(
            *[flag.alias(c) if c == "availability" else table[c] for c in table.columns]
        )

    def tables_before(self, batch_id: int) -> Tables:
        return self.tables_of(self.manifest_before(batch_id))

    def latest_tables(self) -> Tables:
        return self.tables_before(2**62)

    def id_floors(self, manifest: dict | None, t: Tables) -> IdFloors:
        """The largest loan and payment ids of a version: kept in its manifest, or read once
        from the snapshot for the first batch."""
        if manifest is not None:
            return IdFloors(manifest["max_loan_id"], manifest["max_payment_id"])
        loan = t.borrow.agg(F.max("id")).first()[0]
        payment = t.payment.agg(F.max("paymentid")).first()[0]
        return IdFloors(loan or 0, payment or 0)

    def new_attempt(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"

    def write_version(
        self,
        before: dict | None,
        batch: DeskBatch,
        folder: str,
        floors: IdFloors,
        seq: int,
        now: dt.datetime,
    ) -> dict:
        """Write the batch's segments under ``folder`` and return the new manifest."""
        def put(df: DataFrame, name: str) -> str:
            path = table_path(folder, name)
            write_table(df, path)
            return path

        if before is None:
            base = read_tables(self.spark, self.snapshot)
            frozen = [put(base.borrow.where(F.col("actualreturndate").isNotNull()), "borrow_closed_base")]
            charges = [table_path(self.snapshot, "payment")]
            copy_base = [table_path(self.snapshot, "bookcopy")]
            copy_changes: list[str] = []
        else:
            frozen = before["borrow_closed"]
            charges = before["payment"]
            copy_base = before["bookcopy_base"]
            copy_changes = before["bookcopy_changes"]
        touched = bounded(batch.touched_copies.withColumnRenamed("copy_id", "__copy"))
        after = batch.tables.bookcopy
        overrides = after.join(touched, after["id"] == touched["__copy"], "left_semi").select(
            "id", "availability", F.lit(seq).cast("bigint").alias("seq")
        )
        copy_changes = copy_changes + [put(overrides, "bookcopy_changes")]
        if len(copy_changes) > self.compact_after:
            copy_base = [put(self.copies(copy_base, copy_changes), "bookcopy_merged")]
            copy_changes = []
        frozen = frozen + [put(batch.closed, "borrow_closed")]
        charges = charges + [put(batch.charges, "payment_new")]
        frozen = self._compact(frozen, "borrow", folder, "borrow_closed_merged")
        charges = self._compact(charges, "payment", folder, "payment_merged")
        open_loans = put(batch.tables.borrow.where(F.col("actualreturndate").isNull()), "borrow_open")
        # New loans are open and new charges sit in this batch's segment, so the small
        # segments bound the new high-water marks.
        top_loan = self.spark.read.parquet(open_loans).agg(F.max("id")).first()[0]
        top_payment = self.spark.read.parquet(charges[-1]).agg(F.max("paymentid")).first()[0]
        return {
            "borrow": frozen + [open_loans],
            "borrow_closed": frozen,
            "payment": charges,
            "bookcopy_base": copy_base,
            "bookcopy_changes": copy_changes,
            "reserve": [put(batch.tables.reserve, "reserve")],
            "max_loan_id": max(floors.loan, top_loan or 0),
            "max_payment_id": max(floors.payment, top_payment or 0),
            "now": now.isoformat(),
        }

    def _compact(self, paths: list[str], table: str, folder: str, name: str) -> list[str]:
        """Merge the segments after the first once they exceed ``compact_after``."""
        if len(paths) <= self.compact_after + 1:
            return paths
        merged = table_path(folder, name)
        write_table(self.spark.read.schema(TABLE_DDL[table]).parquet(*paths[1:]), merged)
        return [paths[0], merged]

    def commit(self, batch_id: int, folder: str, manifest: dict[str, list[str]]) -> None:
        row = [(batch_id, folder, dt.datetime.now(dt.timezone.utc), json.dumps(manifest))]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.log
        )

    def committed_attempts(self) -> list[str]:
        """The last committed attempt folder of every batch, in batch order."""
        latest = (
            self.commits()
            .groupBy("batch_id")
            .agg(F.max_by("path", "committed_at").alias("path"))
            .orderBy("batch_id")
        )
        return [r["path"] for r in latest.collect()]


def run_event_stream(
    spark: SparkSession,
    path: str,
    out: str | None = None,
    as_of: str | dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
    compact_after: int = 32,
    interval: str | None = None,
) -> DataFrame:
    """Apply the desk stream micro-batch by micro-batch, keeping the tables current.

    The rules take the latest arrival so far as the current time, or ``as_of`` for all batches. The
    time is kept in the commit log, so it never runs backwards when old files arrive last. With an ``interval`` such as ``"1 minute"`` the job goes on until it is stopped.
    Otherwise it processes the events available now and returns ``batch_id, event_id, kind, outcome``
    for every applied event. ``TableVersions(spark, path, out + "/state").latest_tables()``
    reads the current tables. Calling it again with the same ``out`` resumes after the last
    completed batch.
    """
    out = out.rstrip("/") if out else new_run_dir(spark, "run_event_stream")
    versions = TableVersions(spark, path, f"{out}/state", compact_after)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch (with its deduplication) would run again for every use below,
        # so it is written once to the attempt folder and read back.
        folder = versions.new_attempt(batch_id)
        events = stage(batch, folder, "events")
        if events.isEmpty():
            return
        before = versions.manifest_before(batch_id)
        if as_of is None:
            arrived = [events.agg(F.max("ingested_at")).first()[0]]
            if before and "now" in before:
                arrived.append(dt.datetime.fromisoformat(before["now"]))
            now = max(parse_as_of(time) for time in arrived if time is not None)
        else:
            now = parse_as_of(as_of)
        t = versions.tables_of(before)
        floors = versions.id_floors(before, t)
        applied = run_desk_batch(t, events, now, folder, floors)
        manifest = versions.write_version(before, applied, folder, floors, batch_id, now)
        write_table(applied.rejected, table_path(folder, "rejected_checkouts"))
        write_table(applied.outcomes, table_path(folder, "outcomes"))
        versions.commit(batch_id, folder, manifest)

    events = deduplicated(stream_desk_events(spark, path, max_files_per_trigger))
    query = (
        events.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{out}/_checkpoints/apply")
        .trigger(**({"processingTime": interval} if interval else {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return stream_outcomes(spark, versions)


def stream_outcomes(spark: SparkSession, versions: TableVersions) -> DataFrame:
    """Outcomes of all committed batches, read in one scan over their attempt folders."""
    folders = versions.committed_attempts()
    if not folders:
        return spark.createDataFrame(
            [], "batch_id BIGINT, event_id BIGINT, kind STRING, outcome STRING"
        )
    rows = spark.read.parquet(*[table_path(folder, "outcomes") for folder in folders])
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=(\d+)/", 1)
    return rows.select(batch.cast("bigint").alias("batch_id"), "event_id", "kind", "outcome")
