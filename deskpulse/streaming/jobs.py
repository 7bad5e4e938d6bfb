"""Structured Streaming jobs over the help-desk change streams.

Sources are folders of Parquet files read with the declared schemas, in file
order; ``max_files_per_trigger`` bounds a micro-batch.  Every job uses
``foreachBatch``: the batch's raw rows are logged once per batch id, the keys
the batch touches (tickets, or hour-and-field windows) are recomputed from
all rows delivered so far with the same distributed operators as the batch
jobs, and the results are upserted into a versioned result table.  This
keeps late and out-of-order rows exact (no watermark drops anything) and
keeps no per-key state in memory: a very busy ticket is recomputed with the
chunked, partitioned operators rather than held in one state entry.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from deskpulse.functions.materialize import materialize
from deskpulse.operators.activity import ACTIVITY_COLUMNS, ticket_activity_metrics
from deskpulse.operators.overdue_alerts import alert_timetable, alerts_until
from deskpulse.operators.sla import sla_instance_outcomes
from deskpulse.sources.incremental import merge_stream_batch
from deskpulse.sources.schemas import SCHEMAS
from deskpulse.sources.store import TableStore
from deskpulse.sources.tables import HelpDeskTables
from deskpulse.streaming.micro_batches import BatchLog, already_applied, upsert_by_key


def read_table_stream(spark: SparkSession, folder: str, table: str,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of one raw table's files, with its declared schema."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder))


def _start(df: DataFrame, apply: Callable[[DataFrame, int, str], None], checkpoint: str, name: str,
           available_now: bool) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``apply`` with its id and the stream's.

    The stream's id is kept in its checkpoint, so it stays the same after a restart.
    """
    stream: Future[str] = Future()

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Kept while it is applied, as every use would read all source files again.
        batch.persist()
        try:
            apply(batch, batch_id, stream.result())
        finally:
            batch.unpersist()

    writer = df.writeStream.queryName(name).foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    stream.set_result(str(query.id))
    return query


# Change-log ingest -------------------------------------------------------------------------

def stream_field_history_ingest(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                                name: str = "clean_field_history", available_now: bool = True,
                                max_files_per_trigger: int = 1) -> StreamingQuery:
    """Upsert delivered change-log rows into the clean change log, by change identity.

    The table may also be maintained by ``merge_field_history_increments``, one
    at a time: each skips the deliveries that the other has merged.  For that,
    files must arrive in delivery order, with all rows of one instant in one file.
    """
    stream = read_table_stream(spark, source, "ticket_field_history", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        merge_stream_batch(batch, batch_id, stream_id, store, name)

    return _start(stream, apply, checkpoint, "field_history_ingest", available_now)


# Hourly change counts -------------------------------------------------------------------------

def _hourly_counts(rows: DataFrame) -> DataFrame:
    changes = rows.select("ticket_id", "field_name", "value", "updated", "user_id").distinct()
    return (changes.groupBy(F.date_trunc("hour", "updated").alias("window_start"), "field_name")
            .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("ticket_id").alias("tickets")))


def stream_hourly_change_counts(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                                name: str = "hourly_change_counts", available_now: bool = True,
                                max_files_per_trigger: int = 1) -> StreamingQuery:
    """Event-time hourly counts of distinct changes and tickets per field, revised by late rows."""
    schema = SCHEMAS["ticket_field_history"]
    log = BatchLog(store, f"{name}__log", schema)
    stream = read_table_stream(spark, source, "ticket_field_history", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        if already_applied(store, name, batch_id, stream_id):
            return
        log.append(batch, batch_id, stream_id)
        # Only the hours from the earliest to the latest one delivered are counted again, so files
        # of the log that hold other times are skipped.
        hour = F.unix_micros(F.date_trunc("hour", "updated"))
        span = batch.where("field_name is not null").agg(F.min(hour).alias("first"), F.max(hour).alias("last")).first()
        first, last = (F.timestamp_micros(F.lit(span[x]).cast("long")) for x in ("first", "last"))
        counts = _hourly_counts(log.read().where((F.col("updated") >= first) & (F.col("updated") < last + F.expr("interval 1 hour"))
                                                 & F.col("field_name").isNotNull()))
        if store.exists(name):
            revised = F.coalesce(F.col("window_start").between(first, last), F.lit(False))
            counts = store.read(name).where(~revised).unionByName(counts)
        store.write(counts, name, watermark=batch_id, writer=stream_id)

    return _start(stream, apply, checkpoint, "hourly_change_counts", available_now)


# Per-ticket recomputation over several streams --------------------------------------------------

def _envelope(spark: SparkSession, folders: dict[str, str], max_files_per_trigger: int) -> DataFrame:
    """One stream carrying rows of several tables, each in its own struct column."""
    structs = {table: F.struct(*[F.col(f.name) for f in SCHEMAS[table].fields]) for table in folders}
    parts = []
    for table, folder in folders.items():
        s = read_table_stream(spark, folder, table, max_files_per_trigger)
        cols = [(structs[table] if other == table else F.lit(None).cast(SCHEMAS[other])).alias(other)
                for other in folders]
        parts.append(s.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class _TicketRecompute:
    """Logs each stream's rows and recomputes the tickets a micro-batch touches."""

    def __init__(self, store: TableStore, name: str, tables: list[str], static: dict[str, DataFrame]):
        self.store, self.name, self.static = store, name, static
        self.logs = {t: BatchLog(store, f"{name}__{t}", SCHEMAS[t]) for t in tables}

    def log(self, batch: DataFrame, batch_id: int, stream: str) -> DataFrame:
        touched = None
        for table, log in self.logs.items():
            rows = batch.where(F.col(table).isNotNull()).select(f"{table}.*")
            log.append(rows, batch_id, stream)
            ids = rows.select("ticket_id")
            touched = ids if touched is None else touched.unionByName(ids)
        # Read from files where it is used, instead of from the batch's rows each time.
        return materialize(touched.distinct(), "touched-tickets")

    def tables_for(self, touched: DataFrame) -> HelpDeskTables:
        frames = dict(self.static)
        for table, log in self.logs.items():
            frames[table] = log.read().join(touched, "ticket_id", "left_semi")
        if "ticket" in frames:
            frames["ticket"] = frames["ticket"].join(touched.withColumnRenamed("ticket_id", "id"), "id", "left_semi")
        return HelpDeskTables.from_frames(self.store.spark, frames)


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table])


def stream_ticket_activity(spark: SparkSession, history_source: str, comment_source: str, static: HelpDeskTables,
                           store: TableStore, checkpoint: str, name: str = "ticket_activity",
                           available_now: bool = True, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Per-ticket activity metrics kept current from the change-log and comment streams.

    ``static`` supplies ``ticket`` and ``desk_user``.  Tickets touched by a
    micro-batch are recomputed from every row delivered so far, so a late
    change revises reopens and the other order-dependent columns.
    """
    tables = ["ticket_field_history", "ticket_comment"]
    fixed = {"ticket": static.ticket, "desk_user": static.desk_user}
    for other in ("ticket_schedule", "schedule", "time_zone", "daylight_time", "sla_policy_event",
                  "sla_policy_metric_history"):
        fixed[other] = _empty(spark, other)
    job = _TicketRecompute(store, name, tables, fixed)
    stream = _envelope(spark, {"ticket_field_history": history_source, "ticket_comment": comment_source},
                       max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        if already_applied(store, name, batch_id, stream_id):
            return
        touched = job.log(batch, batch_id, stream_id)
        t = job.tables_for(touched)
        seen = (t.raw("ticket_field_history").select("ticket_id")
                .unionByName(t.raw("ticket_comment").select("ticket_id")).distinct())
        fresh = ticket_activity_metrics(t).join(seen, "ticket_id", "left_semi").select("ticket_id", *ACTIVITY_COLUMNS)
        current = store.read(name) if store.exists(name) else None
        store.write(upsert_by_key(current, fresh, touched, ["ticket_id"]), name, watermark=batch_id, writer=stream_id)

    return _start(stream, apply, checkpoint, "ticket_activity", available_now)


def stream_sla_breach_alerts(spark: SparkSession, sources: dict[str, str], static: HelpDeskTables,
                             store: TableStore, checkpoint: str, as_of: str, name: str = "sla_breach_alerts",
                             available_now: bool = True, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Alerts for reply-time SLA instances past their deadline without a public staff reply.

    ``sources`` maps ``sla_policy_event``, ``ticket_field_history`` and
    ``ticket_comment`` to their stream folders; ``static`` supplies the other
    tables.  Each micro-batch re-evaluates the instances of the tickets it
    touches, so an alert raised on partial data is withdrawn when a later
    row shows the reply was in time.
    """
    tables = ["sla_policy_event", "ticket_field_history", "ticket_comment"]
    fixed = {x: static.raw(x) for x in ("ticket", "desk_user", "ticket_schedule", "schedule", "time_zone",
                                         "daylight_time", "sla_policy_metric_history")}
    job = _TicketRecompute(store, name, tables, fixed)
    stream = _envelope(spark, {t: sources[t] for t in tables}, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        if already_applied(store, name, batch_id, stream_id):
            return
        touched = job.log(batch, batch_id, stream_id)
        t = job.tables_for(touched)
        outcomes = sla_instance_outcomes(t, as_of)
        alerts = (outcomes.where(F.col("outcome") == "breached")
                  .select("ticket_id", "metric", "instance_id", "breach_time", "fulfilled_at"))
        current = store.read(name) if store.exists(name) else None
        store.write(upsert_by_key(current, alerts, touched, ["ticket_id"]), name, watermark=batch_id, writer=stream_id)

    return _start(stream, apply, checkpoint, "sla_breach_alerts", available_now)


def clock_ticks(spark: SparkSession) -> DataFrame:
    """A stream of the current time, one row a second."""
    return spark.readStream.format("rate").load().select(F.col("timestamp").alias("at"))


def stream_overdue_alerts(spark: SparkSession, sources: dict[str, str], static: HelpDeskTables, store: TableStore,
                          checkpoint: str, first_check: str, clock: DataFrame | None = None, name: str = "overdue_alerts",
                          available_now: bool = True, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Alerts for overdue SLA clocks that go on and off with the time, also for tickets without new rows.

    ``sources`` maps ``sla_policy_event``, ``ticket_field_history``, ``ticket_comment``
    and ``ticket_schedule`` to their stream folders; ``static`` supplies the other
    tables.  ``clock`` is a stream of times (``at``; default: the current time).  New
    rows revise the timetable of their tickets (``<name>__timetable``); each full hour that
    the clock reaches moves the alerts whose time has come into the table ``name``.
    """
    tables = ["sla_policy_event", "ticket_field_history", "ticket_comment", "ticket_schedule"]
    fixed = {x: static.raw(x) for x in ("ticket", "desk_user", "schedule", "time_zone", "daylight_time", "sla_policy_metric_history")}
    job = _TicketRecompute(store, name, tables, fixed)
    timetable = f"{name}__timetable"
    hours = BatchLog(store, f"{name}__hours", T.StructType([T.StructField("at", T.TimestampType())]))
    ticks = (clock if clock is not None else clock_ticks(spark)).select("at")
    stream = _envelope(spark, {t: sources[t] for t in tables}, max_files_per_trigger).unionByName(ticks, allowMissingColumns=True)
    latest = F.unix_micros(F.max(F.date_trunc("hour", "at"))).alias("hour")

    def apply(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        before, reached = (df.agg(latest).first()["hour"] for df in (hours.read(), batch))
        rows = batch.where("at is null")
        revised = not rows.isEmpty()
        if revised and not already_applied(store, timetable, batch_id, stream_id):
            touched = job.log(rows, batch_id, stream_id)
            current = store.read(timetable) if store.exists(timetable) else None
            fresh = alert_timetable(job.tables_for(touched), first_check)
            store.write(upsert_by_key(current, fresh, touched, ["ticket_id"]), timetable, watermark=batch_id, writer=stream_id)
        later = reached is not None and (before is None or reached > before)
        hour = reached if later else before
        if (revised or later) and hour is not None and store.exists(timetable) and not already_applied(store, name, batch_id, stream_id):
            due = alerts_until(store.read(timetable), F.timestamp_micros(F.lit(hour)))
            store.write(due, name, watermark=batch_id, writer=stream_id)
        if later:
            # Noted last, so that a batch repeated after a stop still finds the hour new.
            hours.append(batch.where("at is not null").select("at"), batch_id, stream_id)

    return _start(stream, apply, checkpoint, "overdue_alerts", available_now)
