"""Incremental maintenance of stored tables, safe to stop and rerun.

Both jobs keep their watermark (the latest ``_synced_at`` merged) in the
name of the table version they write (see ``TableStore``), so data and
watermark commit together.  A run reads the newest complete version, takes
the rows delivered after its watermark up to the run's cutoff, and writes a
new version.  A run stopped midway leaves no complete version, so the rerun
starts from the same state and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.plans.ticket_metrics import ticket_metrics
from deskpulse.sources.quality import CHANGE_KEY, clean_field_history
from deskpulse.sources.store import TableStore
from deskpulse.sources.tables import HelpDeskTables

_EVENT_TABLES = ("ticket_field_history", "ticket_comment", "ticket_schedule")


def _window(df: DataFrame, after: int | None, cutoff: str | None) -> DataFrame:
    micros = F.unix_micros("_synced_at")
    cond = F.lit(True)
    if after is not None:
        cond = cond & (micros > F.lit(after))
    if cutoff is not None:
        cond = cond & (F.col("_synced_at") <= F.to_timestamp(F.lit(cutoff)))
    return df.where(cond)


def _new_watermark(batch: DataFrame, previous: int | None) -> int | None:
    latest = batch.agg(F.max(F.unix_micros("_synced_at")).alias("m")).first()["m"]
    if latest is None:
        return previous
    return latest if previous is None else max(previous, latest)


def _check_watermark(store: TableStore, name: str) -> None:
    """Fail on a stored table that holds rows of unknown deliveries; an empty one needs no watermark."""
    found = store.latest(name)
    if found is not None and found[1] is None and not store.read(name).isEmpty():
        raise ValueError(f"stored table {name} has no watermark; rebuild it before merging into it")


def merge_changes(current: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """Merge newly delivered raw change rows into a clean change log.

    A change already present gets its copies increased and keeps the earlier
    first delivery; a new change is inserted.  Keys compare NULL-safely.
    """
    batch = clean_field_history(delivered)
    if current is None:
        return batch
    old = current.select(*CHANGE_KEY, F.col("first_synced_at").alias("__f0"), F.col("copies").alias("__c0"))
    new = batch.select(*[F.col(k).alias(f"__n_{k}") for k in CHANGE_KEY],
                       F.col("first_synced_at").alias("__f1"), F.col("copies").alias("__c1"))
    cond = None
    for k in CHANGE_KEY:
        term = F.col(k).eqNullSafe(F.col(f"__n_{k}"))
        cond = term if cond is None else cond & term
    merged = old.join(new, cond, "full")
    present = F.col("__c0").isNotNull()
    return merged.select(
        *[F.when(present, F.col(k)).otherwise(F.col(f"__n_{k}")).alias(k) for k in CHANGE_KEY],
        F.least("__f0", "__f1").alias("first_synced_at"),
        (F.coalesce("__c0", F.lit(0)) + F.coalesce("__c1", F.lit(0))).cast("long").alias("copies"))


def rebuild_clean_field_history(raw_history: DataFrame, store: TableStore,
                                name: str = "clean_field_history") -> DataFrame:
    """Rebuild the clean change log from every delivered row; its watermark is the latest delivery.

    Later incremental runs continue from this version.
    """
    watermark = _new_watermark(raw_history, None)
    stored = store.write(clean_field_history(raw_history), name, watermark=watermark)
    stored.createOrReplaceTempView(name)
    return stored


def merge_field_history_increments(t: HelpDeskTables, store: TableStore, name: str = "clean_field_history",
                                   cutoff: str | None = None) -> DataFrame:
    """One incremental run: merge rows delivered after the stored watermark, up to ``cutoff``."""
    _check_watermark(store, name)
    found = store.latest(name)
    current = store.read(name) if found else None
    watermark = found[1] if found else None
    delivered = _window(t.raw("ticket_field_history"), watermark, cutoff)
    new_watermark = _new_watermark(delivered, watermark)
    if current is not None and new_watermark == watermark:
        return current
    return store.write(merge_changes(current, delivered), name, watermark=new_watermark)


def merge_stream_batch(batch: DataFrame, batch_id: int, stream: str, store: TableStore, name: str) -> None:
    """Merge one micro-batch of raw change rows into the stored clean log, once.

    The version's writer note holds the stream, the batch and the watermark that
    the stream found when it took over the table.  Rows delivered up to that
    watermark are in the table already; later ones may come in any order.
    """
    _check_watermark(store, name)
    found = store.latest(name)
    current, watermark = (store.read(name), found[1]) if found else (None, None)
    merged_before = watermark
    owner, *position = (store.writer(name) or "").split(".")
    if owner == stream:
        if int(position[0]) >= batch_id:
            return
        merged_before = int(position[1]) if position[1] else None
    delivered = _window(batch, merged_before, None)
    note = f"{stream}.{batch_id}.{'' if merged_before is None else merged_before}"
    store.write(merge_changes(current, delivered), name, watermark=_new_watermark(delivered, watermark), writer=note)


def changed_tickets(t: HelpDeskTables, after: int | None, cutoff: str | None) -> DataFrame:
    """Ids of tickets with any row delivered in ``(after, cutoff]``."""
    ids = _window(t.raw("ticket"), after, cutoff).select(F.col("id").alias("ticket_id"))
    for table in _EVENT_TABLES:
        ids = ids.unionByName(_window(t.raw(table), after, cutoff).select("ticket_id"))
    return ids.distinct()


def _as_known_at(t: HelpDeskTables, cutoff: str | None, tickets: DataFrame) -> HelpDeskTables:
    """The tables as delivered up to ``cutoff``, restricted to ``tickets``."""
    frames = {}
    for table in ("ticket", *_EVENT_TABLES, "sla_policy_event"):
        df = _window(t.raw(table), None, cutoff)
        key = "id" if table == "ticket" else "ticket_id"
        frames[table] = df.join(tickets.withColumnRenamed("ticket_id", key), key, "left_semi")
    for table in ("desk_user", "schedule", "time_zone", "daylight_time", "sla_policy_metric_history"):
        frames[table] = t.raw(table)
    return HelpDeskTables.from_frames(t.spark, frames)


def incremental_ticket_metrics(t: HelpDeskTables, store: TableStore, as_of: str,
                               name: str = "ticket_metrics_multi", cutoff: str | None = None) -> DataFrame:
    """One incremental run: recompute and upsert the metrics of tickets with newly delivered rows."""
    found = store.latest(name)
    current = store.read(name) if found else None
    watermark = found[1] if found else None
    delivered_ids = changed_tickets(t, watermark, cutoff)
    stamps = [_window(t.raw(x), watermark, cutoff).select("_synced_at") for x in ("ticket", *_EVENT_TABLES)]
    batch = stamps[0]
    for s in stamps[1:]:
        batch = batch.unionByName(s)
    new_watermark = _new_watermark(batch, watermark)
    if current is not None and new_watermark == watermark:
        return current
    recomputed = ticket_metrics(_as_known_at(t, cutoff, delivered_ids), "multi", as_of)
    if current is None:
        merged = recomputed
    else:
        kept = current.join(delivered_ids, "ticket_id", "left_anti")
        merged = kept.unionByName(recomputed)
    return store.write(merged, name, watermark=new_watermark)
