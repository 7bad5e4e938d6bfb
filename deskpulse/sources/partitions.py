"""Stored ticket metrics, partitioned by creation day, of which a run rewrites only what changed.

A run writes the changed partitions to a folder of its own,
``<root>/<name>_partitions/run=<run>/created_day=<day>/``, and then a new version
of the log ``<name>_log``, one row per run and rewritten partition.  The log is
what makes a run count: a partition's current files are those of the last run that
the log names for its day.  A run stopped before that leaves files nobody reads,
and the next attempt starts from the same state.  Files of unchanged partitions
are neither read for writing nor written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.materialize import materialize
from deskpulse.functions.timecalc import utc_date
from deskpulse.plans.ticket_metrics import TICKET_METRICS_COLUMNS, ticket_metrics
from deskpulse.sources.store import TableStore
from deskpulse.sources.tables import HelpDeskTables
from deskpulse.sources.versions import micros, ticket_versions

#: Tables of which a run sees what had been delivered; the others count whole.
DELIVERED_TABLES = ("ticket", "ticket_field_history", "ticket_comment", "ticket_schedule")
LOG_SCHEMA = "cutoff timestamp, created_day date, tickets long, changed_tickets long, run string"


def _log(store: TableStore, name: str) -> DataFrame:
    table = f"{name}_log"
    return store.read(table) if store.exists(table) else store.spark.createDataFrame([], LOG_SCHEMA)


def read_partitions(store: TableStore, name: str) -> DataFrame | None:
    """The stored metrics with their ``created_day``; None before the first ticket is stored."""
    current = _log(store, name).groupBy("created_day").agg(F.max_by("run", "cutoff").alias("run"))
    # One name per run that still has a current partition.
    runs = [r["run"] for r in current.select("run").distinct().collect()]
    if not runs:
        return None
    root = f"{store.root}/{name}_partitions"
    first = store.spark.read.parquet(f"{root}/run={runs[0]}")
    files = (store.spark.read.schema(first.drop("created_day").schema.add("run", "string").add("created_day", "date"))
             .option("basePath", root).parquet(*[f"{root}/run={run}" for run in runs]))
    live = current.select(F.col("run").alias("__run"), F.col("created_day").alias("__day"))
    return (files.join(live, (F.col("run") == F.col("__run")) & F.col("created_day").eqNullSafe(F.col("__day")), "left_semi")
            .select("created_day", *TICKET_METRICS_COLUMNS))


def refresh_partitions(t: HelpDeskTables, store: TableStore, as_of: str, cutoffs: Sequence[str], name: str = "ticket_metrics_by_day") -> DataFrame:
    """Bring the stored metrics to what had been delivered by each of ``cutoffs`` (ascending) and return the log of all runs.

    Cutoffs that the store has reached are skipped, so a stopped series can simply be
    repeated.  Only tickets with rows delivered since the last run are computed
    again; all of them are where ``as_of`` differs from that run's.  A partition is
    rewritten if one of its tickets is new or differs in any column.
    """
    found, judged = store.latest(f"{name}_log"), str(micros(as_of))
    after = found[1] if found else None
    cutoffs = [c for c in cutoffs if after is None or micros(c) > after]
    if not cutoffs:
        return _log(store, name)
    since = after if found and store.writer(f"{name}_log") == judged else None
    known, versions = ticket_versions(t, cutoffs, DELIVERED_TABLES, since, described=True)
    days = known.ticket.select(F.col("id").alias("version_id"), utc_date("created_at").alias("created_day"))
    metrics = ticket_metrics(known, "multi", as_of).withColumnRenamed("ticket_id", "version_id")
    figures = materialize(metrics.join(days, "version_id").join(versions, "version_id")
                          .select("version", "created_day", *TICKET_METRICS_COLUMNS), "ticket-figures")
    for number, cutoff in enumerate(cutoffs):
        log = _rewrite_changed(store, name, figures.where(F.col("version") == number).drop("version"), cutoff, judged)
    return log


def _rewrite_changed(store: TableStore, name: str, figures: DataFrame, cutoff: str, judged: str) -> DataFrame:
    """One run: write the partitions in which ``figures`` differ from the stored rows, then the log."""
    stored, log = read_partitions(store, name), _log(store, name)
    if stored is not None:
        row = F.struct(*TICKET_METRICS_COLUMNS)
        before = stored.select(F.col("ticket_id").alias("__id"), row.alias("__before"))
        figures = (figures.join(before, F.col("ticket_id") == F.col("__id"), "left")
                   .where(~row.eqNullSafe(F.col("__before"))).drop("__id", "__before"))
    changed = materialize(figures, "changed-metrics")
    counts = changed.groupBy(F.col("created_day").alias("day")).agg(F.count(F.lit(1)).alias("changed_tickets"))
    if not changed.isEmpty():
        content = changed
        if stored is not None:
            touched = stored.join(counts, F.col("created_day").eqNullSafe(F.col("day")), "left_semi")
            content = content.unionByName(touched.join(changed.select("ticket_id"), "ticket_id", "left_anti"))
        run = uuid.uuid4().hex
        folder = f"{store.root}/{name}_partitions/run={run}"
        # Rebalancing keeps a day in few files and splits a very large one over several tasks.
        content.hint("rebalance", "created_day").write.partitionBy("created_day").parquet(folder)
        sizes = (store.spark.read.schema("ticket_id long, created_day date").parquet(folder)
                 .groupBy("created_day").agg(F.count(F.lit(1)).alias("tickets")))
        log = log.unionByName(sizes.join(counts, F.col("created_day").eqNullSafe(F.col("day")))
                              .select(F.to_timestamp(F.lit(cutoff)).alias("cutoff"), "created_day", "tickets", "changed_tickets", F.lit(run).alias("run")))
    return store.write(log.coalesce(1), f"{name}_log", watermark=micros(cutoff), writer=judged)
