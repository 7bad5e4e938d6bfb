"""Streams that share a table with batch runs, restart after a stop, or meet another stream's results."""

import pytest
from compare import assert_same_rows, data_dir
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from deskpulse.plans import jobs
from deskpulse.plans.oracle_sql import ORACLES
from deskpulse.sources.store import TableStore
from deskpulse.sources.tables import load_tables
from deskpulse.streaming import jobs as stream_jobs
from deskpulse.streaming.jobs import stream_field_history_ingest, stream_hourly_change_counts

CUTS = ("2024-05-01 00:00:00", "2024-09-01 00:00:00")


def deliver(spark, folder, after=None, until=None):
    """Add the change rows delivered in ``(after, until]`` to a stream's folder."""
    rows = load_tables(spark, data_dir("sf0.001")).raw("ticket_field_history")
    if after:
        rows = rows.where(F.col("_synced_at") > F.lit(after).cast("timestamp"))
    if until:
        rows = rows.where(F.col("_synced_at") <= F.lit(until).cast("timestamp"))
    rows.coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()


def assert_clean_log(store):
    assert_same_rows(store.read("clean_field_history"), data_dir("sf0.001"), ORACLES["clean_field_history"])


def test_a_stream_and_batch_runs_maintain_one_table(spark, tmp_path):
    source, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")
    store = TableStore(spark, str(tmp_path / "store"))
    merge = lambda cutoff: jobs.merge_field_history_increments(spark, data_dir("sf0.001"), cutoff=cutoff, store_root=store.root)
    merge(CUTS[0])
    deliver(spark, source, until=CUTS[1])
    run(stream_field_history_ingest(spark, source, store, checkpoint))
    merge(None)
    assert_clean_log(store)
    deliver(spark, source, after=CUTS[1])
    run(stream_field_history_ingest(spark, source, store, checkpoint))
    assert_clean_log(store)


def test_a_stopped_stream_continues_without_loss_or_repetition(spark, tmp_path):
    class Failing(TableStore):
        def write(self, df, name, watermark=None, writer=None):
            written = super().write(df, name, watermark, writer)
            if ".1." in writer:
                raise OSError("stopped after the batch was stored, before the stream noted it")
            return written

    source, checkpoint, root = (str(tmp_path / x) for x in ("in", "checkpoint", "store"))
    for after, until in zip((None, *CUTS), (*CUTS, None)):
        deliver(spark, source, after, until)
    with pytest.raises(StreamingQueryException):
        run(stream_field_history_ingest(spark, source, Failing(spark, root), checkpoint))
    run(stream_field_history_ingest(spark, source, TableStore(spark, root), checkpoint))
    assert_clean_log(TableStore(spark, root))


def test_a_stream_may_begin_with_an_empty_file(spark, tmp_path):
    source, store = str(tmp_path / "in"), TableStore(spark, str(tmp_path / "store"))
    deliver(spark, source, until="2000-01-01 00:00:00")
    deliver(spark, source)
    run(stream_field_history_ingest(spark, source, store, str(tmp_path / "checkpoint")))
    assert_clean_log(store)


def test_a_new_stream_does_not_skip_batches_of_an_old_table(spark, tmp_path):
    source, store = str(tmp_path / "in"), TableStore(spark, str(tmp_path / "store"))
    deliver(spark, source, until=CUTS[0])
    run(stream_hourly_change_counts(spark, source, store, str(tmp_path / "first")))
    with pytest.raises(StreamingQueryException, match="another table name"):
        run(stream_hourly_change_counts(spark, source, store, str(tmp_path / "second")))


def test_hourly_counts_read_only_the_hours_that_a_batch_can_change(spark, tmp_path, monkeypatch):
    source, store = str(tmp_path / "in"), TableStore(spark, str(tmp_path / "store"))
    counted, count = [], stream_jobs._hourly_counts
    monkeypatch.setattr(stream_jobs, "_hourly_counts", lambda rows: counted.append(rows.count()) or count(rows))
    for after, until in zip((None, *CUTS), (*CUTS, None)):
        deliver(spark, source, after, until)
    run(stream_hourly_change_counts(spark, source, store, str(tmp_path / "checkpoint")))
    delivered = load_tables(spark, data_dir("sf0.001")).raw("ticket_field_history")
    assert len(counted) == 3 and counted[-1] < delivered.count()
    assert sorted(store.read("hourly_change_counts").collect()) == sorted(count(delivered).collect())


def test_usable_and_quarantined_changes_make_up_the_clean_log(spark, tmp_path):
    folder, root = data_dir("odd"), str(tmp_path)
    failing = jobs.quarantine_history_rows(spark, folder, store_root=root).drop("reason")
    usable = TableStore(spark, root).read("usable_history")
    every = load_tables(spark, folder).history.select(*failing.columns)
    both = usable.select(*failing.columns).union(failing)
    assert usable.count() and failing.count()
    assert both.exceptAll(every).isEmpty() and every.exceptAll(both).isEmpty()
