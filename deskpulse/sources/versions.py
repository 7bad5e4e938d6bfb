"""Tickets as they were known at several cutoffs, computed in one pass.

A ticket's figures differ between two cutoffs only if rows of it were delivered in
between.  So a ticket gets one *version* for each cutoff that brought it new rows,
holding everything delivered up to then, and each version counts until the next
one.  Most tickets are busy for a short time and have few versions.  The versions
go through the usual operators as tickets of their own, whatever number of cutoffs
is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.materialize import materialize
from deskpulse.sources.schemas import TABLE_NAMES
from deskpulse.sources.tables import HelpDeskTables


def micros(utc_time: str) -> int:
    """Microseconds since the epoch of a time written in ISO form, in UTC."""
    return (datetime.fromisoformat(utc_time).replace(tzinfo=timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def ticket_versions(t: HelpDeskTables, cutoffs: Sequence[str], tables: Sequence[str],
                    after: int | None = None, described: bool = False) -> tuple[HelpDeskTables, DataFrame]:
    """Tables in which each ticket version is a ticket, and the list of versions.

    ``cutoffs`` ascend.  Only ``tables`` are cut by delivery time; the others count
    whole.  Rows delivered up to ``after`` (microseconds) belong to every version but
    don't make one.  The list holds ``version_id`` (the ticket id in the new tables),
    ``ticket_id``, ``version`` (number of its cutoff) and ``until`` (number of the
    first cutoff at which it is replaced).  Rows without a ticket or delivery time are
    left out.  A comment is taken to stay on its ticket.

    With ``described``, versions from before the ticket's own row was delivered are left
    out, for callers that need that row; a ticket's changes often arrive months before it.
    """
    count = len(cutoffs)
    times = F.array(*[F.to_timestamp(F.lit(c)) for c in cutoffs])
    first_cutoff = F.size(F.filter(times, lambda c: c < F.col("_synced_at")))
    rows = {name: t.raw(name).where(F.col("_synced_at") <= times[count - 1]).withColumn("__from", first_cutoff) for name in tables}
    return number_versions(t, rows, count, None if after is None else F.unix_micros("_synced_at") > after, described)


def number_versions(t: HelpDeskTables, rows: dict[str, DataFrame], count: int, new: Column | None = None,
                    described: bool = False) -> tuple[HelpDeskTables, DataFrame]:
    """``ticket_versions`` for rows that name the first cutoff at which they count (``__from``, below ``count``).

    Only rows that satisfy ``new`` make versions.
    """
    key = {name: "id" if name == "ticket" else "ticket_id" for name in rows}
    delivered = None
    for name, df in rows.items():
        part = (df if new is None else df.where(new)).select(F.col(key[name]).alias("__ticket"), "__from").where("__ticket is not null")
        delivered = part if delivered is None else delivered.unionByName(part)
    # At most one number per cutoff and ticket.
    numbers = delivered.groupBy("__ticket").agg(F.array_sort(F.collect_set("__from")).alias("__versions"))
    if described:
        arrivals = rows["ticket"].groupBy(F.col("id").alias("__ticket")).agg(F.min("__from").alias("__arrival"))
        numbers = numbers.join(arrivals, "__ticket").select("__ticket", F.filter("__versions", lambda v: v >= F.col("__arrival")).alias("__versions"))
    numbers = materialize(numbers, "ticket-versions")

    frames = {name: t.raw(name) for name in TABLE_NAMES if name not in rows}
    for name, df in rows.items():
        each = (df.join(numbers, df[key[name]] == numbers["__ticket"])
                .withColumn("__version", F.explode(F.filter("__versions", lambda v: v >= F.col("__from")))))
        ids = {key[name]} | ({"id"} if name == "ticket_comment" else set())
        frames[name] = each.withColumns({c: F.col(c) * count + F.col("__version") for c in ids})
    following = F.transform("__versions", lambda v, i: F.struct(v.alias("version"), F.coalesce(F.get("__versions", i + 1), F.lit(count)).alias("until")))
    versions = (numbers.select(F.col("__ticket").alias("ticket_id"), F.explode(following).alias("v"))
                .select((F.col("ticket_id") * count + F.col("v.version")).alias("version_id"), "ticket_id", "v.version", "v.until"))
    return HelpDeskTables.from_frames(t.spark, frames), versions
