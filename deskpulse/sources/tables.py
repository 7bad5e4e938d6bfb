"""Loading the help-desk tables and their de-duplicated forms.

``HelpDeskTables`` binds the ten raw tables from a folder of Parquet tables
(``<folder>/<name>.parquet`` or ``<folder>/<name>``) or from a catalog
namespace.  Each table is checked against its declared schema: a missing
column or a column of another type fails the load.  Only the declared
columns are selected, so later projections still prune the scan.

The connector redelivers rows; the ``history``, ``comments``,
``comment_events``, ``ticket_schedule`` and ``sla_events`` properties give the
event tables with copies removed, which is what every metric reads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from deskpulse.functions.broadcast import DEFAULT_BROADCAST_ROWS, row_count_at_most
from deskpulse.functions.business import schedule_slot_arrays
from deskpulse.functions.materialize import materialize
from deskpulse.session import prepare_session
from deskpulse.sources.schemas import SCHEMAS

#: Roles whose public comments count as staff replies.
STAFF_ROLES = ("agent", "admin")


#: When the event of a row happened, for the tables that hold events.
EVENT_TIMES = {"ticket_field_history": "updated", "ticket_comment": "created", "ticket_schedule": "created_at",
               "sla_policy_event": "time"}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def _is_path(location: str) -> bool:
    return "/" in location or ":" in location or "\\" in location


def validate_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, failing on a mismatch."""
    declared = SCHEMAS[table]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_table(spark: SparkSession, location: str, table: str,
               name: str | None = None) -> DataFrame:
    """Read one raw table with its declared schema from a folder or a namespace."""
    name = name or table
    if _is_path(location):
        base = location.rstrip("/")
        try:
            df = spark.read.parquet(f"{base}/{name}.parquet")
        except AnalysisException:
            df = spark.read.parquet(f"{base}/{name}")
    else:
        df = spark.table(f"{location}.{name}")
    return validate_schema(df, table)


class HelpDeskTables:
    """The ten raw help-desk tables and their de-duplicated forms.

    ``names`` maps a table to another stored name where the source spells it
    differently.
    """

    def __init__(self, spark: SparkSession, location: str, names: dict[str, str] | None = None):
        self.spark = prepare_session(spark)
        self.location = location
        self.names = dict(names or {})
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame] = {}
        self._proven_small: dict[str, bool] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "HelpDeskTables":
        """Bind tables given as DataFrames (each checked against its schema)."""
        tables = cls(spark, "<frames>")
        for table, df in frames.items():
            tables._raw[table] = validate_schema(df, table)
        return tables

    def materialized(self, names: tuple[str, ...] = ("history",)) -> "HelpDeskTables":
        """A copy whose de-duplicated tables ``names`` are computed once and read back from files.

        Worth it when one job reads the clean change log from many branches
        (the wide metrics table): one de-duplicating shuffle and one write
        replace a shuffle per branch.
        """
        copy = HelpDeskTables(self.spark, self.location, self.names)
        copy._raw, copy._proven_small = dict(self._raw), self._proven_small
        for name in names:
            copy._clean[name] = materialize(getattr(self, name), name)
        return copy

    def known_at(self, at: str) -> "HelpDeskTables":
        """A copy that holds what was known at ``at``: events that had happened and been delivered by then.

        The other tables count whole.
        """
        copy = HelpDeskTables(self.spark, self.location, self.names)
        copy._raw, copy._proven_small = dict(self._raw), self._proven_small
        moment = F.to_timestamp(F.lit(at))
        for table, happened in EVENT_TIMES.items():
            copy._raw[table] = self.raw(table).where((F.col("_synced_at") <= moment) & (F.col(happened) <= moment))
        return copy

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_table(self.spark, self.location, table, self.names.get(table))
        return self._raw[table]

    # Raw tables -----------------------------------------------------------------
    @property
    def ticket(self) -> DataFrame:
        return self.raw("ticket")

    @property
    def desk_user(self) -> DataFrame:
        return self.raw("desk_user")

    @property
    def schedule(self) -> DataFrame:
        return self.raw("schedule")

    @property
    def time_zone(self) -> DataFrame:
        return self.raw("time_zone")

    @property
    def daylight_time(self) -> DataFrame:
        return self.raw("daylight_time")

    @property
    def sla_policy_metric_history(self) -> DataFrame:
        return self.raw("sla_policy_metric_history")

    # De-duplicated tables -------------------------------------------------------
    @property
    def history(self) -> DataFrame:
        """Change log, one row per distinct change (copies differing only in ``_synced_at`` merged)."""
        if "history" in self._clean:
            return self._clean["history"]
        return (self.raw("ticket_field_history")
                .select("ticket_id", "field_name", "value", "updated", "user_id")
                .distinct())

    @property
    def comments(self) -> DataFrame:
        """Comments, once per id; the latest delivery supplies the columns."""
        c = self.raw("ticket_comment")
        cols = ["ticket_id", "user_id", "public", "created", "body", "via_channel"]
        latest = F.max_by(F.struct(*cols), F.col("_synced_at"))
        return (c.groupBy("id").agg(latest.alias("c"))
                .select("id", *[F.col(f"c.{x}").alias(x) for x in cols]))

    @property
    def comment_events(self) -> DataFrame:
        """Comments once per id without bodies: id, ticket, author, visibility and time."""
        if "comment_events" in self._clean:
            return self._clean["comment_events"]
        c = self.raw("ticket_comment")
        cols = ["ticket_id", "user_id", "public", "created"]
        latest = F.max_by(F.struct(*cols), F.col("_synced_at"))
        return (c.groupBy("id").agg(latest.alias("c"))
                .select("id", *[F.col(f"c.{x}").alias(x) for x in cols]))

    @property
    def ticket_schedule(self) -> DataFrame:
        """Schedule assignments, one row per distinct (ticket, schedule, time)."""
        if "ticket_schedule" in self._clean:
            return self._clean["ticket_schedule"]
        return (self.raw("ticket_schedule")
                .select("ticket_id", "schedule_id", "created_at").distinct())

    @property
    def sla_events(self) -> DataFrame:
        """SLA events, one row per distinct event."""
        if "sla_events" in self._clean:
            return self._clean["sla_events"]
        return (self.raw("sla_policy_event")
                .select("ticket_id", "instance_id", "metric", "sla_policy_id", "time").distinct())

    # Small dimensions, broadcast behind a size check ---------------------------
    def _small(self, df: DataFrame, basis: str) -> DataFrame:
        """``df`` marked for broadcast if the dimension it derives from is proven small.

        The proof (a bounded count) is taken once per bound set of tables, so a
        table that has grown since is counted again.
        """
        if basis not in self._proven_small:
            self._proven_small[basis] = row_count_at_most(df, DEFAULT_BROADCAST_ROWS)
        return F.broadcast(df) if self._proven_small[basis] else df

    @cached_property
    def staff_ids(self) -> DataFrame:
        """Ids of users whose role is exactly 'agent' or 'admin'."""
        staff = self.desk_user.where(F.col("role").isin(*STAFF_ROLES)).select("id").distinct()
        return self._small(staff, "staff")

    @cached_property
    def schedule_dim(self) -> DataFrame:
        return self._small(self.schedule, "schedule")

    @cached_property
    def time_zone_dim(self) -> DataFrame:
        return self._small(self.time_zone, "time_zone")

    @cached_property
    def daylight_dim(self) -> DataFrame:
        return self._small(self.daylight_time, "daylight_time")

    @cached_property
    def policy_history_dim(self) -> DataFrame:
        return self._small(self.sla_policy_metric_history, "sla_policy_metric_history")

    @cached_property
    def slot_arrays(self) -> DataFrame:
        """Each schedule's weekly slots as one array, for the closed-form business minutes."""
        return self._small(schedule_slot_arrays(self.schedule), "schedule")


def load_tables(spark: SparkSession, location: str, names: dict[str, str] | None = None) -> HelpDeskTables:
    """Bind the help-desk tables stored under ``location`` (a folder or a namespace)."""
    return HelpDeskTables(spark, location, names)
