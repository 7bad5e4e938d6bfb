"""deskpulse: help-desk ticket and SLA analytics on Apache Spark.

The library turns a help desk's raw change log, comments, schedule assignments
and SLA events into per-ticket activity metrics, reply/resolution/wait
durations in calendar and business minutes, and SLA deadlines.  Every job is a
plain function from DataFrames to a DataFrame, so Catalyst plans, prunes and
pushes down the whole pipeline; the few jobs that persist results write
ordinary tables under a configurable location.

Packages:

* ``deskpulse.sources``   - declared schemas, loading, de-duplication, writers
* ``deskpulse.functions`` - column expressions: time arithmetic, business time,
                            skew-safe ordered neighbours, bounded broadcasts
* ``deskpulse.operators`` - timelines, as-of and interval joins, durations,
                            activity metrics and SLA deadlines
* ``deskpulse.plans``     - end-to-end jobs, reports and published views
* ``deskpulse.streaming`` - Structured Streaming versions of the ingest jobs
"""

from deskpulse.session import build_session, evaluation_time

__all__ = ["build_session", "evaluation_time"]
