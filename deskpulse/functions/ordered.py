"""Steps along the ordered rows of a key, without putting a hot key in one task.

A window ``partitionBy(key).orderBy(time)`` sends every row of a key to one
task.  A change log where one ticket holds a large share of all rows turns
that task into the whole job.  ``ordered_steps`` cuts each key's rows into
time chunks.  Its windows run per chunk; what a row needs from other chunks
comes from a summary with one row per chunk, which alone is windowed by key.
Results equal those of the plain window.

All values that a caller wants (previous, next, filled, numbered, summed) come
from one call, and so from one shuffle of the rows.  The summary reads the same
shuffled rows again wherever the caller uses the keys, ordering columns and values
and no others; else Spark shuffles them twice, each time with the columns needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default chunk width in seconds.  A key's rows are split at these boundaries
#: of the first ordering column.
DEFAULT_CHUNK_SECONDS = 60 * 60

_CHUNK = "__chunk"


def time_chunk(ts: Column | str, seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Chunk number of an instant: whole periods of ``seconds`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / F.lit(seconds)).cast("long")


def ordered_steps(df: DataFrame, keys: Sequence[str], order: Sequence[str], *,
                  following: Mapping[str, str] | None = None, has_next: str | None = None,
                  preceding: Mapping[str, str] | None = None, has_prev: str | None = None,
                  filled: Mapping[str, str] | None = None, filled_back: Mapping[str, str] | None = None,
                  number: str | None = None, totals: Mapping[str, str] | None = None,
                  chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """``df`` with columns that depend on other rows of the same key.

    ``order`` lists columns sorted ascending with NULLs first; the first must be
    a timestamp, which decides the chunk.  Rows that tie in all of them must hold
    equal values.  The mappings go from new column to the column it is taken from:

    * ``following``, ``preceding``: the value of the next or previous row.
      ``has_next`` and ``has_prev`` name columns that tell whether there is one.
    * ``filled``: the last value that isn't NULL at or before the row;
      ``filled_back``: the first one at or after it.  To tell a cleared value
      from a row that carries none, wrap the value in a struct.
    * ``totals``: the running total up to and including the row.

    ``number`` names a column that numbers the key's rows from 1.
    """
    place = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])
    # As one struct, which is never NULL, the chunk's identity also joins rows whose key is NULL.
    chunk = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)],
                     time_chunk(order[0], chunk_seconds).alias("period"))
    rows = df.withColumn(_CHUNK, chunk).repartition(_CHUNK)

    up_to_here = (Window.unboundedPreceding, 0)
    forwards = Window.partitionBy(_CHUNK).orderBy(*order)
    # A backward fill runs forward over the reversed order: a frame that starts at each row
    # and reaches to the end would be read anew for every row.
    backwards = Window.partitionBy(_CHUNK).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    chunks = Window.partitionBy(*keys)
    in_turn = chunks.orderBy(F.col(_CHUNK)["period"])
    before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    after = chunks.orderBy(F.col(_CHUNK)["period"].desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)

    # For each new column: its value within the chunk, the chunk's part in the summary,
    # what other chunks contribute, and how the two are put together.
    within: dict[str, Column] = {}
    summary: dict[str, Column] = {}
    outside: dict[str, Column] = {}
    result: dict[str, Column] = {}

    def neighbour(values: Mapping[str, str], exists: str | None, shift: Callable[..., Column],
                  nearest: Callable[[Column], Column], name: str) -> None:
        if not values and not exists:
            return
        edge, row = f"__{name}_edge", f"__{name}_row"
        within[edge] = shift(F.lit(True)).over(forwards).isNull()
        summary[row] = nearest(F.struct(place.alias("place"), *[F.col(v).alias(f"v{i}") for i, v in enumerate(values.values())]))
        outside[row] = shift(F.col(row)).over(in_turn)
        for i, (out, value) in enumerate(values.items()):
            within[out] = shift(F.col(value)).over(forwards)
            result[out] = F.when(F.col(edge), F.col(row)[f"v{i}"]).otherwise(F.col(out))
        if exists:
            result[exists] = ~F.col(edge) | F.col(row).isNotNull()

    def fill(values: Mapping[str, str], window, latest: Callable[[Column], Column], others, name: str) -> None:
        for i, (out, value) in enumerate(values.items()):
            part = f"__{name}_{i}"
            within[out] = F.last(value, ignorenulls=True).over(window.rowsBetween(*up_to_here))
            summary[part] = latest(F.when(F.col(value).isNotNull(), F.struct(place.alias("place"), F.col(value).alias("v"))))["v"]
            outside[part] = F.last(part, ignorenulls=True).over(others)
            result[out] = F.coalesce(F.col(out), F.col(part))

    neighbour(following or {}, has_next, F.lead, F.min, "next")
    neighbour(preceding or {}, has_prev, F.lag, F.max, "prev")
    fill(filled or {}, forwards, F.max, before, "fill")
    fill(filled_back or {}, backwards, F.min, after, "back")
    amounts = {out: F.coalesce(F.col(value), F.lit(0)) for out, value in (totals or {}).items()}
    for i, (out, amount) in enumerate((amounts | ({number: F.lit(1)} if number else {})).items()):
        part = f"__total_{i}"
        within[out] = F.sum(amount).over(forwards.rowsBetween(*up_to_here))
        summary[part] = F.sum(amount)
        outside[part] = F.coalesce(F.sum(part).over(before), F.lit(0))
        result[out] = F.col(out) + F.col(part)

    # All rows of a chunk have its keys.  Taking them from the rows keeps later filters on a key above
    # the shuffle, where they don't make the two readers of it differ.
    per_chunk = (rows.groupBy(_CHUNK).agg(*[F.min(k).alias(k) for k in keys], *[c.alias(name) for name, c in summary.items()])
                 .select(_CHUNK, *[c.alias(name) for name, c in outside.items()]))
    return (rows.withColumns(within).join(per_chunk, _CHUNK, "left").withColumns(result)
            .select(*df.columns, *[out for out in result if out not in df.columns]))
