"""Exact duplicates of texts, batch by batch against immutable snapshots.

Texts are equal when they are identical after each run of ASCII white space has
become one space.  A *snapshot* holds the distinct texts of a finished batch and
is never changed; it carries one static binary-fuse filter per bucket of its
hashes.  An incoming batch is first grouped on its own, which leaves one row per
distinct text however often it repeats.  The filters screen the hashes of these
rows; only those that pass meet the snapshot's rows of the same hash, and their
texts are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.broadcast import bounded_broadcast
from deskpulse.functions.materialize import materialize
from deskpulse.llm.fuse_filter import build_filter, may_contain

#: Distinct texts per filter, about; a snapshot has as many buckets as it needs.
BUCKET_TEXTS = 100_000


@dataclass(frozen=True)
class Snapshot:
    """Distinct texts (``hash, digest, text, keep_id``) and their filters, one per bucket."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def group_batch(rows: DataFrame) -> DataFrame:
    """One row per distinct text of ``id, text``: ``hash, digest, text, keep_id, copies``."""
    return (rows.withColumns({"hash": F.xxhash64("text"), "digest": F.sha2("text", 256)})
            .groupBy("hash", "digest", "text").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("copies")))


def take_snapshot(groups: DataFrame) -> Snapshot:
    """Freeze distinct texts, written already, and build a filter per bucket."""
    buckets = groups.count() // BUCKET_TEXTS + 1

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(key[0], *build_filter(rows["hash"].to_numpy()))],
                            columns=["bucket", "seed", "segment", "segments", "slots"])

    filters = (groups.select("hash", F.pmod("hash", F.lit(buckets)).alias("bucket")).groupBy("bucket")
               .applyInPandas(build, "bucket long, seed long, segment long, segments long, slots binary"))
    return Snapshot(groups, materialize(filters, "filters"), buckets)


def _dealt(groups: DataFrame, snapshot: Snapshot) -> tuple[DataFrame, int]:
    """``hash, bucket, part`` of the groups, and the number of parts into which each bucket is dealt, however few texts the snapshot has."""
    parts = groups.count() // (snapshot.buckets * BUCKET_TEXTS) + 1
    return groups.select("hash", F.pmod("hash", F.lit(snapshot.buckets)).alias("bucket"),
                         F.pmod(F.shiftrightunsigned("hash", 32), F.lit(parts)).cast("long").alias("part")), parts


def known_texts(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """``hash, digest, known_id, copies`` of the groups whose text the snapshot holds already."""
    def screen(rows: pd.DataFrame, built: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or built.empty:
            return rows[["hash"]][:0]
        return rows.loc[may_contain(tuple(built.iloc[0][["seed", "segment", "segments", "slots"]]), rows["hash"].to_numpy(np.int64)), ["hash"]]

    dealt, parts = _dealt(groups, snapshot)
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    passed = materialize(dealt.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part"))
                         .applyInPandas(screen, "hash long").distinct(), "screened")
    passed = bounded_broadcast(passed)
    old = snapshot.texts.join(passed, "hash", "left_semi").select("hash", F.col("text").alias("old"), F.col("keep_id").alias("known_id"))
    return (groups.join(passed, "hash", "left_semi").join(old, "hash").where("text = old")
            .select("hash", "digest", "known_id", "copies"))


def _id_ranges(rows: DataFrame, batches: int) -> Sequence[Column]:
    """Conditions that cut the rows into successive ranges of ids; rows without an id come last."""
    low, high = rows.agg(F.min("id"), F.max("id")).first()
    if low is None or batches < 2:
        return [F.lit(True)]
    cuts = sorted({low + (high - low + 1) * k // batches for k in range(1, batches)})
    upto = [F.coalesce(F.col("id") < F.lit(cut), F.lit(False)) for cut in cuts]
    return [upto[0], *(a & ~b for a, b in zip(upto[1:], upto)), ~upto[-1]]


def _with_matches(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """``texts`` with the copies that later batches hold of them, and a row for each of these batches."""
    text = ["hash", "digest", "keep_id"]
    later = matches.groupBy(text).agg(F.sum("copies").alias("later"))
    counted = texts.join(later, text, "left").withColumn("group_size", F.col("group_size") + F.coalesce("later", F.lit(0))).select(texts.columns)
    return counted.union(matches.join(counted.drop("batch"), text).select(texts.columns))


def find_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", batches: int = 2) -> DataFrame:
    """For every row the row that stays of its equal texts: the one with the smallest id.

    Returns the id column, ``keep_id``, ``group_size`` (rows of equal text),
    ``kept`` and ``text_sha256`` (of the text with single spaces).  The rows are
    taken in ``batches`` successive ranges of ids, each screened by the snapshots
    of those before it; the result is the same for any number.  NULL texts equal
    empty ones.  Rows that repeat an id and a text stand or fall together; rows
    with a NULL id stay only where no equal text has an id.  Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), normalised(F.col(text_column)).alias("text"))
    ranges = _id_ranges(rows, batches)
    snapshots, texts, matches = [], [], []
    for batch, in_range in enumerate(ranges):
        groups = fresh = materialize(group_batch(rows.where(in_range)), "texts")
        for snapshot in snapshots:
            known = materialize(known_texts(groups, snapshot), "known")
            matches.append(known.select(F.lit(batch).alias("batch"), "hash", "digest", F.col("known_id").alias("keep_id"), "copies"))
            fresh = fresh.join(bounded_broadcast(known), ["hash", "digest"], "left_anti")
        last = batch + 1 == len(ranges)
        if snapshots:
            fresh = materialize(fresh.drop("text") if last else fresh, "texts")
        texts.append(fresh.select(F.lit(batch).alias("batch"), "hash", "digest", "keep_id", F.col("copies").alias("group_size")))
        if not last:
            snapshots.append(take_snapshot(fresh))
    kept = reduce(DataFrame.union, texts)
    if matches:
        kept = _with_matches(kept, reduce(DataFrame.union, matches))
    number = F.coalesce(*(F.when(in_range, F.lit(batch)) for batch, in_range in enumerate(ranges)))
    return (rows.select("id", number.alias("batch"), F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("digest"))
            .join(kept, ["batch", "hash", "digest"])
            .select(F.col("id").alias(id_column), "keep_id", "group_size", F.expr("id <=> keep_id").alias("kept"),
                    F.col("digest").alias("text_sha256")))
