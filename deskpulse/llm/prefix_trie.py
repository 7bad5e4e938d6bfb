"""The tree of shared beginnings of conversations, for reusing work on common prefixes.

A node stands for one sequence of turns (role and text) with which some
conversations begin; its children add one more turn.  The tree is peeled from its
deepest level: the nodes of a level are the conversations that end there together
with the nodes below, cut by their last turn.  Grouping them finds the level's nodes
and sums up everything below them in the same step.

Equal conversations are grouped before that.  A beginning that belongs to a single
such group has only a chain of nodes below it, whatever its length.  Chains are cut
off first, so the number of steps follows the number of turns that different
conversations share, not the longest conversation.

Turns are known by the first 128 bits of their SHA-256 digest.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.materialize import materialize
from deskpulse.llm.mixing import word_count
from deskpulse.session import checkpoint_dir

#: Chains are first looked for below this depth, then below twice the depth and so on.
FIRST_CUT = 4

_SUMS = ("n_convs", "n_ended", "n_children", "n_leaves", "saved_tokens")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: the digests and word counts of each conversation's turns, in order.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may add ids (``conv_id``)
    of conversations without turns.  Turns are put in order by ``turn`` (NULL first), then
    by role and text digest.  A NULL role or text is empty.  Repeated rows are separate turns.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = lambda value: F.substring(F.unhex(F.sha2(value, 256)), 1, 16)
    turn = F.struct("turn", role.alias("role"), digest(F.concat(F.sha2(role, 256), text)).alias("said"), word_count(text).alias("words"))
    listed = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        listed = listed.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (listed.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["said"].alias("said"), t["words"].alias("words"))).alias("path")))


def _cut(depth: Column | int) -> Column:
    return F.slice("path", F.lit(1), depth if isinstance(depth, Column) else F.lit(depth))


def _saved_below(depth: int) -> Column:
    """Words that copies of a conversation repeat after ``depth`` turns."""
    words = F.aggregate(F.slice("path", F.lit(depth + 1), F.size("path")), F.lit(0).cast("long"), lambda total, turn: total + turn["words"])
    return (F.col("n_convs") - 1) * words


def _cut_chains(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups cut where only they go on, and the chains below the cuts with their depth in ``cut``."""
    live, depth, chains, done = groups, FIRST_CUT, [], []
    while True:
        longer = live.where(F.size("path") > depth)
        deepest = longer.agg(F.max(F.size("path"))).first()[0]
        done.append(live.where(F.size("path") <= depth))
        if deepest is None:
            break
        begun = live.where(F.size("path") >= depth).groupBy(_cut(depth).alias("begun")).agg((F.count(F.lit(1)) == 1).alias("alone"))
        tried = materialize(longer.join(begun, _cut(depth) == F.col("begun")).drop("begun"), "chains")
        alone = tried.where("alone").drop("alone")
        chains.append(alone.withColumn("cut", F.lit(depth)))
        done.append(alone.withColumns({"saved_tokens": _saved_below(depth), "path": _cut(depth), "n_ended": F.lit(0).cast("long"),
                                       "n_children": F.lit(1).cast("long"), "n_leaves": F.lit(1).cast("long")}))
        live, depth = tried.where("not alone").drop("alone"), 2 * depth
    ends = done[0]
    for part in done[1:]:
        ends = ends.unionByName(part)
    below = chains[0] if chains else groups.limit(0).withColumn("cut", F.lit(0))
    for part in chains[1:]:
        below = below.unionByName(part)
    return ends, below


def _chain_nodes(chains: DataFrame) -> DataFrame:
    """The nodes of each chain: all belong to the same conversations."""
    last = F.col("depth") == F.size("path")
    zero = F.lit(0).cast("long")
    below = F.aggregate(F.slice("path", F.col("depth"), F.size("path")), zero, lambda total, turn: total + turn["words"])
    return (chains.withColumn("depth", F.explode(F.sequence(F.col("cut") + 1, F.size("path"))))
            .select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), "n_convs", F.when(last, F.col("n_convs")).otherwise(zero).alias("n_ended"),
                    F.when(last, zero).otherwise(1).alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                    ((F.col("n_convs") - 1) * below).alias("saved_tokens"), F.when(last, F.col("conv_id")).alias("ended_conv_id")))


def _peel(ends: DataFrame) -> DataFrame:
    """All nodes of the paths in ``ends``, level by level from the deepest, with their parents."""
    spark = ends.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/deskpulse-levels-{uuid.uuid4().hex}"
    ends = ends.select("path", "conv_id", *_SUMS, F.when(F.col("n_ended") > 0, F.col("conv_id")).alias("ended_conv_id"))
    children = ends.limit(0)
    for depth in range(ends.agg(F.max(F.size("path"))).first()[0] or 0, -1, -1):
        level = (ends.where(F.size("path") == depth).unionByName(children).groupBy("path")
                 .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS], F.min("ended_conv_id").alias("ended_conv_id")))
        words = F.coalesce(F.try_element_at("path", F.lit(-1))["words"], F.lit(0))
        level = level.withColumns({"n_leaves": F.greatest("n_leaves", F.lit(1)), "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * words})
        level.write.parquet(f"{folder}/depth={depth}")
        nodes = spark.read.schema(level.schema).parquet(f"{folder}/depth={depth}")
        children = nodes.select(_cut(depth - 1).alias("path") if depth else "path", "conv_id", "n_convs", F.lit(0).cast("long").alias("n_ended"),
                                F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens", F.lit(None).cast("long").alias("ended_conv_id"))
    nodes = spark.read.parquet(folder).withColumn("depth", F.col("depth").cast("int"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("path").alias("begun"), F.col("conv_id").alias("parent_conv_id"))
    begun = F.when(F.col("depth") > 0, _cut(F.greatest(F.col("depth") - 1, F.lit(0))))
    return nodes.withColumn("begun", begun).join(parents, ["depth", "begun"], "left").select("conv_id", "depth", "parent_conv_id", *_SUMS, "ended_conv_id")


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per node of the tree over ``paths`` (from ``conversation_paths``).

    * ``conv_id`` and ``depth`` name the node: the smallest conversation that begins with its turns, and their number;
    * ``parent_conv_id``: that of the parent, whose depth is one less (NULL for the root);
    * ``n_convs``, ``n_ended``: conversations that begin with these turns, and those that end with them;
    * ``n_children``, ``n_leaves``: children, and nodes without children in the subtree, itself included;
    * ``saved_tokens``: words that needn't be read again in the subtree when each node's last turn is read once;
    * ``ended_conv_id``: the smallest conversation that ends with these turns (NULL if none does).

    Without conversations there are no nodes.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    groups = materialize(paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
                         .withColumns({"n_ended": F.col("n_convs"), "n_children": none, "n_leaves": none, "saved_tokens": none}), "conversations")
    if groups.isEmpty():
        return _chain_nodes(groups.withColumn("cut", F.lit(0)))
    ends, chains = _cut_chains(groups)
    return _peel(ends).unionByName(_chain_nodes(chains))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of each group; the rows of a group follow each other, by id."""
    group, smallest, digest = None, None, hashlib.sha256()
    for batch in batches:
        rows = []
        for key, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if key == group:
                digest.update(b",%d" % conv_id)
                continue
            if group is not None:
                rows.append((smallest, digest.hexdigest()))
            group, smallest, digest = key, conv_id, hashlib.sha256(b"%d" % conv_id)
        yield _digest_rows(rows)
    yield _digest_rows([(smallest, digest.hexdigest())] if group is not None else [])


def _digest_rows(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                      ["ended_conv_id", "ends_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """``ended_conv_id, ends_sha256`` per distinct conversation: the smallest id and the digest of all ids that equal it.

    The ids are written in decimal, in ascending order and joined by commas.  They
    are read one after the other, so a conversation may have any number of copies.
    """
    key = F.sha2(F.array_join(F.transform("path", lambda turn: F.hex(turn["said"])), ""), 256)
    ordered = paths.select(key.alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    return ordered.mapInArrow(_digests, "ended_conv_id long, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree over a table of turns, with the digest of the conversations that end at each.

    Where none ends, it is the digest of nothing.  See ``conversation_paths`` for the input
    and ``prefix_trie`` for the columns.
    """
    paths = materialize(conversation_paths(turns, conversations), "paths")
    return (prefix_trie(paths).join(end_digests(paths), "ended_conv_id", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
