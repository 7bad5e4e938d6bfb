"""Mix documents of several sources so that each source reaches a target share of the words.

Sizes are counted in words.  The mix takes a fixed share of all words, divided
among the sources by weight; no source gives more than ``MOST_REPEATS`` times
its own size, and what it cannot give is divided among the others.

Each source's documents fall into ``BLOCKS`` blocks by hash.  A pass over a
source takes its blocks in a random order until the pass's quota is reached; a
source whose target exceeds its size gets a further pass in another order.  The
taken blocks go to output shards by a *splitting tree*: each node halves the
block quotas of all sources at random, without replacement, so the counts of a
half follow the multivariate hypergeometric distribution.  Each leaf then draws
its quota from the source's permuted blocks, disjoint from all other leaves, and
orders its documents at random.

Everything random is a hash of ids and ``seed``, so that reruns agree.  All of
it is DataFrame operations; what grows with the data is one row per document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.broadcast import bounded_broadcast
from deskpulse.functions.materialize import materialize

#: Weights of the sources in code-point order (NULL last), repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
MIX_SHARE = 1.5
#: No source, and no document, is taken more often than this.
MOST_REPEATS = 2
#: Blocks per source.  Their number is fixed, so the tables that plan the mix don't grow with the documents.
BLOCKS = 256
#: The output has two to this power shards.
TREE_LEVELS = 4

_WORDS = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for NULL."""
    gaps = F.regexp_replace(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), _WORDS, "x"), "[^x]+", "")
    return F.length(gaps).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """``source, source_size, target`` from one row per source (``source, source_size``).

    The target is ``level * weight`` but at most ``MOST_REPEATS`` times the
    source's size.  With the sources ordered by the level at which they reach
    that limit, the level follows from running sums.
    """
    every = Window.partitionBy()
    by_limit = every.orderBy("full_at", "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    placed = (sizes.withColumn("number", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())))
              .withColumns({"weight": weight, "most": F.col("source_size") * F.lit(MOST_REPEATS)})
              .withColumn("full_at", F.col("most") / F.col("weight"))
              .withColumns({"given": F.sum("most").over(by_limit) - F.col("most"),
                            "sharing": F.sum("weight").over(every) - F.sum("weight").over(by_limit) + F.col("weight"),
                            "total": F.sum("source_size").over(every) * F.lit(share)})
              .withColumn("level", (F.col("total") - F.col("given")) / F.col("sharing")))
    level = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "source", "level"))).over(every)["level"]
    return (placed.withColumn("reached", level)
            .select("source", "source_size", F.least(F.col("most"), F.coalesce(F.col("reached") * F.col("weight"), F.col("most")))
                    .cast("double").alias("target")))


def _shards(taken: DataFrame, seed: int) -> DataFrame:
    """``source, draw, shard`` for every taken block of each source, ``draw`` being its place in the permuted order."""
    tree = taken.select("source", "draw", F.lit(1).alias("node"))
    for level in range(TREE_LEVELS):
        node = Window.partitionBy("node")
        chance = F.xxhash64(F.lit(f"{seed} split {level}"), "source", "draw")
        half = F.row_number().over(node.orderBy(chance, "source", "draw")) * 2 > F.count(F.lit(1)).over(node)
        tree = tree.select("source", "draw", (F.col("node") * 2 + half.cast("int")).alias("node"))
    quotas = tree.groupBy("source", "node").agg(F.count(F.lit(1)).alias("quota"))
    upto = F.sum("quota").over(Window.partitionBy("source").orderBy("node"))
    return (quotas.withColumn("last", upto)
            .select("source", (F.col("node") - (1 << TREE_LEVELS)).alias("shard"),
                    F.explode(F.sequence(F.col("last") - F.col("quota") + 1, F.col("last"))).alias("draw")))


def _in_blocks(docs: DataFrame, carried: Column, id_column: str, text_column: str, source_column: str, seed: int) -> DataFrame:
    """``carried`` with each document's id, source, size in words and block."""
    return (docs.select(carried, F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
                        word_count(F.col(text_column)).alias("size"))
            .withColumn("block", F.pmod(F.xxhash64(F.lit(f"{seed} block"), "id"), F.lit(BLOCKS)).cast("int")))


def _same_source() -> Column:
    return F.expr("b.source <=> w.source")


def _plan(sized: DataFrame, weights: Sequence[int], share: float, seed: int) -> DataFrame:
    """For each block its source's ``source_size`` and ``target``, and per draw the words ``left`` in the quota."""
    blocks = materialize(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share)
    passes = targets.select("*", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))).alias("pass"))
    quota = F.least(F.round("target").cast("long") - F.col("pass") * F.col("source_size"), F.col("source_size"))
    wanted = materialize(passes.withColumn("quota", F.greatest(quota, F.lit(0))), "quotas")
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(f"{seed} order"), "source", "pass", "block"), "block")
    placed = (blocks.alias("b").join(bounded_broadcast(wanted).alias("w"), _same_source())
              .select("b.source", "block", "words", "source_size", "target", "pass", "quota")
              .withColumn("start", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")))
    taken = placed.where("start < quota").withColumn("draw", F.row_number().over(
        Window.partitionBy("source").orderBy("pass", "start", "words", "block")))
    drawn = (taken.alias("b").join(_shards(taken, seed).alias("w"), _same_source() & F.expr("b.draw = w.draw"))
             .select("b.source", "block", F.struct("pass", "shard", (F.col("quota") - F.col("start")).alias("left")).alias("draw"))
             .groupBy("source", "block").agg(F.sort_array(F.collect_list("draw")).alias("draws")))
    return materialize(placed.where("pass = 0").select("source", "block", "words", "source_size", "target").alias("b")
                       .join(drawn.alias("w"), _same_source() & F.expr("b.block = w.block"), "left")
                       .select("b.source", "b.block", "words", "source_size", "target", "draws"), "plan")


def _place(seed: int) -> Column:
    """What orders the documents of a block."""
    return F.xxhash64(F.lit(f"{seed} place"), "id")


def _draw(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``rows`` with the plan's columns and ``draws`` cut down to what the mix takes of each document."""
    in_block = Window.partitionBy("source", "block").orderBy(_place(seed), "id", "size")
    before = F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    used = F.expr("""transform(filter(coalesce(draws, array()), d -> d.left > before), d -> named_struct(
        'pass', d.pass, 'shard', d.shard, 'place', xxhash64(d.pass, d.shard, id), 'words', least(size, d.left - before)))""")
    return (rows.withColumn("before", before).alias("b")
            .join(bounded_broadcast(plan).alias("w"), _same_source() & F.expr("b.block = w.block"))
            .select("b.*", "source_size", "target", "draws").withColumn("draws", used))


def plan_mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
             weights: Sequence[int] = WEIGHTS, share: float = MIX_SHARE, seed: int = 17) -> DataFrame:
    """What the mix takes of every document, one row per row of ``docs``.

    Returns the id column, ``size`` (words), ``source_size``, ``target`` (both of
    its source), ``taken`` (words the mix takes, repeats counted) and ``draws``:
    an array of ``pass, shard, place, words`` with one entry per time the
    document is used.  Only the last document of a source's quota is taken in
    part.  A NULL source is a source of its own; NULL and empty texts have no
    words.  Repeated ids are separate rows.  An empty table gives an empty result.
    """
    sized = materialize(_in_blocks(docs, F.lit(0).alias("none"), id_column, text_column, source_column, seed), "sizes")
    return (_draw(sized, _plan(sized, weights, share, seed), seed)
            .select(F.col("id").alias(id_column), "size", "source_size", "target",
                    F.expr("aggregate(draws, 0L, (sum, d) -> sum + d.words)").alias("taken"), "draws"))


def _cuts(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``plan`` with the last document (``upto``) that each draw takes of its block; NULL where it takes them all.

    Only blocks at the end of a quota, one per source and pass, are taken in part.
    """
    draws = plan.select("source", "block", F.explode("draws").alias("draw"), "words")
    partly = draws.where("draw.left < words").select("source", "block", "draw")
    order = F.struct(_place(seed).alias("place"), "id", "size")
    within = Window.partitionBy("source", "block", "draw").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    taken = (sized.alias("b").join(bounded_broadcast(partly).alias("w"), _same_source() & F.expr("b.block = w.block")).select("b.*", "draw")
             .withColumn("before", F.sum("size").over(within) - F.col("size")).where("before < draw.left")
             .groupBy("source", "block", "draw").agg(F.max(order).alias("upto")))
    cut = draws.alias("b").join(taken.alias("w"), _same_source() & F.expr("b.block = w.block and b.draw = w.draw"), "left")
    return (cut.select("b.source", "b.block", F.struct("b.draw.pass", "b.draw.shard", "upto").alias("draw"))
            .groupBy("source", "block").agg(F.collect_list("draw").alias("draws")))


def mix_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                  weights: Sequence[int] = WEIGHTS, share: float = MIX_SHARE, seed: int = 17) -> DataFrame:
    """The mixed documents themselves: a row of ``docs`` for each time the plan uses it, shard by shard in random order.

    The columns are those of ``docs``.  A document that the plan takes in part is
    written whole, so that no text is cut.  Documents without words are taken with their block.

    What is taken is decided on ids and sizes.  The documents are then read once and
    moved once, to their place in the output.
    """
    sized = materialize(_in_blocks(docs, F.lit(0).alias("none"), id_column, text_column, source_column, seed), "sizes")
    cuts = materialize(_cuts(sized, _plan(sized, weights, share, seed), seed), "cuts")
    rows = _in_blocks(docs, F.struct(*[docs[c] for c in docs.columns]).alias("row"), id_column, text_column, source_column, seed)
    used = F.expr("filter(draws, d -> d.upto is null or struct(place, id, size) <= d.upto)")
    return (rows.withColumn("place", _place(seed)).alias("b")
            .join(bounded_broadcast(cuts).alias("w"), _same_source() & F.expr("b.block = w.block"))
            .select("row", "id", F.explode(used).alias("draw"))
            .select("row", "draw.shard", F.xxhash64("draw.pass", "draw.shard", "id").alias("place"))
            .repartitionByRange("shard", "place").sortWithinPartitions("shard", "place").select("row.*"))
