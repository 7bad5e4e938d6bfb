"""Exact similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their shingle sets is at
least 80 % (compared in whole numbers).  The join finds every link that joins
different texts which are not connected otherwise, so the groups it returns
are exactly the connected components of all links.

Steps:

1. All n-grams get one global order: those that repeat often come last, the
   rest is ordered by hash.  The order decides only how fast the join is.
2. Documents with equal sets become one node, named by a row of its own.  A linked pair must share an
   n-gram among the first fifth of both sets ("prefix"), at places from which
   the rest can still reach the needed overlap.
3. *Vertical partitioning*: the global order is cut into ``FRAGMENTS`` ranges.
   Each node's set is cut at the same places, the partial overlaps of a pair
   are counted per fragment and summed.
4. Within the nodes that share a prefix n-gram, each is first compared only
   with the one that has the n-gram earliest, which joins a large group of near
   copies with one pair per node.  Then all pairs that share a prefix n-gram and
   still lie in different components are compared, which makes the result whole.
   Most of them only quote the same passage; they go before their sets are read,
   because their n-grams spread too differently over hash ranges to be similar.

Shingles are 64-bit hashes and a set's identity is 128 bits of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.materialize import materialize
from deskpulse.functions.memory import releasing
from deskpulse.llm.bitmap import BITMAP_BITS, bitmap_of, in_bitmap
from deskpulse.llm.components import connected_components
from deskpulse.llm.shingles import mix, shingle_sets

#: Number of ranges into which the global n-gram order is cut (half for repeated n-grams).
FRAGMENTS = 8
#: An n-gram seen in this many documents, counted where a task sees it at least twice, is ordered last.
REPEATED_FROM = 8
#: Most n-grams that are ordered last: a sixteenth of the bits that mark them.
MOST_REPEATED = 1 << BITMAP_BITS - 4
#: Hash ranges in which each set's n-grams are counted.
RANGES = 64
#: Nodes that share a repeated n-gram are spread over this many groups.
SPREAD = 64


@releasing
def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(0)))
        if sets:
            shingles, documents = np.unique(np.concatenate(sets), return_counts=True)
            again = documents > 1
            yield pa.RecordBatch.from_arrays([pa.array(shingles[again].view(np.int64)),
                                              pa.array(documents[again].astype(np.int64))], ["shingle", "documents"])


def _most_repeated(texts: DataFrame) -> np.ndarray:
    """Bitmap of the n-grams that are ordered last: the most frequent ones, at most ``MOST_REPEATED``.

    In a larger corpus an n-gram must be more frequent to be among them, so the bitmap never fills up.
    """
    counted = materialize(texts.select("text").mapInArrow(_repeated, "shingle long, documents long")
                          .groupBy("shingle").agg(F.sum("documents").alias("documents"))
                          .where(F.col("documents") >= REPEATED_FROM), "repeated")
    least, marked = REPEATED_FROM, 0
    for power, n in counted.groupBy(F.floor(F.log2("documents")).cast("int").alias("power")).count().orderBy(F.col("power").desc()).collect():
        marked += n
        if marked > MOST_REPEATED:
            least = 2 << power
            break
    return bitmap_of(counted.where(F.col("documents") >= least), F.col("shingle"))


def _in_order(shingles: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, int]:
    """The set in the global order, and how many of its n-grams aren't repeated ones."""
    often = in_bitmap(repeated, shingles)
    return np.concatenate((shingles[~often], shingles[often])), int(len(shingles) - often.sum())


def _identity(shingles: np.ndarray) -> tuple[np.int64, np.int64]:
    """The 128 bits that stand for a set."""
    return mix(shingles).sum(dtype=np.uint64).view(np.int64), mix(~shingles).sum(dtype=np.uint64).view(np.int64)


def _profiles(repeated: np.ndarray):
    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column(1)):
                ordered, rare = _in_order(shingles, repeated)
                prefix = ordered[:len(ordered) // 5 + 1].view(np.int64)
                counts = np.bincount((shingles % np.uint64(RANGES)).astype(np.int64), minlength=RANGES).astype(np.int32)
                rows.append((len(shingles), *_identity(shingles), rare, prefix, counts))
            n, first, second, rare, prefix, counts = zip(*rows) if rows else ((),) * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.array(rare, pa.int64()), pa.array(prefix, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int32()))],
                ["id", "n_shingles", "set_a", "set_b", "rare", "prefix", "counts"])
    return run


def _fragments(repeated: np.ndarray, wanted: np.ndarray):
    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.nan_to_num(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.int64)
            batch = batch.filter(pa.array(in_bitmap(wanted, ids.view(np.uint64))))
            firsts, seconds, numbers, parts = [], [], [], []
            for shingles in shingle_sets(batch.column(1)):
                first, second = _identity(shingles)
                often = in_bitmap(repeated, shingles)
                ranges = (shingles >> np.uint64(62)).astype(np.int64) % (FRAGMENTS // 2) + often * (FRAGMENTS // 2)
                for fragment in np.unique(ranges):
                    firsts.append(first)
                    seconds.append(second)
                    numbers.append(int(fragment))
                    parts.append(shingles[ranges == fragment].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), pa.array(seconds, pa.int64()), pa.array(numbers, pa.int32()),
                                              pa.array(parts, pa.list_(pa.int64()))], ["set_a", "set_b", "fragment", "part"])
    return run


def _shared_postings(nodes: DataFrame) -> DataFrame:
    """``shingle, node, n, pos`` of the prefix n-grams that several nodes may share.

    Most n-grams occur once and go.  Repeated ones are kept unseen and spread
    over groups, so that no task receives all nodes of a frequent n-gram.
    """
    postings = nodes.select("node", "n", "rare", F.posexplode("prefix").alias("pos", "shingle"))
    spread = F.when(F.col("pos") < F.col("rare"), F.lit(-1)).otherwise(F.pmod("node", F.lit(SPREAD))).cast("int")
    met = Window.partitionBy("shingle", "spread")
    return (postings.withColumn("spread", spread).withColumn("met", F.count(F.lit(1)).over(met))
            .where("met > 1 or pos >= rare").select("shingle", "node", "n", "pos"))


#: Whether two sets whose first shared n-gram stands at these places can reach the overlap of a link.
_MAY_LINK = "9 * least(x.n - x.pos, y.n - y.pos) >= 4 * (x.n + y.n)"


def _pairs(left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
    """Distinct ``a < b`` with their set sizes, of rows that share an n-gram and may link."""
    return (left.alias("x").join(right.alias("y"), F.expr(f"x.shingle = y.shingle and {condition} and {_MAY_LINK}"))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"),
                    (F.col("x.n") + F.col("y.n")).alias("sizes")).distinct())


def _spread_alike(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose counts per hash range allow a link.

    The counts' differences add up to at most the number of n-grams that only one
    of the sets has, and a link allows a ninth of both sizes there.  Distinct pairs are
    screened, because a pair may share very many n-grams.
    """
    counts = nodes.select("node", "counts")
    both = (pairs.join(counts.withColumnsRenamed({"node": "a", "counts": "counts_a"}), "a")
            .join(counts.withColumnsRenamed({"node": "b", "counts": "counts_b"}), "b"))
    return both.where("9 * aggregate(zip_with(counts_a, counts_b, (x, y) -> abs(x - y)), 0, (s, d) -> s + d) <= sizes").select(pairs.columns)


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, repeated: np.ndarray) -> DataFrame:
    """The pairs ``a, b`` whose similarity is at least 80 %, by overlaps counted per fragment and summed."""
    sets = nodes.select("node", "id", "set_a", "set_b")
    named = materialize(pairs.join(sets.toDF("a", "id_a", "a1", "a2"), "a").join(sets.toDF("b", "id_b", "b1", "b2"), "b"), "pairs")
    wanted = bitmap_of(named.select(F.explode(F.array("id_a", "id_b")).alias("id")), F.col("id"))
    parts = (texts.mapInArrow(_fragments(repeated, wanted), "set_a long, set_b long, fragment int, part array<long>")
             .dropDuplicates(["set_a", "set_b", "fragment"]))
    first, second = parts.toDF("a1", "a2", "fragment", "part_a"), parts.toDF("b1", "b2", "fragment", "part_b")
    # With a row per fragment, both joins keep the partitioning that removing duplicates gave the parts.
    by_fragment = named.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))))
    partial = (by_fragment.join(first, ["a1", "a2", "fragment"]).join(second, ["b1", "b2", "fragment"])
               .select("a", "b", "sizes", F.size(F.array_intersect("part_a", "part_b")).alias("shared")))
    return (partial.groupBy("a", "b", "sizes").agg(F.sum("shared").alias("shared"))
            .where("100 * shared >= 80 * (sizes - shared)").select("a", "b"))


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents connected by links of at least 80 % shingle similarity.

    Returns one row per row of ``docs``: the id column, ``n_shingles`` (size of
    the set) and ``component_id`` (the smallest id reachable by links).  A text
    that is NULL or has no words has 0 n-grams and is its own component.  Rows
    that repeat an id with another text are placed by their own text.  A row with a NULL
    id takes part in no link and gets the component of the equal texts, else
    NULL.  Other columns of ``docs`` are ignored; an empty table gives an empty
    result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    repeated = _most_repeated(texts)

    profiles = materialize(texts.mapInArrow(
        _profiles(repeated), "id long, n_shingles long, set_a long, set_b long, rare long, prefix array<long>, counts array<int>")
        .withColumn("row", F.monotonically_increasing_id()), "profiles")
    nodes = (profiles.where("n_shingles > 0").groupBy("set_a", "set_b")
             .agg(F.min("row").alias("node"), F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("rare").alias("rare"),
                  F.first("prefix").alias("prefix"), F.first("counts").alias("counts")).where("id is not null"))
    shared = materialize(_shared_postings(nodes), "postings")

    earliest = shared.groupBy("shingle").agg(F.min(F.struct("pos", "n", "node")).alias("e")).select("shingle", "e.*")
    compared = materialize(_pairs(shared, earliest, "x.node <> y.node"), "pairs")
    links = materialize(_linked(compared, nodes, texts, repeated), "links")
    roots = connected_components(links)

    placed = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = placed.join(several.select("shingle"), "shingle", "left_semi")
    rest = _pairs(apart, apart, "x.root < y.root").join(compared, ["a", "b"], "left_anti")
    rest = materialize(_spread_alike(rest, nodes), "pairs")
    roots = connected_components(links.union(_linked(rest, nodes, texts, repeated)))

    linked = nodes.select("set_a", "set_b", "node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = linked.groupBy("root").agg(F.min("id").alias("component"))
    groups = linked.join(smallest, "root").select("set_a", "set_b", "component")
    return (profiles.select("id", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id")))
