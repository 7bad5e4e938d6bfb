"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

A fingerprint has a bit set where more than half of the text's word n-grams have
it set in their hash.  Fingerprints that differ in at most ``MOST_BITS`` bits link.

The join never compares all fingerprints.  Each one is *embedded* as the number of
set bits in 32 segments of two bits.  One different bit changes one count by one,
so the Manhattan distance of two embeddings is never more than the number of
different bits.  Fingerprints that may link therefore differ in at most four counts,
and there is a choice of half of the counts, among 30 fixed ones, that leaves out all
four.  These choices are the grids: fingerprints are joined where they share a cell,
screened by the distance of their embeddings and then compared exactly.

A cell with very many fingerprints (a text with thousands of variants) isn't compared
pair by pair.  Its fingerprints meet at the values that differ from them in at most two
bits, and those that meet are linked with one of them.  Two fingerprints meet exactly
if they differ in at most four bits, so no link is lost and the work per fingerprint
stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deskpulse.functions.materialize import materialize
from deskpulse.llm.components import connected_components
from deskpulse.llm.shingles import text_bytes

#: Words in each n-gram, and the seed of its hash.
SHINGLE_WORDS = 4
SEED = 42
#: Fingerprints link at this many different bits or fewer.
MOST_BITS = 4
#: A fingerprint is compared with this many others of a cell; larger cells are linked by meeting values.
CROWD = 64
#: N-grams of a long text are hashed in parts of this many.
PART = 1 << 16

_LOWER = bytes(range(256)).replace(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def grid_masks() -> list[int]:
    """Masks that keep half of 16 groups of four bits each, such that any four groups are all left out by one.

    The groups are numbered by four bits.  A mask keeps those whose number has an even
    (or odd) count of set bits among the bits of ``choice``.
    """
    return [sum(0xF << 4 * group for group in range(16) if (group & choice).bit_count() % 2 == parity)
            for choice in range(1, 16) for parity in (0, 1)]


def fingerprint(text: bytes) -> int:
    """SimHash of a UTF-8 text, as a signed 64-bit number; 0 without words.

    The letters A-Z count as a-z.  A text of fewer than ``SHINGLE_WORDS`` words is one n-gram.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    if len(words) < SHINGLE_WORDS:
        words = [b" ".join(words)]
        width = 1
    else:
        width = SHINGLE_WORDS
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, PART):
        n = min(PART, total - at)
        grams = map(b" ".join, zip(*(words[at + k:at + k + n] for k in range(width))))
        hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), np.uint64, n)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(n, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        prints = [fingerprint(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])


def _embedding(value: Column) -> Column:
    """The count of set bits in each segment of two, written as that many ones: 00, 01 or 11.

    The Manhattan distance of two embeddings is then the number of bits in which they differ.
    """
    low = F.lit(0x5555555555555555)
    upper = F.shiftrightunsigned(value, 1)
    return (F.shiftleft(value.bitwiseAND(upper).bitwiseAND(low), 1)).bitwiseOR(value.bitwiseOR(upper).bitwiseAND(low))


def _links(prints: DataFrame) -> DataFrame:
    """``a, b`` of distinct fingerprints (column ``print``) that connect all that link."""
    cells = [F.struct(F.lit(grid).alias("grid"), F.col("embedded").bitwiseAND(F.lit(_signed(mask))).alias("counts"))
             for grid, mask in enumerate(grid_masks())]
    placed = prints.withColumn("embedded", _embedding(F.col("print"))).select("print", "embedded", F.explode(F.array(*cells)).alias("cell"))
    cell = Window.partitionBy("cell")
    before = cell.orderBy("print").rowsBetween(-CROWD, -1)
    near = F.expr(f"""filter(others, o -> bit_count(o.embedded ^ embedded) <= {MOST_BITS} and bit_count(o.print ^ print) <= {MOST_BITS})""")
    met = materialize(placed.withColumns({"others": F.collect_list(F.struct("print", "embedded")).over(before),
                                          "crowded": F.count(F.lit(1)).over(cell) > CROWD + 1})
                      .select("print", "crowded", F.when(~F.col("crowded"), near)["print"].alias("near"))
                      .where("crowded or size(near) > 0"), "cells")
    compared = met.select(F.col("print").alias("a"), F.explode("near").alias("b"))

    changes = [0, *(_signed(sum(1 << bit for bit in bits)) for n in range(1, MOST_BITS // 2 + 1) for bits in combinations(range(64), n))]
    meetings = (met.where("crowded").select("print").distinct()
                .select("print", F.explode(F.transform(F.lit(changes), lambda change: F.col("print").bitwiseXOR(change))).alias("value")))
    first = F.min("print").over(Window.partitionBy("value"))
    return compared.union(meetings.select(F.col("print").alias("a"), first.alias("b")).where("a <> b")).distinct()


def similar_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents connected by fingerprints that differ in at most ``MOST_BITS`` bits.

    Returns one row per row of ``docs``: the id column, ``fingerprint`` (16 hex
    digits) and ``component_id`` (the smallest id reachable by links, its own
    included).  NULL and empty texts and texts without words have fingerprint zero, which links like any
    other.  A row with a NULL id gets the smallest id of its component, NULL if
    there is none.  Repeated rows stay.  Other columns are ignored; an empty
    table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    prints = materialize(texts.mapInArrow(_fingerprints, "id long, print long"), "fingerprints")
    nodes = materialize(prints.groupBy("print").agg(F.min("id").alias("id")), "nodes")
    roots = connected_components(_links(nodes.select("print"))).withColumnRenamed("node", "print")
    placed = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = placed.join(smallest, "root").select("print", "component_id")
    return prints.join(groups, "print").select(F.col("id").alias(id_column), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
