"""Document fingerprints: bottom-k sketches of word n-gram hashes.

A fingerprint is the ascending array of the ``SKETCH_SIZE`` smallest distinct
64-bit hashes of a text's runs of five words.  Texts with fewer words have one
n-gram of all their words; texts without words, and NULL, have the empty
fingerprint.  Case and the kind of white space don't matter.

Sketches can be merged: the sketch of a whole follows from those of its parts.
Two sketches give estimates of the resemblance (Jaccard similarity), of how much
of one text another contains, and of the number of distinct n-grams.  Everything
is a column expression or a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes in a fingerprint; the standard error of a resemblance of a half is 0.044.
SKETCH_SIZE = 128
#: Groups over which the hashes of one key are ranked before the final ranking.
SPREAD = 32

_GAPS = "[\\x20\\x09-\\x0D]+"
_ALL_HASHES = 2.0 ** 64


def with_fingerprint(df: DataFrame, text: Column, name: str) -> DataFrame:
    """``df`` with the fingerprint of ``text`` in column ``name`` (replaced if it exists)."""
    words = F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), _GAPS), lambda w: w != "")
    hashed = df.drop(name).withColumn("__words", F.transform(words, lambda w: F.xxhash64(w)))
    return hashed.withColumn(name, F.expr(f"""slice(array_sort(array_distinct(
        CASE WHEN size(__words) >= 5 THEN transform(slice(__words, 1, size(__words) - 4), (w, i) ->
                  xxhash64(w, __words[i + 1], __words[i + 2], __words[i + 3], __words[i + 4]))
             WHEN size(__words) > 0 THEN array(aggregate(__words, 42L, (all, w) -> xxhash64(all, w)))
             ELSE CAST(array() AS array<bigint>) END)), 1, {SKETCH_SIZE})""")).drop("__words")


def merge(a: Column, b: Column) -> Column:
    """The fingerprint of two parts taken together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH_SIZE)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty fingerprints are alike."""
    both = merge(a, b)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct n-grams; exact below ``SKETCH_SIZE``."""
    share = (F.element_at(a, -1).cast("double") + _ALL_HASHES / 2) / _ALL_HASHES
    return F.when(F.size(a) < SKETCH_SIZE, F.size(a).cast("double")).otherwise((SKETCH_SIZE - 1) / share)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of ``a``'s n-grams that ``b`` has too, 0 to 1; an empty ``a`` is contained in everything."""
    shared = resemblance(a, b) * distinct_shingles(merge(a, b))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(shared / distinct_shingles(a), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """The fingerprint as a string of hexadecimal hashes."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), " ")


def merge_parts(parts: DataFrame, keys: Sequence[str], fingerprint: str = "fingerprint") -> DataFrame:
    """One fingerprint per key from those of its parts, whatever their number.

    Hashes are ranked within ``SPREAD`` groups per key first, so a key with very
    many parts is spread over tasks and the last step sees a bounded number.
    Keys whose parts are all empty or NULL get the empty fingerprint.
    """
    keys = list(keys)
    hashes = parts.select(*keys, F.explode_outer(fingerprint).alias("hash")).distinct()
    hashes = hashes.withColumn("spread", F.pmod("hash", F.lit(SPREAD)))
    for by in ([*keys, "spread"], keys):
        smallest = Window.partitionBy(*by).orderBy(F.col("hash").asc_nulls_last())
        hashes = hashes.withColumn("rank", F.row_number().over(smallest)).where(F.col("rank") <= SKETCH_SIZE)
    return hashes.groupBy(*keys).agg(F.array_sort(F.collect_list("hash")).alias(fingerprint))
