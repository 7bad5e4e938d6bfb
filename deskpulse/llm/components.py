"""Connected components of a graph of links, as alternating star steps.

Every round rewrites the links so that each node points at the smallest node it
can see ("large star": larger neighbours; "small star": smaller neighbours)
until each component is one star around its smallest node.  Both steps are a
minimum per node followed by a join, so a node with very many links is combined
before the shuffle and split by adaptive skew joins.  Each round is written to
the checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.materialize import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours and itself at the smallest node it sees."""
    if larger:
        seen = links.select(F.explode(F.array(F.struct(F.col("node").alias("u"), F.col("root").alias("v")),
                                              F.struct(F.col("root").alias("u"), F.col("node").alias("v"))))
                            .alias("link")).select("link.*")
    else:
        seen = links.select(F.greatest("node", "root").alias("u"), F.least("node", "root").alias("v"))
    least = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
    near = seen.join(least, "u")
    if larger:
        moved = near.where("v > u").select(F.col("v").alias("node"), "root")
    else:
        moved = near.select(F.explode(F.array("u", "v")).alias("node"), "root")
    return moved.where("node <> root").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``) but the smallest of its component.

    ``root`` is the component's smallest node.  Links of a node to itself and
    links with a NULL end are ignored; without links the result is empty.
    """
    stars = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .distinct(), "links")
    before = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return stars
        before = now
        stars = materialize(_star(_star(stars, larger=True), larger=False), "stars")
