"""Connected components of a link table, by alternating star contraction.

Each pass is a few grouped minima and joins over the links, written before the
next pass, so no component, however large, is gathered in one task and a lost
executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from admitlens.session import remove_scratch_table, scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node reachable from each linked node.

    ``links`` has two columns of one comparable type, in any order and with
    any repeats.  Links with a null end and links of a node with itself are
    ignored, so nodes without a link to another node are not returned.
    """
    first, second = (F.col(f"`{c}`") for c in links.columns)
    stars = links.select(F.greatest(first, second).alias("node"),
                         F.least(first, second).alias("hub"),
                         (first != second).alias("_two"))
    current, path = scratch_table(stars.where("_two").drop("_two").distinct())
    before = None
    while True:
        now = _fingerprint(current)
        if now == before:
            break
        before = now
        following, new_path = scratch_table(_small_star(_large_star(current)))
        remove_scratch_table(path)
        current, path = following, new_path
    roots = current.select(F.col("hub").alias("node"), F.col("hub").alias("component")).distinct()
    return current.withColumnRenamed("hub", "component").unionByName(roots)


def _smallest_hub(stars: DataFrame) -> DataFrame:
    return stars.groupBy(F.col("node").alias("of")).agg(F.min("hub").alias("smallest"))


def _large_star(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    joined = stars.join(_smallest_hub(stars), F.col("hub") == F.col("of"), "left")
    return joined.select("node", F.coalesce("smallest", "hub").alias("hub")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = stars.join(_smallest_hub(stars), F.col("node") == F.col("of"))
    ends = F.array("node", "hub")
    return (joined.select(F.explode(ends).alias("node"), F.col("smallest").alias("hub"))
            .where(F.col("node") != F.col("hub")).distinct())


def _fingerprint(stars: DataFrame) -> tuple:
    """Row count and an order-free hash of the links, equal once a pass changes nothing."""
    hashed = F.xxhash64("node", "hub")
    row = stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, hub))"),
                    F.sum(F.shiftrightunsigned(hashed, 24))).head()
    return tuple(row)
