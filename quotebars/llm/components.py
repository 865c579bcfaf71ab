"""Connected components of a link table, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quotebars.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Nodes may be of any type that can be ordered.  Each round points all
    larger neighbours of a node at its smallest neighbour, then all smaller
    ones ("large star, small star").  A round keeps at most one row for each
    link, and the number of rounds grows with the logarithm of the longest
    path.  Links with a null end and links of a node to itself add nothing.
    """
    a, b = F.col("a"), F.col("b")
    stars = written(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    seen = None
    while True:
        total = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == seen or not total[0]:
            break
        seen = total
        both = stars.unionByName(stars.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        stars = written(small.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(b.alias("node"), b.alias("component")).distinct()
    )


def meeting_blocks(members: DataFrame, most: int, least: int = 2) -> DataFrame:
    """``(block, side, node)``: groups (``leader``, ``node``, ``size``) cut into blocks of a size of about ``most``.

    A group of one block has side 0 only.  Of a larger one, every two blocks
    meet under a key of their own, as sides 0 and 1, so that each pair of
    members meets and no task gets a whole group.  Groups of fewer than
    ``least`` members are left out.
    """
    whole = members.groupBy("leader").agg(F.sum("size").alias("total"), F.count("*").alias("n")).where(F.col("n") >= least)
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        members.join(whole, "leader")
        .select("leader", "node", F.ceil(F.col("total") / most).cast("int").alias("parts"))
        .select("leader", "node", own.alias("own"), other.alias("other"))
        .select(
            F.xxhash64("leader", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
            F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("side"),
            "node",
        )
    )
