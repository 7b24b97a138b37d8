"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.common import stored


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _lowest(pairs: DataFrame) -> DataFrame:
    """Smallest of each node and its neighbours.

    Stored before it is joined back, so that the join shuffles both sides afresh
    and Spark can split the rows of a node with very many neighbours.
    """
    low = pairs.groupBy("node").agg(F.min("other").alias("lowest"))
    return stored(low.select("node", F.least("node", "lowest").alias("lowest")), "lowest")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, root)``: the smallest node reachable from each node that has a link.

    ``links`` has two long columns ``a`` and ``b``; direction and repeats do not
    matter, links with a null end are ignored.  Alternates the large-star and
    small-star steps: every node's larger neighbours, then its smaller ones, are
    attached to the smallest node in its neighbourhood, until nothing changes.
    A link table never grows, and the number of rounds grows with the logarithm
    of the longest chain.
    """
    links = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    before = _signature(links)
    while before[0]:
        both = (links.selectExpr("high AS node", "low AS other")
                .unionAll(links.selectExpr("low AS node", "high AS other")))
        large = stored(both.join(_lowest(both), "node").where("other > node")
                       .selectExpr("other AS node", "lowest AS other").distinct(), "large-star")
        lowest = _lowest(large)
        small = (large.join(lowest, "node").where("other <> lowest")
                 .selectExpr("other AS high", "lowest AS low")
                 .unionAll(lowest.selectExpr("node AS high", "lowest AS low")).distinct())
        links = stored(small, "small-star")
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.selectExpr("high AS node", "low AS root")
