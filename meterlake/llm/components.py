"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hook(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Tie the neighbours ``b`` of each ``a`` to the smallest of them (or of them and ``a``)."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    tied = edges.join(least, "a")
    if keep_larger:
        least_of_all = F.least("least", "a")
        return tied.where("b > a").select(F.col("b").alias("a"), least_of_all.alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return tied.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two bigint columns; direction, repeats, self links and links
    with a null end do not matter.  Returns ``node`` and ``component`` for the
    nodes that are not their component's smallest, one row each.

    Alternates two steps until nothing moves: tie each node's larger neighbours
    to its smallest one, then its smaller neighbours.  Every component ends as a
    star around its smallest node, after few rounds even for long chains.  Both
    steps sum up before they shuffle and join on narrow rows, which Spark can
    split, so a node with very many links does not land in one task.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b))
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        larger = _hook(both, keep_larger=True).where("a <> b").distinct()
        edges = _hook(larger, keep_larger=False).distinct().checkpoint()
