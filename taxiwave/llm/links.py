"""Connected components of a link table, and their in-task counterpart."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import Staging


def spanning_links(n: int, u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than ``n`` links with the same components as the links ``u``-``v``.

    Nodes are ``0..n-1``. Every node is linked to the smallest node of its
    component, so a task can report what it found without listing every pair.
    """
    root = np.arange(n)
    while True:
        a, b = root[u], root[v]
        apart = a != b
        if not apart.any():
            break
        u, v, a, b = u[apart], v[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = root[root]
            if (up == root).all():
                break
            root = up
    member = np.flatnonzero(root != np.arange(n))
    return member, root[member]


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(id, component_id)`` of every id in ``links(a, b)``; ids are longs.

    ``component_id`` is the smallest id reachable. Alternating star
    contractions attach every node to ever smaller neighbours until each
    component is a star; the number of rounds grows with the logarithm of
    the longest chain, and each round is two aggregations and joins of the
    remaining links. Links from an id to itself are ignored.
    """
    staging = Staging(spark, "components")
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = staging.write(links.where("a <> b").select(high, low).distinct(), "round")
    state = None
    while True:
        seen = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if seen["n"] == 0 or (seen["n"], seen["x"]) == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionAll(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        state = (seen["n"], seen["x"])
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(
            F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
        following = small.unionAll(least.select("a", F.col("least").alias("b"))).distinct()
        path = staging._written.pop("round", None)
        edges = staging.write(following, "round")
        if path:
            staging._written["former"] = path
            staging.drop("former")
