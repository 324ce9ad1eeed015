"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Vectors are projected on many random directions and sorted along each. Two
similar vectors lie close together on every direction, so a window centred on
one holds the other; a pair is checked by its exact cosine once it has enough
such collisions. The number needed is calibrated so that pairs of just the
wanted similarity are still found.

Only the thin ends of a direction are searched: every vector takes part in
the few directions on which it lies furthest out. With more vectors there are
more directions, so an end stays about as long. An end that is long all the
same, because it holds many copies, is searched in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .links import connected_components, spanning_links
from .staging import Staging

#: Directions on which a vector takes part, and the length an end should have.
ENDS, END_LENGTH = 12, 128
#: Directions at least and at most.
DIRECTIONS = (64, 8192)
#: Vectors of one end that a task compares at once, and pairs it holds.
BLOCK, PAIRS = 2048, 50_000
#: Half width of a window in standard deviations of the distance of a pair.
WINDOW = 2.6
#: Share of pairs of just the wanted similarity that must be checked.
RECALL = 0.995


def directions(dimensions: int, number: int) -> np.ndarray:
    """Random directions as columns, the same in every task."""
    return np.random.default_rng(dimensions).standard_normal((dimensions, number))


def furthest_ends(units: np.ndarray, along: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ends each unit vector belongs to, ascending, and its distance from the middle there."""
    place = units @ along
    far = np.sort(np.argpartition(-np.abs(place), ENDS - 1, axis=1)[:, :ENDS], axis=1)
    value = np.take_along_axis(place, far, axis=1)
    return (2 * far + (value > 0)).astype(np.int32), np.abs(value)


def collisions(ends: np.ndarray, places: np.ndarray, u: np.ndarray, v: np.ndarray,
               window: float) -> tuple[np.ndarray, np.ndarray]:
    """How often each pair ``u``-``v`` collides, and the first end on which it does."""
    hit = (ends[u][:, :, None] == ends[v][:, None, :]) & (
        np.abs(places[u][:, :, None] - places[v][:, None, :]) <= window)
    by_end = hit.any(axis=2)
    first = np.where(by_end.any(axis=1), ends[u, by_end.argmax(axis=1)], -1)
    return by_end.sum(axis=1), first


def collisions_needed(dimensions: int, number: int, similarity: float, window: float) -> int:
    """The most collisions to ask for that still finds :data:`RECALL` of the pairs.

    Measured on random pairs whose cosine is exactly ``similarity``; closer
    pairs collide more often.
    """
    rng = np.random.default_rng(0)
    x, y = rng.standard_normal((2, 2000, dimensions))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-12)
    y = similarity * x + np.sqrt(1 - similarity**2) * y
    ends, places = furthest_ends(np.concatenate([x, y]), directions(dimensions, number))
    count, _ = collisions(ends, places, np.arange(2000), np.arange(2000, 4000), window)
    return max(1, int(np.quantile(count, 1 - RECALL, method="lower")))


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    size = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    return F.coalesce((size > 0) & (size < float("inf")) & ~F.isnan(size), F.lit(False))


def linked_vectors(spark: SparkSession, vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """Near-duplicate links among ``vectors(vec_id, embedding)``.

    Returns one row per row with ``n_links``, the number of other vectors of
    cosine ``similarity`` or more, and ``component_id``, the smallest
    ``vec_id`` reachable by links. Vectors that are null, empty or zero, or
    hold null or non-finite components, and rows without an id, link with
    nothing; vectors of different lengths do not link with each other. Equal vectors are copies:
    they are compared once and count as one link each.
    """
    staging = Staging(spark, "embeddings")
    linkable = usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    good = vectors.where(linkable)
    distinct = staging.write(good.groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct")
    count = distinct.count()
    number = int(np.clip(count * ENDS // (2 * END_LENGTH), *DIRECTIONS))
    window = WINDOW * np.sqrt(2 - 2 * similarity)
    lengths = [r["n"] for r in distinct.select(F.size("embedding").alias("n")).distinct().limit(1000).collect()]
    needed = {n: collisions_needed(n, number, similarity, window) for n in lengths}

    def frame(batch: pd.DataFrame) -> Iterator[tuple]:
        size = batch["embedding"].map(len)
        for dimensions, part in batch.groupby(size, sort=False):
            units = np.stack(part["embedding"].to_numpy()).astype(np.float64)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            yield dimensions, part, *furthest_ends(units, directions(dimensions, number))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimensions, _, ends, _ in frame(batch):
                end, length = np.unique(ends, return_counts=True)
                yield pd.DataFrame({"dimensions": dimensions, "end": end, "length": length})

    # At most two ends per direction, whatever the number of vectors.
    long = {(r["dimensions"], r["end"]): -(-r["length"] // BLOCK) for r in distinct.mapInPandas(
        measure, "dimensions int, end int, length long").groupBy("dimensions", "end").agg(
        F.sum("length").alias("length")).where(F.col("length") > BLOCK).collect()}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimensions, part, ends, places in frame(batch):
                for at in range(0, len(part), 1000):
                    rows = []
                    for id_, copies, vector, own, place in zip(*(part[c].iloc[at:at + 1000] for c in (
                            "id", "copies", "embedding")), ends[at:at + 1000], places[at:at + 1000]):
                        for end in own.tolist():
                            blocks = long.get((dimensions, end), 1)
                            mine = id_ % blocks
                            rows += [(dimensions, end, min(mine, other), max(mine, other), mine, id_, copies, vector,
                                      own, place) for other in range(blocks)]
                    yield pd.DataFrame(rows, columns=["dimensions", "end", "low", "high", "block", "id", "copies",
                                                      "vector", "ends", "places"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        dimensions, end, low, high = (int(group[c].iloc[0]) for c in ("dimensions", "end", "low", "high"))
        ends, places = np.stack(group["ends"].to_numpy()), np.stack(group["places"].to_numpy())
        here = places[ends == end]
        order = np.argsort(here)
        ends, places, here = ends[order], places[order], here[order]
        ids, copies, block = (group[c].to_numpy()[order] for c in ("id", "copies", "block"))
        units = np.stack(group["vector"].to_numpy()).astype(np.float64)[order]
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        reach = np.searchsorted(here, here + window, side="right") - np.arange(len(here)) - 1
        first = np.concatenate(([0], np.cumsum(reach)))
        found = []
        for at in range(0, int(first[-1]), PAIRS):
            k = np.arange(at, min(at + PAIRS, int(first[-1])))
            u = np.searchsorted(first, k, side="right") - 1
            v = u + 1 + k - first[u]
            if low != high:
                apart = block[u] != block[v]
                u, v = u[apart], v[apart]
            times, once = collisions(ends, places, u, v, window)
            check = (times >= needed[dimensions]) & (once == end)
            u, v = u[check], v[check]
            near = np.einsum("ij,ij->i", units[u], units[v]) >= similarity
            found.append((u[near], v[near]))
        u, v = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))
        links = np.bincount(u, copies[v], len(ids)) + np.bincount(v, copies[u], len(ids))
        root = np.arange(len(ids))
        member, top = spanning_links(len(ids), u, v)
        root[member] = top
        some = links > 0
        return pd.DataFrame({"id": ids[some], "links": links[some].astype(np.int64), "other": ids[root[some]]})

    pairs = distinct.mapInPandas(deal, "dimensions int, end int, low int, high int, block int, id long, copies long, "
                                       "vector array<float>, ends array<int>, places array<double>")
    found = staging.write(pairs.groupBy("dimensions", "end", "low", "high").applyInPandas(
        compare, "id long, links long, other long"), "links")
    groups = connected_components(spark, found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        groups, "id", "left").select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                     F.coalesce("component_id", "id").alias("component_id"))
    linked = good.select("vec_id", "embedding").join(known, "embedding").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~linkable).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionAll(alone)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95; the smallest id of a group is kept."""
    found = linked_vectors(spark, read_table(spark, data_dir, "embeddings", ("vec_id", "embedding")))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
