"""Keyed merges of result rows, as DataFrame operations.

A keyed result table is kept current by replacing rows by key, never by
adding to them, so merging the same rows twice leaves the same table. Key
columns may be null; a null matches a null (``<=>``), which Spark still
plans as an equi-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, key: list[str] | tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def upsert(stored: DataFrame, new: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """The table after merging ``new`` into ``stored`` by ``key``.

    Keys found in ``new`` take its values; other stored rows stay as they
    are. ``new`` must hold each key once.
    """
    s, n = stored.alias("s"), new.alias("n")
    kept = s.join(n, _null_safe_on(s, n, key), "left_anti")
    return kept.unionByName(new.select(*stored.columns))


def overlapping(stored: DataFrame, new: DataFrame, zone: str = "PULocationID",
                start: str = "window_start", end: str = "window_end",
                bucket_seconds: int = 3600) -> Column | DataFrame:
    """Stored sessions that some new session of the same zone overlaps.

    Two sessions overlap when each starts before the other ends. The range
    condition is joined through time buckets: every session is listed under
    each bucket it touches, the join is on ``(zone, bucket)`` and the exact
    condition filters the candidates, so no zone compares all its sessions
    with all the others.
    """
    width = bucket_seconds * 1_000_000

    def buckets(df: DataFrame) -> DataFrame:
        s = F.unix_micros(F.col(start).cast("timestamp"))
        e = F.unix_micros(F.col(end).cast("timestamp"))
        first = F.floor(s / F.lit(width))
        last = F.floor((e - F.lit(1)) / F.lit(width))
        return df.withColumn("_bucket", F.explode(F.sequence(first, F.greatest(first, last))))

    sb = buckets(stored.select(zone, start, end)).alias("s")
    nb = buckets(new.select(zone, start, end)).alias("n")
    cond = (sb[zone].eqNullSafe(nb[zone]) & (sb["_bucket"] == nb["_bucket"])
            & (sb[start] < nb[end]) & (nb[start] < sb[end]))
    return sb.join(nb, cond, "left_semi").select(zone, start, end).distinct()


def replace_sessions(stored: DataFrame, new: DataFrame,
                     key: tuple[str, ...] = ("window_start", "window_end", "PULocationID"),
                     zone: str = "PULocationID") -> DataFrame:
    """The sessions table after deleting stored sessions that new sessions
    supersede (overlap, same zone) and inserting the new sessions by key."""
    gone = overlapping(stored, new, zone).alias("g")
    s = stored.alias("s")
    kept = s.join(gone, _null_safe_on(s, gone, key), "left_anti")
    return upsert(kept, new, key)
