"""Event-time window aggregation for batch DataFrames.

Windows are half-open ``[start, end)`` and aligned to the epoch; an empty
window produces no row. Keys may be null, and a null key is its own group.
Every aggregation here is an ordinary ``groupBy``: Spark combines partial
aggregates map-side, so a busy key costs one small row per task in the
shuffle, whatever its share of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _us(ts: Column) -> Column:
    return F.unix_micros(ts.cast(T.TimestampType()))


def _from_us(us: Column) -> Column:
    return F.timestamp_micros(us).cast(T.TimestampNTZType())


def window_start(ts: Column, size_seconds: int) -> Column:
    """Start (TIMESTAMP_NTZ) of the epoch-aligned window of ``size_seconds`` holding ``ts``."""
    us = _us(ts)
    width = size_seconds * 1_000_000
    return _from_us(us - F.pmod(us, F.lit(width)))


def tumbling(df: DataFrame, ts: str, size_seconds: int, keys: list[str] | tuple[str, ...],
             aggs: list[Column]) -> DataFrame:
    """Aggregate ``df`` per tumbling window and key.

    Output columns: ``window_start``, ``*keys``, then the aggregates.
    Rows with a null ``ts`` belong to no window and are left out.
    """
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(window_start(F.col(ts), size_seconds).alias("window_start"), *keys)
        .agg(*aggs)
    )


def sliding(df: DataFrame, ts: str, size_seconds: int, slide_seconds: int,
            keys: list[str] | tuple[str, ...], aggs: list[Column]) -> DataFrame:
    """Aggregate per sliding window of ``size_seconds`` starting every ``slide_seconds``.

    Each row is expanded into the ``size / slide`` windows that hold it (an
    ``Expand``-like ``explode`` of a fixed, small array), then grouped, so
    partial aggregation still happens before the shuffle.
    Output columns: ``window_start``, ``window_end``, ``*keys``, aggregates.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    copies = size_seconds // slide_seconds
    us = _us(F.col(ts))
    slide_us = slide_seconds * 1_000_000
    last_start = us - F.pmod(us, F.lit(slide_us))
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint"))).alias("_i")
    return (
        df.where(F.col(ts).isNotNull())
        .select("*", starts)
        .withColumn("_ws", last_start - F.col("_i") * F.lit(slide_us))
        .groupBy(_from_us(F.col("_ws")).alias("window_start"),
                 _from_us(F.col("_ws") + F.lit(size_seconds * 1_000_000)).alias("window_end"),
                 *keys)
        .agg(*aggs)
    )
