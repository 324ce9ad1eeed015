"""Ranked reports: the first rows of a result under a total order.

``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every task
keeps only its own first ``n`` rows and the final merge sees ``n`` rows per
task, so no shuffle or global sort of the input happens. Every order given
here ends with the result's key, so ties resolve the same way on any run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int, columns: list[str],
          rank_name: str | None = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order``, with a 1-based rank column."""
    first = df.orderBy(*order).limit(n)
    if rank_name is None:
        return first.select(*columns)
    # The window sees at most ``n`` rows.
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name),
                        *columns)


def first_row(df: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """The first row of ``df`` by ``order``; no row when ``df`` is empty."""
    return df.orderBy(*order).limit(1).select(*columns)
