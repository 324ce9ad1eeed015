"""Exact money arithmetic.

Amounts are whole cents stored as doubles. Summing the doubles depends on
the order rows arrive in, so money is summed as decimals and turned back into
a double once: the same answer on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(38, 2)


def exact(amount: Column) -> Column:
    """An amount in whole cents as a decimal.

    Null, NaN and amounts of 1e36 or more, which no decimal holds, give null.
    """
    return amount.try_cast(MONEY)


def exact_total(amount: Column) -> Column:
    """Aggregate: the exact sum as a decimal, for further aggregation with :func:`total`."""
    return total(exact(amount))


def total(sums: Column) -> Column:
    """Aggregate: the sum of exact sums; null when no value remains or no decimal holds it."""
    return F.try_sum(sums).cast(MONEY)


def exact_sum(amount: Column) -> Column:
    """Aggregate: the exact sum of whole-cent amounts as a double.

    Nulls and NaN are ignored; the sum is null when no value remains.
    """
    return exact_total(amount).cast(T.DoubleType())


def round_money(amount: Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, half away from zero, through a decimal."""
    return F.round(amount.cast(T.DecimalType(38, 10)), scale).cast(T.DecimalType(38, scale))
