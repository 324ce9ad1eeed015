"""Gapless numbers for rows in a given order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir


def number_in_order(rows: DataFrame, order: list[str], out: str, blocks: int | None = None) -> DataFrame:
    """Add ``out``: the position of each row by the columns ``order``, from 0 without gaps.

    A range exchange cuts the order into blocks that are sorted and counted by
    themselves; the rows of earlier blocks, one sum per block, are then added.
    ``order`` should tell all rows apart. The rows are checkpointed, so that
    the cut stays the same if a task runs again.
    """
    work_dir(rows.sparkSession)
    n = int(blocks or rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # The lower 33 bits of the generated id count the rows of a task.
    placed = (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_block", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)).checkpoint(eager=True))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_block").agg(F.count("*").alias("_rows")).select(
        "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(before), "_block").withColumn(out, F.col("_before") + F.col("_row")).drop(
        "_block", "_row", "_before")
