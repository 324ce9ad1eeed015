"""Publishing messages to a topic: Kafka, or a dump folder offline.

Messages are keyless: the sink receives a null ``key`` and the JSON text as
``value``. A topic keeps order only inside a partition, so the messages are
cut into contiguous ranges of their position ``seq``, one range per topic
partition, and each range is written in order by one task. The order of the
file survives inside every partition, and the write still runs in parallel.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from .tables import read_if_present

#: Messages that one task sorts, about, when it writes a part of a topic dump.
BLOCK = 500_000


def publish_options(bootstrap: str, topic: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of the Kafka sink for ``topic``."""
    options = {"kafka.bootstrap.servers": bootstrap, "topic": topic}
    options.update(extra or {})
    return options


def ordered_messages(messages: DataFrame, partitions: int) -> DataFrame:
    """``key, value, partition`` rows ready for the sink.

    ``messages`` holds ``seq`` and ``value`` (text). Rows are range-cut on
    ``seq`` into ``partitions`` contiguous blocks, sorted inside each block,
    and the block becomes the topic partition.
    """
    return (messages.repartitionByRange(partitions, "seq")
            .sortWithinPartitions("seq")
            .select(F.lit(None).cast("binary").alias("key"),
                    F.col("value").cast("binary").alias("value"),
                    F.spark_partition_id().alias("partition")))


def publish(messages: DataFrame, bootstrap: str, topic: str, partitions: int,
            extra: dict[str, str] | None = None) -> int:
    """Write ``messages`` to ``topic`` and return the number of messages sent.

    The count is observed during the write, not by a second pass.
    """
    sent = Observation("sent")
    rows = ordered_messages(messages, partitions).observe(sent, F.count(F.lit(1)).alias("n"))
    rows.write.format("kafka").options(**publish_options(bootstrap, topic, extra)).save()
    return int(sent.get["n"])


def publish_to_folder(messages: DataFrame, folder: str, topic: str, partitions: int,
                      sent_at: _dt.datetime | None = None) -> int:
    """Append ``messages`` to a topic dump folder in the connector's columns and
    return the number of messages sent.

    Each topic partition receives one contiguous range of ``seq`` in order;
    offsets go on from the largest one stored in the partition, from 0 in a
    new folder, and every message is stamped ``sent_at`` (now by default) as
    a log-append time. One publisher may write to a folder at a time.
    """
    stamp = sent_at or _dt.datetime.now(_dt.timezone.utc)
    found = messages.agg(F.count("*").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high")).first()
    blocks = partitions * max(1, -(-found["n"] // (partitions * BLOCK)))
    low, width = found["low"] or 0, (found["high"] or 0) - (found["low"] or 0) + 1
    # Equal ranges of seq, each sorted by a task of its own; a partition is a run of them.
    placed = messages.select("seq", "value", F.expr(f"int((seq - {low}) * {blocks} div {width})").alias("block"))
    before = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = placed.groupBy("block").count().withColumn("partition", F.expr(f"int(block div {blocks // partitions})")).select(
        "block", "partition", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))  # one row per block
    # The lower 33 bits of the generated id count the rows of a task.
    ranged = (placed.repartitionById(blocks, "block").sortWithinPartitions("seq")
              .withColumn("row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
              .join(F.broadcast(earlier), "block").select("value", "partition", (F.col("earlier") + F.col("row")).alias("row")))
    stored = read_if_present(messages.sparkSession, folder, schemas.TOPIC)
    first = F.lit(0)
    if stored is not None:
        following = stored.where(F.col("topic") == topic).groupBy("partition").agg(
            (F.max("offset") + 1).alias("following"))  # one row per topic partition
        ranged = ranged.join(F.broadcast(following), "partition", "left")
        first = F.coalesce("following", F.lit(0))
    dump = ranged.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("partition").cast(T.IntegerType()).alias("partition"),
        (first + F.col("row")).cast(T.LongType()).alias("offset"),
        F.lit(stamp).cast(T.TimestampType()).alias("timestamp"),
        F.lit(1).cast(T.IntegerType()).alias("timestampType"))
    sent = Observation("sent")
    dump.observe(sent, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(folder)
    return int(sent.get["n"])
