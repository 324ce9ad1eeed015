"""Topics as Spark sees them, and where a reader starts in them.

A topic is read either live through the Kafka connector or, offline, from a
dump of the connector's columns (``key, value, topic, partition, offset,
timestamp, timestampType``). A record is identified by
``(topic, partition, offset)``; a dump may hold repeated copies of a record,
which are one record. A message sent twice sits at two offsets and is two
records.

Start positions (earliest, latest at a start time, first at or after a time,
saved offsets) become per-partition offset bounds. They are computed with
aggregates and applied with a join on ``(topic, partition)``; the bound table
has one row per partition, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import codec
from ..functions.timeconv import from_epoch_millis, to_wall_clock
from .tables import read_table

RECORD_KEY = list(schemas.RECORD_KEY)

STARTS = "topic string, partition int, start_offset bigint"


def read_topic(spark: SparkSession, data_dir: str, name: str,
               columns: tuple[str, ...] = ("topic", "partition", "offset", "timestamp", "value")
               ) -> DataFrame:
    """Batch read of a topic dump, only the named columns."""
    return read_table(spark, data_dir, name, columns)


def distinct_records(df: DataFrame) -> DataFrame:
    """Each ``(topic, partition, offset)`` once.

    Copies of a record are equal in every column, so which copy is kept
    does not matter.
    """
    return df.dropDuplicates(RECORD_KEY)


def ride_records(df: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp"),
                 distinct: bool = True) -> DataFrame:
    """Decoded ride records with ``event_ts`` (TIMESTAMP, from epoch ms).

    Decoding runs before de-duplication so the shuffle carries the few typed
    columns instead of the payload.
    """
    decoded = codec.decode_rides(df, keep=keep).withColumn(
        "event_ts", codec.once_per_row(from_epoch_millis(F.col("tpep_pickup_datetime"))))
    return distinct_records(decoded) if distinct else decoded


def green_records(df: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp"),
                  distinct: bool = True) -> DataFrame:
    """Decoded green-trip records with ``event_ts`` (TIMESTAMP_NTZ)."""
    decoded = codec.decode_green(df, keep=keep)
    return distinct_records(decoded) if distinct else decoded


def _rejects(decoded: DataFrame, no_time: Column | None) -> DataFrame:
    bad = ~F.col("decodable") if no_time is None else ~F.col("decodable") | no_time
    return (decoded.where(bad)
            .select("topic", "partition", "offset", "value",
                    F.when(~F.col("decodable"), F.lit("undecodable"))
                    .otherwise(F.lit("no_event_time")).alias("reason")))


def ride_reject_rows(df: DataFrame, require_event_time: bool = True) -> DataFrame:
    """Ride records left out, with the raw payload and the reason.

    ``undecodable``: the payload is not a JSON object; ``no_event_time``
    (when ``require_event_time``): no ``tpep_pickup_datetime``, or one outside
    the years 1 to 9999.
    """
    decoded = codec.decode_rides(df, keep=("topic", "partition", "offset", "value"))
    return _rejects(decoded, from_epoch_millis(F.col("tpep_pickup_datetime")).isNull() if require_event_time else None)


def green_reject_rows(df: DataFrame, require_event_time: bool = True) -> DataFrame:
    """Green-trip records left out, with the raw payload and the reason.

    ``undecodable``: the payload is not a JSON object; ``no_event_time``
    (when ``require_event_time``): the pickup time is missing or not
    ``yyyy-MM-dd HH:mm:ss``.
    """
    decoded = codec.decode_green(df, keep=("topic", "partition", "offset", "value"))
    return _rejects(decoded, F.col("event_ts").isNull() if require_event_time else None)


def event_wall_clock(event_ts: Column) -> Column:
    """Event time as TIMESTAMP_NTZ wall-clock time."""
    return to_wall_clock(event_ts)


# --- start positions -------------------------------------------------------

def first_offsets_at_or_after(records: DataFrame, start_time) -> DataFrame:
    """Per partition, the smallest offset stamped at or after ``start_time``.

    Partitions without such a record have no row. ``start_time`` is compared
    with the message timestamp, not the event time.
    """
    return (records.where(F.col("timestamp") >= F.lit(start_time).cast("timestamp"))
            .groupBy("topic", "partition").agg(F.min("offset").alias("start_offset")))


def offsets_after_latest_before(records: DataFrame, start_time) -> DataFrame:
    """Per partition, the first offset a reader started at ``start_time`` sees.

    It is one above the largest offset stamped before ``start_time``, or 0
    when the partition holds nothing older.
    """
    older = (records.where(F.col("timestamp") < F.lit(start_time).cast("timestamp"))
             .groupBy("topic", "partition").agg((F.max("offset") + 1).alias("start_offset")))
    parts = records.select("topic", "partition").distinct()
    return (parts.join(older, ["topic", "partition"], "left")
            .select("topic", "partition",
                    F.coalesce("start_offset", F.lit(0)).cast("bigint").alias("start_offset")))


def from_positions(records: DataFrame, starts: DataFrame, default_start: int | None = 0) -> DataFrame:
    """Records at or after each partition's ``start_offset``.

    ``starts`` has ``topic, partition, start_offset`` with one row per
    partition. A partition without a row starts at ``default_start``, or is
    skipped when ``default_start`` is None.
    """
    how = "inner" if default_start is None else "left"
    joined = records.join(F.broadcast(starts), ["topic", "partition"], how)
    bound = F.col("start_offset") if default_start is None else F.coalesce(
        F.col("start_offset"), F.lit(default_start))
    return joined.where(F.col("offset") >= bound).drop("start_offset")


def before_positions(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records below each partition's ``start_offset`` (none where it has no row)."""
    joined = records.join(F.broadcast(starts), ["topic", "partition"], "left")
    return joined.where(F.col("offset") < F.coalesce(F.col("start_offset"), F.lit(0))).drop(
        "start_offset")


START_POSITIONS = "start_positions"


def saved_starts(spark, checkpoint: str, compute) -> DataFrame:
    """Start positions kept beside a job's checkpoint.

    The first run computes them with ``compute()`` and saves them in the
    checkpoint folder; a restart reads the saved ones, so moving the start
    time or new data cannot move where the job began.
    """
    from pyspark.errors import AnalysisException

    path = f"{checkpoint.rstrip('/')}/{START_POSITIONS}"
    try:
        return spark.read.schema(STARTS).parquet(path)
    except AnalysisException:
        compute().select("topic", "partition", "start_offset").coalesce(1) \
            .write.mode("errorifexists").parquet(path)
        return spark.read.schema(STARTS).parquet(path)


def resume_commits(commits: DataFrame) -> DataFrame:
    """The commit a checkpointed job resumes from, per checkpoint, topic and partition.

    The largest batch id wins; ties go to the later commit, then the larger
    offset. Repeated commit rows count once.
    """
    best = F.max_by(F.col("next_offset"),
                    F.struct("batch_id", "committed_at", "next_offset"))
    return (commits.dropDuplicates(["checkpoint", "topic", "partition", "batch_id",
                                    "committed_at", "next_offset"])
            .groupBy("checkpoint", "topic", "partition")
            .agg(best.alias("next_offset")))


def checkpoint_starts(commits: DataFrame, checkpoint: str) -> DataFrame:
    """``topic, partition, start_offset`` of one checkpoint's resume commits."""
    return (resume_commits(commits.where(F.col("checkpoint") == checkpoint))
            .select("topic", "partition", F.col("next_offset").alias("start_offset")))
