"""Topic streams: the Kafka source live, or a folder of topic dump files offline.

Both give the connector's columns (``key, value, topic, partition, offset,
timestamp, timestampType``), so the decoding and window code is the same.
The file form never infers a schema; each new dump file is new data, and
``max_files_per_trigger`` sizes the micro-batches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import prepare

#: Dump files read in one micro-batch, at most.
FILES_PER_BATCH = 256


def file_topic_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Stream the dump files of a topic in ``folder`` (optionally only those
    matching ``file_glob``; ``recursive`` looks into its folders as well)."""
    prepare(spark)
    reader = spark.readStream.schema(schemas.TOPIC)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, table: str,
                 max_files_per_trigger: int | None = None, distinct: bool = True) -> DataFrame:
    """Stream a topic dump of a data folder, stored as one file or as a folder of part files.

    A file stream needs a folder or a pattern; the pattern matches just this table.
    A dump may repeat a record in any later file, so the records already read are
    part of the query's checkpointed state and each one is delivered once. A job
    that keeps few records can take all copies (``distinct=False``) and drop the
    repeated ones after its filter, which keeps that state small.
    """
    stream = file_topic_stream(spark, f"{data_dir.rstrip('/')}/{table}.parque[t]",
                               max_files_per_trigger=max_files_per_trigger or FILES_PER_BATCH)
    return stream.dropDuplicates(list(schemas.RECORD_KEY)) if distinct else stream


def kafka_options(bootstrap: str, topic: str, starting_offsets: str = "earliest",
                  starting_time: _dt.datetime | None = None,
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of the Kafka source; see :func:`kafka_topic_stream`."""
    options = {"kafka.bootstrap.servers": bootstrap, "subscribe": topic}
    if starting_time is None:
        options["startingOffsets"] = starting_offsets
    else:
        options["startingTimestamp"] = str(int(starting_time.timestamp() * 1000))
        options["startingOffsetsByTimestampStrategy"] = "latest"
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_topic_stream(spark: SparkSession, bootstrap: str, topic: str,
                       starting_offsets: str = "earliest",
                       starting_time: _dt.datetime | None = None,
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream ``topic`` with Spark's Kafka source.

    ``starting_offsets`` is ``earliest``, ``latest`` or the JSON of saved
    positions. With ``starting_time`` each partition starts at its first
    message stamped at or after that time, or at its end if there is none.
    Both apply to the first run only, a restarted query resumes from its
    checkpoint. A query fails if offsets it still needs have expired,
    rather than skip them.
    """
    prepare(spark)
    options = kafka_options(bootstrap, topic, starting_offsets, starting_time, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**options).load()


def at_positions(stream: DataFrame, starts: DataFrame | None = None,
                 ends: DataFrame | None = None) -> DataFrame:
    """Keep records at or after ``starts`` and below ``ends`` per partition.

    Both tables hold ``topic, partition`` and ``start_offset`` (or
    ``end_offset``), one row per partition; they are joined to the stream as
    broadcast static tables. A partition missing from ``starts`` starts at
    0; one missing from ``ends`` has no end.
    """
    out = stream
    if starts is not None:
        out = (out.join(F.broadcast(starts), ["topic", "partition"], "left")
               .where(F.col("offset") >= F.coalesce(F.col("start_offset"), F.lit(0)))
               .drop("start_offset"))
    if ends is not None:
        e = ends.withColumnRenamed("start_offset", "end_offset") if "start_offset" in ends.columns else ends
        out = (out.join(F.broadcast(e), ["topic", "partition"], "left")
               .where(F.col("end_offset").isNull() | (F.col("offset") < F.col("end_offset")))
               .drop("end_offset"))
    return out
