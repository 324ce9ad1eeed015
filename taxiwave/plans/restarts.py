"""Streaming runs of the trip jobs: replays, restarts from saved positions, fan-out.

Each function runs real Structured Streaming queries over a topic dump with
``availableNow`` triggers, each query with its own checkpoint under the
session's working folder, and returns the result table afterwards.

Offline, a topic is a dump file. For a restart from saved positions it is cut
there in two: the job reads the first part and stops, then the second part
lands and the job goes on from its own checkpoint and state.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..session import fresh_dir
from ..sources import topics
from ..sources.result_tables import AppendTable, KeyedTable
from ..sources.tables import read_table
from ..streaming.jobs import distinct_records_read, run_append_job, run_per_record_job, start_spark_window_job
from ..streaming.per_record import WindowJobSpec
from ..streaming.landing import Landing, split_at
from ..streaming.sources import table_stream
from . import files, green, rides
from .results import append_table, rejects_table, result_table

# What each windowed job computes.
HOURLY_ZONE_REVENUE = WindowJobSpec(3600, count_name="num_trips", amount="total_amount",
                                    amount_name="total_revenue")
ZONE_TRIPS_5M = WindowJobSpec(300, count_name="num_trips")
ZONE_SESSIONS_5M = WindowJobSpec(300, session=True, count_name="num_trips")
HOURLY_TIPS = WindowJobSpec(3600, keys=(), count_name=None, amount="tip_amount",
                            amount_name="total_tip_amount")


def ride_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rides topic dump of ``data_dir`` as a stream."""
    return table_stream(spark, data_dir, "ride_topic")


def green_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The green-trips topic dump of ``data_dir`` as a stream."""
    return table_stream(spark, data_dir, "green_topic")


def topic_partitions(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The ``topic, partition`` pairs of a topic dump: the topic's metadata."""
    return topics.read_topic(spark, data_dir, table, ("topic", "partition")).distinct()


def decode_timed_rides(batch: DataFrame) -> DataFrame:
    """Decodable ride records with an event time, from a micro-batch of topic rows."""
    return topics.ride_records(batch, distinct=False).where(
        F.col("decodable") & F.col("event_ts").isNotNull())


def decode_timed_green(batch: DataFrame) -> DataFrame:
    """Decodable green-trip records with an event time, from a micro-batch."""
    return topics.green_records(batch, distinct=False).where(
        F.col("decodable") & F.col("event_ts").isNotNull())


def pass_through_rows(batch: DataFrame) -> DataFrame:
    """The processed_events rows of a micro-batch: each record once, decodable only."""
    recs = topics.ride_records(batch).where(F.col("decodable"))
    return rides.processed_event_columns(recs)


def latest_checkpoint(commits: DataFrame, query_name: str) -> str:
    """The checkpoint of ``query_name`` that committed last."""
    row = (commits.where(F.col("query_name") == query_name)
           .groupBy("checkpoint").agg(F.max("committed_at").alias("t"))
           .orderBy(F.col("t").desc(), F.col("checkpoint").desc()).limit(1).collect())
    if not row:
        raise ValueError(f"no checkpoint of {query_name} in the offset log")
    return row[0]["checkpoint"]


def saved_positions(spark: SparkSession, data_dir: str, query_name: str,
                    checkpoint: str | None) -> DataFrame:
    """``topic, partition, start_offset`` where a checkpointed job resumes."""
    commits = read_table(spark, data_dir, "offset_commits")
    cp = checkpoint or latest_checkpoint(commits, query_name)
    return topics.checkpoint_starts(commits, cp)


def _empty_table(spark: SparkSession, name: str, schema: T.StructType, key) -> KeyedTable:
    return result_table(spark, name, schema, key)


def stopped_topic(spark: SparkSession, data_dir: str, table: str, starts: DataFrame) -> Landing:
    """A topic dump in two parts: what a job had read when it stopped at ``starts``, and the rest."""
    split = split_at(topics.distinct_records(read_table(spark, data_dir, table)), starts)
    return Landing(spark, split, F.col("part"))


def _window_resume(spark: SparkSession, data_dir: str, table: str, decode, spec: WindowJobSpec,
                   sink: KeyedTable, starts: DataFrame) -> None:
    """Run a windowed job up to the saved positions, stop, and restart it on its own checkpoint.

    The stopped run leaves its open windows and its unsettled records in the
    state folder; the restarted run reads only what its checkpoint lacks.
    """
    landing, partitions = stopped_topic(spark, data_dir, table, starts), topic_partitions(spark, data_dir, table)
    state, checkpoint = fresh_dir(spark, "state"), fresh_dir(spark, "checkpoint")
    for part in (0, 1):
        landing.land(part)
        run_per_record_job(spark, landing.stream(), decode, spec, sink, state, checkpoint,
                           partitions=partitions, settle_at_end=part == 1)


def green_zone_trips_5m_resume(spark: SparkSession, data_dir: str, checkpoint: str | None = None) -> DataFrame:
    """5-minute zone trips after a stop at a checkpoint's saved positions and a
    restart from them, with the open windows carried over."""
    sink = _empty_table(spark, "zone_trips_5m", schemas.ZONE_TRIPS, schemas.ZONE_TRIPS_KEY)
    starts = saved_positions(spark, data_dir, "green_tumbling_5m", checkpoint)
    _window_resume(spark, data_dir, "green_topic", decode_timed_green, ZONE_TRIPS_5M, sink, starts)
    return sink.read()


def hourly_zone_revenue_resume(spark: SparkSession, data_dir: str,
                               checkpoint: str | None = None) -> DataFrame:
    """Hourly zone revenue after a stop at a checkpoint's saved positions and a
    restart from them, with the open windows carried over."""
    sink = _empty_table(spark, "zone_revenue_hourly", schemas.ZONE_REVENUE, schemas.ZONE_REVENUE_KEY)
    starts = saved_positions(spark, data_dir, "hourly_zone_revenue", checkpoint)
    _window_resume(spark, data_dir, "ride_topic", decode_timed_rides, HOURLY_ZONE_REVENUE, sink, starts)
    return sink.read()


def green_zone_sessions_resume(spark: SparkSession, data_dir: str,
                               checkpoint: str | None = None) -> DataFrame:
    """Zone sessions after a stop at a checkpoint's saved positions and a restart
    from them, with the open sessions carried over."""
    sink = _empty_table(spark, "zone_sessions_5m", schemas.ZONE_SESSIONS, schemas.ZONE_SESSIONS_KEY)
    starts = saved_positions(spark, data_dir, "green_session_5m", checkpoint)
    _window_resume(spark, data_dir, "green_topic", decode_timed_green, ZONE_SESSIONS_5M, sink, starts)
    return sink.read()


def _append_table(spark: SparkSession) -> AppendTable:
    return append_table(spark)


def ride_batch_rejects(batch: DataFrame) -> DataFrame:
    """Ride records of a micro-batch that the windowed jobs leave out."""
    return topics.ride_reject_rows(topics.distinct_records(batch))


def ride_batch_undecodable(batch: DataFrame) -> DataFrame:
    """Ride records of a micro-batch that are not JSON objects."""
    return topics.ride_reject_rows(topics.distinct_records(batch), require_event_time=False)


def green_batch_rejects(batch: DataFrame) -> DataFrame:
    """Green-trip records of a micro-batch that the windowed jobs leave out."""
    return topics.green_reject_rows(topics.distinct_records(batch))


def ride_pass_through_resume(spark: SparkSession, data_dir: str,
                             checkpoint: str | None = None) -> DataFrame:
    """The processed_events table after the pass-through job stopped at a
    checkpoint's saved positions and resumed from them: each record once."""
    table = _append_table(spark)
    starts = saved_positions(spark, data_dir, "ride_pass_through", checkpoint)
    landing, own = stopped_topic(spark, data_dir, "ride_topic", starts), fresh_dir(spark, "checkpoint")
    for part in (0, 1):
        landing.land(part)
        run_append_job(spark, landing.stream(), pass_through_rows, table, own)
    return table.read()


def full_replay_append(spark: SparkSession, data_dir: str, replays: int = 1) -> DataFrame:
    """The processed_events table after one run of the pass-through job and
    ``replays`` fresh jobs rereading the topic from the earliest offset."""
    table = _append_table(spark)
    for _ in range(replays + 1):
        run_append_job(spark, ride_stream(spark, data_dir), pass_through_rows, table,
                       fresh_dir(spark, "checkpoint"))
    return table.read()


def full_replay_upsert(spark: SparkSession, data_dir: str, replays: int = 1) -> DataFrame:
    """The keyed hourly revenue table after one streaming run and ``replays``
    fresh runs from the earliest offset, each replacing values by key."""
    sink = _empty_table(spark, "zone_revenue_hourly", schemas.ZONE_REVENUE, schemas.ZONE_REVENUE_KEY)
    for _ in range(replays + 1):
        run_per_record_job(spark, ride_stream(spark, data_dir), decode_timed_rides,
                           HOURLY_ZONE_REVENUE, sink, fresh_dir(spark, "state"),
                           fresh_dir(spark, "checkpoint"),
                           partitions=topic_partitions(spark, data_dir, "ride_topic"),
                           settle_at_end=True)
    return sink.read()


GREEN_JOBS = {
    "green_zone_trips_5m": (replace(ZONE_TRIPS_5M, complete=True), schemas.ZONE_TRIPS, schemas.ZONE_TRIPS_KEY),
    "green_zone_sessions": (replace(ZONE_SESSIONS_5M, complete=True), schemas.ZONE_SESSIONS, schemas.ZONE_SESSIONS_KEY),
    "green_hourly_tips": (replace(HOURLY_TIPS, complete=True), schemas.HOURLY_TIPS, schemas.HOURLY_TIPS_KEY),
}


def start_green_job(spark: SparkSession, data_dir: str, job: str,
                    sink: KeyedTable | None = None) -> tuple[KeyedTable, StreamingQuery]:
    """Start one of ``GREEN_JOBS`` over the whole green-trips topic: its result table and its query.

    No record is dropped for lateness, so the table ends up holding the complete
    answer. Without a ``sink`` the job gets a new table.
    """
    spec, schema, key = GREEN_JOBS[job]
    sink = sink or result_table(spark, job, schema, key)
    return sink, start_spark_window_job(green_stream(spark, data_dir), decode_timed_green, spec, sink,
                                        fresh_dir(spark, "checkpoint"))


def green_job_table(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The table that a job of ``GREEN_JOBS`` leaves.

    A second query over the topic writes the records that the job leaves out to its rejects table.
    """
    sink, query = start_green_job(spark, data_dir, job)
    rejected = topics.distinct_records(topics.green_reject_rows(table_stream(spark, data_dir, "green_topic", distinct=False)))
    run_append_job(spark, rejected, lambda batch: batch, rejects_table(spark, job), fresh_dir(spark, "checkpoint"))
    query.awaitTermination()
    return sink.read()


def green_jobs_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three jobs reading the green-trips topic side by side, each with its own
    checkpoint and result table: records each read and rows each wrote."""
    started = {job: start_green_job(spark, data_dir, job) for job in GREEN_JOBS}
    rows = []
    for job, (sink, query) in started.items():
        query.awaitTermination()
        rows.append((job, distinct_records_read(query), sink.read().count()))
    return spark.createDataFrame(rows, "job string, records_read bigint, rows_written bigint")


def green_clean_run(spark: SparkSession, data_dir: str, tables: dict[str, KeyedTable] | None = None) -> DataFrame:
    """One clean run from the raw green trip file to its answers.

    The file is published once to an empty topic, the three windowed jobs fill
    their emptied result tables from it side by side, and the answers are read
    from there. ``tables`` are the result tables by job, new ones by default.
    """
    topic_dir = fresh_dir(spark, "clean-run")
    files.publish_green_trips_to_topic(spark, data_dir, f"{topic_dir}/green_topic.parquet")
    sinks = tables or {job: result_table(spark, job, schema, key) for job, (_, schema, key) in GREEN_JOBS.items()}
    for sink in sinks.values():
        sink.truncate()
    started = [start_green_job(spark, topic_dir, job, sinks[job]) for job in GREEN_JOBS]
    for _, query in started:
        query.awaitTermination()

    none = F.lit(None)
    counted = green.green_distance_count(spark, topic_dir).select(F.inline(F.array(*[
        F.struct(F.lit(answer).alias("answer"), none.cast("timestamp_ntz").alias("window_start"),
                 none.cast("int").alias("PULocationID"), F.col(count).cast("double").alias("value"))
        for answer, count in (("messages_sent", "total"), ("long_trips", "matched"))])))

    def top(answer: str, job: str, value: str, *ties: str) -> DataFrame:
        rows = sinks[job].read()
        zone = F.col("PULocationID") if "PULocationID" in rows.columns else none.cast("int")
        return rows.orderBy(F.desc_nulls_last(value), *[F.asc_nulls_last(c) for c in ties]).limit(1).select(
            F.lit(answer).alias("answer"), "window_start", zone.alias("PULocationID"), F.col(value).cast("double").alias("value"))

    return (counted.unionAll(top("busiest_window", "green_zone_trips_5m", "num_trips", "window_start", "PULocationID"))
            .unionAll(top("longest_session", "green_zone_sessions", "num_trips", "window_start", "window_end", "PULocationID"))
            .unionAll(top("top_tip_hour", "green_hourly_tips", "total_tip_amount", "window_start")))
