"""Jobs over the live rides topic, which is exported segment by segment."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions import money
from ..operators import lateness
from ..session import fresh_dir
from ..sources import topics
from ..sources.jdbc import DatabaseTable
from ..sources.tables import read_table
from ..streaming.jobs import run_append_job, start_spark_window_job
from ..streaming.landing import Landing
from ..streaming.sources import kafka_topic_stream
from .reports import window_summary
from .restarts import HOURLY_ZONE_REVENUE, decode_timed_rides, ride_batch_rejects
from .results import append_table, rejects_table, result_table, write_once

TOPIC_TABLE = "ride_live_topic"
HOUR_US, DELAY_US = 3_600_000_000, 5_000_000
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


@contextmanager
def only_batches_with_data(spark: SparkSession):
    """Queries started here run no extra micro-batch just to close windows."""
    before = spark.conf.get(NO_DATA_BATCHES)
    spark.conf.set(NO_DATA_BATCHES, "false")
    try:
        yield
    finally:
        spark.conf.set(NO_DATA_BATCHES, before)


def hourly_zone_revenue_spark_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly zone revenue under Spark's own watermark, one topic segment per micro-batch.

    The watermark, 5 seconds behind the largest event time, moves between
    batches only, and a batch drops rides by the watermark of the batch before
    it: which late rides count depends on the cut into segments. Closed hours
    are upserted into the keyed table, which is returned.
    """
    records = topics.distinct_records(read_table(spark, data_dir, TOPIC_TABLE))
    landing = Landing(spark, records, F.col("segment"))
    write_once(rejects_table(spark, "zone_revenue_hourly"), topics.ride_reject_rows(landing.staged()))
    sink = result_table(spark, "zone_revenue_hourly", schemas.ZONE_REVENUE, schemas.ZONE_REVENUE_KEY)
    checkpoint = fresh_dir(spark, "checkpoint")

    def start(**trigger):
        return start_spark_window_job(landing.stream(), decode_timed_rides, HOURLY_ZONE_REVENUE, sink, checkpoint, **trigger)

    with only_batches_with_data(spark):
        query = start(available_now=False, processing_time="0 seconds")
        try:
            for segment in landing.parts:
                landing.land(segment)
                query.processAllAvailable()
        finally:
            query.stop()
    # Restarted from its checkpoint without new data, the job closes the hours that the last batch completed.
    start(available_now=True).awaitTermination()
    return sink.read()


def live_rides_to_database(spark: SparkSession, bootstrap: str, topic: str, table: DatabaseTable, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Start the hourly zone revenue job from a live broker topic into a keyed database table.

    Closed hours are upserted every ten seconds, so a micro-batch given again
    leaves the same rows. With ``available_now`` the job stops at the topic's present end.
    """
    return start_spark_window_job(kafka_topic_stream(spark, bootstrap, topic), decode_timed_rides, HOURLY_ZONE_REVENUE,
                                  table, checkpoint, available_now=available_now)


def database_hourly_report(spark: SparkSession, table: DatabaseTable, partitions: int = 8) -> DataFrame:
    """The hourly summary of a zone revenue table in a database, read in parallel ranges of time."""
    return window_summary(table.read(spark, partitions))


def correction_history(rides: DataFrame, allowed_lateness_seconds: int = 600) -> DataFrame:
    """Every version of each hour's revenue per zone, as late rides correct it.

    ``rides`` are decoded records with an event time. An hour closes with the
    first arrival at least 5 seconds past its end, which publishes version 1
    of its zones; each ride kept after that publishes the next version.
    """
    known = lateness.with_max_before(rides, "event_ts").select(
        *lateness.ARRIVAL_ORDER, "PULocationID", money.exact(F.col("total_amount")).alias("amount"),
        F.unix_micros("event_ts").alias("t"), F.unix_micros("m").alias("m"))
    hour = lambda us: us - F.pmod(us, F.lit(HOUR_US))
    known = known.withColumn("start", hour(F.col("t"))).withColumn("past", F.col("m") - DELAY_US - F.col("start") - HOUR_US)
    kept = known.where(F.col("past").isNull() | (F.col("past") < allowed_lateness_seconds * 1_000_000)).withColumn(
        "late", F.coalesce(F.col("past") >= 0, F.lit(False)))

    # The arrival that closed an hour is the first of all that lie in a later hour, less the delay: one row per hour.
    reached = known.groupBy(hour(F.col("t") - DELAY_US).alias("start")).agg(
        F.min(F.struct(*lateness.ARRIVAL_ORDER)).alias("first")).unionByName(
        kept.select("start", F.lit(None).alias("first")).distinct()).groupBy("start").agg(F.min("first").alias("first"))
    later = Window.orderBy(F.col("start").desc()).rowsBetween(Window.unboundedPreceding, -1)
    closed = reached.select("start", F.min("first").over(later)["timestamp"].alias("closed_at"))

    key = ["start", "PULocationID"]
    in_time = kept.where(~F.col("late")).groupBy(*key).agg(F.count("*").alias("trips"), money.total(F.col("amount")).alias("amount"))
    first = in_time.join(closed, "start").select(*key, F.lit(0).alias("late"), "trips", "amount", F.col("closed_at").alias("published_at"),
                                                 F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"))
    following = kept.where("late").select(*key, F.lit(1).alias("late"), F.lit(1).alias("trips"), "amount",
                                          F.col("timestamp").alias("published_at"), "partition", "offset")
    so_far = Window.partitionBy(*key).orderBy("late", "published_at", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, 0)
    return first.unionByName(following).select(
        F.timestamp_micros("start").cast("timestamp_ntz").alias("window_start"), "PULocationID",
        F.count("*").over(so_far).alias("version"), F.sum("trips").over(so_far).alias("num_trips"),
        F.sum("amount").over(so_far).cast("double").alias("total_revenue"), "published_at")


def late_correction_history(spark: SparkSession, data_dir: str, allowed_lateness_seconds: int = 600) -> DataFrame:
    """The published versions of hourly zone revenue over the live rides topic.

    A stream reads the topic from its start into a table of decoded rides and
    a rejects table; the versions are then appended to the history table,
    which is returned.
    """
    records = topics.distinct_records(read_table(spark, data_dir, TOPIC_TABLE))
    landing = Landing(spark, records, F.lit(0))
    landing.land(0)
    decoded = append_table(spark, "live_rides", schemas.LIVE_RIDES)
    run_append_job(spark, landing.stream(), decode_timed_rides, decoded, fresh_dir(spark, "checkpoint"),
                   quarantine=ride_batch_rejects, rejects=rejects_table(spark, "live_rides"))
    history = append_table(spark, "zone_revenue_history", schemas.ZONE_REVENUE_HISTORY)
    write_once(history, correction_history(decoded.read(), allowed_lateness_seconds))
    return history.read()


def publish_delay(rides: DataFrame, partitions: DataFrame) -> DataFrame:
    """When each hour's result could be published, which partition held it back, and what it missed.

    ``rides`` are distinct records with an event time, ``partitions`` the
    topic's ``topic, partition`` pairs. A partition has passed an hour once it
    delivered an event time 5 seconds past the hour's end. The first to pass
    makes the hour ready and the last publishes it; both are null if the topic
    ends before.
    """
    hour = lambda us: us - F.pmod(us, F.lit(HOUR_US))
    t, place = F.unix_micros("event_ts"), ["topic", "partition"]
    arrival = F.struct(*lateness.ARRIVAL_ORDER)
    timed = rides.select(*place, arrival.alias("arrival"), hour(t).alias("start"), hour(t - DELAY_US).alias("passed"))

    # One row per hour and partition: the first arrival in it, less the delay. The first of all later ones passes the hour.
    first = timed.groupBy(*place, F.col("passed").alias("start")).agg(F.min("arrival").alias("first"))
    every = partitions.agg(F.collect_set(F.struct(*place))).scalar()
    asked = timed.select("start").distinct().withColumn("p", F.explode(every)).select(
        "p.*", "start", F.lit(None).cast(first.schema["first"].dataType).alias("first"))
    later = Window.partitionBy(*place).orderBy(F.col("start").desc()).rowsBetween(Window.unboundedPreceding, -1)
    passed = first.unionByName(asked).groupBy(*place, "start").agg(F.min("first").alias("first")).withColumn(
        "by", F.min("first").over(later))
    hours = passed.groupBy("start").agg(F.min("by").alias("ready"), F.max("by").alias("last"),
                                        F.count_if(F.col("by").isNull()).alias("waiting")).select(
        "start", "ready", F.when(F.col("waiting") == 0, F.col("last")).alias("published"))
    return timed.join(hours, "start").groupBy("start").agg(
        F.first("ready").alias("ready"), F.first("published").alias("published"), F.count("*").alias("num_trips"),
        F.count_if(F.col("arrival") > F.col("published")).alias("missed")).select(
        F.timestamp_micros("start").cast("timestamp_ntz").alias("window_start"), F.col("ready.timestamp").alias("ready_at"),
        F.col("published.timestamp").alias("published_at"), F.col("published.partition").alias("held_by"), "num_trips", "missed")


def hourly_publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each hour of the live rides job waits for its slowest topic partition, and the rides that come too late."""
    topic = topics.read_topic(spark, data_dir, TOPIC_TABLE)
    return publish_delay(topics.distinct_records(decode_timed_rides(topic)), topic.select("topic", "partition"))
