"""Checks of jobs and tables against the topics they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import codec
from ..operators import lateness
from ..sources import topics
from ..sources.tables import read_table
from . import green, rides
from .reports import all_topic_records

#: Seconds of topic time whose records are ordered together.
LAG_SLICE = 60


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each job was behind its topic at every committed micro-batch.

    ``end_offset`` is where the partition ended when the batch was committed.
    It is a running maximum over the partition's records in time: inside each
    minute record by record, over earlier minutes one value each. No commit
    is compared with every record, and no partition is sorted whole.
    """
    commits = read_table(spark, data_dir, "offset_commits").groupBy("checkpoint", "batch_id", "topic", "partition").agg(
        F.min_by(F.struct("committed_at", "next_offset"), F.struct("committed_at", "next_offset")).alias("c"))
    at = lambda c: F.floor(F.unix_seconds(c) / LAG_SLICE)
    place = ["topic", "partition", "slice"]
    records = all_topic_records(spark, data_dir, ("topic", "partition", "offset", "timestamp")).select(
        "topic", "partition", at(F.col("timestamp")).alias("slice"), F.col("timestamp").alias("time"), "offset",
        F.lit(None).cast("string").alias("checkpoint"), F.lit(None).cast("long").alias("batch_id"),
        F.lit(None).cast("long").alias("next_offset"), F.lit(0).alias("is_commit"))
    asked = commits.select(
        "topic", "partition", at(F.col("c.committed_at")).alias("slice"), F.col("c.committed_at").alias("time"),
        F.lit(None).cast("long").alias("offset"), "checkpoint", "batch_id", "c.next_offset", F.lit(1).alias("is_commit"))
    so_far = Window.partitionBy(*place).orderBy("time", "is_commit").rowsBetween(Window.unboundedPreceding, 0)
    within = records.unionByName(asked).withColumn("newest", F.max("offset").over(so_far)).where("is_commit = 1")
    # One row per minute of a partition, with the commits' minutes in between.
    minutes = records.groupBy(*place).agg(F.max("offset").alias("newest")).unionByName(
        asked.select(*place, F.lit(None).cast("long").alias("newest")).distinct()).groupBy(*place).agg(
        F.max("newest").alias("newest"))
    earlier = Window.partitionBy("topic", "partition").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = minutes.select(*place, F.max("newest").over(earlier).alias("before"))
    end = F.coalesce(F.greatest("newest", "before") + 1, F.lit(0))
    return within.join(before, place).select(
        "checkpoint", "batch_id", "topic", "partition", F.col("time").alias("committed_at"), end.alias("end_offset"),
        F.greatest(end - F.col("next_offset"), F.lit(0)).alias("lag"))


def disagreements(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Rows on which two hourly zone revenue tables differ, by window and zone; a null zone is a zone.

    ``missing`` rows are only in ``fresh``, ``extra`` ones only in ``stored``,
    and ``changed`` ones differ in trips, or by half a cent or more in revenue.
    """
    s, f = stored.withColumn("there", F.lit(True)).alias("s"), fresh.withColumn("there", F.lit(True)).alias("f")
    key = F.col("s.window_start").eqNullSafe(F.col("f.window_start")) & F.col("s.PULocationID").eqNullSafe(F.col("f.PULocationID"))
    a, b = F.col("s.total_revenue"), F.col("f.total_revenue")
    # NaN counts as larger than any number, so it never agrees.
    changed = ~F.col("s.num_trips").eqNullSafe(F.col("f.num_trips")) | (a.isNull() != b.isNull()) | F.coalesce(
        F.abs(a - b) >= 0.005, F.lit(False))
    status = F.when(F.col("s.there").isNull(), "missing").when(F.col("f.there").isNull(), "extra").when(changed, "changed")
    either = lambda c: F.when(F.col("s.there").isNull(), F.col(f"f.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
    return s.join(f, key, "full").select(
        either("window_start"), either("PULocationID"), status.alias("status"),
        F.col("s.num_trips").alias("stored_trips"), F.col("f.num_trips").alias("topic_trips"),
        a.alias("stored_revenue"), b.alias("topic_revenue")).where(F.col("status").isNotNull())


def zone_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows where the stored hourly zone revenue disagrees with the rides topic, to backfill or reload."""
    return disagreements(read_table(spark, data_dir, "zone_revenue_hourly"), rides.hourly_zone_revenue(spark, data_dir))


def late_drop_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The green trips whose event time closed 5-minute windows too early, and what each made the stream drop.

    A window is closed by the first arrival at least the watermark's delay
    past its end. ``jump_seconds`` is how far that trip lay ahead of all
    earlier ones: a large jump points at a wrong clock, many small ones at a
    delay that is too short.
    """
    width, delay = green.FIVE_MINUTES * 1_000_000, green.DELAY_SECONDS * 1_000_000
    bucket = lambda us: us - F.pmod(us, F.lit(width))
    trips = lateness.with_max_before(green.timed_trips(spark, data_dir, distinct=False), "event_ts").select(
        *lateness.ARRIVAL_ORDER, "event_ts", F.unix_micros(F.col("event_ts").cast("timestamp")).alias("t"),
        F.unix_micros(F.col("m").cast("timestamp")).alias("m"))
    lost = trips.withColumn("start", bucket(F.col("t"))).where(
        F.col("start") + width <= F.col("m") - delay).groupBy("start").agg(F.count("*").alias("lost"))
    # One row per window of time: the first arrival in it, less the delay. The first of all later ones closes a window.
    first = trips.groupBy(bucket(F.col("t") - delay).alias("start")).agg(
        F.min(F.struct(*lateness.ARRIVAL_ORDER, "event_ts", "t", "m")).alias("first"))
    later = Window.orderBy(F.col("start").desc()).rowsBetween(Window.unboundedPreceding, -1)
    closed = first.join(lost, "start", "full").select("start", "lost", F.min("first").over(later).alias("by")).where("lost > 0")
    return closed.groupBy("by").agg(F.count("*").alias("windows"), F.sum("lost").alias("dropped")).select(
        "by.partition", "by.offset", "by.event_ts", F.expr("(by.t - by.m) div 1000000").alias("jump_seconds"), "windows", "dropped")


def topic_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields and JSON types each topic carries and since when, to set schemas and explain nulls.

    A record counts once for each field of its JSON object. One that lacks a
    field which the topic's publisher writes counts for it as ``missing``.
    """
    def typed(table: str, declared: tuple[str, ...]) -> DataFrame:
        found = topics.read_topic(spark, data_dir, table).withColumn("types", codec.field_types(codec.payload_text()))
        absent = F.array_except(F.array(*map(F.lit, declared)), F.transform("types", lambda t: t["field"]))
        missing = F.transform(absent, lambda name: F.struct(name.alias("field"), F.lit("missing").alias("json_type")))
        return found.select(*schemas.RECORD_KEY, "timestamp", F.concat("types", missing).alias("types"))

    # Only the types are shuffled to leave out repeated copies, not the payloads.
    records = topics.distinct_records(typed("ride_topic", schemas.RIDE_FIELDS).unionAll(
        typed("ride_live_topic", schemas.RIDE_FIELDS)).unionAll(typed("green_topic", schemas.GREEN_FIELDS)))
    return records.select("topic", "timestamp", F.inline("types")).groupBy("topic", "field", "json_type").agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
