"""Reports over stored result tables and over the progress of jobs.

Stored tables are read as they are, including stale or overlapping rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import codec
from ..operators import ranking, sessions
from ..sources import topics
from ..sources.tables import read_table

TOPIC_TABLES = ("ride_topic", "green_topic")


def window_summary(revenue: DataFrame) -> DataFrame:
    """Per hour of zone revenue: zones, trips and revenue rounded half away from zero, in time order."""
    exact = F.sum(F.col("total_revenue").cast(T.DecimalType(30, 10)))
    return (revenue.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("locations"),
                 F.sum("num_trips").cast(T.LongType()).alias("total_trips"),
                 F.round(exact, 2).cast(T.DecimalType(38, 2)).alias("revenue"))
            .orderBy("window_start"))


def window_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary of the stored hourly zone revenue."""
    return window_summary(read_table(spark, data_dir, "zone_revenue_hourly"))


def longest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored zone session with the most trips, whatever its duration."""
    t = read_table(spark, data_dir, "zone_sessions_5m")
    return ranking.first_row(
        t, [F.col("num_trips").desc_nulls_last(), F.col("window_start").asc(),
            F.col("window_end").asc(), F.col("PULocationID").asc_nulls_last()],
        ["window_start", "window_end", "PULocationID", "num_trips"])


def top_tip_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored hour with the largest total tips; null totals rank last."""
    t = read_table(spark, data_dir, "tips_hourly")
    return ranking.first_row(
        t, [F.col("total_tip_amount").desc_nulls_last(), F.col("window_start").asc()],
        ["window_start", "total_tip_amount"])


# --- progress of checkpointed jobs --------------------------------------------

def all_topic_records(spark: SparkSession, data_dir: str,
                      columns: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Records of both topic dumps, repeated copies included."""
    ride = topics.read_topic(spark, data_dir, TOPIC_TABLES[0], columns)
    green = topics.read_topic(spark, data_dir, TOPIC_TABLES[1], columns)
    return ride.unionByName(green)


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each checkpointed job resumes in each partition, and what remains.

    ``start_offset`` is the resume commit's next offset, or 0 for a partition
    without a commit; ``pending`` counts distinct records at or above it.
    """
    commits = read_table(spark, data_dir, "offset_commits")
    resume = topics.resume_commits(commits)
    records = topics.distinct_records(all_topic_records(spark, data_dir))
    partitions = records.groupBy("topic", "partition").agg(F.max("offset").alias("_max"))
    jobs = commits.select("checkpoint", "topic").distinct()
    # One row per (checkpoint, topic, partition): a few rows per job, so the
    # starts are broadcast into the record scan that counts what is pending.
    starts = (jobs.join(partitions, "topic")
              .join(resume, ["checkpoint", "topic", "partition"], "left")
              .select("checkpoint", "topic", "partition",
                      F.coalesce("next_offset", F.lit(0)).cast(T.LongType()).alias("start_offset")))
    pending = (records.join(F.broadcast(starts), ["topic", "partition"])
               .where(F.col("offset") >= F.col("start_offset"))
               .groupBy("checkpoint", "topic", "partition").agg(F.count(F.lit(1)).alias("pending")))
    return (starts.join(pending, ["checkpoint", "topic", "partition"], "left")
            .select("checkpoint", "topic", "partition", "start_offset",
                    F.coalesce("pending", F.lit(0)).cast(T.LongType()).alias("pending")))


def topic_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: dump rows, distinct records, decodable records and distinct payloads.

    Distinct payloads are counted on a SHA-256 digest of the bytes, so the
    shuffle carries 32 bytes per record instead of the payload.
    """
    dumps = all_topic_records(spark, data_dir, ("topic", "partition", "offset", "value"))
    records = (dumps.groupBy("topic", "partition", "offset")
               .agg(F.count(F.lit(1)).alias("_copies"), F.first("value").alias("value")))
    text = codec.payload_text("value")
    wire = T.StructType([])
    parsed = codec.parse_object(text, wire)
    per_payload = (records
                   .select("topic", "_copies", codec.is_object(parsed).alias("_ok"),
                           F.sha2(F.coalesce(F.col("value"), F.lit(b"")), 256).alias("_digest"),
                           F.col("value").isNull().alias("_null"))
                   .groupBy("topic", "_digest", "_null")
                   .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_records"),
                        F.count_if("_ok").alias("_ok")))
    return (per_payload.groupBy("topic")
            .agg(F.sum("_rows").cast(T.LongType()).alias("dump_rows"),
                 F.sum("_records").cast(T.LongType()).alias("records"),
                 F.sum("_ok").cast(T.LongType()).alias("decodable"),
                 F.count_if(~F.col("_null")).alias("distinct_payloads")))


# --- the shared events table ----------------------------------------------------

def user_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of activity per user, split where the gap exceeds 30 minutes."""
    events = read_table(spark, data_dir, "events", ["ts", "user_id"])
    return sessions.sessions(events, "ts", ["user_id"], gap_seconds, count_name="num_events").select(
        F.col("user_id").cast(T.LongType()), "window_start", "window_end", "num_events")
