"""Jobs and reports over the rides topic.

Every function takes ``(spark, data_dir)``, reads ``ride_topic`` (and other
tables where named) from ``data_dir`` and returns the result as a DataFrame.

Records are the distinct ``(topic, partition, offset)`` of the topic. A ride
payload decodes with exact, case-sensitive names; a payload that is not a
JSON object is undecodable and left out (see :func:`ride_rejects`). Event
time is ``tpep_pickup_datetime``, epoch milliseconds read as UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import codec, money
from ..functions.timeconv import from_epoch_millis, to_wall_clock
from ..operators import lateness, windows
from ..session import fresh_dir
from ..sources import topics

TOPIC_TABLE = "ride_topic"
HOUR = 3600
DELAY_SECONDS = 5


# --- records ----------------------------------------------------------------

def ride_records(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Decoded ride records: ``topic, partition, offset, timestamp``, the ride
    fields, ``decodable`` and ``event_ts`` (TIMESTAMP)."""
    return topics.ride_records(topics.read_topic(spark, data_dir, TOPIC_TABLE), distinct=distinct)


def timed_rides(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Decodable ride records that carry an event time."""
    recs = ride_records(spark, data_dir, distinct=distinct)
    return recs.where(F.col("decodable") & F.col("event_ts").isNotNull())


def ride_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records left out of the windowed jobs, with their raw payload.

    ``reason`` is ``undecodable`` for a payload that is not a JSON object and
    ``no_event_time`` for one without a usable ``tpep_pickup_datetime``.
    """
    return topics.ride_reject_rows(
        topics.distinct_records(topics.read_topic(spark, data_dir, TOPIC_TABLE)))


# --- zone revenue -----------------------------------------------------------

def zone_revenue(rides: DataFrame, size_seconds: int = HOUR) -> DataFrame:
    """Trips and exact revenue per tumbling window and pickup zone."""
    return windows.tumbling(
        rides, "event_ts", size_seconds, ["PULocationID"],
        [F.count(F.lit(1)).alias("num_trips"),
         money.exact_sum(F.col("total_amount")).alias("total_revenue")],
    ).select("window_start", F.col("PULocationID").cast("int"), "num_trips", "total_revenue")


def hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone per event-time hour: the complete answer.

    No record is dropped for lateness, so this is what the streaming job
    converges to once every window has closed, and what a backfill writes.
    """
    return zone_revenue(timed_rides(spark, data_dir))


def exact_stream_revenue(rides: DataFrame, size_seconds: int, delay_seconds: float,
                         closed_only: bool = True) -> DataFrame:
    """Zone revenue as a stream with a per-record watermark writes it.

    ``rides`` are decoded, timed records, possibly with repeated copies.
    A record is dropped when its window ended at or before the largest
    earlier event time minus ``delay_seconds``; with ``closed_only`` only
    windows that ended by the final watermark are returned.
    """
    with_m = lateness.with_max_before(rides, "event_ts")
    kept = with_m.where(~lateness.is_dropped(F.col("event_ts"), F.col("m"),
                                             size_seconds, delay_seconds))
    result = zone_revenue(kept, size_seconds)
    if not closed_only:
        return result
    end = F.col("window_start") + F.expr(f"INTERVAL {size_seconds} SECONDS")
    return lateness.closed_windows(result, rides, "event_ts", end, delay_seconds)


def hourly_zone_revenue_as_streamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table the hourly zone revenue stream job leaves (5-second watermark,
    late records dropped, only closed windows), computed in batch from the
    recorded topic."""
    return exact_stream_revenue(timed_rides(spark, data_dir, distinct=False), HOUR, DELAY_SECONDS)


def hourly_zone_revenue_late_correction_as_streamed(
        spark: SparkSession, data_dir: str, allowed_lateness_seconds: int = 600) -> DataFrame:
    """Hourly zone revenue that still accepts records up to an allowed lateness,
    computed in batch from the recorded topic.

    The keyed table after every correction: windows stay open for the
    watermark delay plus the allowed lateness, and each update replaces the
    earlier total. Open windows are included.
    """
    return exact_stream_revenue(timed_rides(spark, data_dir, distinct=False), HOUR,
                                DELAY_SECONDS + allowed_lateness_seconds, closed_only=False)


def arrival_midpoint(records: DataFrame) -> Column:
    """Scalar: the midpoint between the first and last message timestamp."""
    us = F.unix_micros(F.col("timestamp"))
    return records.agg(F.timestamp_micros(
        F.min(us) + F.floor((F.max(us) - F.min(us)) / 2))).scalar()


def latest_offsets_at(spark: SparkSession, data_dir: str,
                      start_time: _dt.datetime | None = None) -> DataFrame:
    """Where a reader started at ``start_time`` at the latest offsets begins.

    Each partition is read from just past its last message stamped before
    ``start_time``. Without one, the job is taken to have started midway
    through the recording (the midpoint of the message timestamps).
    """
    raw = topics.distinct_records(
        topics.read_topic(spark, data_dir, TOPIC_TABLE, ("topic", "partition", "offset", "timestamp")))
    start = F.lit(start_time) if start_time is not None else arrival_midpoint(raw)
    return topics.offsets_after_latest_before(raw, start)


def ten_second_zone_revenue_as_streamed(spark: SparkSession, data_dir: str,
                                        start_time: _dt.datetime | None = None) -> DataFrame:
    """The demo job's table (10-second windows over messages arriving after the
    job starts at the latest offsets), computed in batch from the recorded topic."""
    read = topics.from_positions(timed_rides(spark, data_dir),
                                 latest_offsets_at(spark, data_dir, start_time))
    return exact_stream_revenue(read, 10, DELAY_SECONDS)


# --- summaries --------------------------------------------------------------

def window_summary_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and rounded revenue per event-time hour over all zones, in time order."""
    return (
        windows.tumbling(timed_rides(spark, data_dir), "event_ts", HOUR, [],
                         [F.count(F.lit(1)).alias("total_trips"),
                          money.exact_total(F.col("total_amount")).alias("revenue")])
        .select("window_start", "total_trips",
                "revenue")
        .orderBy("window_start")
    )


# --- sliding windows --------------------------------------------------------

def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per 1-hour window starting every 15 minutes, over all zones."""
    return windows.sliding(timed_rides(spark, data_dir), "event_ts", HOUR, 900, [],
                           [F.count(F.lit(1)).alias("num_trips")])


def sliding_peak_valley(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest and the quietest non-empty sliding hour; ties go to the earliest."""
    w = sliding_windows(spark, data_dir)
    start_us = F.unix_micros(F.col("window_start").cast("timestamp"))
    best = w.agg(
        F.max_by(F.struct("window_start", "num_trips"),
                 F.struct(F.col("num_trips"), -start_us)).alias("peak"),
        F.min_by(F.struct("window_start", "num_trips"),
                 F.struct(F.col("num_trips"), start_us)).alias("valley"),
    )
    rows = F.explode(F.array(
        F.struct(F.lit("peak").alias("kind"), F.col("peak.window_start").alias("window_start"),
                 F.col("peak.num_trips").alias("num_trips")),
        F.struct(F.lit("valley").alias("kind"), F.col("valley.window_start").alias("window_start"),
                 F.col("valley.num_trips").alias("num_trips")),
    )).alias("r")
    return best.where(F.col("peak").isNotNull()).select(rows).select("r.*")


def sliding_surge(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Zone sliding hours whose trips exceed ``factor`` times the zone's average
    over the four windows starting 15 to 60 minutes earlier (empty ones count 0)."""
    zw = windows.sliding(timed_rides(spark, data_dir), "event_ts", HOUR, 900, ["PULocationID"],
                         [F.count(F.lit(1)).alias("num_trips")])
    start_s = F.unix_seconds(F.col("window_start").cast("timestamp"))
    # One zone has at most four windows per hour of history, so a window
    # partitioned by zone stays small however many trips the zone has.
    before = (Window.partitionBy("PULocationID").orderBy(start_s)
              .rangeBetween(-HOUR, -900))
    baseline = F.coalesce(F.sum("num_trips").over(before), F.lit(0)) / F.lit(4.0)
    return (zw.withColumn("baseline", baseline.cast(T.DoubleType()))
            .select("window_start", F.col("PULocationID").cast("int"), "num_trips", "baseline",
                    ((F.col("baseline") > 0)
                     & (F.col("num_trips") > F.lit(factor) * F.col("baseline"))).alias("surge")))


# --- lateness ---------------------------------------------------------------

def lateness_audit(spark: SparkSession, data_dir: str, window_seconds: int = 10,
                   delay_seconds: float = DELAY_SECONDS) -> DataFrame:
    """Label each timed ride record on time, late but accepted, or dropped."""
    with_m = lateness.with_max_before(timed_rides(spark, data_dir, distinct=False), "event_ts")
    return with_m.select(
        "partition", "offset", to_wall_clock(F.col("event_ts")).alias("event_ts"),
        lateness.status(F.col("event_ts"), F.col("m"), window_seconds, delay_seconds).alias("status"))


# Window sizes and watermark delays compared by the delay sweep, in seconds.
SWEEP_WINDOWS = (10, 3600)
SWEEP_DELAYS = (0, 1, 2, 5, 10, 30, 60)


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of on-time, late-accepted and dropped records for each window size
    and delay, from one pass that computes each record's earlier maximum."""
    with_m = lateness.with_max_before(timed_rides(spark, data_dir, distinct=False), "event_ts")
    e, m = F.col("event_ts"), F.col("m")
    on_time = m.isNull() | (e >= m)
    aggs, rows = [], []
    for w in SWEEP_WINDOWS:
        for d in SWEEP_DELAYS:
            dropped = ~on_time & lateness.is_dropped(e, m, w, d)
            tag = f"{w}_{d}"
            aggs += [F.count_if(on_time).alias(f"o_{tag}"),
                     F.count_if(~on_time & ~dropped).alias(f"l_{tag}"),
                     F.count_if(dropped).alias(f"d_{tag}")]
            rows.append(F.struct(F.lit(w).alias("window_seconds"), F.lit(d).alias("delay_seconds"),
                                 F.col(f"o_{tag}").alias("on_time"),
                                 F.col(f"l_{tag}").alias("late_accepted"),
                                 F.col(f"d_{tag}").alias("dropped")))
    return with_m.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# --- reading from a point in time -------------------------------------------

def topic_stream_from_time(spark: SparkSession, data_dir: str,
                           start_time: _dt.datetime | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Records from each partition's first message stamped at or after ``start_time``.

    Records after that start are included even when stamped earlier. Without
    a ``start_time``, the midpoint of the message timestamps is used. The
    start positions are saved in ``checkpoint`` (a fresh folder by default)
    on the first run; a run with the same checkpoint starts from the saved
    positions whatever ``start_time`` says.
    """
    recs = topics.distinct_records(topics.read_topic(spark, data_dir, TOPIC_TABLE))

    def first_positions() -> DataFrame:
        start = F.lit(start_time) if start_time is not None else arrival_midpoint(recs)
        return topics.first_offsets_at_or_after(recs, start)

    starts = topics.saved_starts(spark, checkpoint or fresh_dir(spark, "checkpoint"),
                                 first_positions)
    return topics.from_positions(recs, starts, default_start=None).select(
        "partition", "offset", "timestamp", codec.payload_text("value").alias("value"))


# --- strict decoding, pass-through and previews -----------------------------

def ride_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records a strict ride decoder rejects, with ``not_json``, ``missing_key``
    or ``extra_key`` as the reason."""
    recs = topics.distinct_records(topics.read_topic(spark, data_dir, TOPIC_TABLE))
    reason = codec.strict_ride_reason(codec.payload_text("value"))
    return (recs.select("partition", "offset", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def strict_reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records with their raw payload, as the rejects table stores them."""
    recs = topics.distinct_records(topics.read_topic(spark, data_dir, TOPIC_TABLE))
    reason = codec.strict_ride_reason(codec.payload_text("value"))
    return (recs.select("topic", "partition", "offset", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def processed_event_columns(rides: DataFrame) -> DataFrame:
    """The five columns of the processed_events table from decoded rides."""
    return rides.select(
        "PULocationID", "DOLocationID", "trip_distance", "total_amount",
        to_wall_clock(from_epoch_millis(F.col("tpep_pickup_datetime"))).alias("pickup_datetime"))


def ride_pass_through_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the pass-through job appends, computed in batch: four decoded
    fields and the pickup time."""
    return processed_event_columns(ride_records(spark, data_dir).where(F.col("decodable")))


def _strict_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = topics.distinct_records(topics.read_topic(spark, data_dir, TOPIC_TABLE))
    text = codec.payload_text("value")
    v = codec.variant_of(text)
    return (codec.decode_rides(raw.select("topic", "partition", "offset", "timestamp",
                                          text.alias("value"),
                                          codec.strict_ride_reason(text).alias("_reason"),
                                          v.alias("_v")),
                               keep=("topic", "partition", "offset", "timestamp", "_reason", "_v"))
            .where(F.col("_reason").isNull()))


def ride_postgres_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a strict consumer inserts, computed in batch: the five ride keys
    exactly, and an integer pickup time; other value types pass through
    leniently."""
    ok = codec.is_json_integer(F.col("_v"), "tpep_pickup_datetime")
    return processed_event_columns(_strict_rides(spark, data_dir).where(ok))


def python_float_text(x: Column) -> Column:
    """The shortest decimal text of a double with at least one decimal, as
    Python prints a float (plain notation up to 1e16)."""
    plain = F.regexp_replace(
        F.regexp_replace(x.cast(T.DecimalType(38, 10)).cast("string"), "0+$", ""), r"\.$", ".0")
    small = F.regexp_replace(x.cast(T.DecimalType(38, 25)).cast("string"), "0+$", "")
    return (F.when(F.abs(x) >= 1e7, plain).when((F.abs(x) < 1e-3) & (x != 0), small)
            .otherwise(x.cast("string")))


def ride_console_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` strictly decoded ride messages in arrival order, as text lines."""
    v = F.col("_v")
    ints = [codec.is_json_integer(v, f) for f in ("PULocationID", "DOLocationID",
                                                 "tpep_pickup_datetime")]
    nums = [codec.is_json_number(v, f) for f in ("trip_distance", "total_amount")]
    ok = ints[0] & ints[1] & ints[2] & nums[0] & nums[1]
    first = (_strict_rides(spark, data_dir).where(ok)
             .orderBy("timestamp", "partition", "offset").limit(n))
    ms = F.col("tpep_pickup_datetime")
    frac = F.pmod(ms, F.lit(1000))
    pickup = F.concat(
        F.date_format(from_epoch_millis(ms), "yyyy-MM-dd HH:mm:ss"),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad((frac * 1000).cast("string"), 6, "0")))
        .otherwise(F.lit("")))
    line = F.concat(
        F.lit("Received: PU="), F.col("PULocationID").cast("string"),
        F.lit(", DO="), F.col("DOLocationID").cast("string"),
        F.lit(", distance="), python_float_text(F.col("trip_distance")),
        F.lit(", amount=$"), F.format_string("%.2f", F.col("total_amount")),
        F.lit(", pickup="), pickup)
    order = Window.orderBy("timestamp", "partition", "offset")
    return first.select(F.row_number().over(order).cast("int").alias("n"), "partition", "offset",
                        line.alias("line"))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: how long after their event time ride messages arrive.

    ``delay`` is the message timestamp minus the pickup time, in seconds, over
    timed records. Returns the count, the share arriving more than 5 seconds
    after the event, approximate 50th, 90th and 99th percentiles and the
    maximum; the percentiles come from Spark's mergeable quantile sketch, so
    a busy partition is summarised without gathering its rows.
    """
    recs = timed_rides(spark, data_dir)
    delay = ((F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_ts")))
             / F.lit(1_000_000.0)).alias("delay")
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10_000)
    return (recs.select("partition", delay)
            .groupBy("partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 (F.count_if(F.col("delay") > 5) / F.count(F.lit(1))).alias("share_over_5s"),
                 q.alias("_q"), F.max("delay").alias("max_delay"))
            .select("partition", "records", "share_over_5s",
                    F.col("_q")[0].alias("p50_delay"), F.col("_q")[1].alias("p90_delay"),
                    F.col("_q")[2].alias("p99_delay"), "max_delay"))
