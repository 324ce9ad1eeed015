"""Declared schemas: raw trip files, topic dumps, wire payloads and results.

Each schema is declared once here and never inferred, so a stream and its
batch form always agree on types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --- raw trip files -------------------------------------------------------

# The five columns of a published ride, in the order the rides topic carries them.
RIDE_FIELDS = ("PULocationID", "DOLocationID", "trip_distance", "total_amount",
               "tpep_pickup_datetime")

# The eight columns of a published green trip, in the order the topic carries them.
GREEN_FIELDS = ("lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
                "DOLocationID", "passenger_count", "trip_distance", "tip_amount",
                "total_amount")

YELLOW_TRIPS = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
])

GREEN_TRIPS = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

# --- topics ---------------------------------------------------------------

# Columns of a topic as the Kafka connector delivers them; a dump of a topic
# is stored with the same columns.
TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The live topic is exported in numbered segments.
LIVE_TOPIC = T.StructType([*TOPIC.fields, T.StructField("segment", T.LongType())])

# A record of a topic is identified by these columns.
RECORD_KEY = ("topic", "partition", "offset")

# Payload fields are first read as text, so quoted numbers, integral
# decimals and junk can be told apart before typing.
RIDE_WIRE = T.StructType([T.StructField(n, T.StringType()) for n in RIDE_FIELDS])
GREEN_WIRE = T.StructType([T.StructField(n, T.StringType()) for n in GREEN_FIELDS])

OFFSET_COMMITS = T.StructType([
    T.StructField("query_name", T.StringType()),
    T.StructField("checkpoint", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# --- result tables --------------------------------------------------------

ZONE_REVENUE = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("num_trips", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
])
ZONE_REVENUE_KEY = ("window_start", "PULocationID")

# Every published version of an hourly zone revenue row.
ZONE_REVENUE_HISTORY = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("version", T.LongType()),
    T.StructField("num_trips", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])

# Decoded rides with their place in the topic.
LIVE_RIDES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("event_ts", T.TimestampType()),
])

ZONE_TRIPS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("num_trips", T.LongType()),
])
ZONE_TRIPS_KEY = ("window_start", "PULocationID")

ZONE_SESSIONS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("num_trips", T.LongType()),
])
ZONE_SESSIONS_KEY = ("window_start", "window_end", "PULocationID")

HOURLY_TIPS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("total_tip_amount", T.DoubleType()),
])
HOURLY_TIPS_KEY = ("window_start",)

PROCESSED_EVENTS = T.StructType([
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
])

# Rows of a raw file left unpublished: their position and the null fields.
FILE_REJECTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("missing", T.StringType()),
])

# Records a job leaves out, with the raw payload and why.
REJECTS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

# Tables a data folder holds, by name, with their declared schema.
TABLES = {
    "yellow_trips": YELLOW_TRIPS,
    "green_trips": GREEN_TRIPS,
    "ride_topic": TOPIC,
    "green_topic": TOPIC,
    "ride_live_topic": LIVE_TOPIC,
    "offset_commits": OFFSET_COMMITS,
    "zone_revenue_hourly": ZONE_REVENUE,
    "zone_sessions_5m": ZONE_SESSIONS,
    "tips_hourly": HOURLY_TIPS,
    "events": EVENTS,
}
