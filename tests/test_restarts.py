"""Jobs that stop and go on from their own checkpoint, over rides made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taxiwave import schemas
from taxiwave.operators.numbering import number_in_order
from taxiwave.plans import restarts
from taxiwave.plans.results import result_table
from taxiwave.session import fresh_dir
from taxiwave.streaming.per_record import PerRecordWindows

START = dt.datetime(2025, 10, 1)


def rides(spark):
    """Two partitions of 60 rides each, one every five minutes; every seventh arrives two hours late."""
    rows = []
    for i in range(120):
        late = 7200 if i % 7 == 6 else 0
        arrival = START + dt.timedelta(seconds=150 * i)
        event = int((arrival - dt.timedelta(seconds=late)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        value = '{"PULocationID": %d, "total_amount": 1.5, "tpep_pickup_datetime": %d}' % (i % 3, event)
        rows.append((None, value.encode(), "rides", i % 2, i // 2, arrival, 0))
    return spark.createDataFrame(rows, schemas.TOPIC)


def test_numbers_follow_the_order_without_gaps(spark):
    rows = spark.range(0, 5000, 1, 7).selectExpr("(id * 7919) % 5000 AS k", "id")
    found = number_in_order(rows, ["k"], "n", blocks=6)
    assert found.where("n <> k").count() == 0 and found.count() == 5000
    assert number_in_order(rows.limit(0), ["k"], "n").count() == 0


def test_a_batch_is_decoded_once(spark):
    decoded = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def amount(offset):
        decoded.add(1)
        return float(offset)

    records = spark.range(0, 40, 1, 2).selectExpr(
        "'rides' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp",
        "timestamp_seconds(600 * id) AS event_ts", "1 AS PULocationID").withColumn("total_amount", amount("offset"))
    sink = result_table(spark, "zone_revenue_hourly", schemas.ZONE_REVENUE, schemas.ZONE_REVENUE_KEY)
    job = PerRecordWindows(spark, restarts.HOURLY_ZONE_REVENUE, fresh_dir(spark, "state"), sink)
    job.process(records, "run", 0)
    assert decoded.value == 40
    job.settle_all("run")
    assert sink.read().agg(F.sum("num_trips")).first()[0] == 36  # the last hour is still open
