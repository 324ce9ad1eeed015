"""Kafka and JDBC transports, as far as they can be checked without a
broker or a database: the rows handed to the sink and the SQL sent."""

from __future__ import annotations

import datetime as dt

from taxiwave.sources import kafka
from taxiwave.streaming.sources import kafka_options


def test_messages_keep_file_order_inside_each_topic_partition(spark):
    messages = spark.createDataFrame([(i, f'{{"n": {i}}}') for i in range(200)][::-1],
                                     "seq bigint, value string")
    rows = kafka.ordered_messages(messages, 4).collect()
    assert all(r.key is None for r in rows)
    by_part: dict[int, list[int]] = {}
    for r in rows:
        by_part.setdefault(r.partition, []).append(int(bytes(r.value)[6:-1]))
    assert sorted(by_part) == [0, 1, 2, 3]
    runs = [by_part[p] for p in sorted(by_part)]
    assert all(run == sorted(run) for run in runs)
    assert sum(runs, []) == list(range(200))


def test_publishing_again_goes_on_from_the_stored_offsets(spark, tmp_path):
    messages = spark.range(50).selectExpr("id AS seq", "string(id) AS value")
    for _ in range(2):
        assert kafka.publish_to_folder(messages, str(tmp_path / "topic"), "rides", 3) == 50
    rows = spark.read.parquet(str(tmp_path / "topic")).collect()
    places = sorted((r.partition, r.offset) for r in rows)
    assert len(set(places)) == 100
    for k in range(3):
        mine = sorted((r.offset, int(bytes(r.value))) for r in rows if r.partition == k)
        half = len(mine) // 2
        assert [o for o, _ in mine] == list(range(len(mine)))
        assert [v for _, v in mine[:half]] == [v for _, v in mine[half:]] == sorted(v for _, v in mine[:half])


def test_a_partition_may_be_sorted_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(kafka, "BLOCK", 10)
    # Every third position is missing, like rows that were not fit to be published.
    messages = spark.range(90).where("id % 3 > 0").selectExpr("id AS seq", "string(id) AS value")
    assert kafka.publish_to_folder(messages, str(tmp_path / "topic"), "rides", 2) == 60
    dump = spark.read.parquet(str(tmp_path / "topic"))
    rows = sorted((r.partition, r.offset, int(bytes(r.value))) for r in dump.collect())
    assert [v for _, _, v in rows] == [n for n in range(90) if n % 3]
    assert [(p, o) for p, o, _ in rows] == [(p, o) for p in range(2) for o in range(30)]
    sizes = dump.groupBy("_metadata.file_path").count().collect()
    assert len(sizes) == 6 and max(r["count"] for r in sizes) == 10


def test_reading_from_a_time():
    start = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    options = kafka_options("b:9092", "rides", starting_time=start, max_offsets_per_trigger=5)
    assert options == {"kafka.bootstrap.servers": "b:9092", "subscribe": "rides", "startingTimestamp": "1759276800000",
                       "startingOffsetsByTimestampStrategy": "latest", "maxOffsetsPerTrigger": "5"}
    assert kafka_options("b:9092", "rides")["startingOffsets"] == "earliest"


def test_publish_options():
    assert kafka.publish_options("b:9092", "rides") == {
        "kafka.bootstrap.servers": "b:9092", "topic": "rides"}
