"""Streaming jobs fed one file per micro-batch.

The ride topic of the smallest scale is cut into three dump files at
different offsets in each partition, so arrivals of one micro-batch
interleave with those of the next. Streaming the files one per trigger must
leave the same keyed table as the batch form of the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taxiwave.plans import restarts, rides
from taxiwave.plans.results import result_table
from taxiwave import schemas
from taxiwave.sources.tables import read_table
from taxiwave.streaming.jobs import run_per_record_job, start_spark_window_job
from taxiwave.streaming.sources import file_topic_stream
from taxiwave.streaming.per_record import WindowJobSpec

from .conftest import assert_same_rows


def cut_topic(spark, source_dir: str, target_dir: str) -> None:
    topic = read_table(spark, source_dir, "ride_topic")
    last = topic.groupBy("partition").agg(F.max("offset").alias("_last"))
    cut = topic.join(F.broadcast(last), "partition").select(
        *topic.columns,
        F.when(F.col("offset") < F.col("_last") * (0.2 + 0.25 * F.col("partition")), 0)
        .when(F.col("offset") < F.col("_last") * (0.6 + 0.1 * F.col("partition")), 1)
        .otherwise(2).alias("_file"))
    for k in range(3):
        (cut.where(F.col("_file") == k).drop("_file").coalesce(1)
         .write.mode("append").parquet(f"{target_dir}/ride_topic.parquet"))


def test_per_record_stream_over_several_batches_equals_batch_form(spark, smallest, tmp_path):
    cut_topic(spark, smallest, str(tmp_path))
    sink = result_table(spark, "zone_revenue_hourly", schemas.ZONE_REVENUE,
                        schemas.ZONE_REVENUE_KEY)
    stream = file_topic_stream(spark, f"{tmp_path}/ride_topic.parquet", max_files_per_trigger=1)
    proc = run_per_record_job(
        spark, stream, restarts.decode_timed_rides, restarts.HOURLY_ZONE_REVENUE, sink,
        str(tmp_path / "state"), str(tmp_path / "checkpoint"),
        partitions=restarts.topic_partitions(spark, str(tmp_path), "ride_topic"),
        settle_at_end=True, count_read=True)
    assert proc.records_read() == read_table(spark, smallest, "ride_topic").select(
        "partition", "offset").distinct().count()
    assert_same_rows(sink.read().collect(),
                     rides.hourly_zone_revenue_as_streamed(spark, smallest).collect(), "stream")


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2025, 10, 1, 12, 0, 0) + dt.timedelta(seconds=seconds)


def ride_file(spark, folder: str, rows: list[tuple[int, float, float]], first_offset: int) -> None:
    """One dump file of made-up ride messages: (zone, event second, arrival second)."""
    epoch = dt.datetime(1970, 1, 1)
    data = []
    for i, (zone, event_s, arrival_s) in enumerate(rows):
        ms = int((at(event_s) - epoch) / dt.timedelta(milliseconds=1))
        value = (f'{{"PULocationID": {zone}, "DOLocationID": 1, "trip_distance": 1.0, '
                 f'"total_amount": 10.0, "tpep_pickup_datetime": {ms}}}').encode()
        data.append((None, value, "rides", 0, first_offset + i,
                     at(arrival_s).replace(tzinfo=dt.timezone.utc), 0))
    (spark.createDataFrame(data, schemas.TOPIC).coalesce(1)
     .write.mode("append").parquet(f"{folder}/ride_topic.parquet"))


def test_spark_watermark_drops_late_rows_and_writes_closed_windows(spark, tmp_path):
    folder = str(tmp_path)
    # Batch 1 opens the 12:00 hour and batch 2 moves the watermark past its
    # end. Spark filters late rows with the watermark of the batch before,
    # so batch 3 is a spacer; batch 4 brings a record of the closed hour,
    # which is dropped.
    ride_file(spark, folder, [(1, 1, 1), (1, 3599, 3599)], 0)
    ride_file(spark, folder, [(2, 3610, 3610)], 2)
    ride_file(spark, folder, [(2, 3620, 3620)], 3)
    ride_file(spark, folder, [(1, 1800, 3700), (2, 7300, 7300)], 4)
    spec = WindowJobSpec(3600, count_name="num_trips", amount="total_amount",
                         amount_name="total_revenue")
    sink = result_table(spark, "zone_revenue_hourly", schemas.ZONE_REVENUE,
                        schemas.ZONE_REVENUE_KEY)
    stream = file_topic_stream(spark, f"{folder}/ride_topic.parquet", max_files_per_trigger=1)
    q = start_spark_window_job(stream, restarts.decode_timed_rides, spec, sink,
                               f"{folder}/checkpoint")
    q.awaitTermination()
    got = {(r.window_start, r.PULocationID): (r.num_trips, r.total_revenue)
           for r in sink.read().collect()}
    assert got[(at(0), 1)] == (2, 20.0)
    # The 14:00 hour is still open: its end lies past the final watermark.
    assert (at(7200), 2) not in got


def test_stream_preview_stops_after_ten_lines(spark, smallest, tmp_path):
    from taxiwave.streaming.jobs import start_preview

    def lines(batch):
        rides_ = restarts.decode_timed_rides(batch)
        return rides_.select(F.format_string("PU=%d", F.col("PULocationID")).alias("line"))

    folder = str(tmp_path)
    for k in range(3):
        ride_file(spark, folder, [(k + 1, 10 * i, 10 * i) for i in range(6)], 6 * k)
    stream = file_topic_stream(spark, f"{folder}/ride_topic.parquet", max_files_per_trigger=1)
    q = start_preview(stream, lines, 10, "ride_preview_test", f"{folder}/checkpoint")
    q.awaitTermination()
    got = [r.line for r in spark.table("ride_preview_test").collect()]
    assert len(got) == 10
    assert sorted(got) == ["PU=1"] * 6 + ["PU=2"] * 4


def cut_green(spark, source_dir: str, pieces: int):
    """The green topic of ``source_dir`` as ``pieces`` micro-batches, cut at
    different offsets in each partition."""
    topic = read_table(spark, source_dir, "green_topic")
    last = topic.groupBy("partition").agg(F.max("offset").alias("_last"))
    frac = F.col("offset") / (F.col("_last") + 1)
    skew = F.col("partition") * 0.15
    piece = F.least(F.floor((frac + skew) * pieces), F.lit(pieces - 1))
    cut = topic.join(F.broadcast(last), "partition").withColumn("_piece", piece)
    return [cut.where(F.col("_piece") == k).drop("_piece", "_last") for k in range(pieces)]


def test_processor_keeps_a_bounded_number_of_state_versions(spark, smallest, tmp_path):
    from taxiwave.streaming.per_record import PerRecordWindows

    sink = result_table(spark, "zone_trips_5m", schemas.ZONE_TRIPS, schemas.ZONE_TRIPS_KEY)
    proc = PerRecordWindows(spark, restarts.ZONE_TRIPS_5M, str(tmp_path / "state"), sink)
    for k, batch in enumerate(cut_green(spark, smallest, 6)):
        proc.process(restarts.decode_timed_green(batch), "run", k)
    kept = sorted(p.name for p in (tmp_path / "state" / "windows").iterdir())
    assert kept == [f"v={v}" for v in range(6 - PerRecordWindows.RETAIN, 6)]
    logged = sorted(p.name for p in (tmp_path / "state" / "progress").iterdir()
                    if p.name.startswith("version="))
    assert logged == [f"version={v}" for v in range(6 - PerRecordWindows.RETAIN, 6)]


def test_topic_stored_as_part_files_streams_like_one_file(spark, smallest, tmp_path):
    from taxiwave.plans.restarts import ride_stream

    spark.read.parquet(f"{smallest}/ride_topic.parquet").repartition(4).write.parquet(f"{tmp_path}/ride_topic.parquet")
    counts = []
    for k, folder in enumerate((smallest, str(tmp_path))):
        query = (ride_stream(spark, folder).writeStream.format("memory").queryName(f"layout_{k}")
                 .option("checkpointLocation", f"{tmp_path}/checkpoint-{k}").trigger(availableNow=True).start())
        query.awaitTermination(120)
        counts.append(spark.table(f"layout_{k}").count())
    assert counts[0] == counts[1] > 0


def test_a_job_restarted_on_its_own_checkpoint_counts_every_record_once(spark, tmp_path):
    from taxiwave.streaming.sources import table_stream

    folder = str(tmp_path)
    sink = result_table(spark, "zone_revenue_hourly", schemas.ZONE_REVENUE, schemas.ZONE_REVENUE_KEY)

    def run() -> dict:
        run_per_record_job(
            spark, table_stream(spark, folder, "ride_topic", 1), restarts.decode_timed_rides,
            restarts.HOURLY_ZONE_REVENUE, sink, f"{folder}/state", f"{folder}/checkpoint",
            partitions=restarts.topic_partitions(spark, folder, "ride_topic"), settle_at_end=True)
        return {(r.window_start, r.PULocationID): r.num_trips for r in sink.read().collect()}

    # Every call writes one file, read as one micro-batch; two of them repeat a record.
    ride_file(spark, folder, [(1, 1, 1), (1, 3599, 3599), (2, 3700, 3700)], 0)
    ride_file(spark, folder, [(1, 3599, 3599)], 1)
    ride_file(spark, folder, [(3, 3710, 3710)], 3)
    assert run() == {(at(0), 1): 2}
    ride_file(spark, folder, [(2, 3700, 3700)], 2)
    ride_file(spark, folder, [(2, 7400, 7400)], 4)
    whole = {(at(0), 1): 2, (at(3600), 2): 1, (at(3600), 3): 1}
    assert run() == whole
    assert run() == whole


def test_a_late_record_takes_back_the_session_it_reopens(spark, tmp_path):
    from taxiwave.streaming.per_record import PerRecordWindows

    sink = result_table(spark, "zone_sessions_5m", schemas.ZONE_SESSIONS, schemas.ZONE_SESSIONS_KEY)
    proc = PerRecordWindows(spark, restarts.ZONE_SESSIONS_5M, str(tmp_path / "state"), sink)
    batches = [[(1, 0, 0), (2, 306, 306)], [(1, 10, 400)], [(2, 700, 700)]]
    found = []
    for k, rows in enumerate(batches):
        ride_file(spark, f"{tmp_path}/{k}", rows, 10 * k)
        proc.process(restarts.decode_timed_rides(read_table(spark, f"{tmp_path}/{k}", "ride_topic")), "run", k)
        proc.settle_all("run")
        found.append(sorted((r.PULocationID, r.window_start, r.window_end, r.num_trips) for r in sink.read().collect()))
    assert found == [[(1, at(0), at(300), 1)], [], [(1, at(0), at(310), 2), (2, at(306), at(606), 1)]]
