"""Windowed jobs that drop nothing, fed over several micro-batches and restarts."""

from __future__ import annotations

from dataclasses import replace

import pytest

from taxiwave import schemas
from taxiwave.plans import restarts
from taxiwave.plans.results import result_table
from taxiwave.streaming.jobs import distinct_records_read, start_spark_window_job
from taxiwave.streaming.per_record import PerRecordWindows
from taxiwave.streaming.sources import table_stream
from .test_streams import at, ride_file


def test_late_records_join_their_windows_and_sessions_over_restarts(spark, tmp_path):
    folder = str(tmp_path)
    jobs = {"trips": (replace(restarts.ZONE_TRIPS_5M, complete=True), schemas.ZONE_TRIPS, schemas.ZONE_TRIPS_KEY),
            "sessions": (replace(restarts.ZONE_SESSIONS_5M, complete=True), schemas.ZONE_SESSIONS, schemas.ZONE_SESSIONS_KEY)}
    sinks = {name: result_table(spark, name, schema, key) for name, (_, schema, key) in jobs.items()}

    def run() -> tuple[list, list, set]:
        read = set()
        for name, (spec, *_) in jobs.items():
            query = start_spark_window_job(table_stream(spark, folder, "ride_topic", 1), restarts.decode_timed_rides,
                                           spec, sinks[name], f"{folder}/checkpoint-{name}")
            query.awaitTermination()
            read.add(distinct_records_read(query))
        return (sorted((r.window_start, r.num_trips) for r in sinks["trips"].read().collect()),
                sorted((r.window_start, r.window_end, r.num_trips) for r in sinks["sessions"].read().collect()), read)

    ride_file(spark, folder, [(1, 0, 0), (1, 601, 601)], 0)
    ride_file(spark, folder, [(1, 90_000, 90_000)], 2)
    assert run() == ([(at(0), 1), (at(600), 1), (at(90_000), 1)],
                     [(at(0), at(300), 1), (at(601), at(901), 1), (at(90_000), at(90_300), 1)], {3})
    # A day late, a gap of exactly 5 minutes continues the first session and one of 301 seconds does not; a copy counts once.
    ride_file(spark, folder, [(1, 300, 90_010), (1, 601, 601)], 3)
    ride_file(spark, folder, [(1, 300, 90_010)], 3)
    assert run() == ([(at(0), 1), (at(300), 1), (at(600), 2), (at(90_000), 1)],
                     [(at(0), at(600), 2), (at(601), at(901), 2), (at(90_000), at(90_300), 1)], {5})


def test_the_per_record_watermark_refuses_jobs_that_drop_nothing(spark, tmp_path):
    with pytest.raises(ValueError, match="drops nothing"):
        PerRecordWindows(spark, replace(restarts.ZONE_TRIPS_5M, complete=True), str(tmp_path), None)
