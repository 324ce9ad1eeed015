"""Keyed and append result tables: the guarantees restarts and replays rely on."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

from taxiwave import schemas
from taxiwave.plans.results import append_table, result_table

HOUR = dt.datetime(2025, 10, 1, 12)


def rows(table) -> Counter:
    return Counter(tuple(r) for r in table.read().collect())


def revenue(spark, data):
    return spark.createDataFrame(data, schemas.ZONE_REVENUE)


def test_merging_a_batch_twice_leaves_the_same_table(spark):
    table = result_table(spark, "zone_revenue_hourly", schemas.ZONE_REVENUE,
                         schemas.ZONE_REVENUE_KEY,
                         revenue(spark, [(HOUR, 1, 2, 10.0), (HOUR, 2, 1, 5.0)]))
    batch = revenue(spark, [(HOUR, 2, 3, 15.5), (HOUR, None, 1, 1.0)])
    table.merge(batch)
    once = rows(table)
    table.merge(batch)
    assert rows(table) == once == Counter([(HOUR, 1, 2, 10.0), (HOUR, 2, 3, 15.5),
                                           (HOUR, None, 1, 1.0)])


def test_create_if_absent_keeps_rows_and_records_the_key(spark):
    table = result_table(spark, "tips_hourly", schemas.HOURLY_TIPS, schemas.HOURLY_TIPS_KEY,
                         spark.createDataFrame([(HOUR, 3.5)], schemas.HOURLY_TIPS))
    table.create_if_absent()
    assert rows(table) == Counter([(HOUR, 3.5)])
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES `{table.name}`").collect()}
    assert props["primary_key"] == "window_start"


def test_truncate_keeps_the_table_and_its_types(spark):
    table = result_table(spark, "zone_revenue_hourly", schemas.ZONE_REVENUE,
                         schemas.ZONE_REVENUE_KEY, revenue(spark, [(HOUR, 1, 2, 10.0)]))
    table.truncate()
    assert table.read().count() == 0
    assert table.read().schema == schemas.ZONE_REVENUE
    table.merge(revenue(spark, [(HOUR, 7, 1, 2.0)]))
    assert rows(table) == Counter([(HOUR, 7, 1, 2.0)])


def test_replacing_sessions_drops_the_shorter_versions(spark):
    start = HOUR
    table = result_table(spark, "zone_sessions_5m", schemas.ZONE_SESSIONS, schemas.ZONE_SESSIONS_KEY,
                         spark.createDataFrame([(start, start + dt.timedelta(minutes=5), 1, 1)],
                                               schemas.ZONE_SESSIONS))
    longer = spark.createDataFrame([(start, start + dt.timedelta(minutes=9), 1, 2)],
                                   schemas.ZONE_SESSIONS)
    table.replace_sessions(longer)
    table.replace_sessions(longer)
    assert rows(table) == Counter([(start, start + dt.timedelta(minutes=9), 1, 2)])


def test_append_table_stores_a_replayed_batch_once_and_a_new_run_again(spark):
    table = append_table(spark)
    data = spark.createDataFrame([(1, 2, 1.5, 9.0, HOUR), (1, 2, 1.5, 9.0, HOUR)],
                                 schemas.PROCESSED_EVENTS)
    table.write_batch(data, "run-a", 0)
    table.write_batch(data, "run-a", 0)
    assert table.read().count() == 2
    table.write_batch(data, "run-b", 0)
    assert table.read().count() == 4


def test_a_merge_rewrites_only_the_days_it_touches(spark):
    other_day = HOUR - dt.timedelta(days=1)
    table = result_table(spark, "zone_revenue_hourly", schemas.ZONE_REVENUE,
                         schemas.ZONE_REVENUE_KEY,
                         revenue(spark, [(other_day, 1, 1, 1.0), (HOUR, 1, 2, 2.0)]))
    folder = Path(table.location.removeprefix("file:"))

    def files(day):
        return sorted(p.name for p in (folder / f"_day={day}").glob("*.parquet"))

    before = files(other_day.date())
    table.merge(revenue(spark, [(HOUR, 1, 5, 5.0), (HOUR, 2, 1, 1.5)]))
    assert files(other_day.date()) == before
    assert rows(table) == Counter([(other_day, 1, 1, 1.0), (HOUR, 1, 5, 5.0), (HOUR, 2, 1, 1.5)])
