"""Keeping the stored result tables current: upserts, merges, reloads, backfills.

Each function copies the stored table of ``data_dir`` into a keyed result
table under the session's working folder, applies the change through
:mod:`taxiwave.sources.result_tables` and returns the table afterwards.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import fresh_dir, work_dir
from ..sources import topics
from ..sources.result_tables import AppendTable, KeyedTable
from ..sources.tables import read_table
from . import files, green, rides

log = logging.getLogger(__name__)


def result_table(spark: SparkSession, name: str, schema, key, seed: DataFrame | None = None,
                 location: str | None = None) -> KeyedTable:
    """A keyed result table under the working folder, created if absent and
    filled with ``seed`` when given.

    Tables of fixed windows are partitioned by the day of ``window_start``,
    so a merge rewrites only the days it touches. Session tables stay whole:
    a new session may supersede stored sessions that began on earlier days.
    """
    tag = uuid.uuid4().hex[:10]
    day_of = "window_start" if "window_start" in key and "window_end" not in key else None
    table = KeyedTable(spark, f"{name}_{tag}", location or f"{work_dir(spark)}/tables/{name}-{tag}",
                       schema, key, day_of=day_of).create_if_absent()
    if seed is not None:
        table.overwrite(seed)
    return table


def append_table(spark: SparkSession, name: str = "processed_events",
                 schema: T.StructType = schemas.PROCESSED_EVENTS) -> AppendTable:
    """An append table under the working folder, created if absent."""
    tag = uuid.uuid4().hex[:10]
    return AppendTable(spark, f"{name}_{tag}", fresh_dir(spark, name), schema).create_if_absent()


def rejects_table(spark: SparkSession, job: str) -> AppendTable:
    """The append table a job writes the records it leaves out to."""
    return append_table(spark, f"{job}_rejects", schemas.REJECTS)


def write_once(table: AppendTable, rows: DataFrame) -> int:
    """Append ``rows`` as one batch of a fresh run; return how many were written.

    The count is observed while writing, not by a second pass.
    """
    from pyspark.sql import Observation

    written = Observation("written")
    table.write_batch(rows.observe(written, F.count(F.lit(1)).alias("n")), uuid.uuid4().hex[:16], 0)
    return int(written.get["n"])


def hourly_zone_revenue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of the flagship result: undecodable or untimed ride records go
    to the rejects table, and the complete hourly zone revenue is upserted
    into a keyed zone_revenue_hourly table, which is returned."""
    write_once(rejects_table(spark, "zone_revenue_hourly"), rides.ride_rejects(spark, data_dir))
    table = result_table(spark, "zone_revenue_hourly", schemas.ZONE_REVENUE,
                         schemas.ZONE_REVENUE_KEY)
    table.merge(rides.hourly_zone_revenue(spark, data_dir))
    return table.read()


def yellow_hourly_zone_revenue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """History from the raw yellow file merged by key into a zone_revenue_hourly
    table, which is returned."""
    table = result_table(spark, "zone_revenue_hourly", schemas.ZONE_REVENUE,
                         schemas.ZONE_REVENUE_KEY)
    table.merge(files.yellow_hourly_zone_revenue(spark, data_dir))
    return table.read()


def strict_rejects_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride records a strict decoder rejects, written with their raw payload to a
    rejects table; returns each rejected record's partition, offset and reason."""
    table = rejects_table(spark, "ride_strict")
    write_once(table, rides.strict_reject_rows(spark, data_dir))
    return table.read().select("partition", "offset", "reason")


def strict_consumer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the rides topic with a strict ride decoder into a processed_events
    append table and report how many rows were inserted; returns the table."""
    table = append_table(spark)
    inserted = write_once(table, rides.ride_postgres_consumer(spark, data_dir))
    log.info("inserted %d rows into %s", inserted, table.name)
    return table.read()


def stored_zone_revenue(spark: SparkSession, data_dir: str) -> KeyedTable:
    return result_table(spark, "zone_revenue_hourly", schemas.ZONE_REVENUE,
                        schemas.ZONE_REVENUE_KEY, read_table(spark, data_dir, "zone_revenue_hourly"))


def zone_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hourly zone revenue after merging the freshly computed hours by key."""
    table = stored_zone_revenue(spark, data_dir)
    table.merge(rides.hourly_zone_revenue(spark, data_dir))
    return table.read()


def tips_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hourly tips after merging the freshly computed hours by hour;
    a new null total replaces a stored one."""
    table = result_table(spark, "tips_hourly", schemas.HOURLY_TIPS, schemas.HOURLY_TIPS_KEY,
                         read_table(spark, data_dir, "tips_hourly"))
    table.merge(green.green_hourly_tips(spark, data_dir))
    return table.read()


def zone_sessions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored zone sessions after deleting the sessions that recomputed ones
    supersede and inserting the recomputed ones, as one change."""
    table = result_table(spark, "zone_sessions_5m", schemas.ZONE_SESSIONS,
                         schemas.ZONE_SESSIONS_KEY, read_table(spark, data_dir, "zone_sessions_5m"))
    table.replace_sessions(green.green_zone_sessions(spark, data_dir))
    return table.read()


def zone_revenue_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the stored hourly zone revenue table and refill it from the whole topic."""
    table = stored_zone_revenue(spark, data_dir)
    table.truncate()
    table.merge(rides.hourly_zone_revenue(spark, data_dir))
    return table.read()


def _hour_floor_us(ts: Column) -> Column:
    us = F.unix_micros(ts.cast("timestamp"))
    return us - F.pmod(us, F.lit(3_600_000_000))


def widened_gap(gap_start: Column, gap_end: Column) -> tuple[Column, Column]:
    """``[gap_start, gap_end)`` widened to whole hours, as epoch microseconds."""
    end_us = F.unix_micros(gap_end.cast("timestamp"))
    end_floor = _hour_floor_us(gap_end)
    return _hour_floor_us(gap_start), F.when(end_us == end_floor, end_us).otherwise(
        end_floor + F.lit(3_600_000_000))


def hourly_zone_revenue_gap_backfill(spark: SparkSession, data_dir: str,
                                     gap_start: _dt.datetime | None = None,
                                     gap_end: _dt.datetime | None = None) -> DataFrame:
    """Fill a period the stream missed with a batch run merged into the stored table.

    The gap is widened to whole hours; only records whose event time lies in
    it are aggregated. Without explicit bounds, the gap runs from the end of
    the stored table's last hour to the last event time in the topic.
    """
    table = stored_zone_revenue(spark, data_dir)
    recs = rides.timed_rides(spark, data_dir, distinct=False)
    stored = read_table(spark, data_dir, "zone_revenue_hourly", ["window_start"])
    g0 = F.lit(gap_start) if gap_start is not None else stored.agg(
        F.max("window_start") + F.expr("INTERVAL 1 HOUR")).scalar()
    g1 = F.lit(gap_end) if gap_end is not None else recs.agg(
        F.max("event_ts").cast("timestamp_ntz")).scalar()
    lo, hi = widened_gap(g0, g1)
    event_us = F.unix_micros(F.col("event_ts"))
    in_gap = recs.where((event_us >= lo) & (event_us < hi))
    # Only the gap's records are shuffled to remove repeated copies.
    table.merge(rides.zone_revenue(topics.distinct_records(in_gap)))
    return table.read()
