"""Windowed aggregation with a per-record watermark, one micro-batch at a time.

Spark's own watermark moves between micro-batches, so it drops fewer late
events than a watermark that moves with every record. This processor keeps
the per-record rule exactly while still running as a Structured Streaming
query: it is the ``foreachBatch`` function of the query.

State lives in the job's state folder (under the shared working folder):

* ``progress`` - one row per applied micro-batch: state version, the run and
  batch it came from, and the largest settled event time;
* ``windows/v=N`` - the open windows (or sessions) after version ``N``;
* ``pending/v=N`` - records read but not yet settled (see below);
* ``frontier/v=N`` - per topic partition, the latest arrival time read.

A record's ``m`` (the largest event time among earlier arrivals) is final
only once no earlier arrival can still come. Arrival times grow with the
offset inside a topic partition, so every future record of a partition
arrives at or after the latest time already read from it. Records that
arrived before the slowest partition's latest time are *settled*: each
batch settles them in arrival order on top of the carried maximum, drops
the late ones and folds the rest into the open windows. Newer records wait
in ``pending``; there are few of them, as many as the partitions' lag
behind each other. This keeps the result independent of how the topic is
cut into micro-batches, and of stops and restarts at any offsets. When the
input is known to be complete, :meth:`PerRecordWindows.settle_all` settles
the rest.

Windows are written once the settled maximum minus the delay passes their
end. A batch Spark replays after a failure is recognised by its run and
batch id and skipped; a batch that failed half-way is recomputed from the
same previous version, and every sink write replaces rows by key, so
replays leave the same tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import money
from ..operators import lateness, merge, sessions
from ..sources.result_tables import KeyedTable
from ..sources.tables import read_if_present


@dataclass
class WindowJobSpec:
    """What a windowed job computes.

    ``size_seconds`` is the tumbling window size, or the gap of a session
    job. ``count_name`` names the record count; ``amount`` (optional) is
    summed exactly into ``amount_name``. ``emit`` is ``closed`` (write a
    window once the watermark passes its end) or ``updates`` (write every
    changed window, for corrections within ``allowed_lateness_seconds``).
    With ``complete`` no record is dropped and every changed window or
    session is written: the complete answer, kept current as data arrives.
    Only jobs on Spark's own state can be complete.
    """

    size_seconds: int
    keys: tuple[str, ...] = ("PULocationID",)
    session: bool = False
    count_name: str | None = "num_trips"
    amount: str | None = None
    amount_name: str | None = None
    delay_seconds: float = 5
    allowed_lateness_seconds: float = 0
    emit: str = "closed"
    complete: bool = False
    key_types: dict[str, T.DataType] = field(default_factory=lambda: {"PULocationID": T.IntegerType()})


# One row per applied micro-batch; ``records`` is the running total read.
# The row sits in ``progress/version=N``, so ``version`` comes from the folder.
PROGRESS = T.StructType([T.StructField("run_id", T.StringType()),
                         T.StructField("batch_id", T.LongType()),
                         T.StructField("max_us", T.LongType()),
                         T.StructField("records", T.LongType()),
                         T.StructField("version", T.LongType())])

FRONTIER = T.StructType([T.StructField("topic", T.StringType()),
                         T.StructField("partition", T.IntegerType()),
                         T.StructField("last_us", T.LongType())])


def _us(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


class PerRecordWindows:
    """The ``foreachBatch`` processor of a windowed job with a per-record watermark."""

    # State versions kept behind the newest: a batch that fails half-way is
    # recomputed from the version before it.
    RETAIN = 3

    def __init__(self, spark: SparkSession, spec: WindowJobSpec, state_dir: str, sink: KeyedTable):
        if spec.complete:
            raise ValueError("a job that drops nothing needs no per-record watermark")
        self.spark, self.spec, self.sink = spark, spec, sink
        self.state_dir = state_dir.rstrip("/")
        self._written: set[int] = set()

    def _drop_old_versions(self, version: int) -> None:
        """Delete state versions this processor wrote that are no longer needed,
        so a long-running job keeps a bounded state folder."""
        old = [v for v in self._written if v <= version - self.RETAIN]
        if not old:
            return
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for v in old:
            for folder in (f"windows/v={v}", f"pending/v={v}", f"frontier/v={v}",
                           f"progress/version={v}"):
                path = jvm.org.apache.hadoop.fs.Path(f"{self.state_dir}/{folder}")
                path.getFileSystem(conf).delete(path, True)
            self._written.discard(v)

    # -- state --------------------------------------------------------------
    def _progress(self) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.state_dir}/progress", PROGRESS)

    def _progress_rows(self) -> list:
        """The recent applied batches, one small row each, oldest first.

        Old rows are removed with old state versions, so this stays a few rows.
        """
        p = self._progress()
        return [] if p is None else sorted(p.collect(), key=lambda r: r["version"])

    def _last(self):
        rows = self._progress_rows()
        return rows[-1] if rows else None

    def applied(self, run_id: str, batch_id: int, rows: list | None = None) -> bool:
        rows = self._progress_rows() if rows is None else rows
        return any(r["run_id"] == run_id and r["batch_id"] == batch_id for r in rows)

    def _windows(self, version: int | None) -> DataFrame | None:
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.state_dir}/windows/v={version}")

    def _commit(self, version: int, run_id: str, batch_id: int, max_us: int | None,
                records_read: int | None, last=None) -> None:
        total = (0 if last is None else last["records"] or 0) + (records_read or 0)
        row = self.spark.createDataFrame([(run_id, batch_id, max_us, total)],
                                         T.StructType(PROGRESS.fields[:-1]))
        row.coalesce(1).write.mode("overwrite").parquet(
            f"{self.state_dir}/progress/version={version}")

    def records_read(self) -> int:
        """Records read over all applied micro-batches (a running total)."""
        last = self._last()
        return 0 if last is None else (last["records"] or 0)

    def max_event_us(self) -> int | None:
        """The largest event time applied so far, in epoch microseconds."""
        last = self._last()
        return None if last is None else last["max_us"]

    # -- processing ---------------------------------------------------------
    def _read_version(self, part: str, version: int | None) -> DataFrame | None:
        if version is None:
            return None
        return read_if_present(self.spark, f"{self.state_dir}/{part}/v={version}")

    def _record_columns(self) -> list[str]:
        cols = ["topic", "partition", "offset", "timestamp", "event_ts", *self.spec.keys]
        if self.spec.amount:
            cols.append(self.spec.amount)
        return cols

    def process(self, records: DataFrame, run_id: str, batch_id: int,
                records_read: int | None = None, partitions: set[tuple[str, int]] | None = None,
                settle_all: bool = False) -> None:
        """Apply one micro-batch of decoded records carrying ``event_ts``.

        ``partitions`` holds the topic's ``(topic, partition)`` pairs; until
        every one of them has been read from, nothing settles. Without it,
        the partitions read so far are taken as all of them. With
        ``settle_all`` the input is complete and every record settles.
        """
        progress = self._progress_rows()
        if self.applied(run_id, batch_id, progress):
            return
        last = progress[-1] if progress else None
        prev_version = None if last is None else last["version"]
        version = 0 if last is None else last["version"] + 1
        prev_max = None if last is None else last["max_us"]
        prev = self._windows(prev_version)

        # Decoded once for the arrival times, the settled records and the waiting ones.
        fresh = records.where(F.col("event_ts").isNotNull()).select(*self._record_columns()).persist()
        pending = self._read_version("pending", prev_version)
        candidates = fresh if pending is None else pending.unionByName(fresh)

        # The latest arrival time read from each partition: one row per topic
        # partition, small enough to bring to the driver.
        arrival_us = F.unix_micros(F.col("timestamp"))
        seen = fresh.groupBy("topic", "partition").agg(F.max(arrival_us).alias("last_us"))
        old_frontier = self._read_version("frontier", prev_version)
        frontier_rows = ((seen if old_frontier is None else old_frontier.unionByName(seen))
                         .groupBy("topic", "partition").agg(F.max("last_us").alias("last_us"))
                         .collect())
        frontier = {(r["topic"], r["partition"]): r["last_us"] for r in frontier_rows}
        if settle_all:
            settle_before = None
        else:
            known = set(frontier) if partitions is None else partitions
            # A partition not read from yet may still deliver anything.
            unread = any(frontier.get(k) is None for k in known)
            settle_before = -(2 ** 62) if unread or not known else min(frontier[k] for k in known)
        if settle_before is None:
            settled, waiting = candidates, candidates.limit(0)
        else:
            settled = candidates.where(arrival_us < F.lit(settle_before))
            waiting = candidates.where(arrival_us >= F.lit(settle_before))
        # Settled once: the range cut samples it and then reads it again.
        with_m = lateness.with_max_before(settled.checkpoint(eager=True), "event_ts")
        batch_max = with_m.agg(F.max(F.unix_micros(F.col("event_ts").cast("timestamp")))).first()[0]
        new_max = max([v for v in (prev_max, batch_max) if v is not None], default=None)
        m_us = F.greatest(F.unix_micros(F.col("m").cast("timestamp")),
                          F.lit(prev_max).cast(T.LongType()))
        t_us = F.unix_micros(F.col("event_ts").cast("timestamp"))
        spec = self.spec
        size_us = _us(spec.size_seconds)
        hold_us = _us(spec.delay_seconds + spec.allowed_lateness_seconds)
        if spec.session:
            dropped = m_us.isNotNull() & (t_us + F.lit(size_us) <= m_us - F.lit(_us(spec.delay_seconds)))
        else:
            end_us = t_us - F.pmod(t_us, F.lit(size_us)) + F.lit(size_us)
            dropped = m_us.isNotNull() & (end_us <= m_us - F.lit(hold_us))
        kept = with_m.where(~dropped)

        if spec.session:
            self._fold_sessions(kept, prev, new_max, version)
        else:
            self._fold_windows(kept, prev, new_max, version)
        waiting.write.mode("overwrite").parquet(f"{self.state_dir}/pending/v={version}")
        fresh.unpersist()
        (self.spark.createDataFrame(frontier_rows, FRONTIER).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.state_dir}/frontier/v={version}"))
        self._commit(version, run_id, batch_id, new_max, records_read, last)
        self._written.add(version)
        self._drop_old_versions(version)

    def settle_all(self, run_id: str) -> None:
        """Settle every pending record: the input is complete.

        More input may still follow in a later run of the same job, so each
        settling is a batch of its own, numbered downwards from ``-1``.
        """
        last = self._last()
        pending = self._read_version("pending", None if last is None else last["version"])
        if pending is None or pending.isEmpty():
            return
        self.process(pending.limit(0), run_id, -1 - last["version"], 0, settle_all=True)

    # -- tumbling windows ---------------------------------------------------
    def _window_aggs(self) -> list[Column]:
        aggs = [F.count(F.lit(1)).alias("_n")]
        if self.spec.amount:
            aggs.append(money.exact_total(F.col(self.spec.amount)).alias("_c"))
        return aggs

    def _fold_windows(self, kept: DataFrame, prev: DataFrame | None, new_max: int | None,
                      version: int) -> None:
        spec = self.spec
        size_us = _us(spec.size_seconds)
        t_us = F.unix_micros(F.col("event_ts").cast("timestamp"))
        keys = list(spec.keys)
        batch = (kept.groupBy((t_us - F.pmod(t_us, F.lit(size_us))).alias("_w"), *keys)
                 .agg(*self._window_aggs()))
        sums = [F.sum("_n").alias("_n")] + ([money.total(F.col("_c")).alias("_c")] if spec.amount else [])
        both = batch if prev is None else prev.unionByName(batch)
        open_ = both.groupBy("_w", *keys).agg(*sums).checkpoint(eager=True)

        closed_at = None if new_max is None else new_max - _us(spec.delay_seconds)
        retire_at = None if new_max is None else new_max - _us(
            spec.delay_seconds + spec.allowed_lateness_seconds)
        end = F.col("_w") + F.lit(size_us)
        if spec.emit == "updates":
            changed = batch.select(F.col("_w").alias("_changed"), *[F.col(k).alias(f"_changed_{k}") for k in keys])
            on = F.col("_w") == F.col("_changed")
            for k in keys:
                on = on & F.col(k).eqNullSafe(F.col(f"_changed_{k}"))
            out = open_.join(changed, on, "left_semi")
        else:
            out = open_.where(end <= F.lit(closed_at)) if closed_at is not None else open_.limit(0)
        self.sink.merge(self._result(out))
        keep = open_.where(end > F.lit(retire_at)) if retire_at is not None else open_
        keep.write.mode("overwrite").parquet(f"{self.state_dir}/windows/v={version}")

    def _result(self, windows: DataFrame) -> DataFrame:
        spec = self.spec
        cols = [F.timestamp_micros("_w").cast(T.TimestampNTZType()).alias("window_start")]
        cols += [F.col(k).cast(spec.key_types.get(k, T.IntegerType())).alias(k) for k in spec.keys]
        if spec.count_name:
            cols.append(F.col("_n").cast(T.LongType()).alias(spec.count_name))
        if spec.amount:
            cols.append(F.col("_c").cast("double").alias(spec.amount_name))
        return windows.select(*cols)

    # -- sessions -----------------------------------------------------------
    def _fold_sessions(self, kept: DataFrame, prev: DataFrame | None, new_max: int | None,
                       version: int) -> None:
        spec = self.spec
        keys = list(spec.keys)
        gap_us = _us(spec.size_seconds)
        fresh = sessions.local_segments(kept, "event_ts", keys, spec.size_seconds)
        both = fresh if prev is None else prev.unionByName(fresh)
        merged = sessions.stitch(both, keys, spec.size_seconds).checkpoint(eager=True)

        closed_at = None if new_max is None else new_max - _us(spec.delay_seconds)
        if closed_at is not None:
            done = merged.where(F.col("_e") + F.lit(gap_us) <= F.lit(closed_at))
        else:
            done = merged.limit(0)
        touched = sessions.as_sessions(merged, keys, spec.size_seconds, spec.count_name)
        closed = sessions.as_sessions(done, keys, spec.size_seconds, spec.count_name)
        zone = keys[0]

        def combine(stored: DataFrame, staged: DataFrame) -> DataFrame:
            # Stored rows that any open or just-closed session overlaps are
            # earlier versions of it; they are replaced by the closed ones.
            gone = merge.overlapping(stored, touched, zone).alias("g")
            s = stored.alias("s")
            on = (s["window_start"] == gone["window_start"]) & (s["window_end"] == gone["window_end"]) \
                & s[zone].eqNullSafe(gone[zone])
            return merge.upsert(s.join(gone, on, "left_anti"), staged, self.sink.key)

        # A late record can reopen a written session when no other one closes.
        self.sink.merge(closed.select(*[f.name for f in self.sink.schema.fields]), combine, always=True)
        # A session that ended more than a gap before the watermark can no
        # longer be extended by a record that is still accepted.
        keep = (merged.where(F.col("_e") + F.lit(2 * gap_us) > F.lit(closed_at))
                if closed_at is not None else merged)
        keep.write.mode("overwrite").parquet(f"{self.state_dir}/windows/v={version}")


def partition_keys(partitions: DataFrame) -> set[tuple[str, int]]:
    """The ``(topic, partition)`` pairs of a table: one per topic partition."""
    return {(r["topic"], r["partition"]) for r in partitions.select("topic", "partition").distinct().collect()}


def new_run_id() -> str:
    """An id for one run of a streaming query (one checkpoint)."""
    return uuid.uuid4().hex[:16]
