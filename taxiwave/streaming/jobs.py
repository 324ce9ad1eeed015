"""The trip jobs as Structured Streaming queries.

Two families:

* ``start_spark_window_job`` is the job as Spark runs it natively:
  ``withWatermark`` on the event time, ``window`` or ``session_window``, and
  an append (closed windows) or update (corrections) output. Spark's
  watermark advances between micro-batches, so it may keep a few more late
  records than a per-record watermark would.
* ``run_per_record_job`` runs the same aggregation with the per-record
  watermark rule through :class:`PerRecordWindows` inside ``foreachBatch``.

Both write through ``foreachBatch`` into keyed result tables, replacing
rows by key. Each query has its own checkpoint, so several jobs can read one
topic with independent progress, and a restarted query resumes from its
checkpoint, not from its start position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import money
from ..sources.jdbc import DatabaseTable
from ..sources.result_tables import AppendTable, KeyedTable
from .per_record import PerRecordWindows, WindowJobSpec, partition_keys


def run_id_for(checkpoint: str) -> str:
    """A stable id for the run that owns ``checkpoint``: a restart of the same
    checkpoint keeps it, a fresh checkpoint gets a new one."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:16]


def _start(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_per_record_job(spark: SparkSession, stream: DataFrame,
                       decode: Callable[[DataFrame], DataFrame], spec: WindowJobSpec,
                       sink: KeyedTable, state_dir: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = "10 seconds",
                       partitions: DataFrame | None = None, settle_at_end: bool = False,
                       count_read: bool = False,
                       quarantine: Callable[[DataFrame], DataFrame] | None = None,
                       rejects: AppendTable | None = None) -> PerRecordWindows:
    """Run a windowed job with the per-record watermark rule.

    ``decode`` turns a micro-batch of topic rows into records carrying
    ``event_ts`` and the spec's keys and amount. ``partitions`` lists the
    topic's ``topic, partition`` pairs (see :meth:`PerRecordWindows.process`).
    With ``available_now`` the call returns once everything available has
    been processed; ``settle_at_end`` then declares the input complete, as
    for a replay of a whole topic. With ``count_read`` every micro-batch also
    records how many distinct topic records it read. ``quarantine(batch)``
    gives the records a batch leaves out, which are written to ``rejects``
    under the batch's id, so a replayed batch replaces its own rejects.
    """
    proc = PerRecordWindows(spark, spec, state_dir, sink)
    run_id = run_id_for(checkpoint)
    # Listed once per run, not in every micro-batch.
    known = None if partitions is None else partition_keys(partitions)

    def each(batch: DataFrame, batch_id: int) -> None:
        if proc.applied(run_id, batch_id):
            # The stream's own state still has to advance past a batch given again.
            batch.write.format("noop").mode("overwrite").save()
            return
        # The batch feeds the rejects, the count and the windows: read it once.
        batch = batch.persist()
        try:
            read = batch.select("topic", "partition", "offset").distinct().count() if count_read else None
            if rejects is not None and quarantine is not None:
                rejects.write_batch(quarantine(batch), run_id, batch_id)
            proc.process(decode(batch), run_id, batch_id, read, partitions=known)
        finally:
            batch.unpersist()

    q = _start(stream, each, checkpoint, available_now, processing_time)
    if available_now:
        q.awaitTermination()
        if settle_at_end:
            proc.settle_all(run_id)
    return proc


def start_spark_window_job(stream: DataFrame, decode: Callable[[DataFrame], DataFrame],
                           spec: WindowJobSpec, sink: KeyedTable | DatabaseTable, checkpoint: str,
                           available_now: bool = True,
                           processing_time: str | None = "10 seconds") -> StreamingQuery:
    """The windowed job with Spark's own watermark and window operators.

    ``emit='closed'`` uses append mode (a window is written once the
    watermark passes its end); ``emit='updates'`` uses update mode with the
    watermark held back by the allowed lateness, so late records correct
    totals already written. With ``complete`` there is no watermark and no
    record is dropped: each batch upserts the windows it changed. Spark has no
    update mode for sessions, so a complete session job replaces its table.
    """
    records = decode(stream).withColumn("_t", F.col("event_ts").cast("timestamp"))
    if not spec.complete:
        delay = spec.delay_seconds + (spec.allowed_lateness_seconds if spec.emit == "updates" else 0)
        records = records.withWatermark("_t", f"{int(round(delay * 1000))} milliseconds")
    if spec.session:
        group = F.session_window("_t", f"{spec.size_seconds} seconds")
    else:
        group = F.window("_t", f"{spec.size_seconds} seconds")
    aggs = [F.count(F.lit(1)).alias(spec.count_name or "_n")]
    if spec.amount:
        aggs.append(money.exact_total(F.col(spec.amount)).alias("_c"))
    agg = records.groupBy(group.alias("w"), *spec.keys).agg(*aggs)
    cols = [F.col("w.start").cast("timestamp_ntz").alias("window_start")]
    if spec.session:
        cols.append(F.col("w.end").cast("timestamp_ntz").alias("window_end"))
    cols += [F.col(k) for k in spec.keys]
    if spec.count_name:
        cols.append(F.col(spec.count_name))
    if spec.amount:
        cols.append(F.col("_c").cast("double").alias(spec.amount_name))
    out = agg.select(*cols)

    def each(batch: DataFrame, batch_id: int) -> None:
        if spec.session and spec.complete:
            sink.overwrite(batch)
        elif spec.session:
            sink.replace_sessions(batch)
        else:
            sink.merge(batch)

    if spec.complete:
        mode = "complete" if spec.session else "update"
    else:
        mode = "update" if spec.emit == "updates" else "append"
    writer = (out.writeStream.outputMode(mode).foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def distinct_records_read(query: StreamingQuery) -> int:
    """Records a query has read over all its runs, each once.

    That is what the query's own state for leaving out repeated copies holds.
    """
    held = [operator["numRowsTotal"] for progress in query.recentProgress for operator in progress["stateOperators"]
            if operator["operatorName"] == "dedupe"]
    return max(held, default=0)


def run_append_job(spark: SparkSession, stream: DataFrame,
                   rows: Callable[[DataFrame], DataFrame], table: AppendTable, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = "10 seconds",
                   quarantine: Callable[[DataFrame], DataFrame] | None = None,
                   rejects: AppendTable | None = None) -> str:
    """Append ``rows(batch)`` of every micro-batch to ``table``, once per batch.

    ``quarantine(batch)`` rows, when given, go to ``rejects`` the same way.
    Returns the run id under which the rows were written.
    """
    run_id = run_id_for(checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        if rejects is None or quarantine is None:
            table.write_batch(rows(batch), run_id, batch_id)
            return
        batch = batch.persist()
        try:
            rejects.write_batch(quarantine(batch), run_id, batch_id)
            table.write_batch(rows(batch), run_id, batch_id)
        finally:
            batch.unpersist()

    q = _start(stream, each, checkpoint, available_now, processing_time)
    if available_now:
        q.awaitTermination()
    return run_id


def start_preview(stream: DataFrame, lines: Callable[[DataFrame], DataFrame], n: int,
                  query_name: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Show the first ``n`` rows of ``lines(stream)`` and stop.

    ``limit`` on a stream in append mode keeps a running count in the state
    store, so the query emits ``n`` rows in arrival order across micro-batches
    and nothing after. The rows land in the in-memory table ``query_name``.
    """
    return (lines(stream).limit(n).writeStream.format("memory").queryName(query_name)
            .outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(availableNow=available_now).start())
