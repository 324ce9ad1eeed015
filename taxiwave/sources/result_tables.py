"""Result tables: keyed tables kept current by merges, and append tables.

Tables live in the session catalog as Parquet tables at a given location,
so any Spark job can read them by name or by path.

* A keyed table is created if absent with its declared schema, and its key
  is recorded as a table property. A merge stages the incoming rows, builds
  the merged rows from the stored rows and the staged ones, writes them to a
  staging folder and replaces the table's contents with ``INSERT OVERWRITE``.
  Values are replaced by key, never added to, so a retried merge is
  harmless. A table partitioned by the day of a time column rewrites only
  the days the incoming rows touch, so a micro-batch costs what it changes,
  not the size of the table.
* An append table keeps every row written, duplicates included. It is
  partitioned by the writing run and micro-batch; writing a batch overwrites
  only that batch's partition, so a batch written twice after a restart is
  stored once, while a fresh run (a new run id) appends again.

With a lakehouse format on the classpath, the same merges become one
``MERGE INTO``; the DataFrame logic in :mod:`taxiwave.operators.merge` is
what such a statement would compute.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import merge as merge_ops


OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    """Run an ``INSERT OVERWRITE`` with ``mode`` (``static`` replaces the whole
    table, ``dynamic`` only the partitions written), then restore the setting.

    ``insertInto`` takes the mode from the session, not from writer options.
    """
    before = spark.conf.get(OVERWRITE_MODE, None)
    spark.conf.set(OVERWRITE_MODE, mode)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OVERWRITE_MODE)
        else:
            spark.conf.set(OVERWRITE_MODE, before)


def _exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _delete(spark: SparkSession, location: str) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


DAY = "_day"


class KeyedTable:
    """A result table whose rows are identified by ``key``.

    With ``day_of``, the table is partitioned by the day of that time column
    (which must belong to the key), and merges rewrite only touched days.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, schema: T.StructType,
                 key: tuple[str, ...], day_of: str | None = None):
        self.spark, self.name, self.location = spark, name, location.rstrip("/")
        self.schema, self.key, self.day_of = schema, tuple(key), day_of
        if day_of is not None and day_of not in self.key:
            raise ValueError("the partitioning column must belong to the key")

    # -- lifecycle --------------------------------------------------------
    def create_if_absent(self) -> KeyedTable:
        """Create the table (or register existing files) with its schema and key."""
        columns = _ddl(self.schema)
        partitioned = ""
        if self.day_of is not None:
            columns += f", `{DAY}` date"
            partitioned = f"PARTITIONED BY (`{DAY}`) "
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote(self.name)} ({columns}) USING parquet "
            f"{partitioned}LOCATION '{self.location}' "
            f"TBLPROPERTIES ('primary_key' = '{','.join(self.key)}')")
        if self.day_of is not None and _exists(self.spark, self.location):
            # Days written by earlier runs at this location.
            self.spark.sql(f"ALTER TABLE {_quote(self.name)} RECOVER PARTITIONS")
        return self

    def _stored(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read(self) -> DataFrame:
        """The current rows, with the declared column types."""
        return self._stored().select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def _with_day(self, rows: DataFrame) -> DataFrame:
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.day_of is None:
            return typed
        return typed.withColumn(DAY, F.to_date(F.col(self.day_of)))

    def truncate(self) -> None:
        """Remove every row; the table, its key and its column types stay.

        ``TRUNCATE TABLE`` is refused for tables at an explicit location, so
        the table is overwritten with no rows, which leaves the same result.
        """
        self._replace_contents(self.spark.createDataFrame([], self.schema))

    # -- writes -----------------------------------------------------------
    @contextmanager
    def _staged(self, rows: DataFrame, tag: str):
        """``rows`` computed once into a staging folder, deleted after use.

        If the write that uses them fails, the folder stays: it then holds
        the rows that the table was to have.
        """
        path = f"{self.location}_staging/{tag}-{uuid.uuid4().hex[:12]}"
        staged = self._with_day(rows)
        staged.write.mode("errorifexists").parquet(path)
        yield self.spark.read.schema(staged.schema).parquet(path)
        _delete(self.spark, path)

    def _replace_contents(self, table: DataFrame, only_touched_days: bool = False) -> None:
        """Overwrite the table with ``table``; with ``only_touched_days`` only
        the day partitions that ``table`` holds are replaced."""
        mode = "dynamic" if only_touched_days and self.day_of is not None else "static"
        with self._staged(table, "merged") as staged, _overwrite_mode(staged.sparkSession, mode):
            staged.write.insertInto(self.name, overwrite=True)
        self.spark.catalog.refreshTable(self.name)

    def merge(self, new_rows: DataFrame,
              combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
              always: bool = False) -> None:
        """Merge ``new_rows`` into the table in one step.

        ``combine(stored, staged)`` builds the table after the merge; by
        default staged rows replace stored rows with the same key. On a table
        partitioned by day, the default merge reads and rewrites only the
        days of the staged rows. Without new rows nothing happens, unless
        ``always`` says that ``combine`` may still remove stored rows.
        """
        with self._staged(new_rows, "new") as staged:
            if always or not staged.isEmpty():
                self._merge_staged(staged, combine)

    def _merge_staged(self, staged: DataFrame,
                      combine: Callable[[DataFrame, DataFrame], DataFrame] | None) -> None:
        stored = self._stored().select(*staged.columns)
        if combine is not None or self.day_of is None:
            plain = [c for c in staged.columns if c != DAY]
            merged = (combine(stored.select(*plain), staged.select(*plain)) if combine
                      else merge_ops.upsert(stored.select(*plain), staged.select(*plain), self.key))
            self._replace_contents(merged)
            return
        touched = staged.select(DAY).distinct()
        in_touched = stored.join(touched, DAY, "left_semi")
        merged = merge_ops.upsert(in_touched, staged, self.key)
        self._replace_contents(merged, only_touched_days=True)

    def replace_sessions(self, new_sessions: DataFrame) -> None:
        """Delete stored sessions the new ones supersede, then insert the new ones,
        as one change of the table."""
        self.merge(new_sessions, lambda stored, staged: merge_ops.replace_sessions(
            stored, staged, self.key))

    def overwrite(self, rows: DataFrame) -> None:
        """Replace every row with ``rows``."""
        self._replace_contents(rows)


class AppendTable:
    """A keyless table that keeps duplicates; each micro-batch is written once."""

    RUN, BATCH = "_run", "_batch"

    def __init__(self, spark: SparkSession, name: str, location: str, schema: T.StructType):
        self.spark, self.name, self.location = spark, name, location.rstrip("/")
        self.schema = schema

    def create_if_absent(self) -> AppendTable:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote(self.name)} "
            f"({_ddl(self.schema)}, `{self.RUN}` string, `{self.BATCH}` bigint) USING parquet "
            f"PARTITIONED BY (`{self.RUN}`, `{self.BATCH}`) LOCATION '{self.location}'")
        return self

    def recover(self) -> AppendTable:
        """Register batches that runs of another session wrote at the location."""
        self.spark.sql(f"ALTER TABLE {_quote(self.name)} RECOVER PARTITIONS")
        return self

    def write_batch(self, rows: DataFrame, run_id: str, batch_id: int) -> None:
        """Write one micro-batch; writing the same ``(run_id, batch_id)`` again
        replaces it instead of adding a second copy."""
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
                          F.lit(run_id).alias(self.RUN),
                          F.lit(int(batch_id)).cast("bigint").alias(self.BATCH))
        # Dynamic partition overwrite replaces only this batch's partition. A
        # micro-batch runs on the stream's own session, so set it there.
        with _overwrite_mode(out.sparkSession, "dynamic"):
            out.write.insertInto(self.name, overwrite=True)

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*[f.name for f in self.schema.fields])

    def batches(self) -> DataFrame:
        """``(run, batch, rows)`` written so far."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).groupBy(self.RUN, self.BATCH).count()
