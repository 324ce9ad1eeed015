"""Intermediate tables in the shared working folder.

Iterative operators cut their lineage by writing a step as Parquet under
``spark.checkpoint.dir`` and reading it back, so a lost executor costs one
step and no task depends on another machine's disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_dir


def unused_name(df: DataFrame) -> str:
    """A name that no column of ``df`` has."""
    return "x" * (1 + max(map(len, df.columns)))


class Staging:
    """Folders written by one run of an operator."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = fresh_dir(spark, name)
        self._written: dict[str, str] = {}
        self._count = 0

    def path(self, name: str) -> str:
        """A new folder name of this run."""
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Compute ``df`` once into the shared folder and read it back."""
        path = self.path(name)
        df.write.parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete the latest step written as ``name``; nothing may read it any more."""
        path = self._written.pop(name, None)
        if path:
            jvm = self.spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            fs = target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            fs.delete(target, True)
