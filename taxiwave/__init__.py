"""Event-time trip analytics on Spark.

The package turns taxi trip files and topic dumps into windowed results with
DataFrames, Spark SQL and Structured Streaming:

* ``sources``   - trip tables, topic dumps, start positions and result tables.
* ``functions`` - column expressions: JSON codecs, time conversion, exact money.
* ``operators`` - generic DataFrame -> DataFrame building blocks (windows,
  sessions, arrival-order lateness, keyed merges, ranked reports).
* ``plans``     - the trip jobs and reports, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - the same transforms run as Structured Streaming queries with
  checkpoints and keyed sinks.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
