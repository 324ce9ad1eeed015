"""Settings that jobs apply to the session they run in."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from taxiwave.session import BATCH_ROWS, prepare


def test_python_gets_small_batches_unless_the_session_says_otherwise(spark):
    @F.pandas_udf("long")
    def rows_at_once(ids: pd.Series) -> pd.Series:
        return pd.Series([len(ids)] * len(ids))

    def largest(session):
        return session.range(0, 6000, 1, 1).select(rows_at_once("id").alias("n")).agg(F.max("n")).first()[0]

    assert largest(prepare(spark.newSession())) == 1000
    own = spark.newSession()
    own.conf.set(BATCH_ROWS, "3000")
    assert largest(prepare(own)) == 3000
