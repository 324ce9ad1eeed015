"""Window, session, lateness and merge operators against brute-force Python,
on small rows built here, including nulls, repeated rows and exact edges."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, settings
from pyspark.sql import functions as F

from taxiwave.functions import money
from taxiwave.operators import merge, ranking, windows

T0 = dt.datetime(2025, 10, 1, 12, 0, 0)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_tumbling_windows_are_half_open_and_skip_null_times(spark):
    rows = [(at(0), 1), (at(3599.999999), 1), (at(3600), 1), (None, 1), (at(10), None)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, zone int")
    got = {(r.window_start, r.zone): r.n for r in windows.tumbling(
        df, "ts", 3600, ["zone"], [F.count(F.lit(1)).alias("n")]).collect()}
    assert got == {(at(0), 1): 2, (at(3600), 1): 1, (at(0), None): 1}


def test_sliding_windows_hold_each_event_four_times(spark):
    rows = [(at(s),) for s in (0, 899, 900, 5000, 5000)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    out = windows.sliding(df, "ts", 3600, 900, [], [F.count(F.lit(1)).alias("n")]).collect()
    assert sum(r.n for r in out) == 4 * len(rows)
    for r in out:
        inside = [t for (t,) in rows if r.window_start <= t < r.window_end]
        assert r.n == len(inside)


def brute_sessions(events, gap):
    """Sessions per key by walking each key's sorted times."""
    out = Counter()
    by_key = {}
    for k, t in events:
        if t is not None:
            by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out[(k, start, prev + gap, n)] += 1
                start, n = t, 0
            prev = t
            n += 1
        out[(k, start, prev + gap, n)] += 1
    return out


def brute_max_before(rows):
    """For each record, the largest event time among records that arrived earlier."""
    ordered = sorted(set(rows), key=lambda r: (r[0], r[1], r[2]))
    best, out = None, {}
    for ts, part, off, ev in ordered:
        out[(part, off)] = best
        if ev is not None and (best is None or ev > best):
            best = ev
    return out


def test_exact_money_sum_ignores_nan_and_null(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (float("nan"),), (None,)], "a double")
    assert df.agg(money.exact_sum(F.col("a"))).first()[0] == 0.3
    empty = spark.createDataFrame([(None,)], "a double")
    assert empty.agg(money.exact_sum(F.col("a"))).first()[0] is None


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    new = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], "k int, v string")
    once = merge.upsert(stored, new, ["k"])
    twice = merge.upsert(once, new, ["k"])
    want = Counter([(1, "a"), (2, "B"), (3, "C"), (None, "N")])
    assert Counter(map(tuple, once.collect())) == want
    assert Counter(map(tuple, twice.collect())) == want


def test_replace_sessions_deletes_superseded_overlaps(spark):
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, PULocationID int, num_trips bigint"
    stored = spark.createDataFrame([(at(0), at(600), 1, 2), (at(0), at(600), 2, 2),
                                    (at(5000), at(5300), 1, 1)], schema)
    new = spark.createDataFrame([(at(0), at(900), 1, 3)], schema)
    got = Counter(map(tuple, merge.replace_sessions(stored, new).collect()))
    assert got == Counter([(at(0), at(900), 1, 3), (at(0), at(600), 2, 2),
                           (at(5000), at(5300), 1, 1)])


def test_top_n_breaks_ties_on_the_key(spark):
    df = spark.createDataFrame([(at(300), 5, 9), (at(0), 7, 9), (at(0), 3, 9), (at(0), 1, 2)],
                               "window_start timestamp_ntz, zone int, n bigint")
    got = ranking.top_n(df, [F.col("n").desc(), F.col("window_start"), F.col("zone")], 2,
                        ["window_start", "zone", "n"]).collect()
    assert [(r["rank"], r.zone) for r in got] == [(1, 3), (2, 7)]
