"""Queries without reference SQL, checked by exact round trips and by
brute-force Python over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pandas as pd
import pytest

from taxiwave.plans import results, rides

from .conftest import data_root

FOLDERS = ["sf0.001", "odd"]
EPOCH = dt.datetime(1970, 1, 1)
RIDE_KEYS = {"PULocationID", "DOLocationID", "trip_distance", "total_amount",
             "tpep_pickup_datetime"}


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(data_root() / folder / f"{name}.parquet")


def missing(v) -> bool:
    return v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def wire_time(v):
    return None if missing(v) else pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S")


def number(v):
    return None if missing(v) else float(v)


def whole(v):
    return None if missing(v) else int(v)


def floor_millis(v) -> int:
    return pd.Timestamp(v).value // 1_000_000


def distinct_records(folder: str) -> pd.DataFrame:
    topic = table(folder, "ride_topic")
    return topic.drop_duplicates(["topic", "partition", "offset"])


def lenient_number(v, integral: bool):
    """A JSON number or quoted number; anything else is null."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        try:
            v = float(v)
        except ValueError:
            return None
    if not isinstance(v, (int, float)):
        return None
    if integral:
        return int(v) if float(v).is_integer() else None
    return float(v)


def strict_payload(raw):
    if raw is None:
        return None
    try:
        msg = json.loads(bytes(raw).decode("utf-8"))
    except ValueError:
        return None
    if not isinstance(msg, dict) or set(msg) != RIDE_KEYS:
        return None
    return msg


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


@pytest.mark.parametrize("consumer", [rides.ride_postgres_consumer, results.strict_consumer_table])
@pytest.mark.parametrize("folder", FOLDERS)
def test_strict_consumer_matches_brute_force(spark, folder, consumer):
    want = Counter()
    for raw in distinct_records(folder)["value"]:
        msg = strict_payload(raw)
        if msg is None or not is_int(msg["tpep_pickup_datetime"]):
            continue
        want[(lenient_number(msg["PULocationID"], True), lenient_number(msg["DOLocationID"], True),
              lenient_number(msg["trip_distance"], False), lenient_number(msg["total_amount"], False),
              EPOCH + dt.timedelta(milliseconds=msg["tpep_pickup_datetime"]))] += 1
    got = Counter(tuple(r) for r in
                  consumer(spark, str(data_root() / folder)).collect())
    assert got == want


def preview_line(msg) -> str:
    pickup = EPOCH + dt.timedelta(milliseconds=msg["tpep_pickup_datetime"])
    return (f"Received: PU={msg['PULocationID']}, DO={msg['DOLocationID']}, "
            f"distance={float(msg['trip_distance'])!r}, amount=${msg['total_amount']:.2f}, "
            f"pickup={pickup}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_console_preview_matches_brute_force(spark, folder):
    recs = distinct_records(folder).sort_values(["timestamp", "partition", "offset"])
    want = []
    for part, off, raw in zip(recs["partition"], recs["offset"], recs["value"]):
        msg = strict_payload(raw)
        if msg is None:
            continue
        ints = all(is_int(msg[k]) for k in ("PULocationID", "DOLocationID", "tpep_pickup_datetime"))
        nums = all(is_int(msg[k]) or isinstance(msg[k], float)
                   for k in ("trip_distance", "total_amount"))
        if ints and nums:
            want.append((len(want) + 1, int(part), int(off), preview_line(msg)))
        if len(want) == 10:
            break
    got = [tuple(r) for r in rides.ride_console_preview(spark, str(data_root() / folder))
           .orderBy("n").collect()]
    assert got == want


def test_start_positions_stay_where_the_first_run_saved_them(spark, smallest, tmp_path):
    checkpoint = str(tmp_path / "checkpoint")
    early = dt.datetime(2025, 10, 1)
    first = rides.topic_stream_from_time(spark, smallest, early, checkpoint).count()
    # A restart with a later start time still begins at the saved positions.
    again = rides.topic_stream_from_time(spark, smallest, dt.datetime(2030, 1, 1), checkpoint)
    assert again.count() == first
    fresh = rides.topic_stream_from_time(spark, smallest, dt.datetime(2030, 1, 1))
    assert fresh.count() == 0


def test_arrival_delay_profile_against_exact_figures(spark, smallest):
    import numpy as np

    got = {r.partition: r for r in rides.arrival_delay_profile(spark, smallest).collect()}
    recs = distinct_records("sf0.001")
    by_part: dict[int, list[float]] = {}
    for part, stamp, raw in zip(recs["partition"], recs["timestamp"], recs["value"]):
        try:
            msg = json.loads(bytes(raw).decode("utf-8")) if raw is not None else None
        except ValueError:
            continue
        ms = lenient_number(msg.get("tpep_pickup_datetime"), True) if isinstance(msg, dict) else None
        if ms is None:
            continue
        arrival = pd.Timestamp(stamp).tz_localize(None) if pd.Timestamp(stamp).tzinfo is None \
            else pd.Timestamp(stamp).tz_convert("UTC").tz_localize(None)
        by_part.setdefault(int(part), []).append(
            (arrival - pd.Timestamp(EPOCH + dt.timedelta(milliseconds=ms))).total_seconds())
    assert set(got) == set(by_part)
    for part, delays in by_part.items():
        r, d = got[part], np.sort(np.array(delays))
        assert r.records == len(d)
        assert r.max_delay == pytest.approx(d[-1])
        assert r.share_over_5s == pytest.approx(float((d > 5).mean()))
        # The sketch returns an element whose rank is within 1/10000 of the target.
        for q, value in ((0.5, r.p50_delay), (0.9, r.p90_delay), (0.99, r.p99_delay)):
            lo, hi = d[max(0, int(np.floor(q * len(d))) - 1)], d[min(len(d) - 1, int(np.ceil(q * len(d))))]
            assert lo <= value <= hi
