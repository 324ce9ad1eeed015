"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable; there is no default.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import pytest

from taxiwave.session import build_session


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[*]", app_name="taxiwave-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(checkpoints)})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def smallest() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return str(data_root() / "odd")


def norm(v):
    """A value in a form that compares equal across Spark and DuckDB."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(rows) -> Counter:
    """The rows as a multiset of normalised tuples."""
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(got, want, label: str = "") -> None:
    g, w = rows_of(got), rows_of(want)
    if g != w:
        extra, missing = g - w, w - g
        raise AssertionError(
            f"{label}: {sum(g.values())} rows against {sum(w.values())}; "
            f"extra {list(extra.items())[:3]}; missing {list(missing.items())[:3]}")
