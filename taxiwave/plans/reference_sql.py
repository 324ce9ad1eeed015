"""Reference SQL for the plans, runnable on DuckDB over the same tables.

Each ``sql/NAME.sql`` states, in plain SQL over tables registered under
their own names, what the plan ``NAME`` returns. They are independent
statements of the results, used to test the Spark plans. Shared decoding
steps live in ``sql/_*.sql`` fragments and are spliced in where a statement
names them (``@ride_records``, ``@live_ride_records``, ``@green_records``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _fragment(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The reference SQL of plan ``name``, with shared fragments spliced in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for frag in ("ride_records", "green_records"):
        token = f"@{frag}"
        if token in text:
            text = text.replace(token, _fragment(frag))
    # The live rides topic holds the same payloads in a table of its own.
    text = text.replace("@live_ride_records", _fragment("ride_records").replace("ride_topic", "ride_live_topic"))
    return text


def names() -> list[str]:
    """Plans that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
