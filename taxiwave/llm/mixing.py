"""Mixing sources to target weights by balanced sampling (the cube method).

Every source has a target number of words, so each of its documents has an
expected number of copies. The whole part is taken; the fractional part is an
inclusion probability. The cube method moves the probabilities of a few
documents at a time along directions that keep both the expected number of
documents and the expected number of words, until one of them reaches 0 or 1.
At most two documents stay undecided; with a few that were held back they form
the landing problem, which is solved by trying every outcome.

A source is worked on in blocks; the undecided documents of all its blocks
form the next, far smaller round. No task holds more than a block, however
large the source.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import Staging

#: Documents of one source that a task balances at once.
BLOCK = 20_000
#: Documents of a source held back for the landing problem.
HELD_BACK = 12
WORD = r"[^\x20\x09-\x0D]+"


def balance(size: np.ndarray, chance: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Inclusion probabilities moved to 0 or 1 with both totals kept.

    The totals are the expected number of documents and of words. At most two
    documents keep a probability in between; with ``land`` those are settled
    too, together with a few held back from all over the given order, by the
    outcome nearest to the expected words and then to the expected documents.
    """
    p, s = chance.tolist(), size.tolist()
    draw = np.random.default_rng(seed).random(len(p)).tolist()
    open_, tiny = [], 1e-9
    held = set(np.linspace(0, len(p) - 1, min(HELD_BACK, len(p))).astype(int).tolist()) if land else set()
    for i in range(len(p)):
        if i in held:
            continue
        if not tiny < p[i] < 1 - tiny:
            p[i] = float(round(p[i]))
            continue
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = open_
        move = (s[c] - s[b], s[a] - s[c], s[b] - s[a])
        if not any(move):
            move = (1, -1, 0)
        up = min((1 - p[k]) / m if m > 0 else -p[k] / m for k, m in zip(open_, move) if m)
        down = min(p[k] / m if m > 0 else (p[k] - 1) / m for k, m in zip(open_, move) if m)
        step = up if draw[i] * (up + down) < down else -down
        for k, m in zip(open_, move):
            p[k] += step * m
            if not tiny < p[k] < 1 - tiny:
                p[k] = float(round(p[k]))
        open_ = [k for k in open_ if 0 < p[k] < 1]
    if land:
        open_ = np.array(sorted({*open_, *held}), dtype=int)
        outcomes = np.array(list(product((0.0, 1.0), repeat=len(open_))))
        p, sizes = np.array(p), size[open_].astype(float)
        outcomes = outcomes[(outcomes[:, p[open_] <= tiny] == 0).all(axis=1)]
        words = np.abs(outcomes @ sizes - p[open_] @ sizes)
        number = np.abs(outcomes.sum(axis=1) - p[open_].sum())
        p[open_] = outcomes[np.lexsort((number, words))[0]]
    return np.array(p)


def source_targets(sized: DataFrame, weights: tuple[float, ...], total_share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` for ``sized(source, size)``.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``total_share`` times all words. No target exceeds ``most`` times its
    source; the excess is shared out again by weight until none does. That
    end point gives every uncapped source the same words per weight, which is
    found from the sources in the order in which they reach their caps.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(every) - 1) % len(weights) + 1).cast("int"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (total_share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(after))
    sources = sources.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= F.col("cap"))
    level = F.first(F.when(F.col("fits"), F.col("level")), ignorenulls=True).over(whole)
    target = F.when(level.isNull(), F.col("cap")).otherwise(F.least("cap", level * F.col("weight")))
    return sources.select("source", "source_size", target.alias("target"))


def mix(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
        total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, copies``, one row per row of
    ``docs``. A document's size is its number of words; a null text has none,
    and documents without words are never taken. The same input gives the same
    mix however it is partitioned; repeated rows are decided one by one.
    """
    staging = Staging(spark, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = staging.write(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = staging.write(source_targets(sized, weights, total_share, most), "targets")
    expected = F.col("target") / F.col("source_size")
    sized = sized.withColumnRenamed("source", "own")
    # Ids travel as text: pandas would turn a column of numbers with nulls into floats.
    rows = sized.join(targets, F.col("own").eqNullSafe(F.col("source"))).select(
        F.col("doc_id").cast("string"), F.coalesce("doc_id", F.lit(0)).alias("key"),
        "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.floor(expected + 1e-12)).otherwise(0).cast("int").alias("whole"),
        F.when(F.col("size") > 0, expected - F.floor(expected + 1e-12)).otherwise(0.0).alias("chance"))
    columns = rows.columns
    schema, decided = rows.schema, None
    largest = sized.groupBy("own").count().agg(F.max("count")).first()[0] or 0
    blocks, turn = -(-largest // BLOCK), 0
    while True:
        last = blocks <= 1

        def settle(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["size", "key"], ascending=[False, True])
            seed = abs(int(group["key"].sum())) + len(group)
            group["chance"] = balance(group["size"].to_numpy(), group["chance"].to_numpy(), seed, last)
            return group[columns]

        # Blocks fill evenly for the largest source; smaller sources use fewer of them.
        block = F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(max(blocks, 1)))
        if turn == 0 and not last:
            share = F.greatest(F.ceil(F.col("rows") / BLOCK), F.lit(1))
            counts = sized.groupBy("own").count().withColumnRenamed("count", "rows")
            rows = rows.join(counts, F.col("own").eqNullSafe(F.col("source")))
            block = F.pmod(F.xxhash64("key", F.lit(turn)), share)
        rows = staging.write(rows.withColumn("block", block).groupBy("source", "block").applyInPandas(settle, schema),
                             f"round-{turn}")
        part = rows if last else rows.where("chance in (0.0, 1.0)")
        decided = part if decided is None else decided.unionAll(part)
        if last:
            break
        rows = rows.where("chance not in (0.0, 1.0)")
        blocks, turn = -(-2 * blocks // BLOCK), turn + 1
    return decided.select(F.col("doc_id").cast("long"), "size", "source_size", "target",
                          (F.col("whole") + F.col("chance").cast("int")).alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed with source weights 5, 2, 1 to 150% of all words.

    No source is taken more than twice over. ``taken`` counts the words the
    mix takes from a document, repeats included.
    """
    docs = read_table(spark, data_dir, "documents", ("doc_id", "source", "text"))
    return mix(spark, docs).select("doc_id", "size", "source_size", "target",
                                   (F.col("size") * F.col("copies")).alias("taken"))
