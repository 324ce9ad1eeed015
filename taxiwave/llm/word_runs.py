"""Runs of periodically repeated words, found on a grammar of the texts.

A run is a stretch of words that repeats itself with some period, such as a
phrase printed a hundred times. Texts are compressed by Re-Pair: pairs of
neighbouring symbols that occur more than once become a new symbol, again and
again, until each text is one symbol. Every run crosses the boundary between
the two parts of some symbol that holds it whole. So each symbol is searched
once, at its own boundary only, and what is found there holds wherever the
symbol stands: copies and repeated phrases cost one search. Pieces of longer
runs, cut off at the end of a symbol, are dropped in favour of the whole run.

Equality of stretches is decided by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .repeated_text import counted

#: A run has at least so many words, and at least so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words of neighbouring texts that share one grammar; a longer text has its own.
CHUNK = 250_000
#: Re-Pair stops once a round replaces less than one in so many symbols; the rest is joined evenly.
WORTH_A_ROUND = 50
BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)


class Stretches:
    """Comparison of any two stretches of a sequence of numbers."""

    powers = np.ones(1, dtype=np.uint64)
    inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, numbers: np.ndarray):
        value = (numbers.astype(np.uint64) + np.uint64(1)) * MIX
        value = (value ^ value >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
        value ^= value >> np.uint64(32)
        cls = type(self)
        if len(cls.powers) <= len(value):
            size = 2 * len(value)
            cls.powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, BASE, dtype=np.uint64)])
            cls.inverses = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, pow(BASE, -1, 2**64), dtype=np.uint64)])
        self.sums = np.r_[np.uint64(0), np.cumsum(value * cls.powers[:len(value)], dtype=np.uint64)]

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``length`` at ``a`` and at ``b`` are equal."""
        one = (self.sums[a + length] - self.sums[a]) * self.inverses[a]
        return one == (self.sums[b + length] - self.sums[b]) * self.inverses[b]

    def shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many numbers from ``a`` and from ``b`` on are equal, ``most`` at most; ``back``: before them."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            same = self.equal(a - half, b - half, half) if back else self.equal(a, b, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def repair(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The symbols that make up texts, as ``(node, start, middle, end)`` of every place they stand.

    ``words`` numbers the words of all texts in a row and ``text`` says which
    text each belongs to. One tuple is one round; places with one ``node`` in
    it hold equal words. Rather than one pair at a time, a round replaces
    every pair that is more frequent than the pairs overlapping it.
    """
    symbol, start = words.astype(np.int64), np.arange(len(words))
    end, text = start + 1, text.copy()
    repeats = True
    while True:
        inside = np.flatnonzero(text[1:] == text[:-1])
        if not len(inside):
            return
        if repeats:
            _, pair, times = np.unique(symbol[inside] * (symbol.max() + 1) + symbol[inside + 1],
                                       return_inverse=True, return_counts=True)
            rank = np.zeros(len(symbol) + 1, dtype=np.int64)
            # Ties between pairs are settled by a scrambled number, so that no long ladder of ranks arises.
            scrambled = (pair.astype(np.uint64) + np.uint64(1)) * MIX >> np.uint64(34)
            rank[inside + 1] = np.where(times[pair] > 1, (times[pair] << 30) + scrambled.astype(np.int64), 0)
            chosen = np.flatnonzero((rank[1:] > 0) & (rank[1:] >= rank[:-1]) & (rank[1:] >= np.r_[rank[2:], 0]))
            repeats = len(chosen) * WORTH_A_ROUND > len(symbol)
        if not repeats:
            chosen = inside
        # Of pairs that overlap each other, every other one is taken.
        opens = np.r_[True, np.diff(chosen) != 1]
        turn = np.arange(len(chosen)) - np.flatnonzero(opens)[np.cumsum(opens) - 1]
        chosen = chosen[turn % 2 == 0]
        if repeats:
            node = pair[np.searchsorted(inside, chosen)]
        else:
            node = np.arange(len(chosen))
        yield node, start[chosen], start[chosen + 1], end[chosen + 1]
        symbol[chosen] = symbol.max() + 1 + node
        end[chosen] = end[chosen + 1]
        left = np.ones(len(symbol), dtype=bool)
        left[chosen + 1] = False
        symbol, start, end, text = symbol[left], start[left], end[left], text[left]
        if repeats:
            symbol = np.unique(symbol, return_inverse=True)[1]


def crossing_runs(same: Stretches, start: np.ndarray, middle: np.ndarray, end: np.ndarray
                  ) -> tuple[np.ndarray, ...]:
    """``(row, first, last, period)`` of the runs within ``start`` to ``end`` that reach ``middle``.

    A run of four periods has two of them on one side of the middle, so the
    period shows as a square that starts or ends there.
    """
    row, period = counted((end - start) // LEAST_PERIODS)
    period += 1
    row, period = np.tile(row, 2), np.tile(period, 2)
    after = np.arange(len(row)) < len(row) // 2
    at = np.where(after, middle[row], middle[row] - 2 * period)
    fits = (at >= start[row]) & (at + 2 * period <= end[row])
    row, period, at, after = row[fits], period[fits], at[fits], after[fits]
    square = same.equal(at, at + period, period)
    row, period, at, after = row[square], period[square], at[square], after[square]
    at = np.where(after, at, at + period)
    first = at - same.shared(at, at + period, at - start[row], back=True)
    last = at + period + same.shared(at, at + period, end[row] - at - period)
    long = last - first >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return smallest_periods(row[long], first[long], last[long], period[long])


def smallest_periods(row: np.ndarray, first: np.ndarray, last: np.ndarray, period: np.ndarray
                     ) -> tuple[np.ndarray, ...]:
    """Each stretch of a row once, with its smallest period; sorted by row, first and last."""
    order = np.lexsort((period, last, first, row))
    row, first, last, period = row[order], first[order], last[order], period[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(first) != 0) | (np.diff(last) != 0)
    return row[new], first[new], last[new], period[new]


def word_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first, last, period)`` of all runs of numbered words, the end exclusive, by first and period."""
    same = Stretches(words)
    found = [(np.zeros(0, dtype=np.int64),) * 3]
    for node, start, middle, end in repair(words, text):
        _, one = np.unique(node, return_index=True)
        one = one[end[one] - start[one] >= LEAST_WORDS]
        row, first, last, period = crossing_runs(same, start[one], middle[one], end[one])
        if not len(row):
            continue
        # To every place where such a symbol stands.
        number = np.zeros(node.max() + 1, dtype=np.int64)
        number[node[one]] = np.bincount(row, minlength=len(one))
        begin = np.zeros(node.max() + 1, dtype=np.int64)
        begin[node[one]] = np.searchsorted(row, np.arange(len(one)))
        place, turn = counted(number[node])
        run = begin[node[place]] + turn
        shift = start[place] - start[one][row[run]]
        found.append((first[run] + shift, last[run] + shift, period[run]))
    first, last, period = map(np.concatenate, zip(*found))
    order = np.lexsort((-last, first, period))
    first, last, period = first[order], last[order], period[order]
    # A stretch that ends no later than an earlier one of its period is a piece of it.
    reach = period * (len(words) + 1) + last
    whole = np.ones(len(reach), dtype=bool)
    whole[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    _, first, last, period = smallest_periods(np.zeros(whole.sum(), dtype=np.int64), first[whole], last[whole],
                                              period[whole])
    order = np.lexsort((period, first))
    return first[order], last[order], period[order]


def chunks(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    """The words of neighbouring texts, about :data:`CHUNK` at a time."""
    held, size = [], 0
    for text in texts:
        words = text.split()
        if held and size + len(words) > CHUNK:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def without_repeats(words: list[bytes], first: np.ndarray, last: np.ndarray, period: np.ndarray) -> bytes:
    """The words joined by a space, of every run only its first period."""
    if len(first):
        depth = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(depth, first + period, 1)
        np.add.at(depth, last, -1)
        kept = np.flatnonzero(np.cumsum(depth)[:-1] == 0).tolist()
        words = [words[i] for i in kept]
    return b" ".join(words)


RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


@F.pandas_udf(T.StructType([T.StructField("runs", RUNS), T.StructField("collapsed", T.BinaryType())]))
def find_runs(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for texts in chunks([text or b"" for text in batch]):
            size = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
            numbers: dict[bytes, int] = {}
            words = np.fromiter((numbers.setdefault(w, len(numbers)) for text in texts for w in text),
                                dtype=np.int64, count=size.sum())
            first, last, period = word_runs(words, np.repeat(np.arange(len(texts)), size))
            offset = np.cumsum(size) - size
            cut = np.searchsorted(first, np.r_[offset, len(words)])
            for k, text in enumerate(texts):
                own = slice(cut[k], cut[k + 1])
                a, b, p = first[own] - offset[k], last[own] - offset[k], period[own]
                runs = [{"start": s, "length": n, "period": q} for s, n, q in zip(a.tolist(), (b - a).tolist(), p.tolist())]
                rows.append((runs, without_repeats(text, a, b, p)))
        yield pd.DataFrame(rows, columns=["runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in ``docs(doc_id, text)``, and the texts without the repeats.

    Words are what white space separates, numbered from 0. A run is a stretch
    of at least six words and four periods that no neighbouring word extends,
    given with its smallest period. Returns ``doc_id``, ``runs`` by start and
    period, and ``collapsed``: the words joined by single spaces, without
    those that a run holds after its first period. Rows stay as they are,
    also with null or repeated ids; a null text has no words.
    """
    found = docs.select("doc_id", find_runs(F.col("text").cast("binary")).alias("found"))
    return found.select("doc_id", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed"))


def run_report(docs: DataFrame) -> DataFrame:
    """:func:`periodic_runs` in figures: the strongest run of each text, and digests of the rest.

    The strongest run has the most periods; ties go to the smallest start,
    then the smallest period. ``runs_sha256`` covers one line
    ``start,length,period`` for every run.
    """
    stronger = F.array_sort("runs", lambda a, b: F.when(
        a["length"] * b["period"] != b["length"] * a["period"],
        F.when(a["length"] * b["period"] > b["length"] * a["period"], -1).otherwise(1)).when(
        a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1)).otherwise(
        F.when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0)))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(
        ",", r["start"].cast("string"), r["length"].cast("string"), (F.concat(r["period"].cast("string"), F.lit("\n"))))), "")
    found = periodic_runs(docs).withColumn("best", F.get(stronger, F.lit(0)))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
