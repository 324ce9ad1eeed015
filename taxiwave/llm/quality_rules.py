"""Quality rules applied as a short-circuit cascade.

A document is kept if it passes every rule, so the order of the rules changes
the cost but never the verdict. The cost of each rule and the share of
documents it rejects are measured on a sample, and rules run in the order of
rejections per unit of cost; a document leaves at the first rule it fails.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Documents on which cost and selectivity are measured, about.
SAMPLE = 1_000
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))


class Document:
    """A text with the counts that rules share, each computed when first used."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def data(self) -> bytes:
        return self.text.encode(errors="replace")

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of anything but ASCII white space."""
        return self.data.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def duplicate_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.data.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside three-word windows that occur twice or more."""
        if len(self.words) < 4:
            return 0
        number = {w: i for i, w in enumerate(set(self.words))}
        word = np.fromiter(map(number.__getitem__, self.words), dtype=np.int64, count=len(self.words))
        pair = np.unique(word[:-1] * len(number) + word[1:], return_inverse=True)[1]
        _, window, times = np.unique(pair[:-1] * len(number) + word[2:], return_inverse=True, return_counts=True)
        repeated = times[window] > 1
        covered = np.zeros(len(word), dtype=bool)
        for shift in range(3):
            covered[shift:shift + len(repeated)] |= repeated
        return int(covered.sum())

    @cached_property
    def upper_share(self) -> float:
        """Capitals among the ASCII letters."""
        other = len(self.data.translate(None, LETTERS))
        letters = len(self.data) - other
        return (len(self.data) - len(self.data.translate(None, UPPER))) / max(letters, 1)


#: Each rule tells whether a document fails it.
RULES: dict[str, Callable[[Document], bool]] = {
    "too_few_words": lambda d: len(d.words) < 50,
    "repeated_phrases": lambda d: 100 * d.repeated_words > 50 * len(d.words),
    "odd_word_length": lambda d: not 2 * len(d.words) <= d.word_chars <= 20 * len(d.words),
    "many_symbols": lambda d: 5 * d.symbols > len(d.words),
    "repeated_lines": lambda d: 2 * d.duplicate_lines > d.data.count(b"\n") + 1,
    "mostly_capitals": lambda d: d.upper_share > 0.6,
    "shouting": lambda d: 2 * d.data.count(b"!") > len(d.words),
    "repeated_word": lambda d: 3 * sum(map(bytes.__eq__, d.words, d.words[1:])) > len(d.words),
}


def measure_rules(docs: DataFrame, rules: dict[str, Callable] = RULES, sample: int = SAMPLE) -> dict[str, tuple]:
    """Seconds and rejected share of each rule, per document of a random sample.

    Every rule sees fresh documents, so it pays for all the counts it needs.
    """
    total = docs.count()
    picked = docs.select("text").sample(min(1.0, sample / max(total, 1)), seed=7)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, fails in rules.items():
                began = time.perf_counter()
                failed = sum(bool(fails(Document(t))) for t in batch["text"])
                rows.append((name, time.perf_counter() - began, failed, len(batch)))
            yield pd.DataFrame(rows, columns=["rule", "seconds", "failed", "rows"])

    found = picked.mapInPandas(run, "rule string, seconds double, failed long, rows long").groupBy("rule").agg(
        (F.sum("seconds") / F.sum("rows")).alias("seconds"), (F.sum("failed") / F.sum("rows")).alias("rejected"))
    return {r["rule"]: (r["seconds"], r["rejected"]) for r in found.collect()}


def cascade_order(measured: dict[str, tuple], rules: dict[str, Callable] = RULES) -> list[str]:
    """Rule names by rejections per second, the highest first; unmeasured rules last."""
    gain = {name: rejected / max(seconds, 1e-9) for name, (seconds, rejected) in measured.items()}
    return sorted(rules, key=lambda name: (-gain.get(name, -1.0), name))


def apply_rules(docs: DataFrame, rules: dict[str, Callable] = RULES, sample: int = SAMPLE) -> DataFrame:
    """One row per document: its counts, and ``kept`` if it passes every rule.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, kept``. A null text counts as empty, and an empty text has
    too few words. Other columns of ``docs`` are not read.
    """
    ordered = [rules[name] for name in cascade_order(measure_rules(docs, rules, sample), rules)]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                d = Document(text)
                kept = not any(fails(d) for fails in ordered)
                rows.append((doc_id, len(d.words), d.word_chars, d.symbols, d.duplicate_lines, d.repeated_words, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                              "n_repeat_words", "kept"])

    # Ids travel as text: pandas would turn a column of numbers with nulls into floats.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        judge, "doc_id string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, kept boolean").withColumn("doc_id", F.col("doc_id").cast("long"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed`` marks texts with under 50 words or mostly repeated phrases.
    """
    judged = apply_rules(read_table(spark, data_dir, "documents", ("doc_id", "text")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))
