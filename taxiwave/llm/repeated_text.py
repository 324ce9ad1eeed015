"""Removal of long byte strings that occur more than once in a corpus.

Texts are parsed at content-defined positions, as in prefix-free parsing: a
rolling hash runs over the bytes, and its smallest value among the next
:data:`REACH` positions triggers a phrase. The trigger depends on nothing but
those bytes, so equal strings are parsed alike wherever they stand. All strings
that start in one phrase are then decided together:

* The parse: phrases whose common core occurs once hold no repeated string.
* The dictionary: phrases that are equal with everything their strings reach
  are repeated as a whole, however many there are.
* What is left stands at the edges of repeated passages. Only there are
  strings told apart one start at a time, among phrases with the same core.

Equality is decided by 64-bit fingerprints, a core's and a string's together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import Staging

#: Bytes hashed at a position, and positions a trigger is the smallest of (a power of two).
GRAM, REACH = 8, 256
#: Edge phrases with one core that a task compares by itself; larger groups are counted by Spark.
EDGES = 50_000
#: Bytes that are hashed in one go.
CHUNK = 1 << 18
BASE = 0x9E3779B97F4A7C15


class Fingerprints:
    """Fingerprints of any stretch of a text, from running sums over its grams."""

    powers = np.ones(1, dtype=np.uint64)
    inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, text: bytes):
        gram = np.frombuffer(text, dtype=np.uint8).astype(np.uint64)
        for shift in (1, 2, 4):
            gram = gram[:-shift] | gram[shift:] << np.uint64(8 * shift)
        gram = gram * np.uint64(0xBF58476D1CE4E5B9)
        gram ^= gram >> np.uint64(32)
        gram *= np.uint64(0x94D049BB133111EB)
        self.grams = gram ^ gram >> np.uint64(29)
        cls = type(self)
        if len(cls.powers) <= len(gram):
            size = 2 * len(gram) + 1
            cls.powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, BASE, dtype=np.uint64)])
            cls.inverses = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, pow(BASE, -1, 2**64), dtype=np.uint64)])
        self.sums = np.r_[np.uint64(0), np.cumsum(self.grams * cls.powers[:len(gram)], dtype=np.uint64)]

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Fingerprints of the bytes from ``first`` to ``last``, the end exclusive."""
        return (self.sums[last - GRAM + 1] - self.sums[first]) * self.inverses[first]


def chunks(texts: list[bytes]) -> Iterator[tuple[int, Fingerprints, np.ndarray, np.ndarray]]:
    """Neighbouring texts hashed together: the first one's number, fingerprints, and their offsets and sizes."""
    size = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    done = 0
    while done < len(texts):
        many = max(1, int(np.searchsorted(np.cumsum(size[done:]), CHUNK)))
        part = size[done:done + many]
        yield done, Fingerprints(b"".join(texts[done:done + many])), np.cumsum(part) - part, part
        done += many


def counted(number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row ``k`` repeated ``number[k]`` times, its ``k`` and the turn from 0."""
    row = np.repeat(np.arange(len(number)), number)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)


def phrases(docs: np.ndarray, texts: list[bytes], length: int) -> Iterator[pd.DataFrame]:
    """Starts of the strings of ``length`` bytes, grouped by their trigger; no text may be shorter.

    ``first`` to ``last`` (inclusive) are starts with the trigger ``anchor``;
    ``core`` marks what all strings with such a trigger hold, and ``whole``
    everything that the strings of this phrase reach.
    """
    for done, marks, offset, size in chunks(texts):
        at = np.arange(len(marks.grams))
        step = 1
        while step < REACH:
            left, right = at[:-step], at[step:]
            at = np.where(marks.grams[right] < marks.grams[left], right, left)
            step *= 2
        text, start = counted(size - length + 1)
        start += offset[text]
        at = at[start]
        opens = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])])
        first, last, anchor = start[opens], start[np.r_[opens[1:], len(at)] - 1], at[opens]
        core = marks.of(anchor, anchor + length - REACH + 1)
        shape = ((anchor - first) * 1024 + last - first).astype(np.uint64)
        whole = marks.of(first, last + length) ^ shape * np.uint64(BASE)
        begin = offset[text[opens]]
        yield pd.DataFrame({"doc": docs[done + text[opens]], "first": first - begin, "last": last - begin,
                            "anchor": anchor - begin, "core": core.view(np.int64), "whole": whole.view(np.int64)})


def edge_strings(edges: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, turn and mark of every string that starts in an edge phrase.

    Marks are distinct by the distance to the trigger as well.
    """
    rows, turns, found = [], [], []
    anchors = edges["anchor"].to_numpy()
    for done, marks, offset, size in chunks(edges["data"].tolist()):
        row, turn = counted(size - length + 1)
        start = offset[row] + turn
        distance = (anchors[done + row] - turn).astype(np.uint64)
        rows.append(done + row)
        turns.append(turn)
        found.append((marks.of(start, start + length) ^ distance * np.uint64(BASE)).view(np.int64))
    return np.concatenate(rows), np.concatenate(turns), np.concatenate(found)


def compare_edges(edges: pd.DataFrame, length: int) -> pd.DataFrame:
    """Starts of strings that occur twice among the edge phrases of one core; rows are sorted by core."""
    row, turn, mark = edge_strings(edges, length)
    core = edges["core"].to_numpy()[row]
    order = np.argsort(mark, kind="stable")
    same = (mark[order[1:]] == mark[order[:-1]]) & (core[order[1:]] == core[order[:-1]])
    again = np.zeros(len(mark), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = np.flatnonzero(again & (edges["times"].to_numpy()[row] == 1))
    apart = (np.diff(at) != 1) | (np.diff(row[at]) != 0)
    first, last = at[np.r_[True, apart][:len(at)]], at[np.r_[apart, True][-len(at):] if len(at) else []]
    start = edges["first"].to_numpy()
    return pd.DataFrame({"doc": edges["doc"].to_numpy()[row[first]], "first": start[row[first]] + turn[first],
                         "last": start[row[first]] + turn[last]})


def repeated_starts(spark: SparkSession, docs: DataFrame, length: int) -> DataFrame:
    """``(doc, first, last)``: starts of all strings of ``length`` bytes that also start elsewhere.

    ``docs`` holds texts as bytes in ``data``; rows with one ``doc`` number are copies.
    """
    staging = Staging(spark, "repeated-text")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from phrases(batch["doc"].to_numpy(), batch["data"].tolist(), length)

    place = "doc long, first int, last int, anchor int"
    parsed = staging.write(docs.where(F.length("data") >= length).mapInPandas(
        parse, f"{place}, core long, whole long"), "parse")
    cores = parsed.groupBy("core").count().where("count > 1").select("core")
    shared = staging.write(parsed.join(cores, "core"), "shared")
    groups = staging.write(shared.groupBy("core", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("doc", "first", "last", "anchor")).alias("one")), "dictionary")
    complete = shared.join(groups.where("times > 1").select("core", "whole"), ["core", "whole"]).select(
        "doc", "first", "last")

    # Edges: phrases that are unique as a whole, with one of each other phrase of the same core.
    sizes = groups.groupBy("core").agg(F.count("*").alias("size"), F.min("times").alias("least")).where(
        "size > 1 and least = 1").select("core", "size")
    edges = groups.join(sizes, "core").select("one.*", "core", "size", "times")
    wanted = edges.groupBy("doc").agg(F.collect_list(F.struct(
        "first", "last", "anchor", "core", "size", "times")).alias("edges"))

    cut = docs.join(wanted, "doc").select("doc", "data", F.explode("edges").alias("edge")).select(
        "doc", "edge.*", F.expr(f"substring(data, edge.first + 1, edge.last - edge.first + {length})").alias("data"))
    cut = staging.write(cut.withColumn("anchor", F.col("anchor") - F.col("first")), "edges")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            complete = int(np.searchsorted(held["core"].to_numpy(), held["core"].iloc[-1]))
            if complete:
                yield compare_edges(held.iloc[:complete], length)
                held = held.iloc[complete:]
        if held is not None and len(held):
            yield compare_edges(held, length)

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, turn, mark = edge_strings(batch, length)
            column = {c: batch[c].to_numpy()[row] for c in ("doc", "first", "core", "times")}
            yield pd.DataFrame({"doc": column["doc"], "first": column["first"] + turn, "core": column["core"],
                                "own": column["times"] == 1, "mark": mark})

    few = cut.where(F.col("size") <= EDGES).repartition("core").sortWithinPartitions("core").mapInPandas(
        compare, "doc long, first int, last int")
    single = cut.where(F.col("size") > EDGES).mapInPandas(
        expand, "doc long, first int, core long, own boolean, mark long")
    again = single.groupBy("core", "mark").count().where("count > 1").select("core", "mark")
    many = single.where("own").join(again, ["core", "mark"]).select("doc", "first", F.col("first").alias("last"))
    return complete.unionAll(few).unionAll(many)


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs(doc_id, text)`` without the bytes of strings that occur more than once.

    A byte goes if any string of ``length`` bytes that covers it also starts
    at another place, in the same text or another one; overlaps count and
    matches never cross texts. Returns ``doc_id, n_bytes, n_removed, n_spans,
    kept``, one row per row; ``kept`` is binary, since a cut may fall inside a
    character. A null text is empty. ``length`` is at least 264.
    """
    if length < REACH + GRAM:
        raise ValueError(f"length must be at least {REACH + GRAM}")
    # Ids may be null or shared by different texts, so places are told by id and text.
    numbered = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"),
                           F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    starts = repeated_starts(spark, numbered.select("doc", "data"), length).groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("starts"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, places in batches:
            rows = []
            for data, found in zip(texts, places):
                kept, end, spans = [], 0, 0
                for start, last in ((s["first"], s["last"]) for s in (found if found is not None else ())):
                    if start > end or not spans:
                        kept.append(data[end:start])
                        spans += 1
                    end = max(end, last + length)
                left = b"".join(kept) + data[end:]
                rows.append((len(data) - len(left), spans, left))
            yield pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return numbered.join(starts, "doc", "left").withColumn("cut", cut("data", "starts")).select(
        "doc_id", F.length("data").cast("long").alias("n_bytes"), "cut.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice, with its digest.

    ``text`` is what is left; a character that a cut has split is replaced there, but not in the digest.
    """
    found = remove_repeats(spark, read_table(spark, data_dir, "documents", ("doc_id", "text")), 400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
