"""Packing tokenized documents into training sequences of a fixed length.

The plan is a configuration linear program over the histogram of piece
lengths: a configuration is a set of lengths that fits one sequence, and the
program uses as few configurations as cover every piece. It is solved by
multiplicative weights: lengths that lag behind in coverage gain weight, and
a knapsack dynamic program prices the heaviest configuration of each step.
The fractional solution is rounded down, and the few pieces left over go into
the fullest sequence that still has room for them.

Only the histogram reaches the driver, and it has one entry per length
whatever the size of the corpus. Pieces find their sequence from their rank
among the pieces of their length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import Staging

#: Id that ends every document.
END_ID = 1
#: Lengths are rounded up to a multiple of this many tokens in the plan.
GRAIN = 4
#: Words whose ids a task remembers.
WORDS_KEPT = 1_000_000
#: Pieces of one length that are ranked in one task.
RANKED = 500_000
#: Pieces left to best fit once the linear program has covered the rest.
LEFT_OVER = 4_096
#: How strongly lagging lengths gain weight, and the share of a length's
#: uncovered pieces that one step may take.
LEARNING_RATE, STEP_SHARE = 0.5, 0.5
#: Configurations read from one pricing table, one for each of the lengths
#: that lag most.
PRICED = 64


class WordIds(dict):
    """Little-endian 32-bit token ids of words, each encoded when first asked for.

    It suits a byte-level tokenizer that ignores case, splits at white space
    and between letters and marks, and drops the white space: the ids of a
    text are then those of its words in order. Keys are UTF-8.
    """

    LATIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level vocabularies write a printable byte as itself and the others from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = dict(zip(hidden, range(256, 256 + len(hidden))))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace").lower()
        if len(word) > 1 and word[-1:] in (b".", b",") and self.LATIN.fullmatch(text, 0, len(text) - 1):
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            if self.LATIN.fullmatch(text):  # one piece: the model can be asked directly
                found = [t.id for t in self.tokenizer.model.tokenize(
                    text.encode().decode("latin-1").translate(self.letters))]
            else:
                found = self.tokenizer.encode(word.decode(errors="replace"), add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        # Lower case saves entries, but may spell a special token such as <|endoftext|>.
        text = text if b"<|" in text else text.lower()
        return b"".join(map(self.__getitem__, text.split()))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` of every document.

    A document is its text's ids and :data:`END_ID`. Only documents longer
    than ``capacity`` are cut; all but their last piece are full.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = WordIds(tokenizer_path), struct.pack("<I", END_ID)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                out = []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    ids = words.encode(text or b"") + end
                    for k, i in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[i:i + 4 * capacity]
                        out.append((doc_id, k, i // 4, len(piece) // 4, zlib.crc32(piece)))
                yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # Ids travel as text: pandas would turn a column of numbers with nulls into floats.
    return docs.select(F.col("doc_id").cast("string"), F.col("text").cast("binary").alias("text")).mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids_crc32 long").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def knapsack(price: np.ndarray, capacity: int) -> np.ndarray:
    """For each room up to ``capacity``, the size to put in next for the highest total price.

    ``price[s - 1]`` is the price of size ``s``, 0 where none is wanted; sizes
    may repeat. 0 means that one unit of room is best left free.
    """
    sizes = np.flatnonzero(price) + 1
    value, following = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=int)
    prices = price[sizes - 1]
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        n = fitting[room]
        if n:
            total = value[room - sizes[:n]] + prices[:n]
            best = total.argmax()
            if total[best] > value[room]:
                value[room], following[room] = total[best], sizes[best]
    return following


def configuration(following: np.ndarray, first: int) -> np.ndarray:
    """The heaviest set of sizes that holds ``first``, read from a :func:`knapsack` table."""
    chosen, room = [first], len(following) - 1 - first
    while room > 0:
        if following[room]:
            chosen.append(following[room])
        room -= following[room] or 1
    return np.array(chosen, dtype=int)


def packing_plan(need: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each size go: rows ``(size, first_rank, sequences, first_sequence)``.

    ``need[s - 1]`` pieces have size ``s``. Row by row, pieces of a size are
    dealt in order of rank to ``sequences`` consecutive sequences. Rows are
    sorted by size and rank.
    """
    need = need.astype(np.int64)
    configurations = [(np.array([capacity]), need[capacity - 1])]
    open_need = need.astype(float)
    open_need[capacity - 1] = 0
    sizes = np.arange(1, capacity + 1)
    while open_need.sum() > LEFT_OVER:
        uncovered = open_need / np.maximum(need, 1)
        weight = np.exp(LEARNING_RATE * (uncovered - open_need.sum() / need.sum()))
        following = knapsack(np.where(open_need >= 1, sizes * weight, 0), capacity)
        fresh_prices = True
        for first in np.argsort(-uncovered, kind="stable")[:PRICED] + 1:
            size, count = np.unique(configuration(following, first), return_counts=True)
            if fresh_prices:
                count = np.minimum(count, np.floor(open_need[size - 1]).astype(int))
                size, count = size[count > 0], count[count > 0]
            elif (count > open_need[size - 1]).any():
                continue  # an earlier configuration took these pieces
            fresh_prices = False
            most = (open_need[size - 1] / count).min()
            times = min(max(1.0, STEP_SHARE * most), most)
            open_need[size - 1] -= times * count
            configurations.append((np.repeat(size, count), times))
        open_need[open_need < 1] = 0
    rows, ranks, sequence = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for chosen, times in configurations:
        times = int(times)
        for size, count in zip(*np.unique(chosen, return_counts=True)) if times else ():
            for _ in range(count):
                rows.append((size, ranks[size], times, sequence))
                ranks[size] += times
        sequence += times
    room = [[] for _ in range(capacity + 1)]
    for size in range(capacity, 0, -1):
        for rank in range(ranks[size], need[size - 1]):
            free = next((r for r in range(size, capacity) if room[r]), capacity)
            if free == capacity:
                at, sequence = sequence, sequence + 1
            else:
                at = room[free].pop()
            rows.append((size, rank, 1, at))
            room[free - size].append(at)
    rows = np.array(rows, dtype=np.int64).reshape(-1, 4)
    return rows[np.lexsort((rows[:, 1], rows[:, 0]))]


def pack(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """Every document's pieces with the sequence and offset each is packed at.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    A null or empty text is a document of just the end id. Repeated rows are
    packed as often as they occur. Documents without rows give an empty result.
    """
    staging = Staging(spark, "packing")
    grain = GRAIN if capacity % GRAIN == 0 else 1
    pieces = token_pieces(docs, tokenizer_path, capacity)
    pieces = staging.write(pieces.withColumn("size", F.ceil(F.col("length") / grain).cast("int")), "pieces")
    counted = pieces.groupBy("size").count().collect()  # one row per size, at most capacity / grain
    need = np.zeros(capacity // grain, dtype=np.int64)
    for row in counted:
        need[row["size"] - 1] = row["count"]
    plan = packing_plan(need, capacity // grain)

    shares = int(need.max() // RANKED) + 1 if len(need) else 1
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)).cast("int"))
    before = Window.partitionBy("size").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    first = pieces.groupBy("size", "share").count().select(
        "size", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("size", "share").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("rank", F.row_number().over(order)).join(first, ["size", "share"])
    key = plan[:, 0] << 40 | plan[:, 1]

    @F.pandas_udf("long")
    def sequence(size: pd.Series, rank: pd.Series) -> pd.Series:
        row = plan[np.searchsorted(key, size.to_numpy(np.int64) << 40 | rank.to_numpy(np.int64), side="right") - 1]
        return pd.Series(row[:, 3] + rank.to_numpy(np.int64) - row[:, 1])

    placed = ranked.withColumn("sequence_id", sequence("size", F.col("rank") + F.col("first") - 1))
    inside = Window.partitionBy("sequence_id").orderBy("doc_id", "piece", "rank").rowsBetween(
        Window.unboundedPreceding, 0)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
                         (F.sum("length").over(inside) - F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens.

    The vocabulary is read from the folder named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark, read_table(spark, data_dir, "documents", ("doc_id", "text")), path, 4096)
