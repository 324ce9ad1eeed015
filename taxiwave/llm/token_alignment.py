"""Alignment of the tokens that two tokenizers make of the same texts.

It shows which tokens of one vocabulary stand for which of another, as needed
to carry over token statistics, labels or embeddings. Both tokenizers read the
whole text. Wherever both end a token and the next one starts with a space, in
both, the text is split: nothing on the left of such an anchor can overlap
anything on its right. The windows between anchors are mostly single words,
so their alignments are remembered by their token ids and computed once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import Staging

#: Bytes of text that a task encodes at once; a longer text is encoded by itself.
CHUNK = 1 << 18
#: Windows whose alignment a task remembers.
WINDOWS_KEPT = 250_000


class ByteLevel:
    """A byte-level BPE in the JSON format of the package tokenizers; it reads texts with a space before them.

    Its ids must follow the order of its merges, as those of a trained vocabulary
    do. The package tiktoken then gives the same ids in a fifth of the time, but
    breaks off at very long white space; such texts are left to tokenizers.
    """

    PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    LONG_SPACE = re.compile(r"\s{1000}")

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.careful = Tokenizer.from_file(path)
        self.careful.encode_special_tokens = True
        # Such vocabularies write a printable byte as itself and the others from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {token.content for token in self.careful.get_added_tokens_decoder().values()}
        known = {bytes(map(byte.__getitem__, token)): number for token, number in self.careful.get_vocab().items()
                 if token not in special}
        self.bytes = [b""] * self.careful.get_vocab_size()
        for token, number in known.items():
            self.bytes[number] = token
        self.quick = Encoding("byte-level", pat_str=self.PARTS, mergeable_ranks=known, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.careful.encode(" " + t, add_special_tokens=False).ids if self.LONG_SPACE.search(t)
                else self.quick.encode_ordinary(" " + t) for t in texts]


class Pieces:
    """A SentencePiece model; it puts a space before a text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        number = range(self.model.get_piece_size())
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in zip(number, map(self.model.id_to_piece, number))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Windows(dict):
    """Alignments of windows, each computed when first met: groups as text, their number, and overlaps.

    A window is given by its ids as 32-bit integers, those of the second
    tokenizer after the others and as ``~id``. Overlaps are pairs of ids that
    share bytes, as 64-bit integers ``a << 32 | b``.
    """

    def __init__(self, a_size: list[int], b_size: list[int]):
        super().__init__()
        # Turned around, the second list is read at ~id as it stands.
        self.a_size, self.b_size = a_size, b_size[::-1]
        self.a_name, self.b_name = list(map(str, range(len(a_size)))), list(map(str, range(len(b_size))))[::-1]

    def __missing__(self, window: bytes) -> tuple[bytes, int, bytes]:
        ids = memoryview(window).cast("i").tolist()
        a_size, b_size, a_name, b_name = self.a_size, self.b_size, self.a_name, self.b_name
        groups, links = [], []
        i, j, last = 0, 1, len(ids) - 1
        while ids[j] >= 0:
            j += 1
        while True:
            a, b = ids[i], ids[j]
            a_names, b_names = a_name[a], b_name[b]
            links.append(a << 32 | ~b)
            # How far the current token of the first tokenizer ends beyond that of the second.
            ahead = a_size[a] - b_size[b]
            while ahead:
                if ahead > 0:
                    j += 1
                    b = ids[j]
                    ahead -= b_size[b]
                    b_names += "," + b_name[b]
                else:
                    i += 1
                    a = ids[i]
                    ahead += a_size[a]
                    a_names += "," + a_name[a]
                links.append(a << 32 | ~b)
            groups.append(a_names + "|" + b_names)
            if j == last:
                break
            i, j = i + 1, j + 1
        if len(self) >= WINDOWS_KEPT:
            self.clear()
        found = self[window] = ";".join(groups).encode(), len(groups), array("q", links).tobytes()
        return found


class Aligner:
    """Aligns many texts, with a memory of windows."""

    def __init__(self, first: ByteLevel | Pieces, second: ByteLevel | Pieces):
        self.sides = first, second
        self.size = [np.array(list(map(len, side.bytes))) for side in self.sides]
        self.spaced = [np.array([t[:1] == b" " for t in side.bytes]) for side in self.sides]
        self.windows = Windows(*(size.tolist() for size in self.size))

    def __call__(self, texts: list[str]) -> pd.DataFrame:
        """One row per text: its groups, and its distinct links with their number."""
        none = np.zeros(0, dtype=np.int64)
        rows = [(0, 0, 0, 0, b"", none, none)] * len(texts)
        found, kept = [side.encode(texts) for side in self.sides], []
        for k, text in enumerate(texts):
            whole = b" " + text.encode()
            if text and all(b"".join(map(side.bytes.__getitem__, ids[k])) == whole for side, ids in zip(self.sides, found)):
                kept.append(k)
        if not kept:
            return self.frame(rows)
        a, b = (np.fromiter(chain.from_iterable(side[k] for k in kept), dtype=np.int32) for side in found)
        a_end, b_end = np.cumsum(self.size[0][a]), np.cumsum(self.size[1][b])
        text_end = np.cumsum([len(found[0][k]) for k in kept])
        # Anchors: shared ends before tokens with a space, and the ends of texts.
        place = np.full(a_end[-1] + 1, -1)
        place[a_end] = np.arange(len(a))
        to_b = np.flatnonzero(place[b_end] >= 0)
        to_a = place[b_end[to_b]]
        final = np.zeros(len(a), dtype=bool)
        final[text_end - 1] = True
        anchor = final[to_a] | np.r_[self.spaced[0][a[1:]], True][to_a] & np.r_[self.spaced[1][b[1:]], True][to_b]
        to_a, to_b = np.r_[0, to_a[anchor] + 1], np.r_[0, to_b[anchor] + 1]
        # The ids of each window side by side, so that a window is one slice.
        ids = np.empty(len(a) + len(b), dtype=np.int32)
        ids[np.arange(len(a)) + np.repeat(to_b[:-1], np.diff(to_a))] = a
        ids[np.arange(len(b)) + np.repeat(to_a[1:], np.diff(to_b))] = ~b
        data, cuts = ids.tobytes(), (4 * (to_a + to_b)).tolist()
        windows = list(map(self.windows.__getitem__, (data[i:j] for i, j in pairwise(cuts))))
        for k, (start, end) in zip(kept, pairwise([0, *np.searchsorted(to_a, text_end).tolist()])):
            groups, counts, links = zip(*windows[start:end])
            links = np.frombuffer(b"".join(links), dtype=np.int64)
            rows[k] = (len(found[0][k]), len(found[1][k]), sum(counts), len(links), b";".join(groups),
                       *np.unique(links, return_counts=True))
        return self.frame(rows)

    @staticmethod
    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups", "link", "times"])


def aligned_texts(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each text of ``docs(doc_id, text)``.

    The first tokenizer is a :class:`ByteLevel` one, the second a model of
    :class:`Pieces`. Tokens are grouped by the byte positions where both end:
    ``groups`` reads ``a1,a2|b1;a3|b2,b3``. Each ``link`` is a pair of ids
    whose bytes overlap, as ``a << 32 | b``, and stands ``times`` in the text.
    One row per row. Null and empty texts, and those that either tokenizer
    changes, have no tokens: zeros, and empty groups and links.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteLevel(byte_level_path), Pieces(pieces_path))
        for batch in batches:
            ids, texts = batch.columns
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            done = 0
            while done < len(texts):
                before = sizes[done - 1] if done else 0
                to = max(done + 1, int(np.searchsorted(sizes, before + CHUNK)))
                found = aligner([(text or b"").decode(errors="replace") for text in texts[done:to].to_pylist()])
                # Lists go to Spark as the arrays they are, not number by number.
                ends = pa.array(np.r_[0, np.cumsum(found["link"].map(len))], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, np.concatenate(found[name].tolist())) for name in ("link", "times")]
                plain = [pa.array(found[name]) for name in ("n_a", "n_b", "n_groups", "n_links", "groups")]
                yield pa.RecordBatch.from_arrays([ids[done:to], *plain, *lists], names=names)
                done = to

    fields = "n_a long, n_b long, n_groups long, n_links long, groups binary, link array<long>, times array<long>"
    names = ["doc_id", *(field.split()[0] for field in fields.split(", "))]
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {fields}")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(link, count, best)``: in how many texts each link stands, and whether its first token has none in more."""
    counts = aligned.select(F.explode("link").alias("link")).groupBy("link").agg(F.count("*").alias("count"))
    counts = counts.withColumn("a", F.shiftright("link", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(highest, "a").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def alignment_report(spark: SparkSession, docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """:func:`aligned_texts` in figures, and how common each text's links are in all texts.

    ``n_best`` counts links that no other link of the same first token
    exceeds in :func:`link_counts`; ``count_sum`` adds up the counts of all
    links. ``groups_sha256`` is empty for texts without tokens.
    """
    staging = Staging(spark, "token-alignment")
    digest = F.when(F.length("groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = staging.write(aligned_texts(docs, byte_level_path, pieces_path).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", "link", "times",
        digest.alias("groups_sha256")), "aligned")
    counts = staging.write(link_counts(aligned), "counts")
    # The counts grow with the vocabulary in use, so they are never broadcast; Spark splits the common links' tasks.
    links = aligned.select("row", F.explode(F.arrays_zip("link", "times")).alias("own")).select("row", "own.*")
    sums = links.join(counts.hint("merge"), "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.drop("link", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of a byte-level and a piece vocabulary aligned in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_report(spark, read_table(spark, data_dir, "documents", ("doc_id", "text")),
                            os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
