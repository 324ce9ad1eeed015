"""Near-duplicate documents by SimHash fingerprints joined in a binary trie.

A document's fingerprint takes, bit by bit, the majority of the XXH64 hashes
of its word shingles. Fingerprints within a few differing bits are found by a
self-join of the binary trie they form: pairs of trie nodes are traversed
together, their differing bits are added up, and a pair is dropped as soon as
the sum exceeds the error budget.

The upper levels of the trie are traversed as a DataFrame of node pairs, four
bits at a time. A node pair stops there once both nodes are small enough for
one task, however unevenly fingerprints fall; the task traverses the rest bit
by bit. Only distinct fingerprints take part, so exact copies cost nothing,
and a task reports a spanning set of links, never every pair of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .links import connected_components, spanning_links
from .staging import Staging

SEED = 42
#: Bits that each round of the node-pair table descends.
STEP = 4
#: Distinct fingerprints below one trie node that a task may hold.
NODE_SIZE = 1 << 15
#: Node pairs a task expands at once, which bounds its memory.
FRONTIER = 1 << 19
#: Node pairs with at most this many fingerprint pairs are compared directly.
DIRECT = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of UTF-8 ``text`` as a signed 64-bit integer; 0 without words.

    ASCII letters are lower-cased and words are separated by ASCII white
    space. A text with fewer words than a shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = (xxhash.xxh64_intdigest(line[s:e], SEED) for s, e in spans)
    total, ones = len(words) - size + 1, np.zeros(64, dtype=np.int64)
    while (part := np.fromiter(islice(hashes, 1 << 16), dtype=">u8")).size:
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; a null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t or b"", shingle_words) for t in batch], dtype="int64")

    return docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("fingerprint"))


def trie_links(values: np.ndarray, left: np.ndarray, right: np.ndarray, bit: int,
               errors: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links between fingerprints at most ``max_bits`` apart.

    ``values`` are sorted distinct fingerprints; ``left`` and ``right`` are
    the index ranges ``(low, high)`` of two trie nodes that agree above
    ``bit`` but for ``errors`` bits. With equal ranges the node is joined
    with itself.
    """
    found_u, found_v, found = [], [], 0
    todo = [(bit, *(np.array([x]) for x in (*left, *right, errors)))]
    while todo:
        bit, al, ah, bl, bh, err = todo.pop()
        if len(al) > FRONTIER:
            half = len(al) // 2
            todo += [(bit, *(x[:half] for x in (al, ah, bl, bh, err))),
                     (bit, *(x[half:] for x in (al, ah, bl, bh, err)))]
            continue
        width = bh - bl
        pairs = (ah - al) * width
        small = (pairs <= DIRECT) | (bit < 0)
        if small.any():
            n, first = pairs[small], np.cumsum(pairs[small]) - pairs[small]
            k = np.arange(n.sum()) - np.repeat(first, n)
            w = np.repeat(width[small], n)
            u, v = np.repeat(al[small], n) + k // w, np.repeat(bl[small], n) + k % w
            near = (u < v) & (np.bitwise_count(values[u] ^ values[v]) <= max_bits)
            found_u.append(u[near])
            found_v.append(v[near])
            found += int(near.sum())
            if found > FRONTIER:
                u, v = spanning_links(len(values), np.concatenate(found_u), np.concatenate(found_v))
                found_u, found_v, found = [u], [v], 0
        if small.all():
            continue
        al, ah, bl, bh, err = (x[~small] for x in (al, ah, bl, bh, err))
        one, above = np.uint64(1 << bit), np.uint64((1 << 64) - (2 << bit) if bit < 63 else 0)
        am = np.clip(np.searchsorted(values, (values[al] & above) | one), al, ah)
        bm = np.clip(np.searchsorted(values, (values[bl] & above) | one), bl, bh)
        other = al != bl
        step = [(al, am, bl, bm, err, True), (am, ah, bm, bh, err, True),
                (al, am, bm, bh, err + 1, True), (am, ah, bl, bm, err + 1, other)]
        kept = [[] for _ in range(5)]
        for *node, e, wanted in step:
            keep = (node[1] > node[0]) & (node[3] > node[2]) & (e <= max_bits) & wanted
            for out, x in zip(kept, (*node, e)):
                out.append(x[keep])
        if sum(map(len, kept[0])):
            todo.append((bit - 1, *map(np.concatenate, kept)))
    if not found_u:
        return np.empty(0, dtype=int), np.empty(0, dtype=int)
    return spanning_links(len(values), np.concatenate(found_u), np.concatenate(found_v))


def _node_pairs(spark: SparkSession, prints: DataFrame, max_bits: int, staging: Staging) -> DataFrame:
    """Pairs of trie nodes ``(depth, x, y, errors)`` within the budget, each small enough for a task.

    ``x <= y`` are the first ``depth`` bits of the fingerprints below a node.
    """
    pairs = spark.range(1).select(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"),
                                  F.lit(0).alias("errors"))
    leaves = None
    for depth in range(STEP, 65, STEP):
        nodes = prints.groupBy(F.shiftrightunsigned("fingerprint", 64 - depth).alias("node")).count()
        nodes = nodes.withColumn("parent", F.shiftrightunsigned("node", STEP))
        side = {s: nodes.select(F.col("parent").alias(s), F.col("node").alias(f"{s}_node"),
                                F.col("count").alias(f"{s}_count")) for s in "xy"}
        differing = F.col("errors") + F.bit_count(F.col("x_node").bitwiseXOR(F.col("y_node")).bitwiseAND((1 << STEP) - 1))
        children = (pairs.join(side["x"], "x").join(side["y"], "y")
                    .where("x <> y or x_node <= y_node")
                    .withColumn("errors", differing.cast("int")).where(F.col("errors") <= max_bits)
                    .select(F.lit(depth).alias("depth"), F.col("x_node").alias("x"), F.col("y_node").alias("y"),
                            "errors", (F.greatest("x_count", "y_count") > NODE_SIZE).alias("large")))
        children = staging.write(children, f"nodes-{depth}")
        done = children.where("not large") if depth < 64 else children
        leaves = done if leaves is None else leaves.unionAll(done)
        pairs = children.where("large").select("x", "y", "errors")
        if depth == 64 or pairs.isEmpty():
            return leaves.select("depth", "x", "y", "errors")


def fingerprint_links(spark: SparkSession, prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect fingerprints at most ``max_bits`` apart.

    ``prints`` holds distinct ``fingerprint`` values, each with the ``id`` that
    stands for it. The links have the same components as the full set of
    pairs within ``max_bits``.
    """
    staging = Staging(spark, "trie")
    pairs = _node_pairs(spark, prints, max_bits, staging)
    depths = [r["depth"] for r in pairs.select("depth").distinct().collect()]
    ends = pairs.withColumn("node", F.explode(F.array_distinct(F.array("x", "y"))))
    at_node = prints.withColumn("depth", F.explode(F.array(*[F.lit(d) for d in depths]))) if depths else (
        prints.withColumn("depth", F.lit(0)))
    at_node = at_node.withColumn("node", F.expr("shiftrightunsigned(fingerprint, 64 - depth)"))
    members = at_node.join(ends, ["depth", "node"]).select("depth", "x", "y", "errors", "fingerprint", "id")

    def join_nodes(rows: pd.DataFrame) -> pd.DataFrame:
        depth, x, y, errors = (int(rows[c].iloc[0]) for c in ("depth", "x", "y", "errors"))
        values = rows["fingerprint"].to_numpy().astype(np.uint64)
        order = np.argsort(values)
        values, ids = values[order], rows["id"].to_numpy()[order]
        ends = [0, len(values)]
        if x != y:  # x and y are signed, their order in the trie is not
            cut = int(np.searchsorted(values, np.uint64(max(x % 2**64, y % 2**64) << (64 - depth))))
            left, right = (0, cut), (cut, len(values))
        else:
            left = right = ends
        u, v = trie_links(values, left, right, 63 - depth, errors, max_bits)
        return pd.DataFrame({"a": ids[u], "b": ids[v]})

    return members.groupBy("depth", "x", "y", "errors").applyInPandas(join_nodes, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the smallest ``doc_id`` reachable by
    links. Texts that are null, empty or without words have fingerprint 0 and
    are linked like any other. Rows that share an id count as one document;
    a row without an id links nothing, and its group is that of equal
    fingerprints, null if there is none. Other columns are not read.
    ``fingerprint`` is a signed 64-bit integer.
    """
    staging = Staging(spark, "simhash")
    marked = staging.write(fingerprints(docs, shingle_words), "fingerprints")
    prints = staging.write(marked.where("doc_id is not null").groupBy("fingerprint").agg(
        F.min("doc_id").alias("id")), "distinct")
    groups = connected_components(spark, fingerprint_links(spark, prints, max_bits))
    named = prints.join(groups, "id", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two differing bits.

    ``fingerprint`` is shown as 16 lower-case hexadecimal digits.
    """
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    found = near_duplicates(spark, docs, shingle_words=3, max_bits=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
