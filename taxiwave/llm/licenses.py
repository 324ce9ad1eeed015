"""License notices in texts, found by MinHash bands over overlapping windows.

A text is read as windows of consecutive five-word shingles. Every window has
MinHash values, and equal bands of them retrieve the templates that may occur
there. Exact containment then verifies each candidate: the share of the
template's shingles that occur close together in the text.

Templates are cut into windows of the same sizes at every offset, so a window
of text that lies inside a notice has a counterpart that starts at the same
word. Everything is a DataFrame expression, and the bands of the templates
are a constant of the query.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

SHINGLE_WORDS = 5
#: Notices by SPDX identifier; several wordings of one license are separate entries.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either version "
                         "3 of the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
#: Shingles in a window: single ones for short notices, longer ones for the rest.
WINDOWS = (1, 8)
#: MinHash values in a band, and the most that a window of the wanted similarity may go unnoticed.
BAND_ROWS, MISSED = 1, 0.001
WORD = r"[^\p{L}\p{N}]+"


def bands_needed(similarity: float, rows: int = BAND_ROWS, missed: float = MISSED) -> int:
    """Bands with which two windows of ``similarity`` collide but for ``missed`` of the cases."""
    return max(1, math.ceil(math.log(missed) / math.log(1 - min(similarity, 0.999999) ** rows)))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def shingles(text: Column) -> Column:
    """Hashes of the five-word shingles of a text in order, empty for fewer words."""
    words = F.filter(F.split(F.lower(text), WORD), lambda w: w != "")
    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashed: F.when(
        F.size(hashed) >= SHINGLE_WORDS, F.transform(
            F.sequence(F.lit(0), F.size(hashed) - SHINGLE_WORDS),
            lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(SHINGLE_WORDS)]))).otherwise(
        F.array().cast("array<bigint>")))


def band_keys(found: Column, size: int, stride: int, bands: int) -> Column:
    """Band keys of every window of ``size`` shingles, a window starting each ``stride`` shingles.

    A MinHash value is the smallest hash after flipping a fixed set of bits.
    A window of one shingle is its own key.
    """
    if size == 1:
        return found
    flips = [((k + 1) * 0x9E3779B97F4A7C15) % 2**63 for k in range(bands * BAND_ROWS)]
    smallest = lambda part, flip: F.array_min(F.transform(part, lambda h: h.bitwiseXOR(F.lit(flip))))
    starts = F.sequence(F.lit(1), F.size(found) - size + 1, F.lit(stride))
    return F.flatten(F.transform(starts, lambda i: bind(F.slice(found, i, size), lambda part: F.array(*[
        F.xxhash64(F.lit(b), *[smallest(part, f) for f in flips[b * BAND_ROWS:(b + 1) * BAND_ROWS]])
        for b in range(bands)]))))


def scan_licenses(spark: SparkSession, docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  similarity: float = 0.8) -> DataFrame:
    """License notices in ``docs(doc_id, text)``.

    Returns ``doc_id, license, containment, first_word``: one row per document
    and license, with the best-matching notice and the number of the word it
    starts at, from 0. A notice matches if at least ``similarity`` of its
    shingles occur within a stretch of text half as long again. Texts that are
    null or shorter than five words match nothing; repeated rows give repeated
    results. Templates need at least five words.
    """
    bands = bands_needed(similarity)
    notices = [(k, name, len([w for w in re.split(r"[\W_]+", text.lower()) if w]) - SHINGLE_WORDS + 1, text)
               for k, (name, text) in enumerate(templates)]
    table = spark.createDataFrame(notices, "template int, license string, length int, text string").select(
        "template", "license", "length", F.array_distinct(shingles(F.col("text"))).alias("shingles"),
        shingles(F.col("text")).alias("ordered")).where("size(shingles) > 0")
    # The templates are a fixed, short list: their keys become a constant of the query.
    long = F.col("length") >= WINDOWS[1]
    keys = table.select("template", "license", "length", "shingles", *[
        F.when(long if size > 1 else ~long, band_keys(F.col("ordered"), size, 1, bands)).alias(f"w{size}")
        for size in WINDOWS]).collect()
    known = {size: sorted({key for row in keys for key in row[f"w{size}"] or ()}) for size in WINDOWS}

    def retrieved(found: Column) -> Column:
        met = F.lit(False)
        for size, constant in known.items():
            if constant:
                own = F.when(F.size(found) >= size, band_keys(found, size, max(1, size // 2), bands))
                met = met | F.coalesce(F.arrays_overlap(own, F.array(*map(F.lit, constant))), F.lit(False))
        return F.when(met, found)

    # The row number keeps repeated rows apart, and Spark from computing the shingles twice.
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                        bind(shingles(F.col("text")), retrieved).alias("found"))
    wanted = spark.createDataFrame([(r["template"], r["license"], r["length"], len(r["shingles"]), h)
                                    for r in keys for h in r["shingles"]],
                                   "template int, license string, length int, total int, shingle long")
    placed = found.where("found is not null").select("row", "doc_id", F.posexplode("found").alias("word", "shingle"))
    hits = placed.join(F.broadcast(wanted), "shingle")
    near = Window.partitionBy("row", "template").orderBy(F.col("word") / (1.5 * F.col("length"))).rangeBetween(0, 1)
    scored = hits.withColumn("containment", F.size(F.collect_set("shingle").over(near)) / F.col("total"))
    best = F.max_by(F.struct("containment", "word"), F.struct("containment", -F.col("word"), -F.col("template")))
    return scored.where(F.col("containment") >= similarity).groupBy("row", "doc_id", "license").agg(best.alias("best")).select(
        "doc_id", "license", "best.containment", F.col("best.word").alias("first_word"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents, matched by at least 80% of their five-word shingles."""
    return scan_licenses(spark, read_table(spark, data_dir, "documents", ("doc_id", "text")))
