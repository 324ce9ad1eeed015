"""A training corpus from raw documents, in five stages.

Poor documents go, near-duplicates are reduced to one each, personal data is
blanked out, sources are mixed to their target weights, and what remains is
packed into training sequences. Each stage is written as Parquet and read
again by the next, so a failed run can be continued from the last stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxiwave.llm import mixing, packing, personal_data, quality_classifier, simhash
from taxiwave.llm.staging import Staging, unused_name
from taxiwave.sources.tables import read_table

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the table ``labels``.

    Every row is judged by its text alone; a null text counts as empty.
    """
    model = quality_classifier.quality_model(spark, docs, read_table(spark, data_dir, "labels"))
    quality = unused_name(docs)
    scored = quality_classifier.score_documents(docs, model, quality)
    return scored.where(F.col(quality) >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates, the one with the smallest id.

    Null and empty texts are near-duplicates of each other. Rows that share an
    id are one document and stay or go together; rows without an id stay.
    """
    groups = simhash.near_duplicates(spark, docs, shingle_words=3, max_bits=2)
    extra = Staging(spark, "pipeline").write(groups.where("doc_id <> component_id").select("doc_id"), "extra")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; a null text stays null."""
    clean = personal_data.redact(docs, personal_data.fit(spark, docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken.

    Rows with a null or repeated id are decided one by one. The list of
    documents taken grows with the corpus, so it is never broadcast.
    """
    # Rows with one key are copies of each other, and each takes one of their decisions.
    key = F.xxhash64("doc_id", "source", F.col("source").isNull(), "text")
    decided = mixing.mix(spark, docs.select(key.alias("doc_id"), "source", "text"))
    taken = decided.groupBy(F.col("doc_id").alias("key")).agg(F.collect_list("copies").alias("copies")).where(
        F.exists("copies", lambda n: n > 0))
    turn = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("document")).withColumn("turn", turn)
    repeated = rows.join(taken.hint("merge"), "key").select("document", F.element_at("copies", F.col("turn")).alias("taken"))
    return repeated.where("taken > 0").select("document", F.explode(F.sequence(F.lit(1), "taken"))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens; an empty or null text is just an end token."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(spark, docs, path, 4096)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``; returns the packed pieces."""
    staging = Staging(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staging.write(stage(spark, docs, data_dir), name)
    return docs
