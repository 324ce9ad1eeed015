"""The stages of the corpus pipeline on small tables made up here, with odd rows and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taxiwave.llm import personal_data

from .test_operators import prose

SCHEMA = "doc_id long, text string, source string, n_chars long, key string, copies int, quality double, strict string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Good and poor documents with labels; some repeat, one holds an invented address, some lack a text or an id."""
    where = str(tmp_path_factory.mktemp("corpus"))
    good = [(i, prose(i, 150) + (" write to ann@mail.example now" if i == 8 else "")) for i in range(100)]
    poor = [(i, "buy # now $ " * (20 + i % 7)) for i in range(100, 200)]
    rows = good + poor + [(200, good[3][1]), good[4], (None, prose(900, 150)), (201, None), (202, "")]
    docs = spark.createDataFrame([(i, t, None if (i or 0) % 5 == 0 else f"s{(i or 0) % 3}", len(t or ""), "k", 3, 0.1, "x")
                                  for i, t in rows], SCHEMA)
    docs.write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{where}/labels.parquet")
    return where


def test_each_stage_works_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    good = corpus_pipeline.keep_good_documents(spark, docs, folder)
    ids = [r.doc_id for r in good.collect()]
    assert good.columns == columns
    assert set(range(100)) <= set(ids) and None in ids and 200 in ids and not set(ids) & set(range(100, 200))

    single = corpus_pipeline.keep_one_of_each_group(spark, good, folder)
    left = [r.doc_id for r in single.collect()]
    assert single.columns == columns
    assert set(range(100)) <= set(left) and None in left and 200 not in left and left.count(4) == 2

    clean = corpus_pipeline.redact_personal_data(spark, single, folder)
    changed = {r.doc_id: r for r in clean.collect()}
    assert clean.columns == columns and clean.count() == len(left)
    assert changed[8].text == prose(8, 150) + " write to [EMAIL] now" and changed[8].n_chars == len(changed[8].text)
    assert changed[9].text == prose(9, 150)

    mixed = corpus_pipeline.mix_sources(spark, clean, folder)
    assert mixed.columns == columns and set(mixed.collect()) <= set(clean.collect())
    assert mixed.count() > 100


def test_the_whole_pipeline_packs_without_gaps(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    ends = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.where("tokens <> end or end > 4096").isEmpty()
    ids = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert 50 < len(ids) and not ids & set(range(100, 201))


def test_stages_on_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty()


def test_texts_with_many_spans_stay_fast():
    model = personal_data.SpanModel()
    # One tree that accepts every proposal as a phone number.
    model.kinds["phone"] = ([(1.0, 1.0)], 0.0)
    text = "".join(f"a{i}@mail.example 555-010-{i:05d} " for i in range(80_000))
    strict = personal_data.strict_spans(text)
    added = model.select(text, strict)
    assert len(strict) == len(added) == 80_000
    assert all(text[s:e].startswith("555-010-") for _, s, e in added)
