"""Corpus operators against brute force, on small rows made up here.

Every table has null, empty, repeated and long texts, and extra columns whose
names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taxiwave.llm import (embeddings, licenses, links, mixing, packing, personal_data, quality_classifier,
                          quality_rules, repeated_text, simhash, web_archive)
from taxiwave.llm.staging import Staging

WORDS = [a + b for a in ("ka", "lo", "mi", "ner", "tu") for b in ("ra", "sen", "vo", "dil", "pex")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    near = prose(1, 600)
    return [near, near + " end", near, None, "", "  \n", "one", prose(2, 80), prose(3, 9000), "word " * 300,
            *(prose(s, 120) for s in range(4, 30))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 0.5, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, size int, kept string")


def test_components_take_the_smallest_id(spark):
    pairs = [(5, 4), (4, 3), (3, 2), (9, 8), (8, 8), (7, 2), (20, 21), (21, 22), (22, 23), (23, 20)]
    found = links.connected_components(spark, spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(2, 2), (3, 2), (4, 2), (5, 2), (7, 2), (8, 8), (9, 8), (20, 20), (21, 20),
                                         (22, 20), (23, 20)}
    assert links.connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


def test_trie_links_equal_all_pairs():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 2)).astype(np.uint64)
    values = np.unique(np.r_[base, rng.choice(base, 400) ^ flips[:, 0] ^ flips[:, 1]])
    u, v = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2)
    wanted = links.spanning_links(len(values), u, v)
    found = simhash.trie_links(values, (0, len(values)), (0, len(values)), 63, 0, 2)
    assert all((a == b).all() for a, b in zip(wanted, found))


def test_near_duplicate_documents(spark, docs, texts):
    rows = {r.doc_id: r for r in simhash.near_duplicates(spark, docs).collect()}
    prints = np.array([rows[i].fingerprint for i in range(len(texts))]).view(np.uint64)
    root = np.arange(len(texts))
    member, top = links.spanning_links(len(root), *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2))
    root[member] = top
    assert [rows[i].component_id for i in range(len(texts))] == root.tolist()
    assert rows[2].component_id == 0 and rows[3].fingerprint == rows[4].fingerprint == 0
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0


def test_near_duplicate_embeddings(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 32))
    close = base[:20] + 0.15 * rng.standard_normal((20, 32))
    vectors = [*np.r_[base, close].astype(np.float32).tolist(), None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32]
    vectors.append(vectors[0])
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in embeddings.linked_vectors(spark, frame).collect()}
    good = [i for i, v in enumerate(vectors) if v and np.isfinite(np.array(v, dtype=float)).all() and any(v)]
    unit = np.array([vectors[i] for i in good], dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    number = dict(zip(good, ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()))
    assert {i: r.n_links for i, r in found.items()} == {i: number.get(i, 0) for i in range(len(vectors))}
    assert found[len(vectors) - 1].component_id == 0 and found[60].component_id == 0


def test_strict_personal_data():
    # Invented addresses and numbers; the card number is a well-known test number.
    text = "a.b@x.org c@d 300.1.1.1 10.0.0.255, 4111 1111 1111 1111, 4111111111111112, +1 (212) 555-0199 @y.z"
    spans = [(k, text[s:e]) for k, s, e in personal_data.strict_spans(text)]
    assert spans == [("email", "a.b@x.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (212) 555-0199")]


def test_redaction_learns_looser_notations(spark):
    # Invented addresses and numbers, for this test only.
    rows = [(i, f"{prose(i, 20)} u{i}.w@mail{i % 9}.example.com tel +1 (212) 555-{i:04d} at 10.0.{i}.7 {prose(i, 9)}", "e")
            for i in range(200)] + [(900, None, "e"), (901, "", "e"), (902, "write to u7.w (at) mail3 (dot) example (dot) com", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, strict string").drop("strict")
    model = personal_data.fit(spark, docs)
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, model).collect()}
    assert clean[900] is None and clean[901] == "" and clean[902] == "write to [EMAIL]"
    assert "@" not in clean[5] and "[EMAIL] tel [PHONE] at [IP]" in clean[5]


def test_redaction_of_mostly_loose_notations(spark):
    # Invented addresses and numbers, for this test only.
    strict = [f"{prose(i, 9)} u{i}.w@mail{i % 9}.example.com tel +1 (212) 555-{i:04d} {prose(i, 9)}" for i in range(100)]
    loose = [f"{prose(i, 9)} tel (212) 555-{i:04d} or u{i} (at) mail (dot) example (dot) com" for i in range(300)]
    other = [f"{prose(i, 9)} on 2021-03-{i % 28 + 1:02d} he looked at me. Then {1000 + i}" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(strict + loose + other)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, personal_data.fit(spark, docs)).collect()}
    assert all(clean[100 + i] == f"{prose(i, 9)} tel [PHONE] or [EMAIL]" for i in range(300))
    assert all(clean[400 + i] == text for i, text in enumerate(other))


def test_rare_kinds_are_redacted_too(spark):
    # Invented addresses and numbers, for this test only; the card number is a well-known test number.
    texts = ["call (212) 555-0142 now", "call 212.555.0199 now", "write to joe.k (at) mail (dot) example (dot) org",
             "paid with 4111.1111.1111.1111 today", "made on 2021-03-04 for 1,234,567,890 in all"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in personal_data.redact(docs, personal_data.fit(spark, docs)).orderBy("doc_id").collect()]
    assert clean == ["call [PHONE] now", "call [PHONE] now", "write to [EMAIL]", "paid with [CARD] today", texts[4]]
    shown = ["a@b.org", "10.0.0.1", "4111 1111 1111 1111", "+1 (212) 555-0142"]
    many = spark.range(5_000).selectExpr("string(id) AS text").unionAll(spark.createDataFrame([(t,) for t in shown], "text string"))
    drawn = [r.text for r in personal_data.training_sample(many, 100).collect()]
    assert set(shown) <= set(drawn) and len(drawn) < 300


def test_addresses_with_other_marks(spark):
    # Invented addresses, for this test only.
    spans = ["10-0-0-1", "192[.]168[.]10[.]71", "192 . 168 . 10 . 71", "10[.]0[.]0[.]1", "192.168.10[.]71", "10, 0, 0, 1"]
    texts = [f"the server {span} is down" for span in spans] + ["we won 12, 15, 18, 21 and 30 of them", "see 300.1.1.1 there"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in personal_data.redact(docs, personal_data.fit(spark, docs)).orderBy("doc_id").collect()]
    assert clean == ["the server [IP] is down"] * len(spans) + texts[len(spans):]


def test_quality_rules(spark, docs, texts):
    found = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    assert found[0].kept and not found[9].kept and not found[3].kept
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        covered = {k + s for k, w in enumerate(windows) if windows.count(w) > 1 for s in range(3)} if len(words) < 700 else None
        assert (found[i].n_words, found[i].word_chars) == (len(words), sum(map(len, words)))
        assert covered is None or found[i].n_repeat_words == len(covered)


def test_quality_classifier_on_held_out_rows(spark):
    rows = [(i, prose(i, 60 + i % 90) if i % 3 else f"{WORDS[i % 25]} " * (60 + i % 90), i % 3 and 1) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(700, None), (701, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in rows], "doc_id long, quality int")
    scored = quality_classifier.score_documents(docs, quality_classifier.quality_model(spark, docs, labels))
    fresh = scored.where(quality_classifier.held_out(F.col("doc_id"))).join(labels, "doc_id")
    right = fresh.agg(F.avg(((F.col("score") > 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    assert scored.where("score between 0 and 1").count() == 602
    assert quality_classifier.fit(spark, docs, labels.limit(0).withColumnRenamed("quality", "label")).rules == []


def test_training_texts_are_read_in_all_partitions(spark, monkeypatch):
    class Written(Exception):
        pass

    def write(self, df, name):
        raise Written(df.rdd.getNumPartitions())

    monkeypatch.setattr(Staging, "write", write)
    docs = spark.range(0, 100, 1, 12).selectExpr("id AS doc_id", "string(id) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS label")
    for fit in (lambda: personal_data.fit(spark, docs), lambda: quality_classifier.fit(spark, docs, labels)):
        with pytest.raises(Written) as written:
            fit()
        assert written.value.args[0] >= 12


def test_packing_holds_every_token_once(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    ids = [len(e.ids) + 1 for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = packing.pack(spark, docs, path, 512).toPandas().sort_values(["sequence_id", "offset"])
    assert rows.groupby("doc_id")["length"].sum().tolist() == ids
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 512
    assert rows["sequence_id"].nunique() <= 1.05 * sum(ids) / 512 + 1
    assert packing.pack(spark, docs.limit(0), path, 512).count() == 0


def test_large_packing_plan_places_every_piece():
    need = np.r_[np.random.default_rng(1).integers(0, 400, 60), np.zeros(67, dtype=int), 30]
    plan = packing.packing_plan(need, 128)
    used = np.zeros(plan[:, 3].max() + plan[:, 2].max() + 1, dtype=int)
    for size, _, times, first in plan:
        used[first:first + times] += size
    assert np.bincount(plan[:, 0], plan[:, 2], 129)[1:].tolist() == need.tolist() and used.max() <= 128
    assert (used > 0).sum() <= 1.02 * (need * np.arange(1, 129)).sum() / 128 + 1


def test_mix_meets_its_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 4 else None, prose(i, 1 + i % 97)) for i in range(800)] + [(900, "s1", None), (901, "z", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("copies", F.lit(1))
    found = mixing.mix(spark, docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    found["taken"] = found["size"] * found["copies"]
    for _, part in found.groupby("source", dropna=False):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 100
    assert len(found) == 802 and found["copies"].max() <= 2
    assert abs(found["taken"].sum() - 1.5 * found["size"].sum()) < 200
    again = mixing.mix(spark, docs.repartition(5)).toPandas().sort_values("doc_id")
    assert again["copies"].tolist() == found.sort_values("doc_id")["copies"].tolist()


def test_source_mix_takes_every_row_by_itself(spark):
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, None if i % 2 else "a", prose(i, 40)) for i in range(60)]
    docs = spark.createDataFrame(rows + rows[:1] + [(None, "a", None)], "doc_id long, source string, text string")
    copies = {(r.doc_id, r.source, r.text): r["count"] for r in corpus_pipeline.mix_sources(
        spark, docs, "").groupBy(*docs.columns).count().collect()}
    decided = mixing.mix(spark, docs).agg(F.sum(F.col("size") * F.col("copies"))).first()[0]
    assert set(copies) <= set(rows) and {r[0] for r in copies} >= {None, 7}
    assert max(n for row, n in copies.items() if row != rows[0]) <= 2 and copies.get(rows[0], 0) <= 4
    assert abs(40 * sum(copies.values()) - decided) <= 80


def test_archive_round_trip(spark):
    page = "<p>" + prose(1, 400)
    rows = [(1, "http://www.a.org/x", page), (2, "https://b.a.org/x?y=1#z", page), (3, None, None), (4, "bad[", ""),
            (5, "http://a.org/x", "small"), (6, "http://a.org/q", "small\r\n\r\nrest é")]
    archive = web_archive.write_archive(spark, spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {r.page_id: r for r in archive.records().collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert found[page_id].payload_digest == hashlib.sha1(payload).hexdigest()
        assert found[page_id].payload == (None if page_id == 1 else payload)
    assert (found[1].record_type, found[1].refers_to, found[5].record_type) == ("revisit", 2, "response")
    assert {r.page_id for r in archive.lookup(["https://A.org/x", "http://none.org"]).collect()} == {1, 5}


def test_license_notices(spark):
    apache = "Licensed under the Apache License, Version 2.0."
    gpl = licenses.TEMPLATES[5][1]
    rows = [(1, prose(1, 500) + " " + apache + prose(2, 50)), (2, prose(3, 70) + "\n" + gpl.replace("either", "any") + "\n"),
            (3, prose(4, 900)), (4, None), (5, ""), (6, "the Apache License"), (7, "Released under the MIT License.")]
    found = licenses.scan_licenses(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "Apache-2.0"), (2, "GPL-3.0-or-later"), (7, "MIT")}


@pytest.mark.parametrize("edges", [2, 50_000])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, edges):
    monkeypatch.setattr(repeated_text, "EDGES", edges)
    rng = random.Random(5)
    passages = [prose(s, 110) for s in range(4)]
    texts = ["".join(prose(rng.random(), rng.randint(0, 60)) + rng.choice(passages)[rng.randint(0, 150):]
                     for _ in range(rng.randint(0, 4))) for _ in range(30)]
    texts += ["a" * 1500, "", None, "é" * 200, "b" * 399, passages[0][:450]]
    data, starts = [(t or "").encode() for t in texts], {}
    for d, t in enumerate(data):
        for i in range(len(t) - 399):
            starts.setdefault(t[i:i + 400], []).append((d, i))
    gone = [np.zeros(len(t), dtype=bool) for t in data]
    for places in starts.values():
        for d, i in places if len(places) > 1 else ():
            gone[d][i:i + 400] = True
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_text.remove_repeats(spark, docs).collect()}
    for d, t in enumerate(data):
        assert bytes(found[d].kept) == np.frombuffer(t, dtype=np.uint8)[~gone[d]].tobytes()
        assert found[d].n_spans == np.count_nonzero(np.diff(np.r_[False, gone[d]].astype(int)) == 1)


def test_ids_may_be_null_repeated_or_large(spark):
    ids = [None, None, 7, 7, 2**60 + 1, 2**60 + 3, 8]
    texts = [prose(1, 120), prose(2, 120), prose(1, 120), prose(3, 90), prose(3, 90) + " end", None, prose(4, 60)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in zip(ids, texts)], "doc_id long, text string, source string")
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.org").alias("url"), F.col("text").alias("html"))
    vectors = spark.createDataFrame([(i, [1.0, float(k)]) for k, i in enumerate(ids)], "vec_id long, embedding array<float>")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    repeats = repeated_text.remove_repeats(spark, docs)
    results = {
        "simhash": simhash.near_duplicates(spark, docs), "embeddings": embeddings.linked_vectors(spark, vectors),
        "personal data": personal_data.find_spans(docs, personal_data.fit(spark, docs)),
        "rules": quality_rules.apply_rules(docs), "packing": packing.pack(spark, docs, path, 4096),
        "archive": web_archive.write_archive(spark, pages).records().select("page_id"),
        "mixing": mixing.mix(spark, docs), "repeats": repeats,
    }
    rank = lambda i: (i is not None, i)
    found = {name: sorted((r[0] for r in df.collect()), key=rank) for name, df in results.items()}
    assert found == {name: sorted(ids, key=rank) for name in results}
    removed = {(r.n_bytes, r.n_removed) for r in repeats.collect() if r.doc_id is None}
    assert removed == {(len(texts[0]), len(texts[0])), (len(texts[1]), 0)}
