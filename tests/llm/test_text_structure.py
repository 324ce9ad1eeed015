"""Repeated word runs, token alignment and toxicity against brute force and planted cases, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxiwave.llm import token_alignment, toxicity, word_runs

from .test_operators import prose


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run as (start, length, period), found by trying every period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(seed: int) -> list[int]:
    rng = random.Random(seed)
    words = [rng.randrange(rng.choice([1, 2, 3, 8])) for _ in range(rng.choice([0, 1, 5, 6, 7, 30, 80]))]
    for _ in range(rng.randint(0, 3)):
        unit = [rng.randrange(3) for _ in range(rng.randint(1, 7))]
        at = rng.randint(0, len(words))
        words[at:at] = (unit * rng.randint(3, 9))[:-rng.randint(1, len(unit))]
    return words


def test_runs_equal_brute_force():
    for seed in range(0, 900, 3):
        texts = [repetitive(seed + k) for k in range(3)]
        size = np.array(list(map(len, texts)))
        first, last, period = word_runs.word_runs(np.array(sum(texts, []), dtype=np.int64), np.repeat(np.arange(3), size))
        wanted = [(s + at, n, q) for text, at in zip(texts, np.cumsum(size) - size) for s, n, q in all_runs(text)]
        assert list(zip(first.tolist(), (last - first).tolist(), period.tolist())) == wanted


def test_run_report(spark, monkeypatch):
    texts = [None, "", " \n\t", "one two", "ha " * 6, "x ha ha ha ha ha y", "a b " * 9 + "a c d", prose(1, 4000),
             prose(2, 30) + " " + (prose(3, 50) + " ") * 7 + prose(4, 30), "no no no no no no " * 2 + "yes " * 12]
    rows = [(None if i == 3 else i, t, "x", 1) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, found int")
    found = Counter(map(tuple, word_runs.run_report(docs).collect()))
    wanted = Counter()
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs = all_runs(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        wanted[doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
               hashlib.sha256(lines).hexdigest(), hashlib.sha256(kept).hexdigest()] += 1
    assert found == wanted
    assert word_runs.run_report(docs.limit(0)).count() == 0


def test_runs_of_very_repetitive_texts():
    one = np.zeros(200_000, dtype=np.int64)
    assert [x.tolist() for x in word_runs.word_runs(one, one)] == [[0], [200_000], [1]]
    long = np.arange(200_000) % 49_999
    assert [x.tolist() for x in word_runs.word_runs(long, one)] == [[0], [200_000], [49_999]]


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_alignment_equals_brute_force(spark, vocabularies):
    texts = [None, "", " ", "one", "Internationalisation, naïvely 1234567!", "<|endoftext|> <s> is plain text", "a▁b",
             "two  spaces\n\n\tand tabs here ", "日本語のテキスト 😀😀", "x" * 3000, prose(1, 2000), prose(1, 30), prose(1, 30), "\x00",
             " " * 200_000 + "far"]
    ids = [None if i == 3 else 7 if i in (4, 5) else i for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in zip(ids, texts)], "doc_id long, text string, link int, row string")
    sides = token_alignment.ByteLevel(vocabularies[0]), token_alignment.Pieces(vocabularies[1])
    found, common = [], Counter()
    for text in texts:
        whole, spans = b" " + (text or "").encode(), []
        for side in sides:
            tokens = side.encode([text or ""])[0]
            ends = np.cumsum([len(side.bytes[t]) for t in tokens]).astype(int).tolist()
            spans.append(list(zip([0, *ends], ends, tokens)))
            if not text or b"".join(side.bytes[t] for t in tokens) != whole:
                spans = None
                break
        if spans is None:
            found.append(None)
            continue
        links, first = [], 0
        for s, e, x in spans[0]:
            while spans[1][first][1] <= s:
                first += 1
            for t, _, y in spans[1][first:]:
                if t >= e:
                    break
                links.append((x, y))
        shared = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [[[], []] for _ in shared]
        for turn, side in enumerate(spans):
            for _, e, x in side:
                groups[bisect_left(shared, e)][turn].append(str(x))
        groups = ["|".join(map(",".join, group)) for group in groups]
        common.update(set(links))
        found.append((len(spans[0]), len(spans[1]), len(groups), links, ";".join(groups)))
    highest = Counter()
    for (x, _), n in common.items():
        highest[x] = max(highest[x], n)
    wanted = Counter((i, *(f[:3] if f else (0, 0, 0)), len(f[3]) if f else 0, sum(common[p] == highest[p[0]] for p in f[3]) if f else 0,
                      sum(common[p] for p in f[3]) if f else 0, hashlib.sha256(f[4].encode()).hexdigest() if f else "")
                     for i, f in zip(ids, found))
    assert found[6] is None and found[5] and found[8]
    assert Counter(map(tuple, token_alignment.alignment_report(spark, docs, *vocabularies).collect())) == wanted
    assert token_alignment.alignment_report(spark, docs.limit(0), *vocabularies).count() == 0


def test_windows_are_forgotten_without_harm(vocabularies, monkeypatch):
    texts = [prose(s, 40) for s in range(6)]
    sides = token_alignment.ByteLevel(vocabularies[0]), token_alignment.Pieces(vocabularies[1])
    at_once = token_alignment.Aligner(*sides)(texts)
    monkeypatch.setattr(token_alignment, "WINDOWS_KEPT", 3)
    forgetful = token_alignment.Aligner(*sides)
    assert [forgetful([t])["groups"][0] for t in texts] == at_once["groups"].tolist()


def test_grammar_weighs_the_surroundings_of_an_insult():
    weight = lambda text: sum(toxicity.Reader({}).clauses(text.lower()))
    plain = weight("An idiot came by.")
    assert plain == toxicity.GIVEN_WEIGHT
    assert weight("You are an idiot.") > plain > weight("She called him an idiot.") > 0
    assert weight("He is not an idiot.") < plain / 2 and weight("He isn't an idiot.") < plain / 2
    assert weight('The word "idiot" is Greek.') < plain and weight("Not now. An idiot came by.") == plain
    assert weight("I will kill you") >= toxicity.THREAT_WEIGHT > weight("I will not kill you")
    assert weight("They kill time") == weight("You will see") == weight("") == 0


def test_toxicity_on_held_out_rows(spark):
    # Made-up insults: two whole words and one stem with changing endings.
    def text(i: int) -> str:
        words = prose(i, 60 + i % 90).split()
        for k in range(3 if i % 4 == 0 else 0):
            words[7 * k + 3] = ["zuffle", "grobbit", "blarnox" + words[k]][(i + k) % 3]
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i)) for i in range(800)] + [(900, None), (901, ""), (902, "zuffle"), (None, "fine")],
                                 "doc_id long, text string").withColumn("features", F.lit(1))
    labels = spark.range(800).selectExpr("id AS doc_id", "int(id % 4 = 0) AS label")
    known = labels.where(~toxicity.held_out(F.col("doc_id"))).unionAll(spark.createDataFrame([(3, None), (None, 1)], "doc_id long, label int"))
    model = toxicity.fit(spark, docs, known)
    scored = toxicity.score_documents(docs, model).persist()
    fresh = scored.where(toxicity.held_out(F.col("doc_id"))).join(labels, "doc_id")
    assert fresh.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("label")).cast("int"))).first()[0] > 0.97
    rest = {r.doc_id: r.score for r in scored.where("doc_id >= 900 OR doc_id IS NULL").collect()}
    assert max(rest[900], rest[901], rest[None]) < 0.5 < rest[902] and rest[900] == rest[901]
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


def test_toxicity_without_labels_uses_the_given_words(spark):
    docs = spark.createDataFrame([(1, "You are a worthless idiot!"), (2, "What a nice day it is today.")], "doc_id long, text string")
    model = toxicity.fit(spark, docs, spark.createDataFrame([(1, 1)], "doc_id long, label int"))
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert model == toxicity.ToxicityModel() and scores[1] > 0.5 > scores[2]
