"""Toxicity scores from a weighted finite-state grammar of clauses.

A lone insulting word says little: "he is not stupid" and "she called him
stupid" are no insults. So texts run through a grammar composed of small
transducers. One recognises insults and one threats, and three weigh what
these find by its surroundings in the clause: a person it is aimed at, a
negation, reported speech. The weights of the matched clauses of a text,
against its length, give its score.

Function words and the commonest insults are given. All other insults are
learned from labelled texts, as words or as stems with any ending, and so is
the step from clause weights to a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .quality_classifier import held_out
from .staging import Staging

#: Labelled rows that a model is fitted on, at most.
TRAINING_ROWS = 20_000
#: Letters of a learned stem, and how unlikely (twice the log-likelihood ratio) its ties to a label must be by chance.
STEM, CHANCE = range(4, 9), 25.0
#: Tokens that a task remembers.
TOKENS_KEPT = 500_000
#: Weight of given insults and of threats; learned insults have the logarithm of their odds.
GIVEN_WEIGHT, THREAT_WEIGHT = 2.5, 5.0

# What words mean to the grammar, in English, German, French and Spanish.
OTHER, END, QUOTE, NEGATION, REPORT, PERSON, INTENT, HARM, INSULT = range(9)
WORDS = {
    NEGATION: "not no never nobody without hardly nicht kein keine nie niemals pas jamais aucun nunca jamás sin",
    REPORT: "said says called calls wrote claimed quoted allegedly sagte nannte schrieb dit disait appelé dijo llamó escribió",
    PERSON: "you your yourself u they them these those he she him her people du dich dein ihr euch sie tu toi vous ton ils elles "
            "tú ti usted ustedes ellos ellas",
    INTENT: "will shall gonna going must should werde werden vais allons voy vamos",
    HARM: "kill hurt beat destroy burn shoot stab hang strangle murder töten umbringen schlagen tuer frapper matar golpear",
    INSULT: "idiot idiots moron morons stupid loser losers scum worthless pathetic disgusting imbecile vermin dummkopf abschaum "
            "versager imbécile minable ordure idiota estúpido estúpida imbécil",
}
MEANING = {word: kind for kind, words in WORDS.items() for word in words.split()}
PARTS = re.compile(r"[^\W\d_]+(?:['’]t\b)?|[\"“”„«»]|[.!?;]")


@dataclass
class Transducer:
    """States and arcs ``(state, kind of word) -> (state, factor, weight)``; other words follow ``fading``.

    The weight is what an arc finds, the factor scales what any transducer finds there.
    """

    arcs: dict[tuple[int, int], tuple[int, float, float]]
    fading: dict[int, int] = field(default_factory=dict)
    factors: dict[int, float] = field(default_factory=dict)

    def states(self) -> list[int]:
        return sorted({0, *self.fading, *self.factors, *(to for to, _, _ in self.arcs.values())})

    def step(self, state: int, kind: int) -> tuple[int, float, float]:
        if (state, kind) in self.arcs:
            return self.arcs[state, kind]
        if kind == END:
            return 0, 1.0, 0.0
        return self.fading.get(state, state), self.factors.get(state, 1.0), 0.0


# States that fade count how many more words a sign holds for.
INSULTS = Transducer({(0, INSULT): (0, 1.0, 1.0)})
THREATS = Transducer({(0, INTENT): (3, 1.0, 0.0), **{(s, HARM): (6, 1.0, 0.0) for s in (1, 2, 3)},
                      **{(s, PERSON): (0, 1.0, THREAT_WEIGHT) for s in (4, 5, 6)}},
                     fading={3: 2, 2: 1, 1: 0, 6: 5, 5: 4, 4: 0})
TARGETS = Transducer({(s, PERSON): (5, 1.0, 0.0) for s in range(6)}, fading={s: s - 1 for s in range(1, 6)},
                     factors={s: 1.5 for s in range(1, 6)})
NEGATIONS = Transducer({(s, NEGATION): (3, 1.0, 0.0) for s in range(4)}, fading={s: s - 1 for s in range(1, 4)},
                       factors={s: 0.2 for s in range(1, 4)})
REPORTS = Transducer({(0, REPORT): (1, 1.0, 0.0), (0, QUOTE): (2, 1.0, 0.0), (1, QUOTE): (2, 1.0, 0.0),
                      (2, QUOTE): (0, 1.0, 0.0), (2, END): (2, 1.0, 0.0)}, factors={1: 0.4, 2: 0.4})


def compose(*parts: Transducer) -> list[list[tuple[int, float, float]]]:
    """One table ``[state][kind] -> (state, factor, weight)`` that runs all parts at once.

    Factors multiply and weights add up. An insult's weight of 1 stands for the word's own.
    """
    states = list(product(*(part.states() for part in parts)))
    number = {state: i for i, state in enumerate(states)}
    table = []
    for state in states:
        row = []
        for kind in range(INSULT + 1):
            steps = [part.step(s, kind) for part, s in zip(parts, state)]
            factor = float(np.prod([f for _, f, _ in steps]))
            row.append((number[tuple(to for to, _, _ in steps)], factor, factor * sum(w for _, _, w in steps)))
        table.append(row)
    return table


GRAMMAR = compose(INSULTS, THREATS, TARGETS, NEGATIONS, REPORTS)


class Reader(dict):
    """Tokens as ``(kind, weight)`` pairs, each read when first met.

    ``insults`` holds weights of words, written ``word$``, and of stems; the longest one that fits counts.
    """

    def __init__(self, insults: dict[str, float]):
        super().__init__()
        self.insults = insults

    def weight(self, word: str) -> float:
        for entry in (word + "$", *(word[:n] for n in reversed(STEM) if n <= len(word))):
            if entry in self.insults:
                return self.insults[entry]
        return GIVEN_WEIGHT if MEANING.get(word) == INSULT else 0.0

    def __missing__(self, token: str) -> tuple[tuple[int, float], ...]:
        found = []
        for part in PARTS.findall(token):
            weight = self.weight(part)
            if weight:
                found.append((INSULT, weight))
            elif part in MEANING:
                found.append((MEANING[part], 0.0))
            elif part[-2:] in ("'t", "’t"):
                found.append((NEGATION, 0.0))
            else:
                found.append((END if part in ".!?;" else OTHER if part[0].isalpha() else QUOTE, 0.0))
        if len(self) >= TOKENS_KEPT:
            self.clear()
        self[token] = tuple(found)
        return self[token]

    def clauses(self, line: str) -> Iterator[float]:
        """Weights of what the grammar finds in a line."""
        parts = list(chain.from_iterable(map(self.__getitem__, line.split())))
        if parts and max(parts)[0] >= HARM:
            state = 0
            for kind, weight in parts:
                state, _, found = GRAMMAR[state][kind]
                if found:
                    yield found * weight if kind == INSULT else found

    def features(self, text: str) -> list[float]:
        """Total weight, length, weight per length and the heaviest match of a text, and 1."""
        found = list(chain.from_iterable(map(self.clauses, text.lower().split("\n"))))
        words = len(text.split())
        total = sum(found)
        return [float(np.log1p(total)), float(np.log1p(words)), 20 * total / (words + 20), max(found, default=0.0), 1.0]


@dataclass
class ToxicityModel:
    """Learned insults, and weights of the features of a text; the given ones suit texts without labels."""

    insults: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = (2.0, -0.6, 0.8, 0.1, -2.5)

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; a null text is empty."""
        insults, weights = self.insults, np.array(self.weights)

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            reader = Reader(insults)
            for batch in batches:
                features = np.array([reader.features((t or b"").decode(errors="replace")) for t in batch]).reshape(-1, 5)
                yield pd.Series(1 / (1 + np.exp(-(features @ weights))))

        return F.pandas_udf(run, T.DoubleType())(text.cast("binary"))


@F.pandas_udf(T.ArrayType(T.StringType()))
def entries(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The distinct words and stems of texts, as :class:`Reader` looks them up."""
    for batch in batches:
        found = []
        for text in batch:
            words = set(re.findall(r"[^\W\d_]+", (text or b"").decode(errors="replace").lower()))
            found.append(list({w + "$" for w in words} | {w[:n] for w in words for n in STEM if n <= len(w)}))
        yield pd.Series(found)


def chance(ones: Column, zeros: Column, all_ones: float, all_zeros: float) -> Column:
    """Twice the log-likelihood ratio of an entry in ``ones`` and ``zeros`` texts being equally common in both."""
    def fit(k: Column, n: float, rate: Column) -> Column:
        return F.when(k > 0, k * F.ln(rate)).otherwise(0) + F.when(k < n, (n - k) * F.ln(1 - rate)).otherwise(0)

    both = (ones + zeros) / (all_ones + all_zeros)
    return 2 * (fit(ones, all_ones, ones / all_ones) + fit(zeros, all_zeros, zeros / all_zeros)
                - fit(ones, all_ones, both) - fit(zeros, all_zeros, both))


def learn_insults(rows: DataFrame, size: dict[tuple[int, int], int]) -> list[dict[str, float]]:
    """Insults learned without half 0, without half 1, and from all of ``rows(label, half, text)``.

    ``size`` counts the rows of each label and half. An entry's weight is the
    logarithm of how much more common it is in texts with label 1.
    """
    one = lambda label, half: F.count_if((F.col("label") == label) & (F.col("half") == half))
    counts = rows.select("label", "half", F.explode(entries(F.col("text").cast("binary"))).alias("entry")).groupBy("entry").agg(
        *[one(label, half).alias(f"n{label}{half}") for label in (0, 1) for half in (0, 1)])
    kept = []
    for halves in ((1,), (0,), (0, 1)):
        ones, zeros = (sum(F.col(f"n{label}{h}") for h in halves) for label in (1, 0))
        all_ones, all_zeros = (float(sum(size.get((label, h), 0) for h in halves)) for label in (1, 0))
        if not all_ones or not all_zeros:
            kept.append({})
            continue
        more = ones / all_ones > zeros / all_zeros
        weight = F.ln((ones + 0.5) / (all_ones + 1)) - F.ln((zeros + 0.5) / (all_zeros + 1))
        found = counts.where(more).where(chance(ones, zeros, all_ones, all_zeros) > CHANCE).select(
            "entry", weight.alias("weight"), ones.alias("ones"), zeros.alias("zeros")).collect()
        # A stem that stands in no more texts than one of its words is that word.
        alike = lambda r: (r["entry"][:STEM[0]], r["ones"], r["zeros"])
        longest = {alike(r): r["entry"] for r in sorted(found, key=lambda r: len(r["entry"]))}
        kept.append({r["entry"]: r["weight"] for r in found
                     if r["entry"] == longest[alike(r)] or not longest[alike(r)].startswith(r["entry"])})
    return kept


def logistic_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; the last feature is constant and not held back."""
    scale = features.std(axis=0)
    scale[scale == 0] = 1.0
    x, hold = features / scale, np.r_[np.full(features.shape[1] - 1, 0.5), 1e-6]
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ weights)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(hold), x.T @ (p - labels) + hold * weights)
        weights -= np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-9:
            break
    return weights / scale


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on documents with a ``label`` of 0 or 1 in ``labels(doc_id, label)``.

    At most ``training_rows`` labels are used, chosen by a hash of their ids.
    Null labels and labels of unknown documents are ignored. Each half of the
    rows is weighed with the insults of the other half, so that words that
    are rare by chance do not count too much. Unless both labels occur, the
    model has only what is given.
    """
    chosen = labels.where("label in (0, 1)").select(F.col("doc_id").alias("labelled"), F.col("label").cast("int"))
    chosen = chosen.orderBy(F.xxhash64("labelled"), "label").limit(training_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    rows = Staging(spark, "toxicity").write(rows.select(
        "label", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"), "text"), "training")
    size = {(r["label"], r["half"]): r["count"] for r in rows.groupBy("label", "half").count().collect()}
    if len({label for label, _ in size}) < 2:
        return ToxicityModel()
    *others, insults = learn_insults(rows, size)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def features(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        readers = [Reader(known) for known in others]
        for halves, texts in batches:
            yield pd.Series([readers[h].features((t or b"").decode(errors="replace")) for h, t in zip(halves, texts)])

    found = rows.select("label", features("half", F.col("text").cast("binary")).alias("features")).toPandas()
    weights = logistic_weights(np.array(found["features"].tolist()), found["label"].to_numpy(dtype=float))
    return ToxicityModel(insults, tuple(weights.tolist()))


def score_documents(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with a column of toxicity scores from 0 to 1; a null text is scored like an empty one."""
    return docs.withColumn(column, model.score(F.col("text")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; 0.5 and above is predicted to be toxic."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = fit(spark, docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return score_documents(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                               (F.col("score") >= 0.5).cast("int").alias("predicted"))
