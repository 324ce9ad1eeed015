"""A text quality classifier built from a sparse ensemble of rules.

A random forest over text statistics proposes rules: every path in a tree is
a conjunction of conditions. A logistic regression with an L1 penalty gives
weights to the few rules that matter, and those are compiled into one Spark
column expression, so a score can be explained rule by rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .staging import Staging
from .trees import paths, read_tree

#: Labelled rows that a model is fitted on, at most.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.002
STATISTICS = ("words", "word_length", "distinct_words", "repeated_words", "capitals", "symbols", "marks",
              "digits", "words_per_line", "repeated_lines")
CAPITALS, LETTERS = bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)])
SYMBOLS, MARKS, DIGITS = b"#*$%&|<>@^~={}[]\\/_+", b"!?.,;:'\"()-", b"0123456789"


def text_statistics(text: bytes) -> list[float]:
    """The numbers named in :data:`STATISTICS` for a UTF-8 text; all 0 without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    n, size = len(words), len(text)
    having = lambda of: size - len(text.translate(None, of))
    return [float(n), sum(map(len, words)) / n, len(set(words)) / n**0.8, sum(map(eq, words, words[1:])) / n,
            having(CAPITALS) / max(having(LETTERS), 1), having(SYMBOLS) / n, having(MARKS) / n, having(DIGITS) / n,
            n / len(lines), 1 - len(set(lines)) / len(lines)]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([text_statistics(t or b"") for t in batch])


@dataclass
class RuleEnsemble:
    """Weighted rules; each is a tuple of ``(statistic, is_above, threshold)``."""

    intercept: float
    rules: list[tuple[tuple, float]]

    def score(self, stats: Column) -> Column:
        """Probability of label 1 from a column of :func:`statistics`."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(condition(rule, stats), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """The rules as text, the heaviest first."""
        sign = {True: ">", False: "<="}
        return [f"{weight:+.3f} if " + " and ".join(f"{STATISTICS[f]} {sign[up]} {t:.4g}" for f, up, t in rule)
                for rule, weight in sorted(self.rules, key=lambda r: -abs(r[1]))]


def condition(rule: tuple, stats: Column) -> Column:
    """A rule as a boolean column."""
    met = F.lit(True)
    for feature, is_above, threshold in rule:
        met = met & (stats[feature] > threshold if is_above else stats[feature] <= threshold)
    return met


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit on documents with a ``label`` of 0 or 1 in ``labels(doc_id, label)``.

    At most ``training_rows`` labels are used, chosen by a hash of their ids.
    Null labels and labels of unknown documents are ignored. If only one class
    is left every score is that label; without any labels it is 0.5.
    """
    chosen = labels.where("label in (0, 1)").select(F.col("doc_id").alias("labelled"), F.col("label").cast("double"))
    chosen = chosen.orderBy(F.xxhash64("labelled"), "label").limit(training_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    rows = rows.select("label", statistics(F.col("text").cast("binary")).alias("stats"))
    rows = Staging(spark, "quality").write(rows, "training")
    classes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(classes) < 2:
        return RuleEnsemble({0.0: -20.0, 1.0: 20.0}.get(next(iter(classes), None), 0.0), [])
    rows = rows.coalesce(2).cache()
    forest = RandomForestClassifier(featuresCol="features", numTrees=TREES, maxDepth=DEPTH, seed=1,
                                    featureSubsetStrategy="onethird")
    model = forest.fit(rows.select("label", array_to_vector("stats").alias("features")))
    rules = sorted({tuple(sorted(path)) for tree in model.trees for path in paths(read_tree(tree))})
    if not rules:
        share = classes[1.0] / sum(classes.values())
        return RuleEnsemble(20.0 * (share > 0.5) - 10.0, [])
    met = F.array(*[condition(rule, F.col("stats")).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60)
    fitted = lasso.fit(rows.select("label", array_to_vector(met).alias("features")))
    rows.unpersist()
    weights = fitted.coefficients.toArray().tolist()
    return RuleEnsemble(float(fitted.intercept), [(r, w) for r, w in zip(rules, weights) if abs(w) > 1e-6])


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never used for fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """A model of ``labels.quality``, fitted without the held-out documents."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return fit(spark, docs, known)


def score_documents(docs: DataFrame, model: RuleEnsemble, column: str = "score") -> DataFrame:
    """``docs`` with a column of scores; null and empty texts are scored like texts without words."""
    found = docs.withColumn(column, statistics(F.col("text").cast("binary")))
    return found.withColumn(column, model.score(F.col(column)))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; 0.3 and above is predicted to be good."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    model = quality_model(spark, docs, read_table(spark, data_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
