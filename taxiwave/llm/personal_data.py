"""Personal data in texts: strict patterns widened by gradient-boosted trees.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their standard notation, and those spans are always kept. Three
high-recall generators also propose spans in looser notations ("name at host
dot com", a phone number without its country code); they overlap and are
often wrong. Boosted trees judge each proposal by its format and its context,
and one calibrated threshold per kind selects what is added.

The trees learn from the corpus itself: strict spans rewritten in the looser
notations are positive examples; proposals whose format fits no kind are
negative ones. A proposal that may well be personal data is neither, so the
threshold does not depend on how much loosely written data a corpus holds.
Invented examples of every kind are added, so a kind that is rare or missing
in a corpus is still known in all its notations.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .staging import Staging, unused_name
from .trees import Tree, read_tree

KINDS = ("email", "ip", "card", "phone")
#: Documents drawn at random for the trees to learn from, and those drawn for each kind among the documents that show it.
TRAINING_DOCUMENTS, KIND_DOCUMENTS = 20_000, 2_000
#: Texts with invented examples of every kind.
INVENTED_TEXTS = 400
#: Boosting rounds and depth of a tree.
ROUNDS, DEPTH = 10, 3
#: Share of added spans that must be right, as measured on the training examples.
PRECISION = 0.995

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What every document with a strict span of a kind contains, as patterns for Spark.
SIGNS = {"email": r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
         "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9](?:[\x20().-]*[0-9]){8}"}
#: Looser notations: an address with "at" and "dot" in words, any long run of digits,
#: and four short numbers with the same mark between them, also in brackets or blanks.
WORDED_ADDRESS = re.compile(r"[\w.%+-]{1,64} ?(?:\(at\)|\[at\]|<at>| at ) ?[\w-]{1,63}"
                            r"(?: ?(?:\(dot\)|\[dot\]|<dot>| dot |\.) ?[\w-]{1,63}){1,4}", re.I)
DIGIT_RUN = re.compile(r"(?<![A-Za-z0-9])[(+]?[0-9](?:[\x20().,/\-]{0,2}[0-9]){7,24}(?![A-Za-z0-9])")
FOUR_NUMBERS = re.compile(r"[0-9](?<![A-Za-z0-9][0-9])[0-9]{0,2}[\x20\[(]?([.,/_-])[\x20\])]?[0-9]{1,3}"
                          r"(?:[\x20\[(]?\1[\x20\])]?[0-9]{1,3}){2}(?![A-Za-z0-9])")
#: Numbers that are something else: dates, year ranges, amounts with thousands separators, decimal fractions.
OTHER_NUMBER = re.compile(r"(?:19|20)[0-9]{2}([-/. ]?)[01][0-9]\1[0-3][0-9](?![0-9]).*"
                          r"|[0-3]?[0-9]([-/.])[0-3]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9]).*"
                          r"|(?:19|20)[0-9]{2} ?[-/,] ?(?:19|20)[0-9]{2}"
                          r"|[0-9]{1,3}(?:,[0-9]{3}){2,}(?:\.[0-9]+)?|[0-9]+\.[0-9]+", re.S)
CUES = re.compile(r"mail|contact|address|write|phone|tel\b|call|mobile|fax|card|visa|credit|payment|host|server|\bip\b", re.I)
FEATURES = ("length", "digits", "groups", "longest_group", "dots", "dashes", "spaces", "brackets", "plus", "commas",
            "luhn", "octets", "worded", "dot_words", "letter_before", "letter_after", "cue_before")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d * 2 - 9 * (d > 4) for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Standard notations, leftmost and non-overlapping per kind, in order of kind and start.

    A match that fails its check (octets over 255, wrong number of digits or
    check digit) is dropped and not searched again.
    """
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        first = end + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if first < at else None
        if domain:
            spans.append(("email", first, domain.end()))
        end = domain.end() if domain else at + 1
        at = text.find("@", end)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m.group())
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(re.sub(r"[^0-9]", "", m.group())) <= 15:
                spans.append(("phone", *m.span()))
    return spans


class Places:
    """Stretches of a text that are taken; whether another one is free takes a binary search."""

    def __init__(self, spans: list[Span] = ()):
        taken = sorted((start, end) for _, start, end in spans)
        self.starts = [start for start, _ in taken]
        self.ends = list(accumulate((end for _, end in taken), max))

    def free(self, start: int, end: int) -> bool:
        """Whether the stretch overlaps none that is taken."""
        before = bisect_left(self.starts, end)
        return before == 0 or self.ends[before - 1] <= start

    def take(self, start: int, end: int) -> None:
        """Take a stretch that is free."""
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def proposals(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """Spans in looser notations that do not touch a strict span."""
    found = list({m.span(): None for pattern in (DIGIT_RUN, FOUR_NUMBERS) for m in pattern.finditer(text)})
    if re.search(r"[(\[< ]at[)\]> ]", text, re.I) and re.search(r"\w ?[(\[<]?(?:dot|\.)[)\]>]? ?\w", text, re.I):
        found += [m.span() for m in WORDED_ADDRESS.finditer(text)]
    places = Places(taken)
    return [(s, e) for s, e in found if places.free(s, e)]


def may_be_personal(text: str, start: int, end: int) -> bool:
    """Whether a proposal fits some kind by its number of digits, check digit, octets or host name.

    A plain number or a list with commas fits only after a word that hints at personal data.
    """
    span = text[start:end]
    at = re.search(r"[(\[< ]at[)\]> ]", span, re.I)
    if at:
        return bool(re.search(r"\bdot\b|\w\.\w", span[at.end():], re.I))
    if re.fullmatch(r"[0-9]+(?:, ?[0-9]+)*", span) and not CUES.search(text[max(0, start - 30):start]):
        return False
    digits, groups = re.sub(r"[^0-9]", "", span), re.findall(r"[0-9]+", span)
    if len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups):
        return True
    if 13 <= len(digits) <= 19 and luhn(digits):
        return True
    return 8 <= len(digits) <= 15 and not OTHER_NUMBER.fullmatch(span)


def describe(text: str, start: int, end: int) -> list[float]:
    """Format and context of a span, as the numbers named in :data:`FEATURES`."""
    span, before = text[start:end], text[max(0, start - 30):start]
    digits, groups = re.sub(r"[^0-9]", "", span), re.findall(r"[0-9]+", span)
    worded = re.search(r"[(\[<]at[)\]>]", span, re.I)
    octets = len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    return [len(span), len(digits), len(groups), max(map(len, groups), default=0), span.count("."), span.count("-"),
            span.count(" "), span.count("(") + span.count("["), span.startswith("+"), span.count(",") + span.count("/"),
            len(digits) > 1 and luhn(digits), octets, 2.0 if worded else float(" at " in span.lower()),
            len(re.findall(r"\bdot\b", span, re.I)), text[start - 1:start].isalnum(), text[end:end + 1].isalnum(),
            bool(CUES.search(before))]


def looser(kind: str, value: str, turn: int) -> str:
    """A strict span rewritten in another common notation."""
    if kind == "email":
        at, dot = ((" (at) ", " (dot) "), ("[at]", "[dot]"), (" at ", " dot "), ("(at)", "."))[turn % 4]
        name, _, host = value.partition("@")
        return name + at + host.replace(".", dot)
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "phone":
        d = digits[-10:]
        return (f"({d[:3]}) {d[3:6]}-{d[6:]}", f"{d[:3]}-{d[3:6]}-{d[6:]}", f"{d[:3]}.{d[3:6]}.{d[6:]}",
                f"{d[:3]} {d[3:6]} {d[6:]}", f"{digits[:-10] or 0}-{d[:3]}-{d[3:6]}-{d[6:]}", d)[turn % 6]
    if kind == "card":
        return (".", "  ", "/")[turn % 3].join(re.findall(r".{1,4}", digits))
    return (" . ", "-", ", ", "[.]")[turn % 4].join(value.split("."))


def examples(text: str) -> Iterator[tuple[str | None, list[float]]]:
    """Kind and features of training examples in one text; no kind marks a negative one."""
    strict = strict_spans(text)
    for turn, (kind, start, end) in enumerate(strict):
        value = looser(kind, text[start:end], turn + start)
        around = text[max(0, start - 30):start] + value + text[end:end + 30]
        first = min(30, start)
        for s, e in proposals(around[:first + len(value)], []):
            if s <= first + 1 and e >= first + len(value) - 1 and may_be_personal(around, s, e):
                yield kind, describe(around, s, e)
    for start, end in proposals(text, strict):
        if not may_be_personal(text, start, end):
            yield None, describe(text, start, end)


def invented_texts() -> Iterator[str]:
    """Short texts, each with an invented span of some kind or another number, after a hint or none."""
    rng = random.Random(1)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
    for _ in range(INVENTED_TEXTS):
        card, day = "4" + digits(14), f"20{digits(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}"
        for span in (f"{word()}.{word()}@{word()}.com", f"{word()}@{word()}.{word()}.org",
                     ".".join(str(rng.randint(0, 255)) for _ in range(4)), f"10.{rng.randint(0, 9)}.0.{rng.randint(1, 99)}",
                     next(card + c for c in "0123456789" if luhn(card + c)),
                     f"+{rng.randint(1, 99)} {rng.randint(2, 9)}{digits(9)}",
                     day, f"{day} {digits(2)}", f"19{digits(2)}-20{digits(2)}", f"{rng.randint(1, 999)},{digits(3)},{digits(3)}",
                     f"{digits(2)}.{digits(8)}", digits(rng.randint(8, 12)), digits(22),
                     ", ".join(str(rng.randint(1, 99)) for _ in range(rng.randint(4, 9))), f"{word()} at {word()}. {word()}"):
            yield f"{word()} {rng.choice(('phone', 'write to', 'card', 'server', 'and', 'on', 'with', word()))} {span} {word()}"


class SpanModel:
    """One boosted ensemble per kind with the threshold that selects its spans."""

    def __init__(self):
        self.kinds: dict[str, tuple[list[tuple[float, Tree]], float]] = {}

    @staticmethod
    def margin(trees: list[tuple[float, Tree]], features: list[float]) -> float:
        total = 0.0
        for weight, node in trees:
            while isinstance(node, tuple):
                node = node[2] if features[node[0]] <= node[1] else node[3]
            total += weight * node
        return total

    def select(self, text: str, taken: list[Span]) -> list[Span]:
        """Added spans: the best-scoring proposals over their threshold that do not overlap."""
        scored = []
        for start, end in proposals(text, taken):
            features = describe(text, start, end)
            for kind, (trees, least) in self.kinds.items():
                margin = self.margin(trees, features)
                if margin >= least:
                    scored.append((least - margin, start, end, kind))
        chosen, places = [], Places()
        for _, start, end, kind in sorted(scored):
            if places.free(start, end):
                places.take(start, end)
                chosen.append((kind, start, end))
        return chosen


def training_sample(docs: DataFrame, training_documents: int) -> DataFrame:
    """Texts of random documents, and of more documents for each kind that few of those would show."""
    shown = [F.col("text").rlike(SIGNS[kind]) for kind in KINDS]
    total, *counts = docs.agg(F.count("*"), *[F.count_if(sign) for sign in shown]).first()
    draw, wanted = F.col("draw"), F.col("draw") < training_documents / max(total, 1)
    for sign, count in zip(shown, counts):
        wanted = wanted | ((draw < KIND_DOCUMENTS / max(count, 1)) & sign)
    return docs.select("text", F.rand(3).alias("draw")).where(wanted).select("text")


def fit(spark: SparkSession, docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> SpanModel:
    """Boosted trees for every kind, fitted on a bounded sample of ``docs`` and on invented examples."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(kind, [float(x) for x in features]) for t in batch["text"] for kind, features in examples(t or "")]
            yield pd.DataFrame(rows, columns=["kind", "features"])

    texts = training_sample(docs, training_documents).unionAll(
        spark.createDataFrame([(t,) for t in invented_texts()], "text string").coalesce(1))
    rows = Staging(spark, "personal-data").write(
        texts.mapInPandas(collect, "kind string, features array<double>"), "examples")
    model = SpanModel()
    for kind in KINDS:
        label = F.coalesce((F.col("kind") == kind).cast("double"), F.lit(0.0)).alias("label")
        data = rows.select(label, array_to_vector("features").alias("vector"), "features").coalesce(1).cache()
        boosted = GBTClassifier(featuresCol="vector", maxIter=ROUNDS, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(data)
        trees = list(zip(boosted.treeWeights, map(read_tree, boosted.trees)))
        margin = F.udf(lambda x: SpanModel.margin(trees, x), "double")
        # One row per distinct margin: a few trees of bounded depth give a bounded number.
        found = data.groupBy(F.round(margin("features"), 6).alias("margin")).agg(
            F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("margin")).collect()
        data.unpersist()
        right, total = np.cumsum([[r["right"], r["all"]] for r in found], axis=0).T
        good = np.flatnonzero(right >= PRECISION * total)
        if good.size:
            model.kinds[kind] = (trees, max(0.0, found[good[-1]]["margin"] - 1e-6))
    return model


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with ``strict`` and ``added``: arrays of ``(kind, start, end)``.

    Positions are code points, the end exclusive. A null or empty text has no
    spans. Whole texts are searched, and columns of other names are kept.
    """

    @F.pandas_udf("struct<strict: array<struct<kind: string, start: int, end: int>>, "
                  "added: array<struct<kind: string, start: int, end: int>>>")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        name = ("kind", "start", "end")
        for batch in texts:
            strict = [strict_spans(t or "") for t in batch]
            added = [model.select(t or "", s) for t, s in zip(batch, strict)]
            yield pd.DataFrame({k: [[dict(zip(name, s)) for s in spans] for spans in v]
                                for k, v in (("strict", strict), ("added", added))})

    found = unused_name(docs)
    return docs.withColumn(found, search("text")).select(
        *[c for c in docs.columns if c not in ("strict", "added")], f"{found}.strict", f"{found}.added")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as ``[EMAIL]``.

    Where spans of two kinds overlap, the whole stretch is replaced once.
    """

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            out = []
            for text in batch:
                strict = strict_spans(text or "")
                parts, end = [], 0
                for kind, start, stop in sorted(strict + model.select(text or "", strict), key=lambda s: (s[1], -s[2])):
                    if start >= end:
                        parts += [text[end:start], f"[{kind.upper()}]"]
                    end = max(end, stop)
                out.append("".join(parts) + text[end:] if parts else text)
            yield pd.Series(out, dtype=object)

    return docs.withColumn("text", clean("text"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind of the strict spans, and all spans as text.

    Spans are written ``kind:start:end`` in order of kind and start, separated
    by commas; ``base_sha256`` is the digest of that text for the strict ones.
    """
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    found = find_spans(docs, fit(spark, docs)).drop("text")
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).cast("int")
    listed = lambda spans: F.array_join(F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"),
                                                           s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[number(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                        listed(F.concat("strict", "added")).alias("spans"))
