"""Finding personal data in texts: certain forms by rule, others by what surrounds and makes them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.spans import clear_of, count_of, joined, matches
from tidemark.llm.text import let
from tidemark.sources.tables import table_path

# Certain forms. No match can begin inside a run of its own characters, which the patterns say so that
# the search does not try every place of a long run; an email may begin where the last one ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
CARD = r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"

# High-recall proposals: anything like an address, a number in several groups, and such a number from
# its bracket on. Proposals of different kinds may overlap.
PROPOSALS = {
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)*+",
    "number": r"(?<![0-9])[0-9]++(?:[\x20().-]{1,2}+[0-9]++)++",
    "local": r"\([0-9]++\)(?:[\x20.-]?+[0-9]++)++",
}
KINDS = ["email", "ip", "card", "phone", *PROPOSALS]
BASE = 4
MIN_DIGITS = 7
CONTACT = r"(?i)(?:phone|tel|call|fax|mobile|contact|mail|card|account)[^A-Za-z]*$"

# Largest value of each feature; a proposal's features are small whole numbers, so that all proposals of
# a corpus fit a table of counts, however large it is.
FEATURES = {"kind": 2, "digits": 17, "groups": 5, "first": 4, "last": 4, "marks": 15, "contact": 1, "follows": 2}
ROUNDS = 24
STEP = 0.3
# Share of personal data among the proposals that a threshold lets through, on documents not trained on.
PRECISION = 0.98
MIN_EVIDENCE = 20


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    doubled = F.array(*(F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    counted = F.transform(numbers, lambda n, i: F.when(i % 2 == 1, F.get(doubled, n)).otherwise(n))
    return F.aggregate(counted, F.lit(0), lambda total, n: total + n) % 10 == 0


def certain(text: Column) -> Column:
    """Emails, IPv4 addresses, card numbers with a right check digit, and international phone numbers."""

    def of_kind(found: Column, kind: int) -> Column:
        return F.transform(found, lambda m: F.struct(m.start, F.lit(kind).alias("kind"), m.end.alias("end")))

    cards = F.filter(
        matches(text, CARD),
        lambda m: let(_digits(m.value), lambda d: F.when(F.char_length(d).between(12, 19), luhn(d)).otherwise(False)),
    )
    phones = F.filter(matches(text, PHONE), lambda m: F.char_length(_digits(m.value)).between(9, 15))
    return F.concat(
        of_kind(matches(text, EMAIL), 0),
        of_kind(F.filter(matches(text, IP), lambda m: m.value.rlike(OCTETS)), 1),
        of_kind(cards, 2), of_kind(phones, 3),
    )


def proposals(text: Column) -> Column:
    """Spans that may be personal data, each with its kind and the ``FEATURES`` of its form and context."""

    def described(found: Column, kind: int) -> Column:
        def features(m: Column) -> Column:
            groups = F.filter(F.split(m.value, "[^0-9]+"), lambda group: group != "")
            length = lambda at: F.coalesce(F.char_length(F.try_element_at(groups, F.lit(at))), F.lit(0))
            marks = sum(F.when(F.instr(m.value, mark) > 0, 1 << n).otherwise(0) for n, mark in enumerate(" .-("))
            follows = F.when(m.before.rlike(r"[A-Za-z0-9]$"), 2).when(m.before.rlike(r"[^\s+]$"), 1).otherwise(0)
            values = {
                "kind": F.lit(kind), "digits": F.char_length(_digits(m.value)), "groups": F.size(groups), "first": length(1),
                "last": length(-1), "marks": marks, "contact": m.before.rlike(CONTACT).cast("int"), "follows": follows,
            }
            return F.struct(*(F.least(value, F.lit(FEATURES[name])).alias(name) for name, value in values.items()))

        return F.transform(
            found, lambda m: F.struct(m.start, F.lit(BASE + kind).alias("kind"), m.end.alias("end"), features(m).alias("features"))
        )

    def enough(name: str) -> Column:
        found = matches(text, PROPOSALS[name])
        return found if name == "address" else F.filter(found, lambda m: F.char_length(_digits(m.value)) >= MIN_DIGITS)

    return F.concat(*(described(enough(name), kind) for kind, name in enumerate(PROPOSALS)))


class Model:
    """Boosted trees of two levels on ``FEATURES``, and the least score of each kind of proposal.

    A tree is (feature, limit, branch, branch), a branch (feature, limit, score, score); the first
    branch or score is for values up to the limit.
    """

    def __init__(self, trees: list[tuple], thresholds: list[float]):
        self.trees, self.thresholds = trees, thresholds

    def score(self, features: Column) -> Column:
        def branch(node: tuple) -> Column:
            name, limit, low, high = node
            pick = lambda side: branch(side) if isinstance(side, tuple) else F.lit(side)
            return F.when(features[name] <= limit, pick(low)).otherwise(pick(high))

        return sum((branch(tree) for tree in self.trees), F.lit(0.0))


def training_counts(documents: DataFrame) -> DataFrame:
    """How often each combination of features is, and is not, part of a certain find.

    A number without its plus sign, or a part of it, looks the same whether a certain form covers it or
    not. So the certain finds teach what personal data looks like. ``half`` splits the documents in two.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def labelled(both: Column) -> Column:
        free = clear_of(both.proposed, both.certain)
        return F.concat(
            F.transform(both.proposed, lambda s: F.struct(s.features, F.lit(1).alias("all"), F.lit(0).alias("free"))),
            F.transform(free, lambda s: F.struct(s.features, F.lit(0).alias("all"), F.lit(1).alias("free"))),
        )

    rows = documents.where(text.rlike("[0-9]{2}|[@)\\]]")).select(
        F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"),
        F.explode(let(F.struct(proposals(text).alias("proposed"), certain(text).alias("certain")), labelled)).alias("s"),
    )
    return rows.groupBy("half", "s.features").agg(F.sum("s.all").alias("all"), F.sum("s.free").alias("free"))


def fit(counts: DataFrame) -> Model:
    """Boost trees on one half of the documents and set the thresholds on the other.

    The table of counts has at most a row per half and combination of features.
    """
    rows = counts.collect()
    values = np.array([[row.features[name] for name in FEATURES] for row in rows], np.int64).reshape(len(rows), len(FEATURES))
    half = np.array([row.half for row in rows], bool)
    total = np.array([row.all for row in rows], float)
    hits = total - np.array([row.free for row in rows], float)
    scores = np.zeros(len(rows))
    trees = []
    train = ~half

    def split(inside: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int):
        """The best tree of ``depth`` levels for some rows; ``scores`` grows by its result."""
        gain = lambda g, h: g * g / (h + 1.0)
        best = (-1.0, 0, 0)
        for at, most in enumerate(FEATURES.values()):
            g = np.cumsum(np.bincount(values[inside, at], slope[inside], most + 1))
            h = np.cumsum(np.bincount(values[inside, at], curve[inside], most + 1))
            gains = gain(g, h) + gain(g[-1] - g, h[-1] - h)
            best = max(best, (float(gains.max()), at, int(gains.argmax())))
        _, at, limit = best
        sides = []
        for side in (inside & (values[:, at] <= limit), inside & (values[:, at] > limit)):
            if depth > 1:
                sides.append(split(side, slope, curve, depth - 1))
            else:
                leaf = round(STEP * float(slope[side].sum() / (curve[side].sum() + 1.0)), 6)
                scores[side] += leaf
                sides.append(leaf)
        return (list(FEATURES)[at], limit, *sides)

    for _ in range(ROUNDS if len(rows) else 0):
        likely = 1 / (1 + np.exp(-scores))
        trees.append(split(np.ones(len(rows), bool), (hits - total * likely) * train, total * likely * (1 - likely) * train, 2))
    thresholds = []
    for kind in range(len(PROPOSALS)):
        mine = np.flatnonzero(half & (values[:, 0] == kind))
        mine = mine[np.argsort(-scores[mine], kind="stable")]
        found, seen = np.cumsum(hits[mine]), np.cumsum(total[mine])
        last = np.r_[np.diff(scores[mine]) != 0, True][: len(mine)]  # equal scores pass together
        good = np.flatnonzero(last & (found >= PRECISION * seen) & (seen >= MIN_EVIDENCE))
        thresholds.append(float(scores[mine[good[-1]]]) if len(good) else math.inf)
    return Model(trees, thresholds)


def find_personal_data(documents: DataFrame, model: Model) -> DataFrame:
    """Where each whole text holds personal data.

    Returns doc_id and spans: an array of start, kind (a place in ``KINDS``) and end, by start and kind;
    positions are in characters, ends exclusive. Certain forms are always spans. Proposals are spans if
    ``model`` finds them likely enough and no certain form covers a part of them. Null and empty texts have no spans; every row is searched, also repeated ones.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    least = F.array(*map(F.lit, model.thresholds))
    local = BASE + list(PROPOSALS).index("local")

    def with_likely(both: Column) -> Column:
        # Scores are sums in the same order as in training, but for rounding.
        likely = F.filter(both.proposed, lambda s: model.score(s.features) >= F.get(least, s.features.kind) - 1e-9)
        plain = F.transform(likely, lambda s: F.struct(s.start, s.kind, s.end))
        return F.concat(both.certain, let(clear_of(plain, both.certain), apart))

    def apart(spans: Column) -> Column:
        """A number from its bracket on goes before one that begins inside it."""
        whole = F.filter(spans, lambda s: s.kind == local)
        return let(whole, lambda w: F.concat(w, clear_of(F.filter(spans, lambda s: s.kind != local), w)))

    both = F.struct(certain(text).alias("certain"), proposals(text).alias("proposed"))
    return documents.select("doc_id", F.array_sort(let(both, with_likely)).alias("spans"))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of personal data by kind in every document, with all their positions."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    found = find_personal_data(documents, fit(training_counts(documents)))
    base = F.filter("spans", lambda span: span.kind < BASE)
    counts = [count_of(F.col("spans"), kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:BASE])]
    return found.select(
        "doc_id", *counts, F.sha2(joined(base, KINDS), 256).alias("base_sha256"), joined(F.col("spans"), KINDS).alias("spans")
    )
