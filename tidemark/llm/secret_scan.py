"""Finding credentials in texts by their form and by how random they look."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.spans import clear_of, count_of, joined, matches
from tidemark.llm.text import let
from tidemark.sources.tables import table_path

# Kinds of a fixed form: name, pattern, group whose length counts, and its least length. A match
# that is too short is dropped as a whole; the search goes on behind it.
FORMS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
)
# Any other long run of these characters is judged by the Markov models.
RANDOM = ("random", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+", 0, 20)
KINDS = [form[0] for form in (*FORMS, RANDOM)]

# Characters that the models tell apart; all others count as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_"
STATES = len(ALPHABET) + 1
MIN_LOG_RATIO = 12.0


def _matches(text: Column, form: tuple[str, str, int, int]) -> Column:
    """Matches of one form with their kind; those that are too short are dropped."""
    kind, pattern, group, least = form
    long_enough = F.filter(matches(text, pattern, group), lambda match: F.char_length(match.value) >= least)
    return F.transform(
        long_enough,
        lambda match: F.struct(match.start, F.lit(KINDS.index(kind)).alias("kind"), match.end.alias("end"), match.value),
    )


def training_samples(documents: DataFrame) -> DataFrame:
    """Labelled strings of all documents: ``value``, whether it is ``random``, and how ``often`` it is there.

    Ordinary ones are the words too short to be judged, in the forms that programs' identifiers have them: between underscores,
    with a capital at the start, and with a capital after the last letter. Random ones are digests of the same texts
    in base 64 and 16.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    found = F.regexp_extract_all("text", F.lit("[A-Za-z0-9]{2,}+"), F.lit(0))
    words = texts.select(F.explode(found).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("often"))
    words = words.where(F.char_length("word") < RANDOM[3])
    first, last = F.substring("word", 1, 1), F.right("word", F.lit(1))
    ordinary = F.explode(F.array(F.concat(F.lit("_"), "word", F.lit("_")), F.initcap("word"), F.concat(last, F.upper(first))))
    digest = F.sha2("text", 256)
    return words.select(ordinary.alias("value"), F.lit(False).alias("random"), "often").unionAll(
        texts.select(F.explode(F.array(F.base64(F.unhex(digest)), digest)), F.lit(True), F.lit(1).cast("long"))
    )


def log_ratios(samples: DataFrame) -> list[float]:
    """For each pair of states the log of how much likelier random strings have it in sequence.

    The counts are at most two per pair of states, however many samples there are.
    """
    pair = F.explode(
        F.transform(F.sequence(F.lit(1), F.char_length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))
    )
    counts = (
        samples.where(F.char_length("value") > 1)
        .select("random", "often", pair.alias("pair"))
        .select("random", "often", _state(F.substring("pair", 1, 1)).alias("a"), _state(F.substring("pair", 2, 1)).alias("b"))
        .groupBy("random", "a", "b").agg(F.sum("often").alias("often")).collect()
    )
    pairs = {(row.random, row.a, row.b): row.often for row in counts}
    firsts = Counter()
    for (random, a, _), count in pairs.items():
        firsts[random, a] += count

    def log_likelihood(random: bool, a: int, b: int) -> float:
        return math.log((pairs.get((random, a, b), 0) + 1) / (firsts[random, a] + STATES))

    return [
        log_likelihood(True, a, b) - log_likelihood(False, a, b)
        for a in range(STATES) for b in range(STATES)
    ]


def _state(character: Column) -> Column:
    return (F.instr(F.lit(ALPHABET), character) + (STATES - 1)) % STATES


def _log_ratio(value: Column, model: Column) -> Column:
    """Log-likelihood ratio of a string: above 0 if it is likelier random than ordinary."""
    states = F.transform(F.split(value, ""), _state)
    pairs = let(
        states, lambda s: F.zip_with(F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s)), lambda a, b: a * STATES + b)
    )
    return F.aggregate(pairs, F.lit(0.0), lambda total, at: total + F.get(model, at))


def find_secrets(
    documents: DataFrame, model: list[float], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Where each whole text holds credentials.

    Returns doc_id and spans: an array of start, kind (a place in ``KINDS``), end and value, by
    start and kind. Matches of the fixed forms are always spans. Other long strings are spans of
    kind random where ``model`` finds them likelier random by ``min_log_ratio`` and no fixed form
    covers them. Null and empty texts have no spans; every row is searched, also repeated ones.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    table = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in model)), ",").cast("array<double>")
    fixed = F.concat(*(_matches(text, form) for form in FORMS))

    def with_random(both: Column) -> Column:
        random = F.filter(both.long, lambda span: _log_ratio(span.value, table) >= min_log_ratio)
        return F.concat(both.fixed, clear_of(random, both.fixed))

    both = F.struct(fixed.alias("fixed"), _matches(text, RANDOM).alias("long"))
    return documents.select("doc_id", F.array_sort(let(both, with_random)).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of credentials by kind in every document, with all their positions."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    found = find_secrets(documents, log_ratios(training_samples(documents)))

    fixed = F.filter("spans", lambda span: span.kind < len(FORMS))
    counts = [count_of(F.col("spans"), kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[: len(FORMS)])]
    return found.select(
        "doc_id", *counts, F.sha2(joined(fixed, KINDS), 256).alias("base_sha256"), joined(F.col("spans"), KINDS).alias("spans")
    )
