"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.wordhash import text_blocks, word_hashes
from tidemark.sources.tables import table_path

TRAINING_DOCS = 3_000
# Bytes of text that are collected for training, at most.
TRAINING_BYTES = 32_000_000
# Lines that are trained as one chain, at most; longer texts make several.
CHAIN_LINES = 200
STEPS = 300
GOOD = 0.5


def _bytes(*ranges: tuple[str, str]) -> np.ndarray:
    held = np.zeros(256, bool)
    for first, last in ranges:
        held[ord(first) : ord(last) + 1] = True
    return held


# Kinds of characters whose share in a line is a feature; bytes from 0x80 are letters with accents.
KINDS = (
    _bytes(("A", "Z")),
    _bytes(("0", "9")),
    _bytes(("#", "&"), ("*", "*"), ("<", ">"), ("@", "@"), ("[", "`"), ("{", "~")),
    _bytes(("!", "!"), ("?", "?")),
    _bytes((",", "."), (":", ";")),
    _bytes(("\x80", "\xff")),
)


def line_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: lines per text, characters (bytes) per line, and features per line.

    Features are the line's own, then those of the line before and of the line after it (zero at
    the ends of the text). A null or empty text is one empty line.
    """
    for data, ends in text_blocks(texts):
        breaks = np.flatnonzero(data == 0x0A)
        text_starts = np.r_[0, ends[:-1]]
        starts = np.sort(np.r_[text_starts, breaks + 1], kind="stable")
        # A text that ends in a line break has an empty last line, also before another text.
        per_text = np.searchsorted(breaks, ends) - np.searchsorted(breaks, text_starts) + 1
        last = np.cumsum(per_text) - 1
        stops = np.r_[starts[1:] - 1, 0]
        stops[last] = ends
        size = stops - starts
        length = np.maximum(size, 1)
        shares = []
        for kind in KINDS:
            total = np.r_[0, np.cumsum(kind[data])]
            shares.append((total[stops] - total[starts]) / length)
        words, hashes = word_hashes(data, ends)
        again = np.r_[0, np.cumsum(np.r_[False, hashes[1:] == hashes[:-1]])] if len(words) else np.zeros(1)
        first_word, end_word = np.searchsorted(words, starts), np.searchsorted(words, stops)
        n_words = np.maximum(end_word - first_word, 1)
        own = np.stack(
            [*shares, (again[end_word] - again[first_word]) / n_words, np.minimum(size / n_words, 40) / 10, np.log1p(size) / 5, n_words < 4], 1
        )
        before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
        before[np.r_[0, last[:-1] + 1]] = 0
        after[last] = 0
        yield per_text, size, np.concatenate([own, before, after, np.ones((len(own), 1))], 1)


@dataclass
class LineModel:
    """Weights of the features for a good line, and of each pair of neighbouring labels."""

    weights: np.ndarray
    pairs: np.ndarray


def _by_place(per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of lines by their place in their text, longest texts first, and lines per place.

    All texts then advance together: the lines at a place follow the first lines of the place before.
    """
    rank = np.argsort(np.argsort(-per_text, kind="stable"), kind="stable")
    text = np.repeat(np.arange(len(per_text)), per_text)
    place = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return np.lexsort((rank[text], place)), np.bincount(place)


def _forward_backward(
    good: np.ndarray, pairs: np.ndarray, counts: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected counts of neighbouring labels by weight."""
    starts = np.cumsum(counts) - counts
    potential = np.exp(np.stack([np.minimum(0, -good), np.minimum(0, good)], 1))
    change = np.exp(pairs)
    forward, backward = np.empty_like(potential), np.ones_like(potential)
    for at, (start, n) in enumerate(zip(starts, counts)):
        above = forward[starts[at - 1] :][:n] @ change if at else 1.0
        forward[start : start + n] = potential[start : start + n] * above
        forward[start : start + n] /= forward[start : start + n].sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for at in range(len(counts) - 1, 0, -1):
        start, n, above = starts[at], counts[at], starts[at - 1]
        below = potential[start : start + n] * backward[start : start + n]
        both = forward[above : above + n, :, None] * change * below[:, None, :]
        expected += np.einsum("i,ijk->jk", weight[start : start + n] / both.sum((1, 2)), both)
        message = below @ change.T
        backward[above : above + n] = message / message.sum(1, keepdims=True)
    joint = forward * backward
    return joint[:, 1] / joint.sum(1), expected


def fit(texts: pa.Array, labels: np.ndarray, steps: int = STEPS) -> LineModel:
    """Weights under which lines most likely have their text's label (1 good, 0 bad)."""
    blocks = list(line_features(texts))
    per_text = np.concatenate([block[0] for block in blocks])
    features = np.concatenate([block[2] for block in blocks])
    chains = -(-per_text // CHAIN_LINES)
    last = np.cumsum(chains) - 1
    rest = per_text - (chains - 1) * CHAIN_LINES
    labels, per_text = np.repeat(labels, chains), np.full(chains.sum(), CHAIN_LINES)
    per_text[last] = rest
    order, counts = _by_place(per_text)
    features, truth = features[order], np.repeat(labels, per_text)[order]
    # Lines of good and of bad texts weigh the same in total, so that 0.5 separates them.
    share = 0.5 / np.maximum(np.bincount(truth, minlength=2), 1)
    weight = share[truth]
    # A text's lines share its label, so all its neighbouring pairs are of equal labels.
    observed = np.diag(np.bincount(labels, per_text - 1, 2) * share)
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    state = [np.zeros_like(model.weights), np.zeros_like(model.weights), np.zeros((2, 2)), np.zeros((2, 2))]
    for step in range(1, steps + 1):
        chance, expected = _forward_backward(features @ model.weights, model.pairs, counts, weight)
        slopes = (
            features.T @ (weight * (truth - chance)) - 1e-4 * model.weights,
            observed - expected - 1e-2 * model.pairs,
        )
        for which, (value, slope) in enumerate(zip((model.weights, model.pairs), slopes)):
            mean, square = state[2 * which], state[2 * which + 1]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def text_scores(texts: pa.Array, model: LineModel) -> np.ndarray:
    """The share of each text that stands in good lines, by the lines' probabilities."""
    scores = []
    for per_text, size, features in line_features(texts):
        order, counts = _by_place(per_text)
        chance = np.empty(len(order))
        chance[order] = _forward_backward((features @ model.weights)[order], model.pairs, counts, np.ones(len(order)))[0]
        first = np.cumsum(per_text) - per_text
        weight = size + 1
        scores.append(np.add.reduceat(chance * weight, first) / np.add.reduceat(weight, first))
    return np.concatenate(scores) if scores else np.zeros(0)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the classifier on it."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def train(
    documents: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS, max_bytes: int = TRAINING_BYTES
) -> LineModel | None:
    """A model from a bounded sample of labelled documents; None without any.

    At most ``max_docs`` are chosen by hash, long ones included. Should their texts pass ``max_bytes``
    together, the longest of them are left out. Of rows that share a doc_id, one is used.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id")).limit(max_docs)
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
        .withColumn("bytes", F.sum(size).over(Window.orderBy(size, "doc_id")))
        .where(F.col("bytes") <= max_bytes)
        .select("doc_id", "text", "quality").toArrow().sort_by("doc_id")
    )
    if not rows.num_rows:
        return None
    return fit(rows["text"].combine_chunks(), rows["quality"].to_numpy().astype(np.int64))


def quality_score(text: Column, model: LineModel | None) -> Column:
    """Score of whole texts, from 0 (bad) to 1 (good).

    Null and empty texts are scored as one empty line. Without a model all scores are 1, so that
    nothing is rejected unseen.
    """
    if model is None:
        return F.lit(1.0)
    return F.arrow_udf(lambda texts: pa.array(text_scores(texts, model), pa.float64()), "double")(text)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, with whether it was held out from training."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    model = train(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    scores = documents.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
