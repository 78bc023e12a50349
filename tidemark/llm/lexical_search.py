"""Ranked search for short texts in a corpus, by weighted terms in whole numbers."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import stored
from tidemark.sources.tables import table_path

TOP = 20
# Letters and digits; every character beyond ASCII counts as one.
TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# Characters of sought texts that one pass over the corpus handles; more take further passes.
BLOCK_CHARS = 4_000_000
# Documents in a bucket of similar length of their impact vectors.
BUCKET = 256
NO_ID = -(1 << 63)  # stands for a missing doc_id


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def term_counts(documents: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """Each document's number of terms, and how often it has those of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, numbers, times = [], [], []
            for text in batch["text"]:
                found = terms(text.as_py())
                counts = Counter(map(vocabulary.get, found))
                counts.pop(None, None)
                totals.append(len(found))
                numbers.append(list(counts))
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(numbers, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "n_terms", "terms", "times"],
            )

    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, times array<long>"
    )


class Queries:
    """Sought texts as vectors: the weight of each term times its repeats."""

    def __init__(self, items: list[tuple[int, Counter]], weights: np.ndarray):
        self.ids = [item for item, _ in items]
        self.terms = [np.array(sorted(counts), np.int64) for _, counts in items]
        self.impacts = [
            np.array([counts[term] for term in sorted(counts)], np.int64) * weights[places]
            for (_, counts), places in zip(items, self.terms)
        ]
        self.lengths = np.array([np.linalg.norm(impacts.astype(float)) for impacts in self.impacts])


class Best:
    """The ``TOP`` highest scores of each query so far, ties by ascending document."""

    def __init__(self, queries: int):
        self.scores = [np.zeros(0, np.int64)] * queries
        self.documents = [np.zeros(0, np.int64)] * queries
        self.least = np.ones(queries)  # what a document must reach to matter

    def add(self, query: int, scores: np.ndarray, documents: np.ndarray) -> None:
        scores, documents = np.r_[self.scores[query], scores], np.r_[self.documents[query], documents]
        first = np.lexsort((documents, -scores))[:TOP]
        self.scores[query], self.documents[query] = scores[first], documents[first]
        if len(first) == TOP:
            self.least[query] = scores[first[-1]]


def _search(queries: Queries, vocabulary_size: int, n_docs: int, n_terms: int):
    """A function that finds the best documents of one partition for every query.

    A document's vector has the impact of each of its terms; the score is its product with a query's.
    Vectors are taken from the longest to the shortest, in buckets. No product exceeds that of the two
    lengths, so a query skips buckets whose longest vector cannot reach its best scores. In a bucket the
    query's heaviest term is looked up exactly and the rest bounded by length; only documents that
    still may reach the best scores get their exact score, in whole numbers.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.ids))
        heaviest = [int(impacts.argmax()) if len(impacts) else 0 for impacts in queries.impacts]
        for batch in batches:
            ids, totals = batch["doc_id"].to_numpy(), batch["n_terms"].to_numpy()
            sizes = np.diff(batch["terms"].offsets.to_numpy())
            places, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            owners = np.repeat(np.arange(len(ids)), sizes)
            discount = 100 - 25 + 25 * totals * n_docs // n_terms
            impacts = 1_000_000_000 * times // (1000 * times + 12 * discount[owners])
            lengths = np.sqrt(np.bincount(owners, impacts.astype(float) ** 2, len(ids)))
            order = np.argsort(-lengths, kind="stable")
            rank = np.empty(len(ids), np.int64)
            rank[order] = np.arange(len(ids))
            by_rank = np.argsort(rank[owners], kind="stable")
            starts = np.searchsorted(rank[owners][by_rank], np.arange(0, len(ids) + BUCKET, BUCKET))
            for bucket, first in enumerate(range(0, len(ids), BUCKET)):
                members = order[first : first + BUCKET]
                # A little more than the bounds, as they are rounded.
                alive = np.flatnonzero(queries.lengths * lengths[members[0]] * (1 + 1e-9) >= best.least)
                if not len(alive):
                    break  # all later vectors are shorter
                held = by_rank[starts[bucket] : starts[bucket + 1]]
                vectors = np.zeros((vocabulary_size, len(members)), np.int64)
                vectors[places[held], rank[owners[held]] - first] = impacts[held]
                squares = lengths[members] ** 2
                for query in alive:
                    sought, weights = queries.terms[query], queries.impacts[query]
                    one = vectors[sought[heaviest[query]]].astype(float)
                    heavy = float(weights[heaviest[query]])
                    rest = math.sqrt(max(queries.lengths[query] ** 2 - heavy**2, 0.0))
                    bound = heavy * one + rest * np.sqrt(np.maximum(squares - one**2, 0.0))
                    near = np.flatnonzero(bound * (1 + 1e-6) + 1 >= best.least[query])
                    if len(near):
                        scores = weights @ vectors[np.ix_(sought, near)]
                        good = scores >= best.least[query]
                        if good.any():
                            best.add(query, scores[good], ids[members[near[good]]])
        if queries.ids:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(queries.ids, [len(found) for found in best.scores]), pa.int64()),
                    pa.array(np.concatenate(best.documents)), pa.array(np.concatenate(best.scores)),
                ],
                ["item_id", "doc_id", "score"],
            )

    return search


def _search_block(documents: DataFrame, items: list[tuple[int, str | None]]) -> DataFrame:
    found = [(item, terms(text)) for item, text in items]
    vocabulary = {term: number for number, term in enumerate(sorted({term for _, all_terms in found for term in all_terms}))}
    counted = stored(term_counts(documents, vocabulary).where("n_terms > 0"), "search")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    # At most a row per sought term.
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    queries = Queries([(item, Counter(vocabulary[term] for term in all_terms)) for item, all_terms in found if all_terms], weights)
    return counted.select("doc_id", "n_terms", "terms", "times").mapInArrow(
        _search(queries, len(vocabulary), n_docs, n_terms), "item_id long, doc_id long, score long"
    )


def best_documents(documents: DataFrame, items: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``TOP`` documents of the corpus that score highest for each item.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. Rare terms
    weigh more, and repeats count less and less, the more so in long documents. Returns item_id, rank
    (from 1), doc_id and score; equal scores by ascending doc_id. Only scores above 0 count, so an item
    without terms, such as a null or empty text, has no rows. A document without terms is none at all.
    Repeated documents are ranked one by one, those without a doc_id first among equals. Equal items
    count once, and items that differ but share an id are ranked together.

    Each task keeps the best documents that it has seen, so that at most ``TOP`` per item and task are
    shuffled. Items are taken in blocks of about ``block_chars`` characters, with a pass over the corpus
    each.
    """
    size = F.coalesce(F.char_length("text"), F.lit(0)) + 1
    blocks = math.ceil((items.agg(F.sum(size)).first()[0] or 0) / block_chars)
    numbered = items.select("item_id", "text").distinct().select(F.col("item_id").cast("long"), "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1))).alias("block"))
    found = None
    for block in range(max(blocks, 1)):
        part = _search_block(documents, [(row.item_id, row.text) for row in numbered.where(F.col("block") == block).collect()])
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"
    )


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are closest to each benchmark item."""
    return best_documents(
        spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "benchmark"))
    )
