"""Stretches of text that repeat the same words over and over, such as looping generated text."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MIN_WORDS = 6
MIN_EXPONENT = 4
# The words that two neighbouring periods of the shortest run share; every other run shares more.
SHARED = MIN_WORDS - 1

RUNS = "array<struct<start:long,length:long,period:long>>"


def suffix_order(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that begin at ``places`` in order, and how many words each shares with the one before.

    Ranks of stretches of 1, 2, 4, ... words give both: the last ranks sort the suffixes, and two
    suffixes share the longest stretches, one after another, in which their ranks are equal.
    """
    count = len(words)
    ranks = [np.append(words, -1)]
    width = 1
    while width < count and ranks[-1].max() < count - 1:
        last = ranks[-1]
        following = last[np.minimum(np.arange(count + 1) + width, count)]
        _, rank = np.unique((last + 1) * (count + 2) + following + 1, return_inverse=True)
        ranks.append(rank - 1)  # the end of the text stays -1, before all words
        width *= 2
    order = places[np.argsort(ranks[-1][places], kind="stable")]
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        equal = (ranks[level][a] == ranks[level][b]) & (a < count) & (b < count)
        step = np.where(equal, 1 << level, 0)
        shared += step
        a, b = np.minimum(a + step, count), np.minimum(b + step, count)
    return order, shared


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a text as (start, length, period), by start and period.

    ``words`` holds a number per word, equal for equal words, below their count. A run with period q
    is a pair of equal stretches q words apart that no word before or after extends, and that are at
    least three times as long as q. Suffixes that share their first words make a tree. Going up in it,
    each node joins the places of its branches, which all begin with the node's words. Two places from
    different branches share no more than that, and if the words to their left differ too, the pair
    cannot be extended. Only neighbouring places matter: a place between two others would give a
    shorter period.
    """
    places = _repeated(words)
    if not len(places):
        return []
    order, shared = suffix_order(words, places)
    left = np.append(words, -1)[places - 1] if places[0] else np.r_[-1, words[places[1:] - 1]]
    left = dict(zip(places.tolist(), left.tolist()))
    found: dict[tuple[int, int], int] = {}

    def join(one: list[int], other: list[int], depth: int) -> list[int]:
        small, large = (one, other) if len(one) < len(other) else (other, one)
        longest = depth // (MIN_EXPONENT - 1)
        for place in small:
            at = bisect_left(large, place)
            for first, second in ((large[at - 1] if at else None, place), (place, large[at] if at < len(large) else None)):
                if first is None or second is None or second - first > longest or left[first] == left[second]:
                    continue
                run = first, second + depth - first
                if run[1] >= MIN_WORDS:
                    found[run] = min(found.get(run, depth), second - first)
        for place in small:
            insort(large, place)
        return large

    open_nodes: list[tuple[int, list[int]]] = []
    node = [int(order[0])]
    for place, depth in zip([*order[1:].tolist(), None], [*shared.tolist(), 0]):
        while open_nodes and open_nodes[-1][0] > depth:
            below, branch = open_nodes.pop()
            node = join(branch, node, below)
        if depth >= SHARED:
            open_nodes.append((depth, node))
        node = [place]
    return sorted((start, length, period) for (start, length), period in found.items())


def _repeated(words: np.ndarray) -> np.ndarray:
    """Places whose next ``SHARED`` words occur at another place too."""
    count = len(words) - SHARED + 1
    if count < 2:
        return np.zeros(0, np.int64)
    grams = words[:count].astype(np.int64)
    for shift in range(1, SHARED):
        # Numbered anew each time, so that the products stay small and equal numbers mean equal words.
        if shift > 1:
            grams = np.unique(grams, return_inverse=True)[1]
        grams = grams * len(words) + words[shift : shift + count]
    _, number, times = np.unique(grams, return_inverse=True, return_counts=True)
    return np.flatnonzero(times[number] > 1)


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats: of each run only the first period stays."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, all_runs, texts = [], [], []
        for text in batch["text"].cast(pa.large_binary()):
            words = (text.as_py() or b"").split()
            numbers: dict[bytes, int] = {}
            runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64))
            counts.append(len(words))
            all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            texts.append(b" ".join(collapse(words, runs) if runs else words))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(all_runs, kind), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"],
        )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in every whole text, and the text without the repetition.

    A run is a stretch of at least ``MIN_WORDS`` words and ``MIN_EXPONENT`` periods that no
    neighbouring word extends; words are split at ASCII white space and compared exactly. Returns a
    row per input row, repeated ones included: doc_id, n_words, runs (start, length and smallest
    period in words, by start and period) and collapsed (the words that stay, with single spaces).
    Null and empty texts have no words and no runs. The work for a text grows with its length times
    the logarithm of it, also where the whole text is one run.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string"
    )
