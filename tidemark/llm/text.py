"""Column expressions on whole texts that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"  # ASCII white space: 0x20 and 0x09 to 0x0D


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it.

    The optimizer may copy a column's expression into a lambda, where it would run for every
    element; a lambda's own argument is never copied.
    """
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other characters stay."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.filter(parts, lambda word: word != "")


def shingle_hashes(text: Column, width: int) -> Column:
    """Distinct 64-bit hashes of all runs of ``width`` words, A-Z lower-cased.

    A text with fewer words has none.
    """

    def rolled(hashes: Column) -> Column:
        runs = hashes
        for shift in range(1, width):
            runs = F.zip_with(
                runs, F.slice(hashes, shift + 1, F.size(hashes)), lambda run, word: F.xxhash64(run, word)
            )
        return F.slice(runs, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))

    hashes = F.transform(words(lower_ascii(text)), lambda word: F.xxhash64(word))
    return F.array_distinct(let(hashes, rolled))
