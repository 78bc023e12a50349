"""Matches in texts with their positions, as column expressions that stay inside the JVM.

The work grows in proportion to the text and, but for a logarithm, to the number of matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.text import let

FOUND = "array<struct<start:int,end:int,value:string,before:string>>"
CONTEXT = 24


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array all elements up to it, combined; ``combine`` must be associative.

    Combines over distances of 1, 2, 4, ... elements, so that no array is built element by element.
    """

    def widen(sums: Column, shift: Column) -> Column:
        later = F.zip_with(
            F.slice(sums, shift + 1, F.greatest(F.size(sums) - shift, F.lit(0))),
            F.slice(sums, 1, F.greatest(F.size(sums) - shift, F.lit(0))), combine,
        )
        return F.when(shift < F.size(sums), F.concat(F.slice(sums, 1, shift), later)).otherwise(sums)

    shifts = F.split(F.lit(",".join(str(1 << k) for k in range(30))), ",").cast("array<int>")
    return F.aggregate(shifts, values, widen)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Where ``pattern`` matches, leftmost first and without overlap, as ``FOUND``.

    Positions are in characters, ends exclusive. ``value`` is the text of ``group`` and ``before`` the
    last ``CONTEXT`` characters between the match and the one before it.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pieces = F.zip_with(
        F.zip_with(whole, value, lambda w, v: F.struct(F.char_length(w).alias("length"), v.alias("value"))),
        F.slice(F.split(text, pattern, -1), 1, F.size(whole)),
        lambda match, gap: F.struct(
            match.length.alias("length"), match.value.alias("value"),
            (F.char_length(gap) + match.length).alias("step"), F.right(gap, F.lit(CONTEXT)).alias("before"),
        ),
    )

    def placed(found: Column) -> Column:
        return F.zip_with(
            running(F.transform(found, lambda piece: piece.step), lambda a, b: a + b), found,
            lambda end, piece: F.struct(
                (end - piece.length).alias("start"), end.alias("end"), piece.value.alias("value"), piece.before.alias("before")
            ),
        )

    return F.when(text.rlike(pattern), let(pieces, placed)).otherwise(F.array()).cast(FOUND)


def clear_of(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``, by start; both are arrays with ``start`` and ``end``."""

    def kept(both: Column) -> Column:
        # Of the others that begin before a span the last end counts, of those behind it the first start.
        ends = running(F.transform(both, lambda s: F.when(s.span.isNull(), s.end).otherwise(0)), lambda a, b: F.greatest(a, b))
        starts = F.reverse(
            running(F.reverse(F.transform(both, lambda s: F.when(s.span.isNull(), s.start).otherwise(2**31 - 1))), lambda a, b: F.least(a, b))
        )
        bounded = F.zip_with(
            both, F.zip_with(ends, starts, lambda end, start: F.struct(end.alias("end"), start.alias("start"))),
            lambda s, other: F.struct(s.span.alias("span"), other.alias("other")),
        )
        free = F.filter(
            bounded,
            lambda s: s.span.isNotNull() & (s.other.end <= s.span.start) & (s.other.start >= s.span.end),
        )
        return F.transform(free, lambda s: s.span)

    def compared(both: Column) -> Column:
        mine = F.transform(both.spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.alias("span")))
        theirs = F.transform(both.others, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), F.lit(None).alias("span")))
        apart = let(F.array_sort(F.concat(mine, theirs)), kept)
        return F.when((F.size(both.spans) > 0) & (F.size(both.others) > 0), apart).otherwise(both.spans)

    return let(F.struct(spans.alias("spans"), others.alias("others")), compared)


def joined(spans: Column, kinds: list[str]) -> Column:
    """Spans as text, such as ``email:10:31,phone:40:55``; ``kind`` is a place in ``kinds``."""
    names = F.array(*map(F.lit, kinds))
    text = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string")))
    return F.array_join(text, ",")


def count_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")
