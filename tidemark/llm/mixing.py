"""Mixing sources to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import words
from tidemark.sources.tables import table_path

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2
BUCKET_DOCS = 2_000


def source_targets(sources: DataFrame, share: float, max_passes: int) -> DataFrame:
    """Words to take from each source: ``sources`` (source, source_size, weight) plus target.

    Together the targets are ``share`` of all words, split by weight. No target passes
    ``max_passes`` times its source's size; what is above goes to the others by weight. Sources
    in order of size per weight reach their limit one after the other, so running sums give the
    common level (words per unit of weight) of those that don't.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    limit = F.col("source_size") * max_passes
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - before) / rest
    return (
        sources.withColumn("level", level)
        .withColumn(
            "level", F.min(F.when(limit >= F.col("level") * F.col("weight"), F.struct(F.col("source_size") / F.col("weight"), "place", "level"))).over(everything)["level"]
        )
        .withColumn("target", F.coalesce(F.least(limit.cast("double"), F.col("level") * F.col("weight")), limit.cast("double")))
        .drop("level")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    share: float = SHARE,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources in code-point order, null last, weigh ``weights``, repeated as needed. A source whose
    target passes its size is read whole as often as fits; the remainder comes from its documents
    in hash-random order, cut at the exact word. Returns doc_id, source, size (words; null and
    empty texts have none), source_size, target and taken. The same table and seed give the same
    mix; rows that repeat a doc_id are mixed as separate documents.
    """
    sized = documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("place", place)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights)))
    )
    targets = source_targets(sources, share, max_passes).select(
        F.col("source").alias("of"), "place", "source_size", "n_docs", "target"
    )
    # A document's place in its source's random order, from 0 to 1, and the part of the order it
    # is in. Parts hold about BUCKET_DOCS documents, so no task sorts a whole source.
    at = F.xxhash64(F.lit(seed), "doc_id") / F.lit(2.0**64) + 0.5
    keyed = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", "place", at.alias("at"),
        F.floor(at * F.ceil(F.col("n_docs") / BUCKET_DOCS)).alias("bucket"),
    )
    earlier = Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("place", "bucket").agg(F.sum("size").alias("words"))
        .select("place", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    )
    inside = (
        Window.partitionBy("place", "bucket").orderBy("at", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    passes = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    budget = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    start = F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    cut = F.least(F.greatest(budget - start, F.lit(0)), F.col("size"))
    return keyed.join(starts, ["place", "bucket"]).select(
        "doc_id", "source", "size", "source_size", "target",
        (passes * F.col("size") + cut).cast("long").alias("taken"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes of every document, beside its source's size and target."""
    mix = mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
