"""Search for benchmark items inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import shingle_hashes, words
from tidemark.sources.tables import table_path

WIDTH = 5
CONTAINMENT = 0.8
SKETCH = 16
# Items with more hashes than this in total (16 MB) are joined without broadcasting.
BROADCAST_HASHES = 2_000_000


def _widths(text: Column) -> Column:
    """Words per shingle of an item: ``WIDTH``, or all its words if they are fewer."""
    return F.least(F.size(words(text)), F.lit(WIDTH))


def _retained(items: DataFrame) -> DataFrame:
    """The MinHash values by which each item is searched: item_id, value, retained.

    Items are partitioned by size, each partition twice as large as the one before. Items of a
    partition retain the hashes in the lowest part of the hash range, sized so that its smallest
    items keep about ``SKETCH`` of them: longer items cost no more probes than short ones, and a
    contained item is missed with a probability below 1e-5. Small items retain every hash.
    """
    smallest = F.pow(F.lit(2.0), F.floor(F.log2(F.size("shingles"))))
    # Half the range is 2^63; signed hashes are uniform between -2^63 and 2^63.
    limit = F.lit(-(2.0**63)) + F.lit(2.0**64) * F.least(F.lit(1.0), SKETCH / smallest)
    values = F.filter("shingles", lambda value: value.cast("double") <= F.col("limit"))
    return (
        items.withColumn("limit", limit)
        .select("item_id", values.alias("values"))
        .select("item_id", F.size("values").alias("retained"), F.explode("values").alias("value"))
    )


def find_contaminated(
    documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT
) -> DataFrame:
    """Pairs of a document and a benchmark item whose word 5-grams it holds.

    Returns doc_id, item_id and containment, the share of the item's distinct 5-grams found
    anywhere in the whole document, where that is at least ``containment``. Words are compared
    with A-Z lower-cased. An item of fewer words is one shingle, which documents hold where those
    words follow each other. Null and empty texts match nothing. Repeated rows of a table give one
    pair.
    """
    items = items.where("item_id is not null").withColumn("width", _widths(F.col("text"))).where("width > 0")
    # At most WIDTH different numbers; only those in use are looked for in the documents.
    widths = sorted(row.width for row in items.select("width").distinct().collect())
    shingles = F.coalesce(*(F.when(F.col("width") == width, shingle_hashes(F.col("text"), width)) for width in widths or [WIDTH]))
    items = items.select("item_id", shingles.alias("shingles"))
    n_hashes = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    hinted = F.broadcast if n_hashes <= BROADCAST_HASHES else lambda frame: frame
    held = F.flatten(F.array(*(shingle_hashes(F.col("text"), width) for width in widths or [WIDTH])))
    documents = documents.select("doc_id", "text")
    values = documents.select("doc_id", F.explode(held).alias("value"))
    candidates = (
        values.join(hinted(_retained(items)), "value")
        .groupBy("doc_id", "item_id", "retained")
        .agg(F.count("*").alias("hits"))
        # A contained item shares about 80% of its values; a fifth leaves room for chance.
        .where(F.col("hits") * 5 >= F.col("retained"))
        .select(F.col("doc_id").alias("id"), "item_id")
    )
    pairs = candidates.join(hinted(items), "item_id").join(
        documents, F.col("id").eqNullSafe(F.col("doc_id"))
    )
    found = F.size(F.array_intersect("shingles", held))
    return (
        pairs.select("doc_id", "item_id", (found / F.size("shingles")).alias("containment"))
        .where(F.col("containment") >= containment)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    return find_contaminated(
        spark.read.parquet(table_path(tables_dir, "documents")),
        spark.read.parquet(table_path(tables_dir, "benchmark")),
    )
