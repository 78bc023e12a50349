"""From raw documents to a training mix.

Each stage takes the documents that the one before kept, as a table of its own, and returns what
it keeps. ``run`` chains them over the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import WIDTH, find_contaminated
from tidemark.llm.frames import discard, stored
from tidemark.llm.line_dedup import dedup_lines
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.quality import GOOD, quality_score, train
from tidemark.llm.text import SPACE, words
from tidemark.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def reject_bad(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier scores as good; it learns from the table ``labels``."""
    model = train(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.where(quality_score(F.col("text"), model) >= GOOD).select(*COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that many of them share; those that had no other line go."""
    kept = dedup_lines(docs).where((F.col("n_dropped") == 0) | (F.trim("text", F.lit(SPACE)) != ""))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows are compared by their texts, also where they share a doc_id or have none. Texts without
    words are no duplicates; of equal rows one stays.
    """
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    kept = near_duplicates(docs.select(F.col("row").alias("doc_id"), "text")).where("kept")
    kept = kept.select(F.col("doc_id").alias("row")).distinct()
    return docs.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``.

    Items under five words stand in ordinary prose too, so they make no document go.
    """
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = find_contaminated(docs, items.where(F.size(words(F.col("text"))) >= WIDTH))
    leaks = found.select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leak")), "left_anti").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: a row for each time that a document is read.

    Adds pass_no (from 1) and n_words. Where a source's budget ends within a document, its last
    row holds only the words up to there, with single spaces between them.
    """
    # Text and id name a row, also where the id is null; equal rows are mixed alike.
    row = F.xxhash64("doc_id", "text")
    taken = mix_sources(docs.select(row.alias("doc_id"), "text", "source")).where("taken > 0")
    taken = taken.groupBy(F.col("doc_id").alias("row")).agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    passes = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    n_words = F.least("size", F.col("taken") - (F.col("pass_no") - 1) * F.col("size"))
    begun = F.array_join(F.slice(words(F.col("text")), 1, F.col("n_words").cast("int")), " ")
    return (
        docs.join(taken, row == F.col("row")).select(*COLUMNS, "size", "taken", passes.alias("pass_no"))
        .withColumn("n_words", n_words)
        .withColumn("text", F.when(F.col("n_words") < F.col("size"), begun).otherwise(F.col("text")))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .select(*COLUMNS, "pass_no", "n_words")
    )


STAGES = [
    ("quality", reject_bad),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the table ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    kept = []
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
        discard(*kept)
        kept = [docs]
    return docs
