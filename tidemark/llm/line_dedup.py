"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import stored
from tidemark.llm.text import SPACE, let, lower_ascii
from tidemark.sources.tables import table_path

MIN_CHARS = 40
MIN_DOCS = 5
# The most frequent shared lines, joined by broadcast; each other one has under 1/1,000 of all lines.
FREQUENT = 1_000


def _without(text: Column, positions: Column) -> Column:
    """``text`` without the lines at ``positions``, in the order of the text."""

    def rebuilt(parts: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts.lines) - 1), parts.dropped)
        return F.array_join(F.transform(kept, lambda i: F.get(parts.lines, i)), "\n")

    return let(F.struct(F.split(text, "\n").alias("lines"), positions.alias("dropped")), rebuilt)


def dedup_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Each document with lines of ``min_docs`` documents or more kept only in the largest doc_id.

    Lines are compared without ASCII white space at their ends and with A-Z lower-cased; those
    shorter than ``min_chars`` characters then always stay. Returns the documents' columns with
    the text that is left, and n_lines (before) and n_dropped in place of any columns of these
    names. A null or empty text is one empty line. Rows that repeat a doc_id count as one
    document; a null doc_id counts as none and never keeps a shared line that another row holds.
    """
    others = [name for name in documents.columns if name not in ("doc_id", "text", "n_lines", "n_dropped")]
    texts = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct(F.lit(0).alias("n_lines"), *others).alias("others")
    ).withColumn("version", F.xxhash64("text"))
    lines = texts.select(
        "doc_id", "version", F.posexplode(F.split("text", "\n")).alias("position", "line")
    ).select("doc_id", "version", "position", F.btrim("line", F.lit(SPACE)).alias("line"))
    key = lower_ascii(F.col("line"))
    lines = lines.where(F.char_length("line") >= min_chars).select(
        "doc_id", "version", "position",
        # Two hashes make collisions improbable among any number of lines.
        F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("hash2"),
    )
    shared = stored(
        lines.groupBy("hash", "hash2")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"), F.count("*").alias("n"))
        .where(F.col("n_docs") >= min_docs)
        .select("hash", "hash2", "keeper", "n"),
        "shared_lines",
    )
    frequent = shared.orderBy(F.desc("n"), "hash", "hash2").limit(FREQUENT)
    frequent = frequent.select("hash", "hash2", F.col("keeper").alias("known"))
    # Lines found among the frequent ones are dealt by their place, so no task gets all copies of one.
    dealt = F.when(F.col("known").isNull(), F.col("hash")).otherwise(F.xxhash64("doc_id", "version", "position"))
    dropped = (
        lines.join(F.broadcast(frequent), ["hash", "hash2"], "left")
        .withColumn("hash", dealt)
        .join(shared.drop("n"), ["hash", "hash2"], "left")
        .withColumn("keeper", F.coalesce("known", "keeper"))
        .where(F.col("keeper").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of"))
        .agg(F.collect_set("position").alias("dropped"))
    )
    found = texts.join(
        dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left"
    )
    return found.select(
        "doc_id", *(F.col("others").getField(name).alias(name) for name in others),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(_without(F.col("text"), F.col("dropped")))
        .alias("text"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of what each document keeps after shared lines are removed."""
    kept = dedup_lines(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
