"""Judging URLs by rules and, where no rule fits, by what labelled URLs of their kind are like."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import stored
from tidemark.llm.text import lower_ascii
from tidemark.sources.tables import table_path

# (verdict, host, path): a rule fits URLs of its host and all subdomains below its path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
MIN_URLS = 20
MIN_DEVIATION = 3.0
SMOOTHING = 10.0
MAX_BLOCKED = 0.75


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict; null if none does."""
    fits = [
        F.when(
            ((host == of) | host.endswith(f".{of}")) & path.startswith(below),
            F.struct(F.lit(len(of + below)).alias("length"), F.lit(of + below).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, of, below in rules
    ]
    return F.array_max(F.array(*fits))


def _templates(urls: DataFrame, tree: str, template: str) -> DataFrame:
    """``urls`` (path, labelled, blocked) with the ``template`` of each path in the tree it is in.

    URLs with the same value in column ``tree`` share a tree, which grows level by level. A segment
    stays a branch of its own if at least ``MIN_URLS`` URLs share it and its labelled URLs are blocked
    clearly more or less often than those of all its siblings. Other segments vary or behave alike,
    and become one wildcard branch. The tree is complete once no branch has enough URLs with unlike
    labels to split again; what lies below is part of the branch.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    urls = urls.withColumn("segments", segments).withColumn(template, F.lit(""))
    level = 0
    while True:
        # Kept, as each level reads the one above several times.
        urls = stored(urls.withColumn("segment", F.get("segments", F.lit(level))), "url-tree")
        children = urls.where(F.col("segment").isNotNull()).groupBy(tree, template, "segment").agg(
            F.count("*").alias("n"), F.sum("labelled").alias("n_labelled"), F.sum("blocked").alias("n_blocked")
        )
        parents = (
            children.groupBy(tree, template)
            .agg(F.sum("n").alias("n_urls"), (F.sum("n_blocked") / F.nullif(F.sum("n_labelled"), F.lit(0))).alias("rate"))
            .where((F.col("n_urls") >= MIN_URLS) & (F.col("rate") > 0) & (F.col("rate") < 1))
        )
        if parents.isEmpty():
            break
        expected = F.col("n_labelled") * F.col("rate")
        deviation = F.abs(F.col("n_blocked") - expected) / F.sqrt(expected * (1 - F.col("rate")))
        branches = (
            children.where((F.col("n") >= MIN_URLS) & (F.col("n_labelled") > 0))
            .join(parents, [tree, template])
            .where(deviation >= MIN_DEVIATION)
            .select(tree, template, "segment", F.lit(True).alias("own"))
        )
        name = F.when(F.col("own"), F.col("segment")).when(F.col("segment").isNotNull(), F.lit("*"))
        urls = urls.join(branches, [tree, template, "segment"], "left").withColumn(
            template, F.concat(template, F.coalesce(F.concat(F.lit("/"), name), F.lit("")))
        ).drop("own")
        level += 1
    below = F.when(F.col("segment").isNotNull(), "/*").otherwise("")
    return urls.withColumn(template, F.regexp_replace(F.concat(template, below), r"(/\*)+$", "/*")).drop("segments", "segment")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """A verdict for every URL: that of the longest fitting rule, else that of its template.

    URLs that a rule decides serve as labelled examples. A template's share of blocked examples is
    smoothed towards that of the same template on all hosts, this towards the host's share, and that
    towards the share among all URLs; templates above ``MAX_BLOCKED`` are blocked. Returns page_id, host, path, rule (null if none fits), verdict and
    template. Null URLs and those without ``://`` have an empty host and path and are judged like
    any other; repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    urls = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
        .select(
            "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("decided"),
            F.col("fit").isNotNull().cast("int").alias("labelled"),
            F.coalesce(F.col("fit.verdict") == "block", F.lit(False)).cast("int").alias("blocked"),
        )
    )
    tree = _templates(_templates(urls.withColumn("all", F.lit("")), "all", "shared"), "host", "template")
    counts = tree.groupBy("host", "template", "shared").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
    total = lambda key, name: counts.groupBy(key).agg(F.sum("n").alias(f"{name}_n"), F.sum("b").alias(f"{name}_b"))
    overall = counts.agg((F.sum("b") / F.nullif(F.sum("n"), F.lit(0))).alias("rate")).first().rate or 0.0
    smoothed = lambda blocked, n, towards: (F.col(blocked) + SMOOTHING * towards) / (F.col(n) + SMOOTHING)
    rate = smoothed("b", "n", smoothed("shared_b", "shared_n", smoothed("host_b", "host_n", F.lit(overall))))
    rejected = counts.join(total("host", "host"), "host").join(total("shared", "shared"), "shared").select(
        "host", "template", "shared", (rate > MAX_BLOCKED).alias("rejected")
    )
    return tree.join(rejected, ["host", "template", "shared"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("decided", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
        "template",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")))
