"""Groups of documents with nearly the same words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.frames import discard, stored
from tidemark.llm.text import let
from tidemark.llm.wordhash import mix, shingle_sets
from tidemark.sources.tables import table_path

WIDTH = 5
PERCENT = 80
SKETCH = 32
# Of two documents that are 80% alike, at most this many sketch values of one are missing from the
# other (all but 1 in 10^3 even at exactly 80%).
MISSING = 14
BLOCK_SHINGLES = 1_000_000
HUBS = 8
BANDS = 24
BAND = 6


def sketches(documents: DataFrame, width: int) -> DataFrame:
    """Each document's number of distinct shingles, a digest of their set, and its bottom-k sketch.

    The sketch holds the ``SKETCH`` smallest hashes of the set, all from one hash function.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, lowest = [], [], []
            for values in shingle_sets(batch["text"], width):
                sizes.append(len(values))
                digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                lowest.append(values[:SKETCH])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(lowest, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "sketch"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, sketch array<long>"
    )


def _lookups(values: DataFrame) -> DataFrame:
    """The keys of the inverted lists of each document that may have a near duplicate.

    ``values`` has a row (node, n, value) per sketch value. Values of a single document lead
    nowhere, and a document with too many of them has no near duplicate: that removes most
    documents. A second pass counts again among the rest.

    In order of rarity, near duplicates must meet among their first values, as too many would be
    missing otherwise. Unshared values are the rarest, so a document with many of them has few keys,
    and a passage that it shares with unrelated documents is seldom among these. Every two
    neighbours in the order make a key: unrelated documents rarely share two. Returns node, n,
    unshared and value.
    """
    for last in (False, True):
        counts = values.groupBy("value").agg(F.count("*").alias("n_docs"))
        shared = F.collect_list(F.when(F.col("n_docs") > 1, F.struct("n_docs", "value")))
        kept = F.least("n", F.lit(SKETCH)) - F.size("shared")
        documents = (
            values.join(counts, "value").groupBy("node", "n").agg(shared.alias("shared"))
            .withColumn("unshared", kept)
            # Exact for a set that the sketch holds whole.
            .where(
                F.when(F.col("n") <= SKETCH, F.col("unshared") * 100 <= F.col("n") * (100 - PERCENT))
                .otherwise(F.col("unshared") <= MISSING)
            )
        )
        found = F.col("shared.value")
        if last:
            # Four more than could be missing, so that two neighbours are shared; small sets whole.
            first = F.greatest(F.least("n", F.lit(8)), F.ceil(F.least("n", F.lit(SKETCH)) * (MISSING + 4) / SKETCH).cast("int"))
            rarest = F.slice(F.array_sort("shared"), 1, F.greatest(first.cast("int") - F.col("unshared").cast("int"), F.lit(0))).getField("value")
            found = let(
                rarest,
                lambda r: F.zip_with(F.slice(r, 1, F.greatest(F.size(r) - 1, F.lit(0))), F.slice(r, 2, F.size(r)), lambda a, b: F.xxhash64(a, b)),
            )
        values = documents.select("node", "n", "unshared", F.explode(found).alias("value"))
    return values


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose union sketch estimates them at least half alike.

    The lowest hashes of both sketches are a sketch of the union; the share of them that both
    hold estimates the similarity. Half leaves more than three standard deviations below 80%.
    """
    sketch = lambda name: sets.select(F.col("node").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union)
    return (
        pairs.join(sketch("a"), "a").join(sketch("b"), "b")
        .where(F.size(both) * 100 >= F.size(union) * (percent - 30))
        .select("a", "b")
    )


def _similar_size(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _bands(documents: DataFrame, width: int) -> DataFrame:
    """Keys that documents share if they are alike: ``BANDS`` per document, of ``BAND`` minima each.

    The minima are those of the whole shingle set under permutations of the one hash function. Two sets
    that are 80% alike share a key in all but 1 of 10^3 cases; at 30% it is 1 in 60 that do.
    """
    salts = np.random.default_rng(5).integers(1, 2**63, BANDS * BAND, dtype=np.uint64)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for values in shingle_sets(batch["text"], width):
                minima = np.array([mix(values.view(np.uint64) ^ salt).min() for salt in salts]).reshape(BANDS, BAND)
                key = np.arange(BANDS, dtype=np.uint64)
                for column in minima.T:
                    key = mix(key ^ column)
                found.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(found, pa.list_(pa.int64()))], ["node", "keys"])

    return documents.mapInArrow(keys, "node long, keys array<long>").select("node", F.explode("keys").alias("value"))


def _near_hubs(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Documents (a) and the hub (b) of a list that they are in, where both may be alike.

    A list's hub is its document with the fewest unshared values, such as the original of many edited
    copies. So no pairs within a list are needed.
    """
    hubs = lists.groupBy("value").agg(F.min(F.struct("unshared", "node", "n")).alias("hub"))
    # As wide as the estimate that follows: copies that lost a part still join their family.
    to_hub = (
        lists.join(hubs, "value")
        .where((F.col("node") != F.col("hub.node")) & _similar_size(F.col("n"), F.col("hub.n"), percent - 30))
        .select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct()
    )
    return stored(_alike(to_hub, sets, percent), "duplicates")


def _families(documents: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Documents grouped so that all near duplicates of a document are in its family.

    Inverted lists of the lookup values give the candidates, and each document is compared with the
    hubs of its lists. Some lists then hold documents of several groups, for example where unrelated
    ones share a passage. The documents of these lists are dealt anew, by keys that only documents
    with mostly the same words share, and compared with the hubs of those.
    """
    lists = stored(
        _lookups(sets.select("node", "n", F.explode("sketch").alias("value"))), "duplicates"
    )
    near_hub = _near_hubs(lists, sets, percent)
    homes = connected_components(near_hub).withColumnRenamed("component", "home")
    placed = lists.join(homes, "node", "left").withColumn("home", F.coalesce("home", "node"))
    mixed = placed.groupBy("value").agg(F.min("home").alias("one"), F.max("home").alias("other")).where("one <> other")
    nodes = stored(placed.join(mixed, "value").select("node").distinct(), "duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(nodes, "node")
    dealt = stored(
        _bands(texts, width).join(sets.select("node", "n"), "node").withColumn("unshared", F.lit(0)), "duplicates"
    )
    near_new_hub = _near_hubs(dealt, sets, percent)
    families = connected_components(near_hub.unionAll(near_new_hub))
    discard(lists, near_hub, nodes, dealt, near_new_hub)
    return families


def _links(width: int, percent: int):
    """A function that links the texts of one block, exactly, by their full shingle sets."""

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, groups = table["node"].to_numpy(), table["home"].to_numpy().copy()
        asks = table["asks"].to_numpy(zero_copy_only=False)
        sets = [values for chunk in table["text"].chunks for values in shingle_sets(chunk, width)]
        sizes = np.array([len(values) for values in sets])
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        hashes, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        held = np.zeros(len(hashes), bool)
        waiting = asks.copy()
        found = []
        # Documents outside one group are compared with all others. Two documents in different
        # groups are never both in it, so no link between groups is missed. Where only some
        # documents ask, it is the group whose documents do not; otherwise the largest here.
        silent = table["largest"][0].as_py()
        while True:
            names, counts = np.unique(groups, return_counts=True)
            outside = np.flatnonzero(waiting & (groups != (names[counts.argmax()] if silent is None else silent)))
            if not len(outside):
                break
            for one in outside:
                waiting[one] = False
                own = numbers[starts[one] : starts[one] + sizes[one]]
                held[own] = True
                common = np.add.reduceat(held[numbers], starts, dtype=np.int64)
                held[own] = False
                alike = 100 * common >= percent * (sizes + sizes[one] - common)
                joined = np.unique(groups[alike & (groups != groups[one])])
                for group in joined:
                    found.append((nodes[one], nodes[np.flatnonzero(alike & (groups == group))[0]]))
                if len(joined):
                    groups[np.isin(groups, joined)] = groups[one]
                    if silent in joined:
                        silent = groups[one]
                    if len(joined) > 1 or silent == groups[one]:
                        break  # fewer documents may be outside now
        return pa.table(
            {"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())}
        )

    return link


def _exact_links(
    documents: DataFrame, sets: DataFrame, families: DataFrame, width: int, percent: int
) -> DataFrame:
    """Links (a, b) that connect all near duplicates within each family.

    Families are cut into blocks of bounded size, each compared within itself and with a few hubs
    that all blocks of the family get. Where a family has several blocks, its documents outside
    the largest group found so far are then compared with every block.
    """
    members = families.withColumnRenamed("component", "family").join(sets.select("node", "n"), "node")
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    texts = stored(
        documents.select(F.col("doc_id").cast("long").alias("node"), "text")
        .join(members, "node").join(sizes, "family")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")),
        "duplicates",
    )
    large = texts.where("n_blocks > 1")
    blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")
    hubs = large.groupBy("family", F.pmod(F.hash("node"), F.lit(HUBS))).agg(F.min("node").alias("node"))
    columns = ["family", "block", F.lit(0).alias("part"), "node", "text"]

    def linked(rows: DataFrame) -> DataFrame:
        return stored(
            rows.groupBy("family", "block", "part").applyInArrow(_links(width, percent), "a long, b long"),
            "duplicates",
        )

    within = texts.select(*columns).unionAll(
        large.join(hubs, ["family", "node"]).select("family", "node", "text", blocks).select(*columns)
    )
    alone = {"home": F.col("node"), "asks": F.lit(True), "largest": F.lit(None).cast("long")}
    links = linked(within.withColumns(alone))
    if large.isEmpty():
        discard(texts)
        return links
    homes = connected_components(links).withColumnRenamed("component", "home")
    placed = large.join(homes, "node", "left").withColumn("home", F.coalesce("home", "node"))
    largest = placed.groupBy("family", "home").count().groupBy("family").agg(F.max(F.struct("count", "home"))["home"].alias("largest"))
    placed = placed.join(largest, "family")
    strays = placed.where("home <> largest")
    parts = strays.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("n_parts"))
    columns = ["family", "block", "part", "node", "text", "home", "asks", "largest"]
    visits = strays.drop("block").join(parts, "family").select(
        "family", "node", "text", "home", "largest", F.lit(True).alias("asks"),
        F.pmod(F.xxhash64(F.lit(1), "node"), F.col("n_parts")).cast("int").alias("part"), blocks,
    )
    visited = placed.join(parts, "family").select(
        "family", "block", "node", "text", "home", "largest", F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"),
    )
    links = links.unionAll(linked(visits.select(*columns).unionAll(visited.select(*columns))))
    discard(texts)
    return links


def near_duplicates(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent``.

    Similarity is that of the documents' sets of distinct ``width``-word shingles, with A-Z
    lower-cased; a text with fewer words is one shingle. Returns a row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id reachable) and kept (whether that is its own).

    Null and empty texts have no shingles and are linked with nothing, as are rows without a
    doc_id, which are kept. Rows that share a doc_id count as one document.
    """
    sketched = stored(sketches(documents, width), "duplicates")
    comparable = sketched.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    # Equal sets are linked at once; only one document of each goes on.
    classes = stored(
        comparable.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("one"))
        .select("digest", F.col("one.doc_id").alias("node"), F.col("one.n_shingles").alias("n"), "one.sketch"),
        "duplicates",
    )
    sets = classes.drop("digest")
    links = _exact_links(documents, sets, _families(documents, sets, width, percent), width, percent)
    return (
        sketched.join(classes.select("digest", "node"), "digest", "left")
        .join(connected_components(links), "node", "left")
        .select(
            "doc_id", "n_shingles",
            F.coalesce("component", F.when(F.col("doc_id").isNotNull(), F.col("node")), "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), width=2)
