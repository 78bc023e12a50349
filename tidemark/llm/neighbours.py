"""Approximate nearest neighbours by windows on shifted space-filling curves."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import stored
from tidemark.sources.tables import table_path

NEIGHBOURS = 20
CURVES = 12
DIMENSIONS = 4
BITS = 6
# Share of all vectors that a query is compared with on each curve.
WINDOW = 0.15
BLOCK_VECTORS = 8_192
MIN_BLOCKS = 20
# A window holds at least this many vectors, so that a query's neighbours have room in it.
WHOLE_VECTORS = 20 * NEIGHBOURS


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of cells (n, dimensions) with coordinates below ``2**bits``.

    From the coarsest bit to the finest, the subcube that a cell lies in is mirrored or has two
    axes exchanged, so that its part of the curve joins those before and after it. The bits of all
    coordinates, read in Gray-code order, then are the place.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            exchange = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, exchange)
            axis ^= exchange
    for before, axis in zip(axes[:-1], axes[1:]):
        axis ^= before
    mirrored = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        mirrored ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= mirrored
    keys = np.zeros_like(mirrored)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def _curve_keys(points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The place of each point of length 1 on every curve, as (n, CURVES) keys.

    Each curve orders projections on axes of its own, shifted by an offset of its own, so that
    points parted by one curve are close on others. The order within a cell also differs.
    """
    random = np.random.default_rng(7)
    keys = []
    for _ in range(CURVES):
        axes = np.linalg.qr(random.normal(size=(points.shape[1], min(DIMENSIONS, points.shape[1]))))[0]
        scaled = points @ axes * math.sqrt(points.shape[1])
        # A logistic curve spreads the projections evenly over the unit interval.
        even = 1 / (1 + np.exp(-1.7 * scaled))
        shifted = (even + random.random(axes.shape[1])) / 2
        within = ids.astype(np.uint64) * (random.integers(2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
        keys.append(hilbert_keys((shifted * (1 << BITS)).astype(np.int64), BITS) + within / 2.0**64)
    return np.stack(keys, 1)


def _points(vectors: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """Vectors divided by ``longest``, with a last component that makes their length 1.

    The candidate with the largest inner product with a query then has the smallest angle to the
    query's own direction, whose last component is 0.
    """
    scaled = vectors / longest[:, None]
    return np.c_[scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))]


class _Range:
    """Candidates of similar length, with blocks of equal size on every curve.

    Blocks are numbered from ``first_block`` on. A range that is searched whole is a single block.
    """

    def __init__(self, step: int, count: int, longest: float):
        self.step, self.count, self.longest = step, count, longest
        self.n_blocks, self.first_block = 1, 0
        self.bounds = [np.zeros(0)]

    def blocks(self, keys: np.ndarray) -> np.ndarray:
        """The block of each key within its curve, as (n, curves)."""
        return np.stack([np.searchsorted(ends, keys[:, curve], side="right") for curve, ends in enumerate(self.bounds)], 1)

    def numbered(self, blocks: np.ndarray) -> np.ndarray:
        return self.first_block + np.arange(len(self.bounds)) * self.n_blocks + blocks

    def visited(self, keys: np.ndarray, window: float) -> np.ndarray:
        """The numbers of the blocks around each key that hold the share ``window`` of the range."""
        side = math.ceil(self.n_blocks * window / 2 - 0.5)
        n_visited = min(2 * side + 1, self.n_blocks)
        start = np.clip(self.blocks(keys) - side, 0, self.n_blocks - n_visited)
        return np.concatenate([self.numbered(start + k) for k in range(n_visited)], 1)


def _length_ranges(candidates: DataFrame) -> list[_Range]:
    """Ranges of ``candidates`` (step, length), from the longest down.

    Steps that are searched whole together are one range.
    """
    ranges: list[_Range] = []
    for step, count, longest in candidates.groupBy("step").agg(F.count("*"), F.max("length")).orderBy("step").collect():
        if ranges and ranges[-1].count + count <= WHOLE_VECTORS:
            ranges[-1].count += count
        else:
            ranges.append(_Range(step, count, longest))
    return ranges


def _cut(ranges: list[_Range], placed: DataFrame) -> None:
    """Cut the ranges into blocks by the keys of ``placed`` (range, keys)."""
    ends = {}
    for number, one in enumerate(ranges):
        if one.count > WHOLE_VECTORS:
            one.n_blocks = max(MIN_BLOCKS, math.ceil(one.count / BLOCK_VECTORS))
            shares = [k / one.n_blocks for k in range(1, one.n_blocks)]
            key = F.when(F.col("range") == number, F.col("key"))
            ends[number] = F.percentile_approx(key, shares, max(10_000, 20 * one.n_blocks)).alias(str(number))
    if ends:
        keys = placed.select("range", F.posexplode("keys").alias("curve", "key"))
        rows = keys.groupBy("curve").agg(*ends.values()).orderBy("curve").collect()
        for number in ends:
            ranges[number].bounds = [np.array(row[str(number)]) for row in rows]
    for before, one in zip(ranges[:-1], ranges[1:]):
        one.first_block = before.first_block + before.n_blocks * len(before.bounds)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack(batch["vector"].to_numpy(zero_copy_only=False)).astype(float)


def _search(table: pa.Table) -> pa.Table:
    """The nearest candidates of a block for each of its queries, by exact inner product."""
    vectors = np.stack(table["vector"].to_numpy()).astype(float)
    ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
    found, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
    near = min(NEIGHBOURS + 1, len(found))
    rows = []
    for some in np.array_split(queries, len(queries) // 256 + 1):
        if len(some) and near:
            products = vectors[some] @ vectors[found].T
            best = found[np.argpartition(-products, near - 1, axis=1)[:, :near]]
            # Summed the same way in every block, so that equal vectors score exactly the same.
            scores = (vectors[some][:, None, :] * vectors[best]).sum(2)
            rows.append((np.repeat(ids[some], near), ids[best].ravel(), scores.ravel()))
    columns = zip(*rows) if rows else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)])
    return pa.table(dict(zip(("query_id", "point", "score"), map(np.concatenate, columns))))


def _copies(vectors: DataFrame) -> DataFrame:
    """The smallest ids of each distinct vector, as point (the smallest of them) and vec_id.

    No query needs more copies of one vector than it returns. The first count runs on parts of a
    vector's copies, so that a vector that many rows hold is not sorted in one task.
    """
    hashes = [F.xxhash64("vector").alias("hash"), F.xxhash64(F.lit(1), "vector").alias("hash2")]
    ids = vectors.select(*hashes, F.col("id").alias("vec_id"), F.pmod("id", F.lit(256)).alias("part")).distinct()
    same = Window.partitionBy("hash", "hash2")
    for parts in (Window.partitionBy("hash", "hash2", "part"), same):
        ids = ids.withColumn("place", F.row_number().over(parts.orderBy("vec_id"))).where(F.col("place") <= NEIGHBOURS + 1)
    return ids.select(F.min("vec_id").over(same).alias("point"), "vec_id")


def _ranked(found: DataFrame, name: str, most: int) -> DataFrame:
    """The ``most`` best rows of each query, by score and then by the id in column ``name``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def nearest_neighbours(vectors: DataFrame, is_query: Column, window: float = WINDOW) -> DataFrame:
    """The ``NEIGHBOURS`` vectors with the largest inner product with each query's vector.

    ``is_query`` marks the rows of ``vectors`` (vec_id, embedding) that are queries; all rows are
    candidates, except a query for itself. Candidates are searched in ranges of similar length, as
    longer ones have larger inner products. Every curve of a range is cut into blocks of equal
    size. A query is compared with the blocks around its place that hold the share ``window`` of
    the range, or with the whole range if it is small; the nearest of all are merged. Vectors
    without clusters need a large window, clustered ones a small one. Returns query_id, rank,
    vec_id and score; ties go to the smaller vec_id.

    Null, zero and non-finite vectors take no part, nor do rows without an id. All vectors must
    have the same length. Equal vectors are searched as one point, and each found under its id.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    copies = stored(_copies(valid), "neighbours")
    points = copies.where(F.col("point") == F.col("vec_id")).select(F.col("point").alias("id")).distinct()
    # Divided by the largest component, so that no square is too large or too small.
    peak = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(x / F.col("peak"), F.lit(2.0)))
    valid = valid.withColumn("peak", peak).withColumn("length", F.col("peak") * F.sqrt(squares)).drop("peak")
    longest = valid.agg(F.max("length")).first()[0] or 1.0
    # Each step halves the length.
    step = F.floor(F.log2(F.lit(longest)) - F.log2("length")).cast("int")
    candidates = valid.join(points, "id", "left_semi").select("id", "vector", "length", step.alias("step"))
    ranges = _length_ranges(candidates)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, tops = np.array([one.step for one in ranges]), np.array([one.longest for one in ranges])
        for batch in batches:
            if batch.num_rows:
                number = np.searchsorted(steps, batch["step"].to_numpy(), side="right") - 1
                keys = _curve_keys(_points(_vectors(batch), tops[number]), batch["id"].to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["vector"], pa.array(number, pa.int32()), pa.array(list(keys))], ["id", "vector", "range", "keys"]
                )

    kind = valid.schema["vector"].dataType.simpleString()
    placed = stored(
        candidates.select("id", "vector", "step").mapInArrow(place, f"id long, vector {kind}, range int, keys array<double>"), "neighbours"
    )
    _cut(ranges, placed)

    def own_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["range"].to_numpy()
            for one in np.unique(number):
                some = batch.filter(pa.array(number == one))
                keys = np.stack(some["keys"].to_numpy(zero_copy_only=False))
                blocks = ranges[one].numbered(ranges[one].blocks(keys))
                yield pa.RecordBatch.from_arrays([some["id"], some["vector"], pa.array(list(blocks))], ["id", "vector", "blocks"])

    def visited_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                directions = _vectors(batch) / batch["length"].to_numpy()[:, None]
                keys = _curve_keys(np.c_[directions, np.zeros(len(directions))], batch["id"].to_numpy())
                blocks = np.concatenate([one.visited(keys, window) for one in ranges], 1)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(list(blocks))], ["id", "vector", "blocks"])

    def by_block(frame: DataFrame, blocks, asks: bool) -> DataFrame:
        return frame.mapInArrow(blocks, f"id long, vector {kind}, blocks array<long>").select(
            F.explode("blocks").alias("block"), "id", "vector", F.lit(asks).alias("asks")
        )

    queries = by_block(valid.where("asks").select("id", "vector", "length"), visited_blocks, True)
    # Blocks that many queries visit are searched in parts.
    parts = F.broadcast(queries.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("n_parts")))
    columns = ["block", "part", "id", "vector", "asks"]
    queries = queries.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("id"), F.col("n_parts")).cast("int")).select(*columns)
    candidates = (
        by_block(placed, own_blocks, False).join(parts, "block")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))).select(*columns)
    )
    found = (
        candidates.unionAll(queries).groupBy("block", "part")
        .applyInArrow(_search, "query_id long, point long, score double")
        .groupBy("query_id", "point").agg(F.max("score").alias("score"))
    )
    nearest = (
        _ranked(found, "point", NEIGHBOURS + 1).drop("rank").join(copies, "point")
        .where("query_id <> vec_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    )
    return _ranked(nearest, "vec_id", NEIGHBOURS).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours, among all vectors, of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
