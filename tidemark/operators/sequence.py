"""Ordered-neighbour and running-maximum computations that stay distributed under skew.

A plain ``Window.partitionBy(series).orderBy(time)`` sends a whole series to one task, and one
device may send a large share of all readings. These helpers split each ordered sequence into
bounded buckets, work inside the buckets in parallel, and join the bucket edges through a small
bucket-level table, with exactly the result of the single ordered pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60_000_000


def neighbour_pairs(df: DataFrame, keys: Sequence[str], ts: str = "event_time") -> DataFrame:
    """Consecutive distinct times within each group of ``keys``, in time order.

    Returns ``*keys, earlier, later``. Equal times collapse first (they never differ), which
    also bounds each one-minute bucket to 60,000 distinct millisecond values. Pairs inside a
    bucket come from a window over the bucket; pairs across buckets link each bucket's first
    time to the previous non-empty bucket's last time.
    """
    keys = list(keys)
    bucket = F.floor(F.unix_micros(F.col("_t")) / F.lit(_MICROS_PER_MINUTE))
    times = df.select(*keys, F.col(ts).alias("_t")).where(F.col("_t").isNotNull())
    times = times.withColumn("_b", bucket.cast("long")).distinct()
    # One shuffle by bucket feeds both branches below; being identical, it is computed once.
    times = times.repartition(*keys, "_b")
    inner = Window.partitionBy(*keys, "_b").orderBy("_t")
    ordered = times.withColumn("earlier", F.lag("_t").over(inner))
    within = ordered.where(F.col("earlier").isNotNull()).select(
        *keys, "earlier", F.col("_t").alias("later")
    )
    edges = times.groupBy(*keys, "_b").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    outer = Window.partitionBy(*keys).orderBy("_b")
    across = edges.select(
        *keys, F.lag("_last").over(outer).alias("earlier"), F.col("_first").alias("later")
    ).where(F.col("earlier").isNotNull())
    return within.unionByName(across)


def prior_running_max(
    df: DataFrame, group: str, order: str, value: str, block_size: int = 1 << 16
) -> DataFrame:
    """``group, order, value`` plus ``prior_max``: the greatest ``value`` among rows of the same
    ``group`` with a lower ``order`` (null for the first row). ``order`` must be unique within a
    group, as log offsets are within a partition.

    Rows are cut into blocks of ``block_size`` consecutive ``order`` values. A window inside each
    block gives the running maximum there; a window over the (small) block table gives the
    maximum of all earlier blocks; the answer is the greater of the two. Both read the same
    shuffle by block, so the input is computed once.
    """
    blocked = (
        df.select(group, order, value)
        .where(F.col(group).isNotNull() & F.col(order).isNotNull())
        .withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)).cast("long"))
    )
    blocked = blocked.repartition(group, "_blk")
    inside = Window.partitionBy(group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = blocked.withColumn("_in_block", F.max(value).over(inside))
    blocks = blocked.groupBy(group, "_blk").agg(
        F.max(value).alias("_bmax"), F.max(order).alias("_last")
    )
    before = Window.partitionBy(group).orderBy("_blk", "_last").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(group, "_blk", F.max("_bmax").over(before).alias("_earlier_blocks"))
    joined = rows.join(blocks, [group, "_blk"], "left")
    return joined.select(
        group, order, value, F.greatest(F.col("_earlier_blocks"), F.col("_in_block")).alias("prior_max")
    )
