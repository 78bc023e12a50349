"""Daily quality figures that merge, so that a new load never reads the earlier ones again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.routing import out_of_range, with_limits

# Distinct ids are estimated within about 0.8% (one standard deviation), ranks within about 0.3%.
ID_SKETCH = 14
VALUE_SKETCH = 1024


def figures(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Counts and sketches per ``day`` and ``metric`` of readings in the raw columns."""
    value = F.col("value")
    outside = F.count_if(out_of_range(value, F.col("lo"), F.col("hi")))
    return with_limits(readings, limits).groupBy("day", "metric").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("null_values"),
        F.when(F.max("lo").isNotNull(), outside).alias("out_of_range"),
        F.hll_sketch_agg("reading_id", ID_SKETCH).alias("ids"),
        F.kll_sketch_agg_double(F.when(~F.isnan(value), value), VALUE_SKETCH).alias("values"),
    )


def merged(parts: DataFrame) -> DataFrame:
    """The figures of several loads together."""
    return parts.groupBy("day", "metric").agg(
        F.sum("rows").alias("rows"), F.sum("null_values").alias("null_values"),
        F.sum("out_of_range").alias("out_of_range"), F.hll_union_agg("ids").alias("ids"),
        F.kll_merge_agg_double("values").alias("values"),
    )


def report(stored: DataFrame) -> DataFrame:
    """The figures as numbers: exact counts, estimated distinct ids and median."""
    median = F.when(F.kll_sketch_get_n_double("values") > 0, F.kll_sketch_get_quantile_double("values", F.lit(0.5)))
    return stored.select(
        "day", "metric", "rows", "null_values", "out_of_range",
        F.hll_sketch_estimate("ids").alias("approx_ids"), median.alias("approx_median"),
    )
