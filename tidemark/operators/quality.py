"""Data-quality checks over the raw readings table.

Each check is one distributed aggregation over the table (no driver-side loops); groups are
compared as exact text, repeated rows count each time, and NaN is a value, not a null.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefn import millis_between
from tidemark.operators.routing import out_of_range, with_limits
from tidemark.operators.sequence import neighbour_pairs
from tidemark.sources.tables import small
from tidemark.schema import QUALITY_REPORT, RAW_COLUMNS

SERIES = ("device_id", "metric")


def _ts(value: datetime | str):
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def null_rate_check(raw: DataFrame, max_rate: float = 0.05) -> DataFrame:
    """Share of null values per (day, device_id, metric)."""
    out = raw.groupBy("day", "device_id", "metric").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("null_values")
    )
    rate = F.col("null_values") / F.col("rows")
    return out.withColumn("null_rate", rate).withColumn("passed", F.col("null_rate") <= max_rate)


def range_check(raw: DataFrame, limits: DataFrame, max_rate: float = 0.03) -> DataFrame:
    """Share of values outside their metric's limits per (day, metric), known metrics only."""
    known = with_limits(raw, limits).where(F.col("lo").isNotNull())
    out = known.groupBy("day", "metric").agg(
        F.count("value").alias("evaluated"),
        F.count_if(out_of_range(F.col("value"), F.col("lo"), F.col("hi"))).alias("out_of_range"),
    )
    rate = F.when(F.col("evaluated") > 0, F.col("out_of_range") / F.col("evaluated"))
    return out.withColumn("out_rate", rate).withColumn(
        "passed", F.coalesce(F.col("out_rate") <= max_rate, F.lit(False))
    )


def freshness_check(raw: DataFrame, as_of, max_age_ms: int = 300_000) -> DataFrame:
    """Age at ``as_of`` of each series' newest reading; stale when older than ``max_age_ms``."""
    out = raw.groupBy(*SERIES).agg(F.max("event_time").alias("last_event_time"))
    age = millis_between(_ts(as_of), F.col("last_event_time"))
    return out.withColumn("age_ms", age).withColumn("stale", F.col("age_ms") > max_age_ms)


def gap_check(raw: DataFrame, max_gap_ms: int = 60_000) -> DataFrame:
    """Silences longer than ``max_gap_ms`` between consecutive readings of each series."""
    pairs = neighbour_pairs(raw, SERIES)
    gaps = pairs.select(
        *SERIES,
        F.col("earlier").alias("gap_start"),
        F.col("later").alias("gap_end"),
        millis_between(F.col("later"), F.col("earlier")).alias("gap_ms"),
    )
    return gaps.where(F.col("gap_ms") > max_gap_ms)


def duplicate_key_check(raw: DataFrame, key: str = "reading_id") -> DataFrame:
    """Keys found in more than one row, with how many rows and how many distinct rows.

    Rows are first grouped whole (null equals null and NaN equals NaN in Spark grouping), then
    by key, so copies collapse map-side before anything moves.
    """
    whole = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    out = whole.groupBy(key).agg(
        F.sum("_copies").alias("occurrences"), F.count(F.lit(1)).alias("variants")
    )
    return out.where(F.col("occurrences") > 1)


def approx_distinct_readings(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct reading ids per day.

    Sketches merge map-side, so the cost is one small state per day per task regardless of
    volume; ``rsd = 0.01`` keeps three standard errors within 3%.
    """
    return raw.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("reading_id", rsd).alias("approx_ids"),
    )


def series_quality_scorecard(raw: DataFrame, limits: DataFrame) -> DataFrame:
    """Per (day, device_id, metric): rows, nulls, out-of-range values, largest gap, extra copies."""
    keys = ["day", "device_id", "metric"]
    joined = with_limits(raw, limits)
    oor = F.when(F.col("lo").isNotNull(), out_of_range(F.col("value"), F.col("lo"), F.col("hi")).cast("int"))
    per_id = joined.groupBy(*keys, "reading_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("value").isNull()).alias("_nulls"),
        F.sum(F.coalesce(oor, F.lit(0))).alias("_oor"),
        F.max(F.col("lo").isNotNull()).alias("_known"),
    )
    counts = per_id.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_nulls").alias("null_values"),
        F.when(F.max("_known"), F.sum("_oor")).alias("out_of_range"),
        F.count(F.lit(1)).alias("_ids"),
    )
    pairs = neighbour_pairs(raw, keys)
    gaps = pairs.groupBy(*keys).agg(
        F.max(millis_between(F.col("later"), F.col("earlier"))).alias("_max_gap")
    )
    out = counts.join(gaps, keys, "left")
    max_gap = F.when(F.col("rows") > 1, F.coalesce(F.col("_max_gap"), F.lit(0)))
    return out.select(
        *keys,
        "rows",
        "null_values",
        F.col("out_of_range").cast("long").alias("out_of_range"),
        max_gap.cast("long").alias("max_gap_ms"),
        (F.col("rows") - F.col("_ids")).alias("extra_copies"),
    )


def unit_mismatch_check(raw: DataFrame, limits: DataFrame, max_rate: float = 0.0) -> DataFrame:
    """Per (day, metric) of the catalogue: readings whose unit is not the catalogue's unit.

    Units are compared as exact text, so '°C' beside 'celsius' counts as a mismatch; metrics
    missing from the catalogue have no expected unit and give no row.
    """
    catalogue = small(limits.select(F.col("metric").alias("_m"), F.col("unit").alias("expected_unit")))
    known = raw.join(catalogue, raw["metric"] == catalogue["_m"]).drop("_m")
    out = known.groupBy("day", "metric", "expected_unit").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("unit").eqNullSafe(F.col("expected_unit"))).alias("mismatched"),
    )
    rate = F.col("mismatched") / F.col("rows")
    return out.withColumn("mismatch_rate", rate).withColumn("passed", F.col("mismatch_rate") <= max_rate)


REPORT_THRESHOLDS = {"null_rate": 0.05, "range": 0.03, "freshness": 0.0, "gap": 0.0, "duplicate_key": 0.0}


def quality_report(
    raw: DataFrame,
    limits: DataFrame,
    as_of,
    max_age_ms: int = 300_000,
    max_gap_ms: int = 60_000,
    thresholds: dict | None = None,
) -> DataFrame:
    """One pass/fail row per check: evaluated, failed, observed = failed / evaluated.

    A check that evaluated nothing has a null observed rate and does not pass.
    """
    t = dict(REPORT_THRESHOLDS, **(thresholds or {}))
    known = F.col("lo").isNotNull()
    stale = millis_between(_ts(as_of), F.col("last")) > max_age_ms
    series = with_limits(raw, limits).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(known & F.col("value").isNotNull()).alias("known_values"),
        F.count_if(known & out_of_range(F.col("value"), F.col("lo"), F.col("hi"))).alias("outside"),
        F.max("event_time").alias("last"),
    )
    ids = raw.groupBy("reading_id").agg(F.count(F.lit(1)).alias("rows"))
    silence = millis_between(F.col("later"), F.col("earlier"))

    def counts(rows: DataFrame, **checks: tuple) -> DataFrame:
        """A row for each check from one aggregate over ``rows``."""
        columns = [
            F.struct(F.lit(name).alias("check"), evaluated.alias("evaluated"), failed.alias("failed"))
            for name, (evaluated, failed) in checks.items()
        ]
        return rows.agg(F.array(*columns).alias("checks")).select(F.inline("checks"))

    none, every = F.lit(0).cast("long"), F.count(F.lit(1))
    parts = counts(
        series,
        null_rate=(F.sum("rows"), F.sum("nulls")),
        range=(F.sum("known_values"), F.sum("outside")),
        freshness=(every, F.count_if(stale)),
        # Neighbouring pairs: every row but the first of its series, repeats included.
        gap=(F.sum(F.col("rows") - 1), none),
    )
    # Only distinct times can be more than max_gap_ms apart.
    parts = parts.unionByName(counts(neighbour_pairs(raw, SERIES), gap=(none, F.count_if(silence > max_gap_ms))))
    parts = parts.unionByName(counts(ids, duplicate_key=(every, F.count_if(F.col("rows") > 1))))
    report = parts.groupBy("check").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("evaluated", "failed"))
    )
    threshold = F.create_map(*[x for k, v in t.items() for x in (F.lit(k), F.lit(float(v)))])
    observed = F.when(F.col("evaluated") > 0, F.col("failed") / F.col("evaluated"))
    report = report.select(
        "check",
        F.col("evaluated").cast("long").alias("evaluated"),
        F.col("failed").cast("long").alias("failed"),
        observed.alias("observed"),
        threshold[F.col("check")].alias("threshold"),
    ).withColumn("passed", F.coalesce(F.col("observed") <= F.col("threshold"), F.lit(False)))
    return report.select(*QUALITY_REPORT.fieldNames())


# Reference SQL (DuckDB, over tables registered as views under their names), stating what the
# checks above return with their default parameters and as_of 2026-03-09 06:00:00 UTC.

NULL_RATE_SQL = """
SELECT day, device_id, metric, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       (count(*) FILTER (WHERE value IS NULL))::DOUBLE / count(*) AS null_rate,
       (count(*) FILTER (WHERE value IS NULL))::DOUBLE / count(*) <= 0.05 AS passed
FROM readings_raw
GROUP BY day, device_id, metric
"""

RANGE_SQL = """
SELECT r.day, r.metric, count(r.value) AS evaluated,
       count(*) FILTER (WHERE isnan(r.value) OR r.value < l.lo OR r.value > l.hi) AS out_of_range,
       CASE WHEN count(r.value) > 0 THEN
         (count(*) FILTER (WHERE isnan(r.value) OR r.value < l.lo OR r.value > l.hi))::DOUBLE
         / count(r.value) END AS out_rate,
       coalesce(CASE WHEN count(r.value) > 0 THEN
         (count(*) FILTER (WHERE isnan(r.value) OR r.value < l.lo OR r.value > l.hi))::DOUBLE
         / count(r.value) END <= 0.03, false) AS passed
FROM readings_raw r JOIN metric_limits l ON r.metric = l.metric
GROUP BY r.day, r.metric
"""

FRESHNESS_SQL = """
SELECT device_id, metric, max(event_time) AS last_event_time,
       epoch_ms(TIMESTAMPTZ '2026-03-09 06:00:00+00') - epoch_ms(max(event_time)) AS age_ms,
       epoch_ms(TIMESTAMPTZ '2026-03-09 06:00:00+00') - epoch_ms(max(event_time)) > 300000 AS stale
FROM readings_raw
GROUP BY device_id, metric
"""

GAP_SQL = """
SELECT device_id, metric, prev AS gap_start, event_time AS gap_end,
       epoch_ms(event_time) - epoch_ms(prev) AS gap_ms
FROM (SELECT device_id, metric, event_time,
             lag(event_time) OVER (PARTITION BY device_id, metric ORDER BY event_time) AS prev
      FROM readings_raw)
WHERE prev IS NOT NULL AND epoch_ms(event_time) - epoch_ms(prev) > 60000
"""

DUPLICATE_KEY_SQL = """
SELECT reading_id, sum(n)::BIGINT AS occurrences, count(*) AS variants
FROM (SELECT reading_id, device_id, metric, value, unit, event_time, day, count(*) AS n
      FROM readings_raw GROUP BY ALL)
GROUP BY reading_id
HAVING sum(n) > 1
"""

SCORECARD_SQL = """
WITH g AS (
  SELECT r.*, l.lo, l.hi,
         epoch_ms(r.event_time) - epoch_ms(lag(r.event_time) OVER (
           PARTITION BY r.day, r.device_id, r.metric ORDER BY r.event_time)) AS diff
  FROM readings_raw r LEFT JOIN metric_limits l ON r.metric = l.metric)
SELECT day, device_id, metric, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       CASE WHEN max(lo) IS NOT NULL THEN
         count(*) FILTER (WHERE isnan(value) OR value < lo OR value > hi) END AS out_of_range,
       max(diff) AS max_gap_ms,
       count(*) - count(DISTINCT reading_id) AS extra_copies
FROM g
GROUP BY day, device_id, metric
"""

QUALITY_REPORT_SQL = """
WITH r AS (SELECT r.*, l.lo, l.hi FROM readings_raw r LEFT JOIN metric_limits l ON r.metric = l.metric),
s AS (SELECT device_id, metric, max(event_time) AS last FROM readings_raw GROUP BY ALL),
p AS (SELECT epoch_ms(event_time) - epoch_ms(lag(event_time) OVER (
        PARTITION BY device_id, metric ORDER BY event_time)) AS d FROM readings_raw),
i AS (SELECT reading_id, count(*) AS n FROM readings_raw GROUP BY reading_id),
c AS (
  SELECT 'null_rate' AS "check", count(*) AS evaluated,
         count(*) FILTER (WHERE value IS NULL) AS failed, 0.05 AS threshold FROM r
  UNION ALL
  SELECT 'range', count(*) FILTER (WHERE lo IS NOT NULL AND value IS NOT NULL),
         count(*) FILTER (WHERE lo IS NOT NULL AND (isnan(value) OR value < lo OR value > hi)),
         0.03 FROM r
  UNION ALL
  SELECT 'freshness', count(*),
         count(*) FILTER (WHERE epoch_ms(TIMESTAMPTZ '2026-03-09 06:00:00+00') - epoch_ms(last) > 300000),
         0 FROM s
  UNION ALL
  SELECT 'gap', count(d), count(*) FILTER (WHERE d > 60000), 0 FROM p
  UNION ALL
  SELECT 'duplicate_key', count(*), count(*) FILTER (WHERE n > 1), 0 FROM i)
SELECT "check", evaluated, failed,
       CASE WHEN evaluated > 0 THEN failed::DOUBLE / evaluated END AS observed,
       threshold::DOUBLE AS threshold,
       coalesce(CASE WHEN evaluated > 0 THEN failed::DOUBLE / evaluated END <= threshold, false) AS passed
FROM c
"""

UNIT_MISMATCH_SQL = """
SELECT r.day, r.metric, l.unit AS expected_unit, count(*) AS rows,
       count(*) FILTER (WHERE r.unit IS DISTINCT FROM l.unit) AS mismatched,
       (count(*) FILTER (WHERE r.unit IS DISTINCT FROM l.unit))::DOUBLE / count(*) AS mismatch_rate,
       (count(*) FILTER (WHERE r.unit IS DISTINCT FROM l.unit))::DOUBLE / count(*) <= 0.0 AS passed
FROM readings_raw r JOIN metric_limits l ON r.metric = l.metric
GROUP BY r.day, r.metric, l.unit
"""
