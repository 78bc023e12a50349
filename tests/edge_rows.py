"""Hand-made readings that sit on the limits, window edges, midnight, NaN and null.

One log partition in offset order; each unit is the metric's own, PRESSURE uses bar.
"""

EDGE_ROWS = [
    # offset, reading_id, device_id, metric, value, unit, event time (UTC)
    (0, "r01", "device-001", "TEMPERATURE", 15.00, "celsius", "2024-01-01 23:58:00.000"),
    (1, "r02", "device-001", "TEMPERATURE", 30.00, "celsius", "2024-01-01 23:58:59.999"),
    (2, "r02", "device-001", "TEMPERATURE", 30.00, "celsius", "2024-01-01 23:58:59.999"),
    (3, "r03", "device-001", "TEMPERATURE", None, "celsius", "2024-01-01 23:59:00.000"),
    (4, "r04", "device-002", "HUMIDITY", 350.00, "percent", "2024-01-01 23:59:10.000"),
    (5, "r05", "device-002", "VIBRATION", 0.00, "mm/s", "2024-01-01 23:59:59.999"),
    (6, "r06", "device-002", "VIBRATION", 5.01, "mm/s", "2024-01-02 00:00:00.000"),
    (7, "r07", "device-001", "BATTERY", 80.00, "percent", "2024-01-01 23:50:01.000"),
    (8, "r08", "device-001", "TEMPERATURE", float("nan"), "celsius", "2024-01-02 00:00:30.000"),
    (9, "r09", "device-003", "PRESSURE", 1.00, "bar", "2024-01-02 00:00:31.000"),
    (10, "r10", "device-001", "TEMPERATURE", 22.50, "celsius", "2024-01-02 00:03:00.000"),
]

LIMITS = [
    ("TEMPERATURE", "celsius", 15.0, 30.0),
    ("HUMIDITY", "percent", 30.0, 70.0),
    ("VIBRATION", "mm/s", 0.0, 5.0),
    ("BATTERY", "percent", 20.0, 100.0),
]


def edge_readings(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [r[1:] for r in EDGE_ROWS],
        "reading_id string, device_id string, metric string, value double, unit string, t string",
    )
    return df.withColumn("event_time", F.to_timestamp("t")).drop("t")


def edge_log(spark):
    """The edge rows as log messages of partition 0, sent a second after each other."""
    from pyspark.sql import functions as F

    from tidemark.functions import avro

    df = spark.createDataFrame(
        EDGE_ROWS,
        "offset long, reading_id string, device_id string, metric string, value double, "
        "unit string, t string",
    ).withColumn("event_time", F.to_timestamp("t"))
    framed = avro.encode(df.drop("t"), out="frame", keep=["offset", "device_id"])
    return framed.select(
        F.col("device_id").cast("binary").alias("key"),
        F.col("frame").alias("value"),
        F.lit("sensor-readings").alias("topic"),
        F.lit(0).alias("partition"),
        "offset",
        F.timestamp_millis(F.lit(1704153600000) + F.col("offset") * 1000).alias("timestamp"),
    )


def edge_limits(spark):
    return spark.createDataFrame(LIMITS, "metric string, unit string, lo double, hi double")
