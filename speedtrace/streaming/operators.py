"""Stream-specific operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedtrace.functions.json import json_map
from speedtrace.functions.numbers import epoch_timestamp, repaired_seconds, strict_long


def window_rollup(records: DataFrame, window: str = "5 minutes", watermark: str = "2 hours") -> DataFrame:
    """Event-time rollups of page load time per plan in ``window`` windows;
    append mode emits each window once the ``watermark`` passes, dropping later reports.

    Times sent in milliseconds are converted. A report from over a day after its broker time has no usable time and is
    left out before it can move the watermark."""
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    f = json_map(text)
    perf = json_map(f["performance"])
    seconds = strict_long(f["timestamp"])
    rows = records.select(
        "timestamp",
        epoch_timestamp(repaired_seconds(seconds)).alias("event_time"),
        strict_long(f["testPlanId"]).alias("testPlanId"),
        perf["pageLoadTime"].try_cast("bigint").alias("plt"),
    ).where(F.col("event_time").isNotNull() & F.col("plt").isNotNull()
            & (F.col("event_time") <= F.col("timestamp") + F.expr("INTERVAL 1 DAY"))).drop("timestamp")
    return rows.withWatermark("event_time", watermark).groupBy(
        F.window("event_time", window), "testPlanId").agg(
        F.count(F.lit(1)).alias("reports"), F.min("plt").alias("min_load"), F.max("plt").alias("max_load"),
        F.avg("plt").alias("mean_load")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "testPlanId", "reports", "min_load", "max_load", "mean_load")
