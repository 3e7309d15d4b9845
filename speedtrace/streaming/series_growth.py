"""How many time series each project writes, from small summaries that merge.

A summary covers one project and day: the number of points, and a sketch of the distinct series of at most 4096 registers.
Each micro-batch merges into the stored summaries of its days. Any range of days is then the union of its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedtrace.plans.page_points import keyed_point_rows
from speedtrace.session import path_exists

SKETCH_BITS = 12  # 2^12 registers: an error of 1.6 % on average
RANGES = (1, 7, 28)
SUMMARY_SCHEMA = "projectName string, points long, series binary, merged string, day date"


def daily_summaries(records: DataFrame) -> DataFrame:
    """(projectName, day, points, series) of the points that page reports give, by the day of their broker time."""
    points = keyed_point_rows(records, keep=("project", "broker_time"))
    return points.groupBy(F.col("project").alias("projectName"), F.to_date("broker_time").alias("day")).agg(
        F.count(F.lit(1)).alias("points"), F.hll_sketch_agg(F.xxhash64("name", "tag_key"), SKETCH_BITS).alias("series"))


def _merged(summaries: DataFrame, *by: str) -> DataFrame:
    return summaries.groupBy(*by).agg(F.sum("points").alias("points"), F.hll_union_agg("series").alias("series"))


class SummaryStore:
    """Stored summaries, one folder a day. Each day names the last micro-batch in it, so that a replay adds nothing twice."""

    def __init__(self, path: str, stream: str):
        self.path, self.stream = path, stream

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        spark, name = records.sparkSession, f"{self.stream} {batch_id}"
        new = daily_summaries(records).persist()
        try:
            days = [r[0] for r in new.select("day").distinct().collect()]  # of one micro-batch
            stored = read_summaries(spark, self.path).where(F.col("day").isin(days))
            done = [r[0] for r in stored.where(F.col("merged") == name).select("day").distinct().collect()]
            both = new.unionByName(stored.drop("merged")).where(~F.col("day").isin(done))
            _merged(both, "projectName", "day").withColumn("merged", F.lit(name)).select("projectName", "points", "series", "merged", "day") \
                .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path)
        finally:
            new.unpersist()


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SUMMARY_SCHEMA)


def series_in_ranges(summaries: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Per project, day with points and number of days up to it: the points, exact, and the series, estimated."""
    ends = F.explode(F.array(*(F.lit(n) for n in ranges))).alias("days")
    parts = summaries.select("projectName", "day", "points", "series", ends).select(
        "projectName", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("end"), "days", "points", "series", "day")
    found = parts.groupBy("projectName", F.col("end").alias("day"), "days").agg(
        F.sum("points").alias("points"), F.hll_sketch_estimate(F.hll_union_agg("series")).alias("series"), F.max("day").alias("latest"))
    return found.where("latest = day").drop("latest")
