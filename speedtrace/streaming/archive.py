"""An archive of Kafka topics: every record once, unchanged, in one table split by topic and day of broker time."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedtrace.session import make_folder

POSITION = ["topic", "partition", "offset"]
COLUMNS = ["key", "value", *POSITION, "timestamp", "timestampType", "day"]
SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, day date")


def read_archive(spark: SparkSession, path: str, added: str | None = None) -> DataFrame:
    """The archived records; ``added`` names a further column that they were given, with its type."""
    schema = f"{SCHEMA}, {added}" if added else SCHEMA
    return spark.read.schema(schema).parquet(path).select(*COLUMNS, *([added.split()[0]] if added else []))


def archive_records(batch: DataFrame, path: str) -> None:
    """Add those records of a micro-batch whose position the archive lacks.

    Copies of a record share its day, so only the batch's own days and offsets of each topic are read. A batch that is
    replayed after it was written, in part or whole, adds just what is missing."""
    spans = batch.groupBy("topic").agg(F.collect_set(F.to_date("timestamp")).alias("days"), F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    if not spans:
        return
    held = [(F.col("topic") == s.topic) & F.col("day").isin(s.days) & F.col("offset").between(s.low, s.high) for s in spans]
    known = read_archive(batch.sparkSession, make_folder(batch.sparkSession, path)).where(reduce(or_, held))
    batch.withColumn("day", F.to_date("timestamp")).dropDuplicates(POSITION) \
        .join(known.select(POSITION), POSITION, "left_anti") \
        .write.mode("append").partitionBy("topic", "day").parquet(path)
