"""Decoding report messages with a schema inferred from the data.

Producers add metric fields without notice.  Inference picks them up: the
message texts of a batch are written as JSON lines to a work folder and read
back with Spark's JSON reader, which infers the union of all fields in one
distributed pass (numbers as long or double, objects as structs).  The
columns therefore depend on the batch: a field absent from every message of
a batch does not exist in it.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speedtrace.functions.json import json_map
from speedtrace.session import path_exists
from speedtrace.sinks.tables import BatchFolder
from speedtrace.streaming.ingest import ingest


def message_lines(records: DataFrame) -> DataFrame:
    """The messages that are one UTF-8 JSON object, as single lines (raw line breaks can only
    be white space between JSON tokens, so they become spaces)."""
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    return records.where(json_map(text).isNotNull()).select(F.regexp_replace(text, r"[\r\n]+", " ").alias("value"))


def infer_reports(records: DataFrame, folder: str) -> DataFrame:
    """Decode a batch of messages with the schema inferred from that batch."""
    message_lines(records).write.mode("overwrite").text(folder)
    return records.sparkSession.read.option("mode", "DROPMALFORMED").json(folder)


class BatchSchemas:
    """Decodes each micro-batch with a schema of its own, kept in a folder beside the stream's checkpoint.

    A batch that is replayed is read with the schema that it had before."""

    def __init__(self, folder: str):
        self.folder = folder

    def decode(self, records: DataFrame, batch_id: int) -> DataFrame:
        spark, lines, kept = records.sparkSession, f"{self.folder}/messages/batch={batch_id}", f"{self.folder}/schemas/batch={batch_id}"
        if path_exists(spark, f"{kept}/_SUCCESS"):
            schema = StructType.fromJson(json.loads(spark.read.text(kept).first()[0]))
            message_lines(records).write.mode("overwrite").text(lines)
        else:
            schema = infer_reports(records, lines).schema
            spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(kept)
        return spark.read.schema(schema).json(lines)


def inferred_fields(spark: SparkSession, streams: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Run each topic stream to the end, inferring every micro-batch's schema;
    one row per (topic, batch, top-level field) with its inferred type."""
    for topic, stream in streams.items():
        def fields(batch: DataFrame, batch_id: int, topic: str = topic) -> DataFrame:
            decoded = BatchSchemas(f"{folder}/{topic}").decode(batch, batch_id)
            rows = [(topic, batch_id + 1, f.name, f.dataType.simpleString()) for f in decoded.schema.fields]
            return spark.createDataFrame(rows, "topic string, batch bigint, field string, type string")

        ingest(stream, None, {"fields": BatchFolder(f"{folder}/{topic}/fields")}, decode=fields,
               checkpoint=f"{folder}/{topic}/checkpoint", available_now=True).awaitTermination()
    return spark.read.option("recursiveFileLookup", "true").parquet(*[f"{folder}/{t}/fields" for t in streams])
