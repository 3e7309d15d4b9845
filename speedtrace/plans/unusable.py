"""Messages of the report topics that no job can use, for quarantine and replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedtrace.functions.json import json_map
from speedtrace.functions.numbers import strict_long


def unusable_messages(records: DataFrame, holds_results: Column, fail_on_timestamp: bool = False) -> DataFrame:
    """One row per record that its topic's job cannot use, with the reason and the value unchanged.

    ``not_json``: the value is not one UTF-8 JSON object. Where ``holds_results`` is true: ``no_result`` without an
    object ``result_data``, ``no_id`` if its id is not a non-empty string. Elsewhere: ``bad_timestamp`` if the time is
    not a strict 64-bit integer; with ``fail_on_timestamp`` such a record fails the job instead."""
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    parsed = records.select(
        *records.columns, json_map(text).alias("f"), holds_results.alias("holds_results"),
        F.from_json(text, "result_data struct<id: variant>")["result_data"].alias("result"))
    result_id = F.when(F.schema_of_variant("result.id") == "STRING", F.try_variant_get("result.id", "$", "string"))
    bad_time = F.lit("bad_timestamp")
    if fail_on_timestamp:
        bad_time = F.raise_error(F.lit("column timestamp: a message has a missing or malformed timestamp")).cast("string")
    reason = F.when(F.col("f").isNull(), F.lit("not_json")) \
        .when(F.col("holds_results"), F.when(F.col("result").isNull(), F.lit("no_result"))
              .when(F.coalesce(result_id, F.lit("")) == "", F.lit("no_id"))) \
        .when(strict_long(F.col("f")["timestamp"]).isNull(), bad_time)
    return parsed.select("topic", "partition", "offset", F.col("timestamp").alias("broker_time"), reason.alias("reason"),
                         F.col("value").alias("raw")) \
        .where(F.col("reason").isNotNull()).dropDuplicates(["topic", "partition", "offset"])
