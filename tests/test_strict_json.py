"""Values that are not exactly one JSON object, or a list of them in files, give no rows anywhere. All are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from speedtrace.operators.flatten import flatten_json
from speedtrace.plans import page_points, page_series
from speedtrace.sources.decode import message_lines
from speedtrace.streaming.operators import window_rollup
from tests.conftest import kafka_rows

PAGE = json.dumps({"timestamp": 1_790_000_000, "testPlanId": 1, "url": "http://a/b", "performance": {"pageLoadTime": 5}})
LOAD = json.dumps({"timestamp": 1_790_000_000_000, "runId": 1, "testPlanId": 1, "transactionName": "t", "samples": 3, "percentiles": {"p90": 4}})
RESULT = json.dumps({"result_data": {"id": "a", "testName": "t", "endTime": "1790000000000", "environments": {"status": "fail"}}})
CALL = json.dumps({"requestcount": 1, "timestamp": "1790000000", "channel": "web"})


def spoiled(value):
    """The value with something behind, before or around it, cut off, or in other quotes."""
    return [value + "] {}", value + "]", value + value, f"{value}, {value}", value + " x", value + ",", f"[{value}]", value[:-1], "x" + value, value.replace('"', "'"),
            json.dumps(value), value + "//", f'{value}, {{"end of text": "1"}}] x', "[]", "null", "1", '""', " ", ""]


def leaves(records):
    return flatten_json(records.select("offset", F.col("value").cast("string").alias("text")), "text", ["offset"])


@pytest.mark.parametrize("value, job", [
    (PAGE, page_points.page_points), (PAGE, page_points.page_points_fixed_schema), (PAGE, page_points.decode_page_reports),
    (PAGE, page_series.heavy_hitter_urls), (PAGE, page_series.schema_drift_fields), (PAGE, window_rollup), (PAGE, message_lines), (PAGE, leaves),
    
    
    
])
def test_messages_are_one_object(spark, value, job):
    assert job(kafka_rows(spark, [f" {value}\n"])).count() > 0
    assert job(kafka_rows(spark, spoiled(value))).collect() == []


def test_deep_records_and_half_characters_are_flattened(spark):
    deep = '{"a":' * 50_000 + "1.50" + "}" * 50_000
    rows = leaves(kafka_rows(spark, [deep, '{"b": "x\\ud800y", "\\udc00": 1}'])).collect()
    assert sorted((r["path"][-3:], r["value"]) for r in rows) == [("a.a", "1.50"), ("b", "x�y"), ("�", "1")]
