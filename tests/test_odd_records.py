"""Records that no producer should send must not stop a job. All messages are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from speedtrace.functions.json import json_map
from speedtrace.functions.numbers import epoch_timestamp, repaired_seconds
from speedtrace.operators.flatten import flatten_json
from speedtrace.plans.page_points import decode_page_reports, page_message_rejects, page_points, point_store_state
from speedtrace.plans.page_series import schema_drift_fields, series_cardinality_exact, tag_value_catalog
from speedtrace.streaming.operators import window_rollup
from tests.conftest import kafka_rows

REPORT = {"runId": 1, "testPlanId": 2, "projectName": "p", "url": "http://a/b", "performance": {"pageLoadTime": 100}}
ODD = [
    json.dumps(REPORT | {"timestamp": 1_790_000_000}),
    json.dumps(REPORT | {"timestamp": 1_790_000_000_000_000}),
    json.dumps(REPORT | {"timestamp": 2**63 - 1}),
    json.dumps(REPORT | {"timestamp": -(2**63)}),
    '{"timestamp": 1790000000, "tags": {"browser": "old", "browser": "new"}, "performance": "{\\"ttfb\\": 1}"}',
    '{"timestamp": 1790000000} and more',
    '{"timestamp": 1790000000}{"timestamp": 1790000001}',
    "{'timestamp': 1790000000}",
    "PING",
    "",
    None,
]


def test_only_whole_objects_are_json(spark):
    texts = [('{"a": 1}',), ('{"a": 1} x',), ('{"a": 1}, {"b": 2}',), ("{'a': 1}",), ("[1]",), ("null",), ('{"a": 1, "a": 2}',), (" {} \n",)]
    found = [r[0] for r in spark.createDataFrame(texts, "t string").select(json_map("t")).collect()]
    assert found == [{"a": "1"}, None, None, None, None, None, {"a": "2"}, {}]


@pytest.mark.parametrize("job", [page_points, page_message_rejects, point_store_state, decode_page_reports,
                                 schema_drift_fields, series_cardinality_exact, tag_value_catalog])
def test_odd_records_pass_through_topic_jobs(spark, job):
    assert job(kafka_rows(spark, ODD)).collect()


def test_a_repeated_tag_keeps_its_last_value_and_text_is_no_group(spark):
    row = decode_page_reports(kafka_rows(spark, ODD[4:5])).first()
    assert row["tags"] == {"browser": "new"} and row["performance"] is None


def test_rejects_name_what_is_not_one_object(spark):
    reasons = {r["offset"]: r["reason"] for r in page_message_rejects(kafka_rows(spark, ODD)).collect()}
    assert reasons == {k: "not_json" for k in range(5, 11)}


def test_times_out_of_range_are_null(spark):
    row = spark.range(1).select(epoch_timestamp(F.lit(2**62)).isNull(), epoch_timestamp(F.lit(5), "ms").isNotNull(),
                                repaired_seconds(F.lit(1_790_000_000_500)), repaired_seconds(F.lit(1_790_000_000))).first()
    assert tuple(row) == (True, True, 1_790_000_000, 1_790_000_000)


def test_flattening_keeps_numbers_as_written_at_any_depth(spark):
    deep = '{"a":' * 150 + "1.50" + "}" * 150
    rows = spark.createDataFrame([(1, deep), (2, '{"x": [1e3, {"y": true}], "z": null, "e": {}}'), (3, '{"x": 1} 2')], "k int, t string")
    found = {(r["k"], r["path"]): r["value"] for r in flatten_json(rows, "t", ["k"]).collect()}
    assert found == {(1, ".".join("a" * 150)): "1.50", (2, "x[0]"): "1e3", (2, "x[1].y"): "true", (2, "z"): None}


def test_flattening_has_no_limit_of_rows(spark):
    record = json.dumps({f"field{i}": i for i in range(20)})
    assert flatten_json(spark.range(55_000).withColumn("t", F.lit(record)), "t", ["id"]).count() == 1_100_000


def _stream_of(spark, scratch, files):
    for i, rows in enumerate(files):
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in/{i}")
    return spark.readStream.schema(files[0].schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")


def _drained(stream, scratch):
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(f"{scratch}/out")
    query.awaitTermination()
    return stream.sparkSession.read.parquet(f"{scratch}/out")


def test_a_time_in_milliseconds_does_not_close_all_windows(spark, scratch):
    first = 1_790_000_000
    reports = [json.dumps(REPORT | {"timestamp": t}) for t in (first, first * 1000, first * 1000 * 1000, first + 60, first + 90_000)]
    files = [kafka_rows(spark, [r], start=i, broker_ms=[(first + 90_000 * (i == 4)) * 1000]) for i, r in enumerate(reports)]
    files.append(kafka_rows(spark, [json.dumps(REPORT | {"timestamp": first + 200_000})], start=9, broker_ms=[(first + 200_000) * 1000]))
    found = _drained(window_rollup(_stream_of(spark, scratch, files)), scratch)
    assert found.agg(F.sum("reports")).first()[0] == 4
