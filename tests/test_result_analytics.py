"""Values of the jobs over functional-test results, load tests, topics and service calls, on small hand-built messages."""

import json

import pytest

from speedtrace.plans import page_points
from tests.conftest import kafka_rows

DAY_MS = 1_790_035_200_000  # 2026-09-22 00:00:00 UTC


def result(id_, status, retries=0, start=0, end=10, run="r1", test="t", browser="chrome"):
    return json.dumps({"result_data": {
        "id": id_, "testName": test, "projectId": "4", "projectName": "shop", "runId": run, "triggerEvent": "push",
        "startTime": None if start is None else str(DAY_MS + start), "endTime": None if end is None else str(DAY_MS + end),
        "environments": {"status": status, "retries": retries, "browserType": browser}}})


@pytest.fixture()
def results(spark):
    return kafka_rows(spark, [result("a", "running", end=None), result("a", "pass"), result("b", "fail", 2, end=30), result("c", "pass", 2, end=20),
                              result("d", "running", end=None, run="r2", test="u"), result("e", "fail", start=50, run="r2", test="u", browser=None)],
                      topic="qa.test-results")


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def summary(run, time, p90, samples=10, errors=1, **more):
    return json.dumps({"timestamp": time, "runId": run, "testPlanId": 1, "transactionName": "buy", "samples": samples, "errors": errors,
                       "percentiles": {"p90": p90, "p99": p90 * 2}, **more})


def test_points_of_a_partition_are_counted_as_built(spark):
    values = [json.dumps(v) for v in (
        {"timestamp": 1, "performance": {"ttfb": 1, "url": "x", "speedIndex": None}, "asset": {"ttfb": 3}},
        {"timestamp": "2", "performance": None, "asset": 5}, {"timestamp": "x", "performance": {"ttfb": 1}}, {"performance": {}})]
    records = kafka_rows(spark, [*values, "PING", None])
    got = page_points.points_by_partition(records.union(records)).collect()
    assert [tuple(r)[3:] for r in got] == [(6, page_points.page_points(records).count(), 4)]
    assert got[0].rejected == page_points.page_message_rejects(records).count()
