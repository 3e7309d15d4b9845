"""Jobs over large topics shuffle whole reports, not each of their points. All messages are made up for the tests."""

import json
from pathlib import Path

import pytest

from speedtrace.plans.page_points import page_points, point_store_state
from speedtrace.plans.page_series import series_cardinality_exact
from speedtrace.sinks.http import write_points
from tests.conftest import kafka_rows


def report(**groups):
    return json.dumps({"timestamp": 1_790_000_000, "runId": 7, "testPlanId": 2, "projectName": "shop", "url": "http://shop.example/"} | groups)


@pytest.mark.parametrize("job", [point_store_state, series_cardinality_exact])
def test_points_are_made_after_the_first_shuffle(spark, job):
    plan = job(kafka_rows(spark, [report()]))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Generate" not in plan.rpartition("Exchange")[2]


def test_a_later_report_replaces_only_the_points_it_has(spark):
    first = report(performance={"ttfb": 1, "size": 2, "url": 3}, asset={"size": 4, "fonts": None})
    later = report(performance={"ttfb": 5})
    held = {r.name: r.value for r in point_store_state(kafka_rows(spark, [first, later, later])).collect()}
    assert held == {"ttfb": "5", "size": "4", "fonts": "", "timestamp": "1790000000", "runId": "7", "testPlanId": "2", "resultLink_7": ""}
    held = {r.name: r.value for r in point_store_state(kafka_rows(spark, [later, first, first])).collect()}
    assert held["ttfb"] == "1" and len(held) == 7


def test_series_are_counted_once_over_reports_with_other_metrics(spark):
    reports = [report(performance={"ttfb": 1}), report(performance={"ttfb": 1, "size": 2}), report(tags={"browser": "x"})]
    assert [tuple(r) for r in series_cardinality_exact(kafka_rows(spark, reports)).collect()] == [("shop", 10, 2, 15)]


def test_request_bodies_take_a_small_part_of_their_length(spark, scratch):
    write_points(page_points(kafka_rows(spark, [report(tags={"browser": "firefox"})] * 200)).coalesce(1), f"{scratch}/requests")
    bodies = [r.value for r in spark.read.text(f"{scratch}/requests").collect()]
    assert sum(len(json.loads(body)) for body in bodies) == 800
    assert sum(file.stat().st_size for file in Path(f"{scratch}/requests").glob("part-*")) * 10 < sum(map(len, bodies))
