"""Values of the page-report jobs on small hand-built reports."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from speedtrace.plans import page_reports as jobs

DAY = 1_790_035_200  # 2026-09-22 00:00:00 UTC
TIMINGS = "ttfb firstPaint domInteractive domContentLoaded speedIndex largestContentfulPaint pageLoadTime fullyLoaded".split()
SCHEMA = ("timestamp long, runId long, testPlanId long, projectName string, url string, resultLink string, performance struct<"
          + ", ".join(f"{t}: long" for t in TIMINGS) + ", cumulativeLayoutShift: double, interactionToNextPaint: long>, "
          "asset struct<transferSize: long, contentSize: long>, tags struct<browser: string>")


def report(load, time=DAY, run=1, plan=1, url="http://a.example:80/p", project="shop", browser="chrome", **more):
    timings = {"pageLoadTime": load, **more}
    return (time, run, plan, project, url, None, (*[timings.get(t) for t in TIMINGS], timings.get("shift"), None),
            (timings.get("sent"), timings.get("full")), (browser,))


@pytest.fixture()
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def values(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_broken_rules_in_rule_order(frame):
    got = jobs.page_report_checks(frame(
        report(100, run=1), report(100, run=2, time=None, ttfb=200), report(100, run=3, time=DAY * 1000, sent=5, full=4, shift=-0.1)))
    assert {r.runId: r.problems for r in got.collect()} == {
        2: ["no_timestamp", "timing_order"], 3: ["millis_timestamp", "transfer_over_content", "bad_layout_shift"]}


def test_latest_report_of_a_page(frame):
    got = jobs.latest_report_per_page(frame(report(100), report(300, run=2), report(200, run=2), report(None, time=DAY - 1, run=9), report(1, url=None)))
    assert values(got) == [(1, "a.example/p", DAY, 2, 300, 4)]


def test_daily_percentiles_repair_milliseconds(frame):
    rows = [report(v) for v in (10, 20, 30)] + [report(40, time=DAY * 1000 + 5), report(7, time=DAY + 86400), report(8, time=2**62), report(None), report(5, time=None)]
    got = values(jobs.page_load_daily_percentiles(frame(*rows)), F.col("day").asc_nulls_last())
    assert got == [(1, "a.example/p", date(2026, 9, 22), 4, 20, 40), (1, "a.example/p", date(2026, 9, 23), 1, 7, 7),
                   (1, "a.example/p", None, 1, 8, 8)]
    approx = values(jobs.page_load_percentiles_approx(frame(*rows[:3])))
    assert approx == [(1, date(2026, 9, 22), 3, 20, 30)]


def test_host_and_path_subtotals(frame):
    got = values(jobs.page_host_path_rollup(frame(report(10), report(30), report(50, url="http://b.example"))), "level", "host", "path")
    assert got == [("a.example", "/p", 0, 2, 10), ("b.example", "", 0, 1, 50), ("a.example", None, 1, 2, 10),
                   ("b.example", None, 1, 1, 50), (None, None, 3, 3, 30)]


def test_browser_gap_needs_enough_reports_of_two_browsers(frame):
    rows = [report(v, browser=b) for b, v in [("chrome", 10), ("firefox", 40), ("safari", 900)] for _ in range(3)]
    assert values(jobs.cross_browser_gap(frame(*rows[:-1]))) == [(1, "a.example/p", 2, "chrome", "firefox", 30)]
    assert values(jobs.cross_browser_gap(frame(*rows[:4]))) == []


def test_slowest_pages_of_each_project(frame):
    rows = [report(v, url=f"http://a.example/{u}", project=p) for u, v, p in [("x", 5, "shop"), ("y", 9, "shop"), ("z", 9, "shop"), ("x", 1, "blog")]]
    got = values(jobs.slowest_pages_topk(frame(*rows), k=2), "projectName", "rank")
    assert got == [("blog", 1, "a.example/x", 1, 1), ("shop", 1, "a.example/y", 9, 1), ("shop", 2, "a.example/z", 9, 1)]


def test_run_compared_with_the_run_before(frame):
    got = values(jobs.page_run_regression(frame(report(100), report(125, run=2, time=DAY + 9), report(120, run=3, time=DAY + 20))), "runId")
    assert [(r[2], r[4], r[5], r[6], r[7]) for r in got] == [(1, 100, None, None, False), (2, 125, 100, 0.25, True), (3, 120, 125, -0.04, False)]


def test_minute_rollup(frame):
    got = values(jobs.page_metric_minute_rollup(frame(report(10, time=DAY + 1), report(20, time=DAY + 59), report(5, time=DAY + 60, shift=0.5))), "metric", "minute")
    key = (1, "a.example/p")
    assert got == [(*key, "cumulativeLayoutShift", datetime(2026, 9, 22, 0, 1), 1, 0.5, 0.5, 0.5),
                   (*key, "pageLoadTime", datetime(2026, 9, 22), 2, 10.0, 20.0, 15.0), (*key, "pageLoadTime", datetime(2026, 9, 22, 0, 1), 1, 5.0, 5.0, 5.0)]
