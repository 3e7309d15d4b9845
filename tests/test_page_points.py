import json

from speedtrace.plans.page_points import (
    decode_page_reports, page_message_rejects, page_points, page_points_fixed_schema, point_store_state,
)
from tests.conftest import kafka_rows

REPORT = {"timestamp": 1704067432, "runId": 46, "testPlanId": 4, "projectName": "click",
          "url": "http://shop.example/click", "resultLink": "http://results.example:9000/r/1",
          "performance": {"loadMs": 1231, "ttfbMs": 89}, "asset": {"bytes": 91136},
          "tags": {"browser": "chrome", "region": "eu"}}


def _points(spark, values):
    rows = page_points(kafka_rows(spark, values)).collect()
    return [(r.name, r.value, r.timestamp, dict(r.tags), r.ttl) for r in rows]


def test_one_report_gives_seven_points(spark):
    pts = _points(spark, [json.dumps(REPORT)])
    tags = {"browser": "chrome", "region": "eu", "url": "shop.example/click", "projectName": "click"}
    assert sorted(pts) == sorted([
        ("loadMs", "1231", 1704067432000, tags, 15780000),
        ("ttfbMs", "89", 1704067432000, tags, 15780000),
        ("bytes", "91136", 1704067432000, tags, 15780000),
        ("timestamp", "1704067432", 1704067432000, tags, 15780000),
        ("runId", "46", 1704067432000, tags, 15780000),
        ("resultLink_46", "results.example/r/1", 1704067432000, tags, 15780000),
        ("testPlanId", "4", 1704067432000, tags, 15780000),
    ])


def test_odd_reports(spark):
    r = dict(REPORT)
    r.update({"runId": None, "timestamp": "1704067432", "tags": {"url": "x", "projectName": "y", "b": None},
              "asset": {"url": "http://a.example:1/z", "loadMs": 5, "nav": {"z": 1, "a": 0.0001}},
              "performance": {"cls": 0.0001, "big": 10000000.0}})
    pts = {p[0]: p for p in _points(spark, [json.dumps(r)])}
    assert "resultLink_0" in pts and "url" not in pts
    assert pts["runId"][1] == ""
    assert pts["cls"][1] == "1.0E-4" and pts["big"][1] == "1.0E7"
    assert pts["nav"][1] == '{"z":1,"a":1.0E-4}'
    assert pts["timestamp"][3] == {"url": "shop.example/click", "projectName": "click"}
    names = [p[0] for p in _points(spark, [json.dumps(r)])]
    assert names.count("loadMs") == 1 and len(names) == 4 + 4


def test_rejects_and_admission(spark):
    bad_ts = dict(REPORT, timestamp=" 1704067432")
    vals = [json.dumps(REPORT), "PING", "[1,2]", "{}", None, json.dumps(bad_ts), b"\xff\xfe{", '{"timestamp": 1.5e9}']
    recs = kafka_rows(spark, vals)
    assert page_points(recs).count() == 7
    rej = {r.offset: r.reason for r in page_message_rejects(recs).collect()}
    assert rej == {1: "not_json", 2: "not_json", 3: "bad_timestamp", 4: "not_json", 5: "bad_timestamp", 6: "not_json",
                   7: "bad_timestamp"}


def test_fixed_schema_gives_22_points(spark):
    r = dict(REPORT, performance={"ttfb": "12", "pageLoadTime": 900, "cumulativeLayoutShift": 0.136},
             asset={"requests": 3, "url": "u"})
    pts = {p.name: p.value for p in page_points_fixed_schema(kafka_rows(spark, [json.dumps(r)])).collect()}
    assert len(pts) == 22
    assert pts["pageLoadTime"] == "900" and pts["cumulativeLayoutShift"] == "0.136" and pts["ttfb"] == ""
    assert "url" not in pts


def test_declared_decode(spark):
    r = dict(REPORT, runId="+7", testPlanId=1.5)
    row = decode_page_reports(kafka_rows(spark, [json.dumps(r), "null"])).collect()
    assert len(row) == 1 and row[0].runId == 7 and row[0].testPlanId is None
    assert row[0].performance == {"loadMs": "1231", "ttfbMs": "89"}


def test_point_store_keeps_latest_and_asset_wins(spark):
    a = dict(REPORT, performance={"x": 1}, asset={"x": 2})
    b = dict(REPORT, performance={"loadMs": 7})
    recs = kafka_rows(spark, [json.dumps(REPORT), json.dumps(b), json.dumps(a)])
    st = {r.name: r.value for r in point_store_state(recs).collect()}
    assert st["loadMs"] == "7" and st["x"] == "2"
