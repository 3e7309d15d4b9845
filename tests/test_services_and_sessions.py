import random

from pyspark.sql import functions as F

from speedtrace.plans.page_reports import session_runs

GOOD = ('{"requestcount": 5, "error_count": 0, "response_status": 200, "ExecutionTime": "12", '
        '"SessionTime": 3000000000, "channel": "web", "appname": "a", "sourcename": "s", "APIName": "get", '
        '"host": "http://h1.example:80/x", "timestamp": "1700000000", "Browser": ""}')


def _brute_sessions(rows, gap=1800):
    out = {}
    by_plan = {}
    for plan, ts, run in rows:
        by_plan.setdefault(plan, []).append((ts, run))
    for plan, items in by_plan.items():
        items.sort(key=lambda x: x[0])
        cur = None
        for ts, run in items:
            if cur is None or ts - cur["end"] > gap:
                cur = {"start": ts, "end": ts, "n": 0, "runs": set()}
                out[(plan, ts)] = cur
            cur["end"] = ts
            cur["n"] += 1
            if run is not None:
                cur["runs"].add(run)
    return {k: (v["end"], v["n"], len(v["runs"])) for k, v in out.items()}


def test_session_runs_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for plan in (1, 2, 3):
        t = 1_700_000_000
        for _ in range(300 if plan == 1 else 40):
            t += rnd.choice([5, 60, 1799, 1800, 1801, 4000, 7200])
            rows.append((plan, t, rnd.choice([None, 10, 11, 12])))
            if rnd.random() < 0.2:
                rows.append((plan, t, 13))
    rows.append((None, 5, 1))
    df = spark.createDataFrame(rows, "testPlanId long, timestamp long, runId long")
    got = {(r.testPlanId, r.session_start): (r.session_end, r.reports, r.runs)
           for r in session_runs(df).collect()}
    assert got == _brute_sessions([r for r in rows if r[0] is not None])
