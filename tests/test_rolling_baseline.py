import random

from speedtrace.plans.page_reports import anomaly_zscore_flags, anomaly_zscore_flags_single_window


def _reports(spark, rows):
    return spark.createDataFrame(
        [(ts, run, plan, url, (None, None, None, None, None, None, plt, None, None, None)) for plan, url, ts, run, plt in rows],
        "timestamp long, runId long, testPlanId long, url string, performance struct<ttfb: long, firstPaint: long, "
        "domInteractive: long, domContentLoaded: long, speedIndex: long, largestContentfulPaint: long, "
        "pageLoadTime: long, fullyLoaded: long, cumulativeLayoutShift: double, interactionToNextPaint: long>")


def test_chunked_baseline_equals_single_window(spark):
    rnd = random.Random(3)
    rows = []
    for plan in (1, 2):
        t = 1_790_000_000
        for _ in range(400 if plan == 1 else 30):
            t += rnd.choice([60, 600, 3600, 30000, 90000])
            plt = rnd.choice([1000, 1100, 1200, 900]) if rnd.random() > 0.05 else 9000
            rows.append((plan, "http://a.example:80/p", t, rnd.choice([None, 5, 6]), plt))
            if rnd.random() < 0.1:
                rows.append(rows[-1])
    df = _reports(spark, rows)
    key = lambda d: sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in d.collect())
    fast, slow = key(anomaly_zscore_flags(df)), key(anomaly_zscore_flags_single_window(df))
    assert fast == slow and len(fast) > 0
