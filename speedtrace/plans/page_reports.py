"""Analytics over landed, typed page-speed reports.

``page_reports`` holds one row per report: ``timestamp`` (epoch seconds),
``runId``, ``testPlanId``, ``projectName``, ``url``, ``resultLink`` and the
structs ``performance``, ``asset`` and ``tags``.  Rows may repeat; every
job counts repeats each time.  Page series are keyed by the URL series key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from speedtrace import POINT_TTL
from speedtrace.functions.stats import nearest_rank
from speedtrace.functions.urls import series_key
from speedtrace.functions.numbers import epoch_timestamp, strict_long
from speedtrace.operators.reshape import admit_reports, as_text, melt_metrics

PERFORMANCE_METRICS = ("ttfb", "firstPaint", "domInteractive", "domContentLoaded", "speedIndex",
                       "largestContentfulPaint", "pageLoadTime", "fullyLoaded", "cumulativeLayoutShift",
                       "interactionToNextPaint")
"""The ten declared page timings, in declared order."""
TIMING_ORDER = ("ttfb", "firstPaint", "domInteractive", "domContentLoaded", "pageLoadTime", "fullyLoaded")
"""Timings that must not decrease, in this order."""
MILLIS_THRESHOLD = 100_000_000_000
"""A report time above this is milliseconds, not seconds."""

def _plt() -> Column:
    return F.col("performance.pageLoadTime")


def _series(df: DataFrame) -> DataFrame:
    return df.withColumn("series_url", series_key(F.col("url")))


def _day(seconds: Column) -> Column:
    return F.to_date(epoch_timestamp(seconds))


def _repaired_day(time: Column) -> Column:
    """The day of a report time, of which large values are milliseconds; null outside the years 1 to 9999."""
    day = F.to_date(F.when(time > MILLIS_THRESHOLD, epoch_timestamp(time, "ms")).otherwise(epoch_timestamp(time)))
    return F.when(F.year(day).between(1, 9999), day)


def page_report_points(reports: DataFrame, timestamp_as_text: bool = False) -> DataFrame:
    """Points of typed page reports: 22 per report with a timestamp (10 timings,
    8 asset metrics, timestamp, runId, testPlanId, resultLink_<runId>).

    With ``timestamp_as_text`` the time is read as strict integer text (for
    inferred schemas, where it may arrive as a digit string); otherwise it is
    a 64-bit integer column."""
    seconds = strict_long(F.col("timestamp").cast("string")) if timestamp_as_text else F.col("timestamp")
    kept = reports.where(seconds.isNotNull())
    tag_fields = [f.name for f in kept.schema["tags"].dataType.fields] if isinstance(
        kept.schema["tags"].dataType, T.StructType) else []
    items = []
    tag_types = {f.name: f.dataType for f in kept.schema["tags"].dataType.fields} if tag_fields else {}
    for n in tag_fields:
        if n in ("url", "projectName"):
            continue
        items += [F.lit(n), as_text(F.col("tags").getField(n), tag_types[n])]
    items += [F.lit("url"), series_key(F.col("url")), F.lit("projectName"), F.col("projectName")]
    tags = F.map_filter(F.create_map(*items), lambda k, v: v.isNotNull())
    return melt_metrics(
        kept, timestamp=F.try_multiply(seconds, F.lit(1000)), tags=tags,
        expand=("performance", "asset"), exclude=("url", "tags", "projectName"),
        suffix_by={"resultLink": "runId"}, ttl=POINT_TTL,
    )


REPORT_COLUMNS = ("timestamp", "runId", "testPlanId", "projectName", "url", "resultLink", "performance", "asset", "tags")


def inferred_report_points(reports: DataFrame) -> DataFrame:
    """Points of reports whose columns were inferred from a batch of messages.

    Every field of performance and asset is a metric, so new ones need no change here. Other unknown fields are no
    metrics. What no message of the batch has is null; without any timestamp or testPlanId the batch has no points."""
    admitted = admit_reports(reports, required=("timestamp", "testPlanId"))
    return page_report_points(admitted.select(*(F.col(c) if c in reports.columns else F.lit(None).cast("string").alias(c) for c in REPORT_COLUMNS)),
                              timestamp_as_text=True)


def url_series_keys(reports: DataFrame) -> DataFrame:
    """Each distinct URL with its series key and number of reports."""
    return reports.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("reports")) \
        .select("url", series_key(F.col("url")).alias("series_url"), "reports")


def page_report_checks(reports: DataFrame) -> DataFrame:
    """Reports breaking at least one rule, with the broken rules in rule order."""
    ts = F.col("timestamp")
    vals = F.filter(F.array(*[F.col(f"performance.{n}") for n in TIMING_ORDER]), lambda x: x.isNotNull())
    n = F.size(vals)
    timing = F.when(F.col("performance").isNotNull() & (n >= 2), F.exists(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))), lambda i: F.element_at(vals, i) < F.element_at(vals, i - 1)
    )).otherwise(F.lit(False))
    checks = [
        ("no_timestamp", ts.isNull()),
        ("millis_timestamp", F.coalesce(ts > MILLIS_THRESHOLD, F.lit(False))),
        ("timing_order", timing),
        ("transfer_over_content", F.coalesce(F.col("asset.transferSize") > F.col("asset.contentSize"), F.lit(False))),
        ("bad_layout_shift", F.coalesce(F.col("performance.cumulativeLayoutShift") < 0, F.lit(False))),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]), lambda x: x.isNotNull())
    return reports.select("timestamp", "runId", "testPlanId", "url", problems.alias("problems")) \
        .where(F.size("problems") > 0)


def latest_report_per_page(reports: DataFrame) -> DataFrame:
    """Latest result per (plan, page series) and how many reports the pair has."""
    r = _series(reports.where(F.col("testPlanId").isNotNull() & F.col("url").isNotNull()
                              & F.col("timestamp").isNotNull()))
    order = F.struct("timestamp", "runId", _plt().alias("plt"))
    agg = r.groupBy("testPlanId", "series_url").agg(
        F.max_by(F.struct("timestamp", "runId", _plt().alias("pageLoadTime")), order).alias("_l"),
        F.count(F.lit(1)).alias("reports"))
    return agg.select("testPlanId", "series_url", "_l.timestamp", "_l.runId", "_l.pageLoadTime", "reports")


def page_load_daily_percentiles(reports: DataFrame) -> DataFrame:
    """Exact nearest-rank p50 and p95 of page load time per plan, page series and day."""
    r = _series(reports.where(_plt().isNotNull() & F.col("timestamp").isNotNull())) \
        .select("testPlanId", "series_url", _repaired_day(F.col("timestamp")).alias("day"), _plt().alias("plt"))
    return r.groupBy("testPlanId", "series_url", "day").agg(
        F.count(F.lit(1)).alias("n"), nearest_rank("plt", 0.5).alias("p50"), nearest_rank("plt", 0.95).alias("p95"))


def page_load_percentiles_approx(reports: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate daily p50 and p95 of page load time per plan (rank error about n / accuracy)."""
    r = reports.where(F.col("testPlanId").isNotNull() & F.col("timestamp").isNotNull() & _plt().isNotNull()) \
        .select("testPlanId", _day(F.col("timestamp")).alias("day"), _plt().alias("plt"))
    agg = r.groupBy("testPlanId", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("plt", [0.5, 0.95], accuracy).alias("_q"))
    return agg.select("testPlanId", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def page_host_path_rollup(reports: DataFrame) -> DataFrame:
    """Reports and median load time by host and path, with host subtotals and a grand total."""
    r = _series(reports.where(F.col("url").isNotNull() & _plt().isNotNull()))
    slash = F.instr("series_url", "/")
    rows = r.select(
        F.when(slash > 0, F.substring("series_url", F.lit(1), slash - 1)).otherwise(F.col("series_url")).alias("host"),
        F.when(slash > 0, F.substring("series_url", slash, F.lit(2147483647))).otherwise(F.lit("")).alias("path"),
        _plt().alias("plt"))
    agg = rows.rollup("host", "path").agg(
        F.grouping_id("host", "path").alias("level"), F.count(F.lit(1)).alias("reports"),
        nearest_rank("plt", 0.5).alias("p50"))
    return agg.select("host", "path", F.col("level").cast("int"), "reports", "p50")


def cross_browser_gap(reports: DataFrame, min_reports: int = 3) -> DataFrame:
    """Per (plan, page series): fastest and slowest browser by median load time and the gap."""
    r = _series(reports.where(F.col("testPlanId").isNotNull() & F.col("url").isNotNull()
                              & F.col("tags.browser").isNotNull() & _plt().isNotNull()))
    per = r.select("testPlanId", "series_url", F.col("tags.browser").alias("browser"), _plt().alias("plt")) \
        .groupBy("testPlanId", "series_url", "browser").agg(
            F.count(F.lit(1)).alias("n"), nearest_rank("plt", 0.5).alias("p50")) \
        .where(F.col("n") >= min_reports)
    agg = per.groupBy("testPlanId", "series_url").agg(
        F.count(F.lit(1)).alias("browsers"),
        F.min_by("browser", F.struct("p50", "browser")).alias("fastest"),
        F.max_by("browser", F.struct("p50", "browser")).alias("slowest"),
        (F.max("p50") - F.min("p50")).alias("gap_ms"))
    return agg.where(F.col("browsers") >= 2)


def slowest_pages_topk(reports: DataFrame, k: int = 10) -> DataFrame:
    """Per project, the ``k`` page series with the largest median load time."""
    r = _series(reports.where(F.col("projectName").isNotNull() & F.col("url").isNotNull() & _plt().isNotNull()))
    per = r.select("projectName", "series_url", _plt().alias("plt")).groupBy("projectName", "series_url").agg(
        F.count(F.lit(1)).alias("reports"), nearest_rank("plt", 0.5).alias("p50"))
    w = Window.partitionBy("projectName").orderBy(F.col("p50").desc(), F.col("series_url").asc())
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("projectName", F.col("rank").cast("int"), "series_url", "p50", "reports")


def page_run_summary(reports: DataFrame) -> DataFrame:
    """One row per run: plan, volume, pages covered, time span and central load time."""
    r = _series(reports.where(F.col("runId").isNotNull()))
    return r.select("runId", "testPlanId", "series_url", "timestamp", _plt().alias("plt"),
                    F.col("performance.fullyLoaded").alias("fl")).groupBy("runId").agg(
        F.min("testPlanId").alias("testPlanId"),
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("series_url").alias("pages"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        nearest_rank("plt", 0.5).alias("p50_load"),
        F.max("fl").alias("max_fully_loaded"))


def page_run_regression(reports: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Each run's median load time per page compared with the previous run of the same plan and page."""
    r = _series(reports.where(F.col("testPlanId").isNotNull() & F.col("url").isNotNull() & F.col("runId").isNotNull()
                              & F.col("timestamp").isNotNull() & _plt().isNotNull()))
    runs = r.select("testPlanId", "series_url", "runId", "timestamp", _plt().alias("plt")) \
        .groupBy("testPlanId", "series_url", "runId").agg(
            F.min("timestamp").alias("run_start"), nearest_rank("plt", 0.5).alias("p50"))
    w = Window.partitionBy("testPlanId", "series_url").orderBy("run_start", "runId")
    out = runs.withColumn("prev_p50", F.lag("p50").over(w))
    change = F.when(F.col("prev_p50").isNotNull() & (F.col("prev_p50") != 0),
                    (F.col("p50") - F.col("prev_p50")) / F.col("prev_p50"))
    return out.withColumn("change", change).withColumn(
        "regression", F.coalesce(F.col("change") > threshold, F.lit(False))) \
        .select("testPlanId", "series_url", "runId", "run_start", "p50", "prev_p50", "change", "regression")


def session_runs(reports: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3600) -> DataFrame:
    """Activity sessions per plan, split where reports fall silent for more than ``gap_seconds``.

    Skew-safe: reports are first counted by plan, second and run. Sessions
    are found inside (plan, hour) chunks in parallel, and only these are put in
    order for the whole plan, so a plan holding a large share of all reports
    never sorts all of its rows in one task."""
    chunk = ["testPlanId", "chunk"]
    counted = reports.where(F.col("testPlanId").isNotNull() & F.col("timestamp").isNotNull()) \
        .groupBy("testPlanId", F.col("timestamp").alias("ts"), "runId").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("chunk", F.floor(F.col("ts") / chunk_seconds))
    wl = Window.partitionBy(*chunk).orderBy("ts")
    per_run = counted.withColumn("_new", F.coalesce((F.col("ts") - F.lag("ts").over(wl) > gap_seconds).cast("int"), F.lit(1))) \
        .withColumn("part", F.sum("_new").over(wl.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .groupBy(*chunk, "part", "runId").agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.sum("n").alias("n"))
    parts = per_run.groupBy(*chunk, "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    wp = Window.partitionBy("testPlanId").orderBy("start")
    silent = F.try_subtract(F.col("start"), F.lag("end").over(wp)) > gap_seconds
    sessions = parts.withColumn("_new", F.coalesce(silent.cast("int"), F.lit(1))) \
        .withColumn("session", F.sum("_new").over(wp.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .select(*chunk, "part", "session")
    return per_run.join(sessions, [*chunk, "part"]).groupBy("testPlanId", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("reports"),
        F.count_distinct("runId").alias("runs")).drop("session")


def anomaly_zscore_flags(reports: DataFrame, history: int = 20, min_history: int = 5,
                         z: float = 3.0, chunk_seconds: int = 86400) -> DataFrame:
    """Page loads slower than mean + z * (population) standard deviation of the
    previous ``history`` loads of the same plan and page series.

    Skew-safe: each series is cut into day chunks that are ranked in
    parallel. A chunk also receives the last ``history`` loads before it,
    gathered from the ends of at most as many earlier chunks, so the rolling
    baseline is exact while no task ever sorts a whole series."""
    key = ["testPlanId", "series_url"]
    order = [F.col("timestamp"), F.col("runId").asc_nulls_first(), F.col("pageLoadTime")]
    in_chunk = Window.partitionBy(*key, "chunk")
    own = _series(reports.where(F.col("testPlanId").isNotNull() & F.col("url").isNotNull()
                                & F.col("timestamp").isNotNull() & _plt().isNotNull())) \
        .select(*key, "timestamp", "runId", _plt().alias("pageLoadTime"), F.lit(False).alias("_halo")) \
        .withColumn("chunk", F.floor(F.col("timestamp") / chunk_seconds)) \
        .withColumn("_i", F.row_number().over(in_chunk.orderBy(*order)))
    ends = own.withColumn("_n", F.count(F.lit(1)).over(in_chunk)).where(F.col("_i") > F.col("_n") - history) \
        .groupBy(*key, "chunk").agg(F.sort_array(F.collect_list(F.struct("_i", "pageLoadTime"))).alias("_end"))
    earlier = Window.partitionBy(*key).orderBy("chunk").rowsBetween(-history, -1)
    halo = ends.withColumn("_before", F.reverse(F.flatten(F.collect_list("_end.pageLoadTime").over(earlier)))) \
        .select(*key, "chunk", F.posexplode(F.slice("_before", 1, history)).alias("_back", "pageLoadTime")) \
        .select(*key, "chunk", "pageLoadTime", (-F.col("_back")).alias("_i"), F.lit(True).alias("_halo"))
    w = Window.partitionBy(*key, "chunk").orderBy("_i").rowsBetween(-history, -1)
    b = own.unionByName(halo, allowMissingColumns=True) \
        .withColumn("_count", F.count("pageLoadTime").over(w)) \
        .withColumn("baseline_mean", F.avg("pageLoadTime").over(w)) \
        .withColumn("baseline_sd", F.stddev_pop("pageLoadTime").over(w))
    return b.where(~F.col("_halo") & (F.col("_count") >= min_history)
                   & (F.col("pageLoadTime") > F.col("baseline_mean") + z * F.col("baseline_sd"))) \
        .select(*key, "timestamp", "runId", "pageLoadTime", "baseline_mean", "baseline_sd")


def anomaly_zscore_flags_single_window(reports: DataFrame, history: int = 20, min_history: int = 5,
                                       z: float = 3.0) -> DataFrame:
    """The same flags with one window per series (for small data and as a check)."""
    r = _series(reports.where(F.col("testPlanId").isNotNull() & F.col("url").isNotNull()
                              & F.col("timestamp").isNotNull() & _plt().isNotNull())) \
        .select("testPlanId", "series_url", "timestamp", "runId", _plt().alias("pageLoadTime"))
    w = Window.partitionBy("testPlanId", "series_url") \
        .orderBy(F.col("timestamp"), F.col("runId").asc_nulls_first(), F.col("pageLoadTime")) \
        .rowsBetween(-history, -1)
    b = r.withColumn("_n", F.count("pageLoadTime").over(w)) \
        .withColumn("baseline_mean", F.avg("pageLoadTime").over(w)) \
        .withColumn("baseline_sd", F.stddev_pop("pageLoadTime").over(w))
    return b.where((F.col("_n") >= min_history)
                   & (F.col("pageLoadTime") > F.col("baseline_mean") + z * F.col("baseline_sd"))) \
        .select("testPlanId", "series_url", "timestamp", "runId", "pageLoadTime", "baseline_mean", "baseline_sd")


def page_metric_minute_rollup(reports: DataFrame) -> DataFrame:
    """One-minute rollups (count, min, max, mean) per plan, page series and timing."""
    r = _series(reports.where(F.col("timestamp").isNotNull()))
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"performance.{m}").cast("double").alias("v"))
                        for m in PERFORMANCE_METRICS])
    long = r.select("testPlanId", "series_url",
                    epoch_timestamp(F.try_subtract(F.col("timestamp"), F.pmod(F.col("timestamp"), F.lit(60)))).alias("minute"),
                    F.inline(entries)).where(F.col("v").isNotNull())
    return long.groupBy("testPlanId", "series_url", "metric", "minute").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("min_v"), F.max("v").alias("max_v"), F.avg("v").alias("avg_v"))


PLAN_REPORT_COUNTS_SQL = """
SELECT testPlanId,
       count(*)                 AS reports,
       count(DISTINCT runId)    AS runs,
       min(`timestamp`)         AS first_ts,
       max(`timestamp`)         AS last_ts
FROM {view}
GROUP BY testPlanId
"""
"""Reports, runs and time span per test plan, over a registered view of page reports."""


def plan_report_counts_sql(spark: SparkSession, reports: DataFrame, view: str = "page_reports") -> DataFrame:
    """Register the reports as ``view`` (replacing an earlier one) and count per plan in SQL."""
    reports.createOrReplaceTempView(view)
    return spark.sql(PLAN_REPORT_COUNTS_SQL.format(view=view))


def orphan_reports(reports: DataFrame, plans: DataFrame) -> DataFrame:
    """Plan ids of page reports that are null, unknown to the catalog or inactive."""
    counts = reports.groupBy("testPlanId").agg(F.count(F.lit(1)).alias("reports"))
    cat = plans.select("testPlanId", F.col("active").alias("_active"), F.lit(True).alias("_known"))
    j = counts.join(cat, "testPlanId", "left")
    reason = F.when(F.col("testPlanId").isNull(), F.lit("no_plan_id")) \
        .when(F.col("_known").isNull(), F.lit("unknown_plan")) \
        .when(~F.col("_active"), F.lit("inactive_plan"))
    return j.select("testPlanId", reason.alias("reason"), "reports").where(F.col("reason").isNotNull())


def sla_breaches(reports: DataFrame, plans: DataFrame) -> DataFrame:
    """Daily share of page loads above the plan's load-time target."""
    cat = plans.where(F.col("slaLoadMs").isNotNull()).select("testPlanId", "slaLoadMs")
    r = reports.where(F.col("timestamp").isNotNull() & _plt().isNotNull()) \
        .select("testPlanId", _day(F.col("timestamp")).alias("day"), _plt().alias("plt"))
    j = r.join(cat, "testPlanId")
    agg = j.groupBy("testPlanId", "day").agg(
        F.first("slaLoadMs").alias("sla_ms"), F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("plt") > F.col("slaLoadMs")).alias("breaches"))
    return agg.withColumn("breach_rate", F.col("breaches") / F.col("reports"))


# Plain SQL (DuckDB dialect) stating what some of the jobs above return,
# computed straight from the page_reports and test_plans tables.  The series
# key and nearest-rank percentiles are spelled out in plain SQL.

_SERIES_URL_SQL = """
CASE WHEN strpos(url, 'http://') = 0 THEN url
     WHEN strpos(rest, ':') <= 1 THEN rest
     ELSE substr(rest, 1, strpos(rest, ':') - 1)
          || CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, strpos(rest, '/')) ELSE '' END
END"""

_WITH_REST = "substr(url, strpos(url, 'http://') + 7) AS rest"

URL_SERIES_KEYS_SQL = f"""
SELECT url, {_SERIES_URL_SQL} AS series_url, reports
FROM (SELECT url, {_WITH_REST}, count(*) AS reports FROM page_reports WHERE url IS NOT NULL GROUP BY url)
"""

PAGE_LOAD_DAILY_PERCENTILES_SQL = f"""
SELECT testPlanId, series_url, day, count(*) AS n,
       list_sort(list(plt))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS p50,
       list_sort(list(plt))[CAST(ceil(0.95 * count(*)) AS BIGINT)] AS p95
FROM (SELECT testPlanId, {_SERIES_URL_SQL} AS series_url,
             DATE '1970-01-01' + CAST(floor("timestamp" / CASE WHEN "timestamp" > 100000000000 THEN 86400000 ELSE 86400 END) AS INTEGER) AS day,
             performance.pageLoadTime AS plt
      FROM (SELECT *, {_WITH_REST} FROM page_reports)
      WHERE "timestamp" IS NOT NULL AND performance.pageLoadTime IS NOT NULL)
GROUP BY testPlanId, series_url, day
"""

PAGE_RUN_SUMMARY_SQL = f"""
SELECT runId, min(testPlanId) AS testPlanId, count(*) AS reports,
       count(DISTINCT CASE WHEN url IS NOT NULL THEN {_SERIES_URL_SQL} END) AS pages,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       list_sort(list(performance.pageLoadTime))[CAST(ceil(0.5 * count(performance.pageLoadTime)) AS BIGINT)]
           AS p50_load,
       max(performance.fullyLoaded) AS max_fully_loaded
FROM (SELECT *, {_WITH_REST} FROM page_reports)
WHERE runId IS NOT NULL
GROUP BY runId
"""

ORPHAN_REPORTS_SQL = """
SELECT r.testPlanId,
       CASE WHEN r.testPlanId IS NULL THEN 'no_plan_id'
            WHEN p.testPlanId IS NULL THEN 'unknown_plan'
            ELSE 'inactive_plan' END AS reason,
       r.reports
FROM (SELECT testPlanId, count(*) AS reports FROM page_reports GROUP BY testPlanId) r
LEFT JOIN test_plans p ON r.testPlanId = p.testPlanId
WHERE r.testPlanId IS NULL OR p.testPlanId IS NULL OR NOT p.active
"""

SLA_BREACHES_SQL = """
SELECT r.testPlanId, DATE '1970-01-01' + CAST(floor(r."timestamp" / 86400) AS INTEGER) AS day,
       any_value(p.slaLoadMs) AS sla_ms, count(*) AS reports,
       count(*) FILTER (WHERE r.performance.pageLoadTime > p.slaLoadMs) AS breaches,
       count(*) FILTER (WHERE r.performance.pageLoadTime > p.slaLoadMs) / count(*) AS breach_rate
FROM page_reports r JOIN test_plans p ON r.testPlanId = p.testPlanId
WHERE p.slaLoadMs IS NOT NULL AND r."timestamp" IS NOT NULL AND r.performance.pageLoadTime IS NOT NULL
GROUP BY 1, 2
"""
