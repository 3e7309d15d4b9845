"""Front-end page-speed reports to tagged time-series points.

A page report is one JSON object: ``timestamp`` (epoch seconds), ``runId``,
``testPlanId``, ``projectName``, ``url``, ``resultLink`` and the open groups
``performance`` (timings), ``asset`` (counts and bytes) and ``tags`` (text
dimensions).  Each report becomes one point per field of ``performance`` and
``asset`` plus ``timestamp``, ``runId``, ``testPlanId`` and
``resultLink_<runId>``, all at the report time in milliseconds and tagged
with the report's tags, its URL series key and its project.

Decoding keeps the open groups as ``map<string,string>`` so new metrics flow
through without code changes.  The whole job is one narrow projection with
an ``inline``: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedtrace import POINT_TTL
from speedtrace.functions.json import json_groups, json_map, last_values
from speedtrace.functions.numbers import strict_long
from speedtrace.functions.urls import series_key
from speedtrace.operators.reshape import POINT_COLUMNS

METRIC_GROUPS = ("performance", "asset")
"""Objects whose fields are metrics; a later group wins when a name repeats (asset after performance)."""
EXCLUDED_METRICS = ("url", "tags", "projectName")
"""Field names inside the metric groups that never become points."""
TOP_METRICS = ("timestamp", "runId", "testPlanId")
TAG_OVERRIDES = ("url", "projectName")

DECLARED_PERFORMANCE = ("ttfb", "firstPaint", "domInteractive", "domContentLoaded", "speedIndex",
                        "largestContentfulPaint", "pageLoadTime", "fullyLoaded", "interactionToNextPaint")
"""Declared 64-bit integer page timings; ``cumulativeLayoutShift`` is the one double."""
DECLARED_ASSET = ("requests", "transferSize", "contentSize", "imageBytes", "scriptBytes", "styleBytes",
                  "fontBytes", "thirdPartyRequests")
DECLARED_TAGS = ("browser", "region", "device", "connectivity", "location")

def _empty_map():
    return F.create_map().cast("map<string,string>")


def _parsed_messages(records: DataFrame) -> DataFrame:
    """All records with their top-level fields (``f``, null unless the value is one UTF-8 JSON object) and groups."""
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    return records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"),
        json_map(text).alias("f"), json_groups(text, (*METRIC_GROUPS, "tags")).alias("_groups"),
    )


def page_reports_from_messages(records: DataFrame) -> DataFrame:
    """Kafka-shaped records to one row per report object.

    Columns: topic, partition, offset, broker_time, ``f`` (top-level fields,
    rendered as text) and the groups ``performance``, ``asset``, ``tags`` as
    ``map<string,string>`` (null unless the field is an object).  Records
    whose value is not one UTF-8 JSON object are dropped."""
    parsed = _parsed_messages(records).where(F.col("f").isNotNull())
    return parsed.select("*", *[last_values(F.col("_groups")[g]).alias(g) for g in (*METRIC_GROUPS, "tags")]).drop("_groups")


def report_seconds(reports: DataFrame) -> Column:
    """The report time: ``timestamp`` as a strict 64-bit integer (JSON integer or digit string)."""
    return strict_long(F.col("f")["timestamp"])


def page_tags(reports: DataFrame) -> Column:
    """Tags: non-null fields of ``tags`` except url and projectName, then the URL
    series key and the project when non-null."""
    base = F.map_filter(F.coalesce(F.col("tags"), _empty_map()),
                        lambda k, v: v.isNotNull() & ~k.isin(*TAG_OVERRIDES))
    extra = F.map_filter(
        F.create_map(F.lit("url"), series_key(F.col("f")["url"]), F.lit("projectName"), F.col("f")["projectName"]),
        lambda k, v: v.isNotNull(),
    )
    return F.map_concat(base, extra)


def _top_metrics() -> Column:
    """The top-level metrics of a report as a map: timestamp, runId, testPlanId, resultLink_<runId>."""
    f = F.col("f")
    items: list[Column] = []
    for n in TOP_METRICS:
        items += [F.lit(n), f[n]]
    items += [F.concat(F.lit("resultLink_"), F.coalesce(f["runId"], F.lit("0"))), f["resultLink"]]
    return F.create_map(*items)


def _explode_points(reports: DataFrame, keep: tuple[str, ...], tags: Column, seconds: Column) -> DataFrame:
    """One row per point: explode the (group, map) pairs, then the map entries.

    Two plain generators and a filter stay in whole-stage code generation;
    the tag map is built once per report, before the explode."""
    groups = F.array(
        F.struct(F.lit(0).alias("src"), F.col("performance").alias("m")),
        F.struct(F.lit(1).alias("src"), F.col("asset").alias("m")),
        F.struct(F.lit(2).alias("src"), _top_metrics().alias("m")),
    )
    # What stands beside a generator is worked out for each generated row, so all else is selected before it.
    ready = reports.select(*keep, F.try_multiply(seconds, F.lit(1000)).alias("timestamp"), tags.alias("tags"), groups.alias("_groups"))
    per_group = ready.select(*keep, "timestamp", "tags", F.explode("_groups").alias("g"))
    pts = per_group.select(*keep, "timestamp", "tags", F.col("g.src").alias("src"),
                           F.explode("g.m").alias("name", "value")) \
        .where((F.col("src") == 2) | ~F.col("name").isin(*EXCLUDED_METRICS))
    return pts.select(
        *keep, "name", F.coalesce(series_key(F.col("value")), F.lit("")).alias("value"), "timestamp", "tags",
        F.lit(POINT_TTL).cast("int").alias("ttl"), "src",
    )


def page_point_rows(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Points of each admitted report plus the columns in ``keep`` and ``src``
    (0 performance, 1 asset, 2 top-level)."""
    reports = page_reports_from_messages(records)
    seconds = report_seconds(reports)
    admitted = reports.where(seconds.isNotNull())
    return _explode_points(admitted, keep, page_tags(admitted), seconds)


def keyed_point_rows(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``page_point_rows`` with tags given by their key (``tag_set_key``), which is built once per report."""
    reports = page_reports_from_messages(records)
    seconds = report_seconds(reports)
    admitted = reports.where(seconds.isNotNull()).withColumn("project", F.col("f")["projectName"])
    return _explode_points(admitted, keep, tag_set_key(page_tags(admitted)), seconds).withColumnRenamed("tags", "tag_key")


def page_points(records: DataFrame) -> DataFrame:
    """Page-speed points of Kafka-shaped records (batch or stream).

    Records that are not one UTF-8 JSON object, or whose ``timestamp`` is not
    a strict 64-bit integer, give no points; repeated records repeat points."""
    return page_point_rows(records).select(*POINT_COLUMNS)


def page_points_with_plan_tags(records: DataFrame, plans: DataFrame) -> DataFrame:
    """Page points with ``ownerTeam`` and ``planChannel`` tags from the plan catalog.

    The catalog is a static side table joined on ``testPlanId``; a tag is
    added only when the plan exists and the value is non-null."""
    reports = page_reports_from_messages(records)
    seconds = report_seconds(reports)
    admitted = reports.where(seconds.isNotNull()).withColumn("_plan", strict_long(F.col("f")["testPlanId"]))
    catalog = plans.select(
        F.col("testPlanId").alias("_plan"),
        F.map_filter(
            F.create_map(F.lit("ownerTeam"), F.col("ownerTeam"), F.lit("planChannel"), F.col("channel")),
            lambda k, v: v.isNotNull(),
        ).alias("_plan_tags"),
    )
    joined = admitted.join(catalog, "_plan", "left")
    plan_tags = F.coalesce(F.col("_plan_tags"), _empty_map())
    tags = F.map_concat(
        F.map_filter(page_tags(joined), lambda k, v: ~F.array_contains(F.map_keys(plan_tags), k)),
        plan_tags,
    )
    return _explode_points(joined, (), tags, seconds).select(*POINT_COLUMNS)


def page_message_rejects(records: DataFrame) -> DataFrame:
    """Records that give no points, once per (topic, partition, offset), with the reason.

    ``not_json`` when the value is not one UTF-8 JSON object, else
    ``bad_timestamp`` when the report time is absent, null or not a strict
    64-bit integer.  ``raw`` is the value as UTF-8 text."""
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    f = json_map(text)
    reason = F.when(f.isNull(), F.lit("not_json")).when(strict_long(f["timestamp"]).isNull(), F.lit("bad_timestamp"))
    rejects = records.select(
        "topic", "partition", "offset", reason.alias("reason"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("raw"),
    ).where(F.col("reason").isNotNull())
    return rejects.dropDuplicates(["topic", "partition", "offset"])


def _metric_names(group: Column) -> Column:
    """The names that a metric group of a report gives to points."""
    return F.coalesce(F.array_except(F.map_keys(group), F.array(*map(F.lit, EXCLUDED_METRICS))), F.array().cast("array<string>"))


def report_series(records: DataFrame, keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """One row per admitted report, for counting what it writes without building its points.

    ``tag_key`` spells the tag map that all its points share, ``names`` are their distinct names in order, ``points`` is their number."""
    reports = page_reports_from_messages(records).where(strict_long(F.col("f")["timestamp"]).isNotNull())
    groups = [_metric_names(F.col(g)) for g in METRIC_GROUPS]
    own = F.array(*map(F.lit, TOP_METRICS), F.concat(F.lit("resultLink_"), F.coalesce(F.col("f")["runId"], F.lit("0"))))
    return reports.select(*keep, tag_set_key(page_tags(reports)).alias("tag_key"), F.array_sort(F.array_distinct(F.concat(*groups, own))).alias("names"),
                          sum((F.size(g) for g in groups), F.size(own)).alias("points"))


def points_by_partition(records: DataFrame) -> DataFrame:
    """Per topic, partition and hour of broker time: distinct records, the points they give, and those rejected.

    Points are counted from the fields of each report, without building them."""
    points = F.when(strict_long(F.col("f")["timestamp"]).isNotNull(),
                    sum((F.size(_metric_names(F.col("_groups")[g])) for g in METRIC_GROUPS), F.lit(len(TOP_METRICS) + 1)))
    each = _parsed_messages(records).select(
        "topic", "partition", "offset", F.date_trunc("hour", "broker_time").alias("hour"), points.alias("points"))
    distinct = each.groupBy("topic", "partition", "offset").agg(
        F.any_value("hour").alias("hour"), F.any_value("points").alias("points"))
    return distinct.groupBy("topic", "partition", "hour").agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("points"), F.lit(0)).alias("points"),
        F.count_if(F.col("points").isNull()).alias("rejected"))


def tag_set_key(tags: Column) -> Column:
    """A map compared by its entries, as text: JSON of the key-sorted entries.

    Text keys hash and compare faster than arrays of structs, and
    ``tags_from_key`` turns the key back into the map."""
    return F.to_json(F.array_sort(F.map_entries(tags)))


def tags_from_key(key: Column) -> Column:
    """The tag map spelled by ``tag_set_key``."""
    return F.map_from_entries(F.from_json(key, "array<struct<key: string, value: string>>"))


def _last_of_each(entries: Column) -> Column:
    """Map entries with each key once; of a repeated key the last entry counts."""
    names = F.array_distinct(entries["key"])
    last = F.transform(names, lambda n: F.element_at(entries, (F.size(entries) - F.array_position(F.reverse(entries["key"]), n) + 1).cast("int")))
    return F.when(F.size(names) == F.size(entries), entries).otherwise(last)


def point_store_state(records: DataFrame) -> DataFrame:
    """What the time-series store holds after the stream: one value per
    (name, tags, timestamp), from the point of the latest record (broker time,
    partition, offset); within one record the asset field beats performance.

    Whole reports are shuffled, not their points, which would each carry the tags."""
    reports = page_reports_from_messages(records)
    seconds = report_seconds(reports)
    groups = [F.coalesce(F.map_entries(m), F.array().cast("array<struct<key: string, value: string>>"))
              for m in (*map(F.col, METRIC_GROUPS), _top_metrics())]
    admitted = reports.where(seconds.isNotNull()).select(
        tag_set_key(page_tags(reports)).alias("tag_key"), F.try_multiply(seconds, F.lit(1000)).alias("timestamp"),
        F.concat(*groups).alias("points"), F.struct("broker_time", "partition", "offset").alias("order"))
    # The 64-bit hash leads the grouping key so that sorting compares longs, not long texts;
    # the text key stays in the grouping, so the result is exact.
    place = [F.col("hash"), F.col("tag_key"), F.col("timestamp")]
    dealt = admitted.withColumn("hash", F.xxhash64("tag_key", "timestamp")).repartition("hash")
    # Equal reports are counted as one first, so a group holds only different ones.
    versions = dealt.groupBy(*place, "points").agg(F.max("order").alias("order"))
    latest = versions.groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("order", "points"))).alias("versions"))
    held = latest.select("tag_key", "timestamp", F.flatten("versions.points").alias("points")) \
        .select(tags_from_key(F.col("tag_key")).alias("tags"), "timestamp", _last_of_each(F.col("points")).alias("points"))
    return held.select("tags", "timestamp", F.inline("points").alias("name", "value")).where(~F.col("name").isin(*EXCLUDED_METRICS)).select(
        "name", "tags", "timestamp", F.coalesce(series_key(F.col("value")), F.lit("")).alias("value"), F.lit(POINT_TTL).cast("int").alias("ttl"))


DECLARED_PERFORMANCE_STRUCT = ", ".join(f"{n} bigint" for n in DECLARED_PERFORMANCE) + ", cumulativeLayoutShift double"
DECLARED_ASSET_STRUCT = ", ".join(f"{n} bigint" for n in DECLARED_ASSET)
DECLARED_TAGS_STRUCT = ", ".join(f"{n} string" for n in DECLARED_TAGS)

_FIXED_ORDER = ("ttfb", "firstPaint", "domInteractive", "domContentLoaded", "speedIndex",
                "largestContentfulPaint", "pageLoadTime", "fullyLoaded", "cumulativeLayoutShift",
                "interactionToNextPaint")


def page_points_fixed_schema(records: DataFrame) -> DataFrame:
    """Page points decoded with the declared schema: every admitted report gives
    exactly 22 points; absent, null or unconvertible values give empty text."""
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    top = records.select(json_map(text).alias("f")).where(F.col("f").isNotNull())
    f = F.col("f")
    # One parse of the message; only the small group texts are parsed again into the declared structs.
    decoded = top.select(
        *[f[n].alias(n) for n in ("timestamp", "runId", "testPlanId", "projectName", "url", "resultLink")],
        F.from_json(f["performance"], DECLARED_PERFORMANCE_STRUCT).alias("performance"),
        F.from_json(f["asset"], DECLARED_ASSET_STRUCT).alias("asset"),
        F.from_json(f["tags"], DECLARED_TAGS_STRUCT).alias("tags"),
    )
    seconds = strict_long(F.col("timestamp"))
    admitted = decoded.where(seconds.isNotNull())
    items = [F.struct(F.lit(n).alias("name"), F.col("performance")[n].cast("string").alias("value"))
             for n in _FIXED_ORDER]
    items += [F.struct(F.lit(n).alias("name"), F.col("asset")[n].cast("string").alias("value"))
              for n in DECLARED_ASSET]
    items += [F.struct(F.lit(n).alias("name"), F.col(n).alias("value")) for n in TOP_METRICS]
    items.append(F.struct(F.concat(F.lit("resultLink_"), F.coalesce(F.col("runId"), F.lit("0"))).alias("name"),
                          F.col("resultLink").alias("value")))
    tag_items = []
    for n in DECLARED_TAGS:
        tag_items += [F.lit(n), F.col("tags")[n]]
    tag_items += [F.lit("url"), series_key(F.col("url")), F.lit("projectName"), F.col("projectName")]
    tags = F.map_filter(F.create_map(*tag_items), lambda k, v: v.isNotNull())
    return admitted.select(
        F.try_multiply(seconds, F.lit(1000)).alias("timestamp"), tags.alias("tags"), F.inline(F.array(*items))
    ).select(
        "name", F.coalesce(series_key(F.col("value")), F.lit("")).alias("value"), "timestamp", "tags",
        F.lit(POINT_TTL).cast("int").alias("ttl"),
    )


def decode_page_reports(records: DataFrame) -> DataFrame:
    """One typed row per record whose value is one UTF-8 JSON object.

    ``timestamp``, ``runId``, ``testPlanId`` are strict 64-bit integers (else
    null); the open groups stay ``map<string,string>`` of rendered values."""
    reports = page_reports_from_messages(records)
    f = F.col("f")
    return reports.select(
        "partition", "offset",
        strict_long(f["timestamp"]).alias("timestamp"),
        strict_long(f["runId"]).alias("runId"),
        strict_long(f["testPlanId"]).alias("testPlanId"),
        f["projectName"].alias("projectName"),
        f["url"].alias("url"),
        f["resultLink"].alias("resultLink"),
        "performance", "asset", "tags",
    )
