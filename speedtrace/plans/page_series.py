"""What the page-speed stream writes: series, tags, fields, heavy URLs and
repeated messages.  All of these aggregate over the page-report topic and
are built so that a hot project, plan or value is combined map-side before
any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from speedtrace.functions.json import json_variant_map
from speedtrace.functions.numbers import epoch_timestamp, strict_long
from speedtrace.functions.urls import series_key
from speedtrace.plans.page_points import METRIC_GROUPS, keyed_point_rows, page_reports_from_messages, report_series
from speedtrace.session import stored


def _entries(key: str = "k"):
    return F.from_json(F.col(key), "array<struct<key: string, value: string>>")


def series_cardinality_exact(records: DataFrame) -> DataFrame:
    """Distinct series (name, tag map), distinct tag maps and points per project."""
    # Reports are dealt by their tag set before they are split into names, so that short rows are shuffled and all names
    # of a tag set are counted where they are. As many more names than reports are held, small partitions are not merged.
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reports = report_series(records, keep=(F.col("f")["projectName"].alias("projectName"),)).select(
        "projectName", F.unhex(F.sha2("tag_key", 256)).alias("tags"), "names", "points").repartition(parts, "tags")
    named = reports.select("projectName", "tags", "points", F.posexplode("names").alias("at", "name"))
    per_series = named.groupBy("tags", "projectName", "name").agg(F.sum(F.when(F.col("at") == 0, F.col("points")).otherwise(0)).alias("n"))
    per_tagset = per_series.groupBy("tags", "projectName").agg(F.count(F.lit(1)).alias("names"), F.sum("n").alias("n"))
    return per_tagset.groupBy("projectName").agg(
        F.sum("names").alias("series"), F.count(F.lit(1)).alias("tag_sets"), F.sum("n").alias("points"))


def series_cardinality_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct series per project, with exact point counts."""
    pts = keyed_point_rows(records, keep=("project",)).withColumnRenamed("project", "projectName")
    h = F.xxhash64("name", "tag_key")
    return pts.groupBy("projectName").agg(
        F.approx_count_distinct(h, rsd).alias("series"), F.count(F.lit(1)).alias("points"))


def tag_value_catalog(records: DataFrame) -> DataFrame:
    """Every tag key and value with the points, reports and series that carry it.

    All points of one record share its tag map, so reports are dealt by a digest of it and counted where they arrive.
    Only then is each tag map split into its tags, once."""
    # Written once, as the optimizer would otherwise parse the messages anew for each use.
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reports = stored(report_series(records, keep=("partition", "offset")), "tag-sets").withColumn("tags", F.unhex(F.sha2("tag_key", 256))).repartition(parts, "tags")
    counts = reports.groupBy("tags", "tag_key", "partition", "offset").agg(F.sum("points").alias("points")) \
        .groupBy("tags", "tag_key").agg(F.sum("points").alias("points"), F.count(F.lit(1)).alias("reports"))
    series = reports.select("tags", F.explode("names").alias("name")).distinct().groupBy("tags").agg(F.count(F.lit(1)).alias("series"))
    return counts.join(series, "tags").select("points", "reports", "series", F.explode(_entries("tag_key")).alias("e")) \
        .groupBy(F.col("e.key").alias("tag_key"), F.col("e.value").alias("tag_value")) \
        .agg(*(F.sum(c).alias(c) for c in ("points", "reports", "series")))


def schema_drift_fields(records: DataFrame) -> DataFrame:
    """Fields seen in performance, asset and tags, with how many records carry
    each and the first and last report day."""
    reps = page_reports_from_messages(records).dropDuplicates(["topic", "partition", "offset"])
    seconds = strict_long(F.col("f")["timestamp"])
    groups = F.array(*[F.struct(F.lit(g).alias("grp"), F.map_keys(F.col(g)).alias("fields"))
                       for g in (*METRIC_GROUPS, "tags")])
    rows = reps.select(F.to_date(epoch_timestamp(seconds)).alias("day"), F.inline(groups)) \
        .select("grp", F.explode("fields").alias("field"), "day")
    return rows.groupBy("grp", "field").agg(
        F.count(F.lit(1)).alias("reports"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def heavy_hitter_urls(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` page series with most reports (every record counts, repeats included).

    Counts are combined map-side per series key, so memory per task is
    bounded by the distinct series in it; the result is exact, which meets
    any approximate-count bound."""
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    parsed = records.select(json_variant_map(text).alias("v")).where(F.col("v").isNotNull())
    url = parsed.where(F.schema_of_variant(F.col("v")["url"]) == "STRING") \
        .select(series_key(F.try_variant_get(F.col("v")["url"], "$", "string")).alias("series_url"))
    counts = url.groupBy("series_url").agg(F.count(F.lit(1)).alias("est_reports"))
    top = counts.orderBy(F.col("est_reports").desc(), F.col("series_url").asc()).limit(k)
    w = Window.orderBy(F.col("est_reports").desc(), F.col("series_url").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "series_url", "est_reports")


def dedupe_messages(records: DataFrame) -> DataFrame:
    """One row per distinct value: the earliest record (partition, offset) and how many copies."""
    agg = records.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.min_by(F.struct("partition", "offset", F.col("timestamp").alias("broker_time")),
                 F.struct("partition", "offset")).alias("_first"),
        F.count(F.lit(1)).alias("copies"))
    return agg.select("_first.partition", "_first.offset", "_first.broker_time",
                      F.make_valid_utf8(F.col("value").cast("string")).alias("value"), "copies")


def _name_bits(names: DataFrame) -> DataFrame:
    """(name, word, bit): each distinct name as one bit of a 64-bit word, so that sets of names are short and quick to merge.

    Metrics share few words. Links, of which every run has its own, are numbered in groups of their hash."""
    group = F.when(F.col("name").startswith("resultLink_"), F.pmod(F.xxhash64("name"), F.lit(1024)) + 1).otherwise(0)
    number = F.row_number().over(Window.partitionBy("group").orderBy("name")) - 1
    return names.distinct().withColumn("group", group).withColumn("number", number).select(
        "name", (F.col("group") * (1 << 32) + F.floor(F.col("number") / 64)).alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("number") % 64).alias("bit"))


def series_cost_by_tag(records: DataFrame) -> DataFrame:
    """Series that the store would save without a tag (``drop``), or without the query strings of page URLs (``drop_query``).

    A changed series costs nothing if it becomes equal to another changed one or to a series that stays as it is. Tag sets
    are compared by the exclusive or of their tags' 128-bit hashes, which tells what a set becomes without a tag. The
    names of a tag set are compared all at once, as bits."""
    halves = ("a", "b")
    hashed = lambda key, value: {"a": F.xxhash64(key, value), "b": F.xxhash64(F.lit("b"), value, key)}

    def tag(entry):
        whole, short = (hashed(entry["key"], value) for value in (entry["value"], F.substring_index(entry["value"], "?", 1)))
        cut = F.when((entry["key"] == "url") & F.contains(entry["value"], F.lit("?")), F.struct(*(whole[h].bitwiseXOR(short[h]).alias(h) for h in halves)))
        return F.struct(entry["key"].alias("key"), *(whole[h].alias(h) for h in halves), cut.alias("cut"))

    # Written once, as the optimizer would otherwise parse the reports anew for each use.
    reports = stored(report_series(records).select("names", F.transform(_entries("tag_key"), tag).alias("tags")).select(
        "names", "tags", *(F.aggregate(F.col("tags")[h], F.lit(0).cast("bigint"), lambda x, y: x.bitwiseXOR(y)).alias(h) for h in halves)), "tag-sets")
    names = reports.select(*halves, F.explode("names").alias("name"))
    series = names.join(_name_bits(names.select("name")), "name").groupBy(*halves, "word").agg(F.bit_or("bit").alias("names"))

    # What each tag set becomes by each change.
    change = lambda key, kind, by: F.struct(key.alias("tag_key"), F.lit(kind).alias("change"), *(F.col(h).bitwiseXOR(by[h]).alias(f"new_{h}") for h in halves))
    unchanged = F.struct(F.lit(None).cast("string").alias("tag_key"), F.lit("none").alias("change"), *(F.col(h).alias(f"new_{h}") for h in halves))
    dropped = F.transform("tags", lambda t: change(t["key"], "drop", t))
    cut = F.transform(F.filter("tags", lambda t: t["cut"].isNotNull()), lambda t: change(t["key"], "drop_query", t["cut"]))
    changed = series.join(reports.select(*halves, "tags").dropDuplicates([*halves]), [*halves]) \
        .select("word", "names", F.inline(F.concat(F.array(unchanged), dropped, cut)))
    place = ["new_a", "new_b", "word"]
    results = changed.groupBy(*place, "tag_key", "change").agg(F.sum(F.bit_count("names")).alias("n"), F.bit_or("names").alias("names")) \
        .groupBy(*place).agg(F.coalesce(F.bit_or(F.when(F.col("change") == "none", F.col("names"))), F.lit(0)).alias("exist"),
                             F.collect_list(F.struct("tag_key", "change", "n", "names")).alias("from"))
    drop, query = F.col("change") == "drop", F.col("change") == "drop_query"
    saved = F.col("n") - F.bit_count(F.col("names").bitwiseAND(F.bitwise_not("exist")))
    costs = results.select("exist", F.inline("from")).where(F.col("change") != "none").groupBy("tag_key").agg(
        F.sum(F.when(drop, F.col("n"))).alias("series"), F.sum(F.when(drop, saved)).alias("drop"), F.sum(F.when(query, saved)).alias("query"))
    values = reports.select(F.inline("tags")).select("key", *halves).distinct().groupBy(F.col("key").alias("tag_key")).agg(F.count(F.lit(1)).alias("tag_values"))
    none = F.lit(0).cast("bigint")
    changes = F.array(F.struct(F.lit("drop").alias("change"), F.col("drop").alias("saved")),
                      F.when(F.col("tag_key") == "url", F.struct(F.lit("drop_query").alias("change"), F.coalesce("query", none).alias("saved"))))
    return values.join(costs, "tag_key").select("tag_key", "tag_values", "series", F.explode(F.array_compact(changes)).alias("c")) \
        .select("tag_key", "c.change", "tag_values", "series", "c.saved")
