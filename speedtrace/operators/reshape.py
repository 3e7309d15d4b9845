"""Wide reports to long, tagged time-series points.

A report row carries many metrics side by side.  The point format holds one
metric per row: ``name``, ``value`` (text), ``timestamp`` (epoch ms),
``tags`` (series dimensions) and ``ttl``.  Melting is a single ``inline`` of
an array of (name, value) structs built from the schema, so it runs in one
whole-stage-codegen pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speedtrace import POINT_SCHEMA, POINT_TTL
from speedtrace.functions.urls import series_key

POINT_COLUMNS = ("name", "value", "timestamp", "tags", "ttl")


def as_text(col: Column, dtype: T.DataType) -> Column:
    """Render a typed column as point text: strings as is, numbers and booleans
    as Spark prints them (doubles as Java does), nested values as JSON."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(col)
    if isinstance(dtype, T.VariantType):
        return F.to_json(col)
    return col.cast("string")


def admit_reports(df: DataFrame, required: Iterable[str] = ("timestamp", "testPlanId"),
                  not_null: Iterable[str] = ()) -> DataFrame:
    """Keep a batch only if it has all ``required`` columns (exact case); drop
    rows where a ``not_null`` column is null.  A batch without them becomes empty."""
    if not all(c in df.columns for c in required):
        return df.limit(0)
    out = df
    for c in not_null:
        out = out.where(F.col(f"`{c}`").isNotNull())
    return out


def tags_from_columns(required: Mapping[str, Column], optional: Mapping[str, Column] | None = None,
                      drop_empty_optional: bool = True) -> Column:
    """Tag map from dimension columns (tag name -> column).

    A null dimension is omitted.  Optional dimensions are also omitted when
    their value is the empty string."""
    items: list[Column] = []
    for k, c in required.items():
        items += [F.lit(k), c.cast("string")]
    req = F.map_filter(F.create_map(*items), lambda k, v: v.isNotNull()) if items else None
    opt = None
    if optional:
        oitems: list[Column] = []
        for k, c in optional.items():
            oitems += [F.lit(k), c.cast("string")]
        keep = (lambda k, v: v.isNotNull() & (v != "")) if drop_empty_optional else (lambda k, v: v.isNotNull())
        opt = F.map_filter(F.create_map(*oitems), keep)
    if req is not None and opt is not None:
        return F.map_concat(req, opt)
    return req if req is not None else opt


def melt_metrics(df: DataFrame, timestamp: Column, tags: Column, expand: Iterable[str] = (),
                 exclude: Iterable[str] = (), suffix_by: Mapping[str, str] | None = None,
                 ttl: int = POINT_TTL, url_rule: bool = True, empty_as: str = "") -> DataFrame:
    """Wide to long.

    The fields of each struct in ``expand`` are lifted one level (named
    without the struct's name); then every remaining column whose name is not
    in ``exclude`` gives one point per row.  Values become text and null
    becomes ``empty_as``; with ``url_rule`` every value passes through the
    series-key rule.  ``suffix_by`` maps a metric name to a column whose text
    is appended as ``<name>_<value>`` (``0`` when null)."""
    expand = list(expand)
    excluded = set(exclude)
    suffix_by = dict(suffix_by or {})
    schema = {f.name: f.dataType for f in df.schema.fields}
    entries: list[Column] = []

    def entry(name: str, col: Column, dtype: T.DataType) -> Column:
        nm: Column = F.lit(name)
        if name in suffix_by:
            nm = F.concat(F.lit(name + "_"), F.coalesce(F.col(f"`{suffix_by[name]}`").cast("string"), F.lit("0")))
        val = F.coalesce(as_text(col, dtype), F.lit(empty_as))
        if url_rule:
            val = series_key(val)
        return F.struct(nm.alias("name"), val.alias("value"))

    for s in expand:
        st = schema.get(s)
        if not isinstance(st, T.StructType):
            continue
        for f in st.fields:
            if f.name in excluded:
                continue
            entries.append(entry(f.name, F.col(f"`{s}`").getField(f.name), f.dataType))
    for name, dtype in schema.items():
        if name in expand or name in excluded:
            continue
        entries.append(entry(name, F.col(f"`{name}`"), dtype))
    if not entries:
        return df.sparkSession.createDataFrame([], POINT_SCHEMA)
    return df.select(
        F.inline(F.array(*entries)),
        timestamp.alias("timestamp"),
        tags.alias("tags"),
        F.lit(ttl).cast("int").alias("ttl"),
    ).select(*POINT_COLUMNS)
