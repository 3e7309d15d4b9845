"""Column expressions shared by the jobs: URL series keys, strict integers,
JSON value rendering, tag maps and nearest-rank percentiles.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation and need no Python on the executors.
"""

from speedtrace.functions.urls import series_key
from speedtrace.functions.numbers import strict_long, epoch_millis, is_strict_integer_text
from speedtrace.functions.json import (
    utf8_text,
    json_map,
    json_variant_map,
    json_type,
    is_json_integer,
    is_json_string,
    json_long,
    json_strict_long,
    variant_text,
)
from speedtrace.functions.stats import nearest_rank

__all__ = [
    "series_key",
    "strict_long",
    "epoch_millis",
    "is_strict_integer_text",
    "utf8_text",
    "json_map",
    "json_variant_map",
    "json_type",
    "is_json_integer",
    "is_json_string",
    "json_long",
    "json_strict_long",
    "variant_text",
    "nearest_rank",
]
