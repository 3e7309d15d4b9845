"""Row-shaping operators: admission, wide-to-long melting of metrics into
points, tag maps, JSON flattening and latest-version
selection.  Each is a DataFrame-to-DataFrame function of built-in Spark
expressions."""

from speedtrace.operators.reshape import (
    admit_reports,
    melt_metrics,
    tags_from_columns,
    as_text,
)
from speedtrace.operators.flatten import flatten_json

__all__ = [
    "admit_reports",
    "melt_metrics",
    "tags_from_columns",
    "as_text",
    "flatten_json",
]
