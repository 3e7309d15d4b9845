"""speedtrace: performance and test telemetry on Spark.

Turns page-speed reports, load-test summaries, service-call files and
functional-test results into tagged time-series points, flat search
documents and analytic tables.  Every job is a function over DataFrames,
so the same code runs on batch tables and on Structured Streaming.
"""

POINT_TTL = 15780000
"""Time to live attached to every time-series point (seconds, about six months)."""

POINT_SCHEMA = "name string, value string, timestamp bigint, tags map<string,string>, ttl int"
"""Schema of one time-series point row."""
