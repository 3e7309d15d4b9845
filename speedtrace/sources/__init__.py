"""Sources: Kafka topics and their landed dumps, any Spark batch or streaming
format, named SQL views and files of comma-separated JSON fragments."""

from speedtrace.sources.tables import read_table, read_as_view, read_stream, landed_table

__all__ = [
    "read_table",
    "read_as_view",
    "read_stream",
    "landed_table",
]
