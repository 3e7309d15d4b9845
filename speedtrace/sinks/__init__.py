"""Sinks: any Spark batch or streaming format, catalog tables at a path, and
the time-series store and search index over HTTP in bounded requests."""
from speedtrace.sinks.http import write_points, write_documents

__all__ = [ "write_points", "write_documents"]
