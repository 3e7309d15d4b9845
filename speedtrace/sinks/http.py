"""HTTP sinks: the time-series store and the search index.

Both are Python data sources whose writers stream each partition's rows in
requests of at most ``batch_size`` items (1000 points, 10 documents by
default), retrying a failed request a bounded number of times and then
failing the task, so Spark retries it and a stream replays its batch.
Delivery is at-least-once.

The transport is chosen by the URL: ``http(s)://`` posts JSON. Anything else
is a folder in a store that Spark writes, which gets each request body as a
line of text; that shows what would be sent without a server.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.request
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage,
)
from pyspark.sql.types import StructType

# Code in this module runs inside Python workers; it travels with the task
# (pickled by value), so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PATH = "/api/v1/datapoints"


class SentRequests(WriterCommitMessage):
    """How many requests and items one task sent."""

    def __init__(self, requests: int, items: int):
        self.requests = requests
        self.items = items


def _post(url: str, body: bytes, retries: int, backoff: float) -> None:
    last: Exception | None = None
    for attempt in range(retries + 1):
        try:
            req = urllib.request.Request(url, data=body, headers={"Content-Type": "application/json"},
                                         method="POST")
            with urllib.request.urlopen(req, timeout=60) as resp:
                if 200 <= resp.status < 300:
                    return
                last = RuntimeError(f"{url} answered {resp.status}")
        except Exception as exc:  # any transport error is retried, then raised
            last = exc
        time.sleep(backoff * (2 ** attempt))
    raise RuntimeError(f"sending to {url} failed after {retries + 1} attempts") from last


def _point(row) -> dict:
    return {"name": row["name"], "value": row["value"], "timestamp": row["timestamp"],
            "tags": dict(row["tags"] or {}), "ttl": row["ttl"]}


def _document(row) -> dict:
    return {k: v for k, v in row.asDict().items()}


def _send_chunks(rows: Iterator, url: str, batch_size: int, retries: int, backoff: float, shape) -> SentRequests:
    chunk: list[dict] = []
    requests = items = 0
    for row in rows:
        if row is None:
            continue
        chunk.append(shape(row))
        if len(chunk) == batch_size:
            _post(url, json.dumps(chunk).encode("utf-8"), retries, backoff)
            requests += 1
            items += len(chunk)
            chunk = []
    if chunk:
        _post(url, json.dumps(chunk).encode("utf-8"), retries, backoff)
        requests += 1
        items += len(chunk)
    return SentRequests(requests, items)


class _ChunkedWriter(DataSourceWriter):
    def __init__(self, options: dict, shape, default_batch: int, suffix: str):
        self.url = options["url"].rstrip("/") + suffix
        self.batch_size = int(options.get("batch_size", default_batch))
        self.retries = int(options.get("retries", 3))
        self.backoff = float(options.get("backoff", 0.5))
        self.shape = shape

    def write(self, iterator: Iterator) -> SentRequests:
        return _send_chunks(iterator, self.url, self.batch_size, self.retries, self.backoff, self.shape)


class _ChunkedStreamWriter(DataSourceStreamWriter):
    def __init__(self, options: dict, shape, default_batch: int, suffix: str):
        self._w = _ChunkedWriter(options, shape, default_batch, suffix)

    def write(self, iterator: Iterator) -> SentRequests:
        return self._w.write(iterator)

    def commit(self, messages, batchId) -> None:
        return None

    def abort(self, messages, batchId) -> None:
        return None


class TimeSeriesSink(DataSource):
    """Format ``timeseries``: rows of the point schema, posted to ``<url>/api/v1/datapoints``."""

    @classmethod
    def name(cls) -> str:
        return "timeseries"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _ChunkedWriter(self.options, _point, 1000, POINTS_PATH)

    def streamWriter(self, schema: StructType, overwrite: bool) -> DataSourceStreamWriter:
        return _ChunkedStreamWriter(self.options, _point, 1000, POINTS_PATH)


class SearchIndexSink(DataSource):
    """Format ``searchindex``: flat documents posted to ``<url>/<collection>/update``."""

    @classmethod
    def name(cls) -> str:
        return "searchindex"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        suffix = f"/{self.options.get('collection', 'results')}/update"
        return _ChunkedWriter(self.options, _document, 10, suffix)

    def streamWriter(self, schema: StructType, overwrite: bool) -> DataSourceStreamWriter:
        suffix = f"/{self.options.get('collection', 'results')}/update"
        return _ChunkedStreamWriter(self.options, _document, 10, suffix)


def register_sinks(spark: SparkSession) -> None:
    """Make the ``timeseries`` and ``searchindex`` formats available to the session."""
    spark.dataSource.register(TimeSeriesSink)
    spark.dataSource.register(SearchIndexSink)


def _write_bodies(rows: DataFrame, folder: str, batch_size: int) -> None:
    """Append the request bodies to a folder, one a line. Points repeat their tags, so compressed files take a small part of the space."""

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = (item for batch in batches for item in batch["item"].to_pylist())
        while chunk := list(islice(items, batch_size)):
            yield pa.RecordBatch.from_pydict({"body": [f"[{','.join(chunk)}]"]})

    items = rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("item"))
    items.mapInArrow(bodies, "body string").write.mode("append").text(folder, compression="gzip")


def _send(rows: DataFrame, sink: str, url: str, batch_size: int, retries: int, **options: str) -> None:
    if not url.startswith(("http://", "https://")):
        _write_bodies(rows, url, batch_size)
        return
    register_sinks(rows.sparkSession)
    rows.write.format(sink).mode("append").options(url=url, batch_size=str(batch_size), retries=str(retries), **options).save()


def write_points(points: DataFrame, url: str, batch_size: int = 1000, retries: int = 3) -> None:
    """Send a table of points to the time-series store, at most ``batch_size`` per request."""
    _send(points.select("name", "value", "timestamp", "tags", "ttl"), "timeseries", url, batch_size, retries)


def write_documents(docs: DataFrame, url: str, collection: str, batch_size: int = 10, retries: int = 3) -> None:
    """Index documents in the search index, at most ``batch_size`` per request."""
    _send(docs, "searchindex", url, batch_size, retries, collection=collection)
