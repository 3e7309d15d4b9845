import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]").appName("speedtrace-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def kafka_rows(spark, values, topic="perf.page-reports", start=0, partition=0, broker_ms=None):
    """Kafka-shaped rows around given message texts (None for a null value)."""
    from datetime import datetime, timezone
    rows = []
    for i, v in enumerate(values):
        ms = broker_ms[i] if broker_ms else 1_790_000_000_000 + i * 1000
        rows.append((None, None if v is None else (v.encode("utf-8") if isinstance(v, str) else v), topic, partition,
                     start + i, datetime.fromtimestamp(ms / 1000, tz=timezone.utc), 0))
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")
