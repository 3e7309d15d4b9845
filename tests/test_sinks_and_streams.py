import glob
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F
from speedtrace.sinks.http import write_points


@pytest.mark.parametrize("n,requests", [(0, 0), (1000, 1), (1001, 2), (2500, 3)])
def test_point_requests_are_chunked(spark, scratch, n, requests):
    pts = spark.range(n).select(F.col("id").cast("string").alias("name"), F.lit("1").alias("value"),
                                F.col("id").alias("timestamp"), F.create_map(F.lit("k"), F.lit("v")).alias("tags"),
                                F.lit(15780000).alias("ttl")).coalesce(1)
    write_points(pts, f"{scratch}/req")
    bodies = [json.loads(line) for p in glob.glob(f"{scratch}/req/*.txt.gz") for line in gzip.open(p)]
    assert len(bodies) == requests
    assert sum(len(b) for b in bodies) == n and all(len(b) <= 1000 for b in bodies)


def _brute_dedupe(rows, span=3_600_000):
    kept, last = [], {}
    for t, p, o, v in sorted(rows):
        if v is None:
            continue
        if v not in last or t - last[v] >= span:
            kept.append((p, o))
            last[v] = t
    return sorted(kept)
