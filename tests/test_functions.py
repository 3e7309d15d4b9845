import pytest
from pyspark.sql import functions as F

from speedtrace.functions.numbers import epoch_millis, strict_long
from speedtrace.functions.urls import series_key

URL_CASES = [
    ("http://a.example:8080/p", "a.example/p"),
    ("http://a.example:8080", "a.example"),
    ("http://a.example/p?x=1", "a.example/p?x=1"),
    ("http://a.example:80?q=1", "a.example"),
    ("http://a.example/p:q", "a.example/p/p:q"),
    ("http://u:pw@a.example/p", "u/p"),
    ("http://[::1]:80/p", "[/p"),
    ("http://:80/p", ":80/p"),
    ("http://", ""),
    ("see http://a.example/p", "a.example/p"),
    ("https://a.example/?r=http://b.example:81/x", "b.example/x"),
    ("https://a.example:443/p", "https://a.example:443/p"),
    ("HTTP://a.example", "HTTP://a.example"),
    ("12.5", "12.5"),
    ("", ""),
    (None, None),
]


def test_series_key_rule(spark):
    df = spark.createDataFrame([(u,) for u, _ in URL_CASES], "url string")
    got = [r[0] for r in df.select(series_key("url")).collect()]
    assert got == [e for _, e in URL_CASES]


INT_CASES = [("12", 12), ("+12", 12), ("-12", -12), ("007", 7), ("12.0", None), ("1e3", None), ("1_000", None),
             ("9223372036854775808", None), ("9223372036854775807", 9223372036854775807), ("", None), (None, None),
             (" 12", None), ("12 ", None), ("12\n", None)]


def test_strict_long(spark):
    df = spark.createDataFrame([(t,) for t, _ in INT_CASES], "t string")
    got = [r[0] for r in df.select(strict_long("t")).collect()]
    assert got == [e for _, e in INT_CASES]


def test_epoch_millis_modes(spark):
    df = spark.createDataFrame([("1700000000",), ("x",)], "t string")
    assert [r[0] for r in df.select(epoch_millis("t", "s")).collect()] == [1700000000000, None]
    with pytest.raises(Exception, match="timestamp"):
        df.select(epoch_millis("t", "ms", on_error="fail")).collect()


def test_nearest_rank_matches_brute_force(spark):
    import random

    from speedtrace.functions.stats import nearest_rank

    rnd = random.Random(5)
    rows = [(g, rnd.randint(0, 50)) for g in range(6) for _ in range(rnd.randint(1, 40))]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: (r.p50, r.p95) for r in df.groupBy("g").agg(nearest_rank("v", 0.5).alias("p50"),
                                                            nearest_rank("v", 0.95).alias("p95")).collect()}
    import math
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        assert got[g] == (vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.95 * n) - 1])
