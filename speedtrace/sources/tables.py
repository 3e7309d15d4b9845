"""Batch and streaming scans of any installed Spark format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, format: str, options: dict[str, str] | None = None,
               schema: str | None = None) -> DataFrame:
    """Batch scan of any Spark format (parquet, orc, json, csv, text, jdbc ...).

    A missing format is an error rather than a silent default."""
    if not format:
        raise ValueError("a source needs a format")
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    opts = dict(options or {})
    path = opts.pop("path", None)
    reader = reader.options(**opts)
    return reader.load(path) if path is not None else reader.load()


def read_as_view(spark: SparkSession, format: str, options: dict[str, str] | None, view: str,
                 schema: str | None = None) -> DataFrame:
    """Scan a source and register it under ``view`` for SQL, replacing any view of that name."""
    df = read_table(spark, format, options, schema)
    df.createOrReplaceTempView(view)
    return df


def read_stream(spark: SparkSession, format: str, options: dict[str, str] | None = None,
                schema: str | None = None) -> DataFrame:
    """Streaming scan of any Spark streaming format."""
    if not format:
        raise ValueError("a source needs a format")
    reader = spark.readStream.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    opts = dict(options or {})
    path = opts.pop("path", None)
    reader = reader.options(**opts)
    return reader.load(path) if path is not None else reader.load()


def landed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
