"""The landed tables every job reads, by name, from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speedtrace.sources.tables import landed_table

PAGE_MESSAGES = "page_messages"
LOAD_MESSAGES = "load_messages"
RESULT_MESSAGES = "result_messages"
SERVICE_FILES = "service_files"
PAGE_REPORTS = "page_reports"
TEST_PLANS = "test_plans"
CHANNEL_TAGS = "channel_tags"
PLAN_TARGETS = "plan_targets"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Landed table ``name`` in ``folder``."""
    return landed_table(spark, folder, name)
