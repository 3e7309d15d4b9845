"""Running totals in order of time, with no task that gets all rows of a frequent key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_total(rows: DataFrame, key: str, time: str, change: str, name: str, chunk: int) -> DataFrame:
    """Add ``name``: the sum of ``change`` over the key's rows up to and including the row's time, which no two of them share.

    Totals run within chunks of ``chunk`` units of time. Only one row for each chunk is put in order for the whole key."""
    rows = rows.withColumn("_chunk", F.floor(F.col(time) / chunk))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = rows.groupBy(F.col(key).alias("_key"), F.col("_chunk").alias("_of")).agg(F.sum(change).alias("_sum")) \
        .withColumn("_before", F.coalesce(F.sum("_sum").over(Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return rows.withColumn("_within", F.sum(change).over(in_chunk)) \
        .join(carried, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_chunk") == F.col("_of"))) \
        .select(*(c for c in rows.columns if c != "_chunk"), (F.col("_within") + F.col("_before")).alias(name))
