"""Session settings and the shared work folder.

Jobs that must materialise data (stream checkpoints, exports, lineage cuts)
write under the folder the cluster names in ``spark.checkpoint.dir``.  It is
read from the session; only a local session without one gets a fresh folder
of its own, so nothing on a cluster lands on a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
"""Settings every job assumes: UTC day and hour boundaries, adaptive execution."""


def build_session(app: str = "speedtrace", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (callers on a cluster pass their own master and conf)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder through Spark's file system layer, so that any store Spark reads will do."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for this run under the session's checkpoint folder.

    Raises when the session names no checkpoint folder and is not local."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        base = tempfile.mkdtemp(prefix="speedtrace-")
        spark.sparkContext.setCheckpointDir(base)
    return make_folder(spark, f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back.

    Later steps then neither repeat the work nor depend on an executor that may be lost, and row numbers given
    before the write stay the same."""
    path = f"{work_folder(frame.sparkSession, purpose)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
