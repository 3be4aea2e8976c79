"""Session settings and shared working folders.

Jobs that write intermediate or final tables (report exports, streaming
checkpoints, fitted models) put them under the shared folder the cluster names
in ``spark.checkpoint.dir``, so every executor and any restarted driver can
reach them. On a cluster that setting is required. A session in local mode, where
driver and executors are one process, may leave it out and gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job here: adaptive execution (runtime join choice,
# partition coalescing and skew-join splitting) and zone-less timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "marketlens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; explicit ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder for reliable checkpoints and written tables, set on the context if need be."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
        base = tempfile.mkdtemp(prefix="marketlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def shared_folder(spark: SparkSession, name: str) -> str:
    """``<checkpoint folder>/marketlens/<name>``."""
    return f"{checkpoint_folder(spark).rstrip('/')}/marketlens/{name}"


def saved(df: DataFrame, **options: str) -> DataFrame:
    """``df`` computed once and kept as a table in the shared folder, where every executor can reread it.

    ``options`` are those of Spark's Parquet writer.
    """
    path = f"{shared_folder(df.sparkSession, 'saved')}/run={new_run_id()}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_id() -> str:
    """A unique, time-ordered run identifier such as ``20270108T101500Z-1a2b3c4d``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
