"""Where jobs keep the tables and checkpoints they write.

Everything goes under the shared folder the session names in
``spark.checkpoint.dir``, so output and streaming checkpoints survive the loss
of any executor and are visible to every node of the cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir")
        except Exception:  # Spark Connect sessions have no SparkContext
            value = None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder shared by the cluster")
    return value.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or clear folders."""
    return f"{checkpoint_root(spark)}/feedlens/{job}/{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Reports bucket times by UTC calendar; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def allow_repeated_json_keys(spark: SparkSession) -> None:
    """Let a JSON object name a key twice, as the payload decoder does, when payloads are checked."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
