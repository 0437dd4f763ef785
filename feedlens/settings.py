"""Session settings for running feedlens on a large cluster.

Apply them when building the session (``builder.config(key, value)``). They
enable adaptive execution, which re-plans joins and shuffles from run-time
sizes, splits skewed join partitions and merges small ones; the partition
sizes keep each task's input to a size that fits executor memory.
"""

from __future__ import annotations


def cluster_settings(executor_cores_total: int, target_partition_mb: int = 128) -> dict[str, str]:
    """Settings sized for ``executor_cores_total`` task slots in the cluster."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        # Enough initial shuffle partitions for the largest stage; AQE merges the rest.
        "spark.sql.shuffle.partitions": str(max(200, 3 * executor_cores_total)),
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        # Broadcast only sides proven small at run time.
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.session.timeZone": "UTC",
        # Merge a hot key's session windows inside each partition before the shuffle.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
