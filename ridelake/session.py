"""Session settings for running the jobs at scale, and a small local variant for tests.

These are ordinary Spark settings a user passes to ``SparkSession.builder.config``; the jobs
never change session settings themselves.
"""

from __future__ import annotations

import math

# Bytes of shuffle data each reduce task should handle after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, checkpoint_dir: str, cores: int) -> dict[str, str]:
    """Settings for a large cluster reading ``input_bytes`` of Parquet.

    The initial shuffle partition count is sized so that a shuffle of the whole input gives
    ~256 MB per task (never fewer than 2 waves of the cluster's cores); adaptive execution then
    coalesces small partitions, splits skewed ones and turns joins with a small side into
    broadcasts at run time. Stateful streams keep their state in RocksDB on local disk, with
    checkpoints in the shared folder.
    """
    partitions = max(2 * cores, math.ceil(input_bytes / ADVISORY_PARTITION_BYTES))
    return {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.task.maxFailures": "8",
    }


def local_conf(cores: int, scratch: str) -> dict[str, str]:
    """Settings for a single machine with ``cores`` threads and a scratch folder."""
    return {
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": str(max(8, 2 * cores)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
    }
