"""Session settings suited to review runs on a large cluster.

The jobs rely on adaptive execution to size shuffles, split skewed join keys and
switch joins to broadcast only when a side's measured size is small.  These are
starting points; ``shuffle_partitions`` should give partitions of roughly
100-200 MB at the run's data volume.
"""

from __future__ import annotations


def recommended_settings(shuffle_partitions: int = 4000) -> dict[str, str]:
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "134217728",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "268435456",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "268435456",
        "spark.sql.autoBroadcastJoinThreshold": "33554432",
        "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    }


def apply(builder, shuffle_partitions: int = 4000):
    """Apply ``recommended_settings`` to a ``SparkSession.Builder``."""
    for k, v in recommended_settings(shuffle_partitions).items():
        builder = builder.config(k, v)
    return builder
