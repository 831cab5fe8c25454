"""Local-mode SparkSession setup. On a cluster, ``spark-submit`` supplies the settings instead."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession


def create_local_session(
    cores: int | None = None,
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a local session with one shuffle partition per core; ``settings`` override defaults."""
    cores = cores or os.cpu_count() or 1
    defaults = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # With isolation, each stream gets its own class loader and recompiles generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        # The default checkpoint file manager spawns several processes per local file rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording Python call sites makes building a column expression several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("millrace")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()
