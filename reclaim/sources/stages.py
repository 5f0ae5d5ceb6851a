"""Intermediate tables in the folder that the driver and all executors share.

A stage is written once as Parquet and read back: lineage is cut, a lost executor
recomputes nothing upstream, and the planner sees the stage's real size.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where it is unset, a single-machine session gets a temporary folder; on a
    cluster that would be a different folder on every machine, so it is an error.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not (context.master == "local" or context.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="reclaim-")
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


class Stages:
    """The intermediate tables of one job, in a new folder of their own."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/reclaim-stages/{job}-{uuid.uuid4().hex}"
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def keep(self, df: DataFrame, name: str = "stage") -> DataFrame:
        """Write ``df`` and return it read back.

        Nothing reads the shuffles behind a stored stage again, so their files go as soon as it is written.
        """
        path = f"{self.folder}/{name}-{len(self._paths)}-{uuid.uuid4().hex[:8]}"
        conf = self.spark.conf
        before = conf.get(_REMOVE_SHUFFLES, None)
        conf.set(_REMOVE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                conf.unset(_REMOVE_SHUFFLES)
            else:
                conf.set(_REMOVE_SHUFFLES, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = (stored, path)
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Remove a stage of this job that nothing will read again."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths[id(stored)][1])
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
