"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``.

What is written there outlives any executor. A job keeps its intermediate tables in a ``Scratch``,
which removes them when the job is done. Only what a returned DataFrame still reads from stays.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tillbook.session import is_local
from tillbook.sources import files
from tillbook.sources.tables import write_table

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def resolve_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, and use it as Spark's checkpoint directory if none is set.

    It must be configured on a cluster. A local session falls back to a path in its own temporary
    directory, which Spark deletes when the session stops.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = str(Path(SparkFiles.getRootDirectory(), "shared"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return files.join_path(
        resolve_shared_dir(spark), "tillbook", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` in the shared directory, where it stays available to returned results."""
    return write_table(df, new_dir(df.sparkSession, prefix))


def materialize_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Like ``materialize``, but preserves partitioning and row order."""
    resolve_shared_dir(df.sparkSession)
    return df.checkpoint()


class ScratchDir:
    """A temporary directory for a job's intermediate tables, deleted when its context exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_dir(spark, prefix)
        self._tables: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def new_dir(self) -> str:
        """Return a unique path under the scratch directory."""
        return files.join_path(self._folder, uuid.uuid4().hex)

    def stage(self, df: DataFrame, instead_of: DataFrame | None = None) -> DataFrame:
        """Materialize ``df`` so that multi-pass steps do not recompute it.

        Staging truncates the lineage and gives Spark a known size for choosing broadcast joins.
        If given, the previously staged table ``instead_of`` is released after the write.
        """
        path = self.new_dir()
        staged_df = write_table(df, path)
        self._tables[staged_df] = path
        if instead_of is not None:
            self.release(instead_of)
        return staged_df

    def release(self, staged_df: DataFrame) -> None:
        """Delete a table returned by ``stage``. Call this once nothing reads from it any more."""
        fs, hadoop_path = files.resolve_hadoop_path(
            self._spark, self._tables.pop(staged_df)
        )
        fs.delete(hadoop_path, True)
