"""Versioned tables that retain earlier snapshots when overwritten."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, greatest, lit, max_by

from tillbook.sources import files
from tillbook.sources.tables import read_table, write_table

COMMIT_COLUMNS = "version_no bigint, operation string, row_count bigint, committed_at timestamp, snapshot string"


@dataclass(frozen=True)
class SnapshotTable:
    """A table stored as Parquet snapshots and a commit log. Concurrent writers are not supported.

    Each snapshot is fully written before it is committed, so readers never see partial data and
    an interrupted write leaves the previous version current.
    """

    spark: SparkSession
    path: str

    def overwrite(self, df: DataFrame) -> None:
        """Commit ``df`` as the next version."""
        snapshot_id = uuid.uuid4().hex
        row_count = write_table(
            df, files.join_path(self.path, "snapshots", snapshot_id)
        ).count()
        commit = self._commits().agg(
            count("*").alias("version_no"),
            lit("WRITE").alias("operation"),
            lit(row_count).cast("bigint").alias("row_count"),
            greatest(current_timestamp(), F.max("committed_at")).alias("committed_at"),
            lit(snapshot_id).alias("snapshot"),
        )
        write_table(commit, files.join_path(self.path, "commits"), mode="append")

    def read(self, version_no: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest committed one."""
        commits = self._commits()
        if version_no is not None:
            commits = commits.filter(col("version_no") == version_no)
        snapshot_id = commits.agg(max_by("snapshot", "version_no")).first()[0]
        if snapshot_id is None:
            raise LookupError(f"{self.path} has no such version")
        return read_table(
            self.spark, files.join_path(self.path, "snapshots", snapshot_id)
        )

    def history(self) -> DataFrame:
        """Return one row per commit, with the latest flagged as current."""
        commits = self._commits()
        is_current = col("version_no") == commits.agg(F.max("version_no")).scalar()
        return commits.select(
            "version_no",
            "operation",
            "row_count",
            is_current.alias("is_current"),
            "committed_at",
        )

    def _commits(self) -> DataFrame:
        path = files.join_path(self.path, "commits")
        existing_paths = [path] if files.exists(self.spark, path) else []
        return self.spark.read.schema(COMMIT_COLUMNS).parquet(*existing_paths)
