"""Replay archived messages to a streaming job in their original arrival order."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    struct,
    trunc,
    unix_date,
    unix_micros,
    width_bucket,
)

from tillbook.functions.calendar import utc_date
from tillbook.sources import files
from tillbook.sources.topics import FolderTopic


def bucket_by_period(period: str) -> Column:
    """Bucket messages by UTC ``"week"``, ``"month"``, ``"quarter"`` or ``"year"`` of arrival."""
    return unix_date(trunc(utc_date("arrived_at"), period))


def bucket_by_equal_spans(archive: DataFrame, num_buckets: int) -> Column:
    """Assign messages to ``num_buckets`` equal-width buckets over the archive's time range.

    Timestamp ties are broken by a sub-microsecond offset based on message ID. The first and last
    messages therefore fall in separate buckets, even if the whole archive has one timestamp.
    """
    arrival_micros = unix_micros("arrived_at")
    message_id = col("message_id").cast("decimal(20,0)")
    sort_key = struct(arrival_micros, message_id)
    bounds = F.min(sort_key), F.max(sort_key), F.min(message_id), F.max(message_id)
    first, last, min_id, max_id = archive.agg(*bounds).first()
    if first == last:
        return lit(1)
    id_range = float(max_id - min_id + 1)
    start, end = (
        micros - first[0] + float(row_id - min_id) / id_range
        for micros, row_id in (first, last)
    )
    position = (
        arrival_micros - first[0] + (message_id - min_id).cast("double") / id_range
    )
    bucket = width_bucket(position, lit(start), lit(end), num_buckets)
    return least(bucket, lit(num_buckets))


def replay(archive: DataFrame, folder: str, bucket: Column) -> Iterator[FolderTopic]:
    """Replay an archive in batches to a topic in ``folder``, yielding the topic after each batch.

    ``bucket`` gives each message's batch number. The archive is written once, and publishing a
    batch only renames its directory. An interrupted replay resumes from the batch it had reached.
    An empty archive yields a single empty batch.
    """
    spark = archive.sparkSession
    pending_dir = files.join_path(folder, "waiting")
    topic = FolderTopic(files.join_path(folder, "topic"))
    if not files.exists(spark, pending_dir):
        temp_dir = files.join_path(folder, f"draft-{uuid.uuid4().hex}")
        archive.withColumn("delivery", bucket).write.parquet(
            temp_dir, partitionBy="delivery"
        )
        files.move(spark, temp_dir, pending_dir)

    pending_batches = files.list_subfolders(spark, pending_dir)
    if files.exists(spark, topic.path):
        yield topic
    elif not pending_batches:
        yield FolderTopic(pending_dir)
    for name in sorted(
        pending_batches, key=lambda name: int(name.removeprefix("delivery="))
    ):
        files.move(
            spark, files.join_path(pending_dir, name), files.join_path(topic.path, name)
        )
        yield topic
