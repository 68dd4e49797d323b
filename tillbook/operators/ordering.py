"""Top-k selection and global row offsets without a single-partition sort."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    exists,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

# Maximum number of sort key ranges (blocks). Each block is sorted independently.
NUM_BLOCKS = 4096


def ranking_order(by: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Return sort expressions: ``by`` descending, then ``tiebreakers`` ascending, nulls last."""
    return [desc_nulls_last(by), *[asc_nulls_last(name) for name in tiebreakers]]


def top_k(df: DataFrame, k: int, by: str, tiebreakers: Sequence[str]) -> DataFrame:
    """Return the ``k`` rows with the highest ``by``. Each task emits only its local top ``k``."""
    return df.orderBy(*ranking_order(by, tiebreakers)).limit(k)


def top_groups(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], k: int, by: str
) -> DataFrame:
    """Return all measures for the top ``k`` groups, ranked on the measure ``by``.

    Groups are selected on that measure alone, and only their rows are fully aggregated.
    Distinct counts then shuffle the values of ``k`` groups instead of the whole table.
    """
    top_groups_df = top_k(df.groupBy(*keys).agg(measures[by].alias(by)), k, by, keys)
    top_keys = broadcast(
        top_groups_df.select(*[col(key).alias(f"_{key}") for key in keys])
    )
    join_condition = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
    filtered = df.join(top_keys, join_condition, "semi")
    totals = filtered.groupBy(*keys).agg(
        *[agg.alias(name) for name, agg in measures.items()]
    )
    return top_k(totals, k, by, keys)


def with_offsets(
    df: DataFrame,
    order_by: Sequence[str],
    groups: Sequence[str] = (),
    weight: str | None = None,
    near: Callable[[Column], Sequence[Column]] | None = None,
    blocks: int = NUM_BLOCKS,
) -> DataFrame:
    """Add each row's ``offset`` within its group and the group's ``total`` weight.

    The offset is the cumulative weight of the rows that sort strictly earlier. Each row has
    weight 1 unless a ``weight`` column is given. Rows with equal sort keys go to the same task, so
    pre-aggregate duplicates into a weight to avoid skew.

    Rows are range-partitioned into blocks at sampled keys. A prefix sum of the block weights gives
    each block's start offset, and the blocks are then sorted in parallel. ``near`` maps a group's
    total to the target positions; blocks that contain none of them are pruned before the shuffle.
    """
    row_weight = col(weight) if weight else lit(1)
    with_blocks = _with_block(df, order_by, groups, blocks)

    group_window = Window.partitionBy(*[col("_block")[name] for name in groups])
    block_ranges = (
        with_blocks.groupBy("_block")
        .agg(F.sum(row_weight).alias("_size"))
        .select(
            "_block",
            "_size",
            (F.sum("_size").over(group_window.orderBy("_block")) - col("_size")).alias(
                "_start"
            ),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    if near:
        start = col("_start")
        end = col("_start") + col("_size")
        positions = array(*near(col("total")))
        block_ranges = block_ranges.filter(
            exists(positions, lambda x: (start <= x) & (x < end))
        )
    if not groups:
        # Safe to broadcast: without groups, there are at most ``blocks`` rows of four numbers.
        block_ranges = broadcast(block_ranges)

    block_window = Window.partitionBy("_block").orderBy(*order_by)
    peer_window = block_window.rangeBetween(Window.currentRow, Window.currentRow)
    offset_in_block = F.sum(row_weight).over(block_window) - F.sum(row_weight).over(
        peer_window
    )
    return with_blocks.join(block_ranges, "_block").select(
        *df.columns, (col("_start") + offset_in_block).alias("offset"), "total"
    )


def row_at(
    df: DataFrame, order_by: Sequence[str], position: int, blocks: int = NUM_BLOCKS
) -> Row | None:
    """Return the row at a zero-based position in sort order. ``order_by`` must be a unique key."""
    if position < blocks:
        return df.orderBy(*order_by).offset(position).first()
    candidates = with_offsets(
        df, order_by, near=lambda total: [lit(position)], blocks=blocks
    )
    return candidates.filter(col("offset") == position).select(*df.columns).first()


def _with_block(
    df: DataFrame, order_by: Sequence[str], groups: Sequence[str], blocks: int
) -> DataFrame:
    """Add ``_block``: the row's group and range index, found by binary search over the boundaries.

    The boundaries are the keys of the rows with the lowest hashes. Unlike those of
    ``repartitionByRange``, they are deterministic across evaluations of the plan.
    """
    keyed = df.withColumn("_key", struct(*groups, *order_by))
    # Hashing all columns prevents column pruning, so the sample can reuse the upstream shuffle.
    hashed = keyed.select(xxhash64(*df.columns).alias("_hash"), "_key")
    sample = hashed.orderBy("_hash", "_key").limit(blocks - 1)
    boundaries = sample.agg(sort_array(collect_list("_key"))).scalar()

    def advance_search(index: Column, step: Column) -> Column:
        reaches_boundary = get("_cuts", index + step - 1) <= col("_key")
        return when(reaches_boundary, index + step).otherwise(index)

    steps = [2**power for power in reversed(range(blocks.bit_length()))]
    # A non-nullable index keeps Spark from inferring a null check and pushing it down to the scan.
    block_index = coalesce(aggregate(lit(steps), lit(0), advance_search), lit(0))
    return keyed.withColumn("_cuts", boundaries).select(
        *df.columns, struct(*groups, block_index.alias("_number")).alias("_block")
    )
