"""Set similarity candidates via the chosen-path join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by its MinHash tokens. A repetition starts with all sets in one bucket and
splits it recursively: the bucket samples token positions, and each set is assigned to one child
bucket per sampled token. On average ``1 / threshold`` positions are sampled, so a pair at the
threshold is expected to collide in one child. Splitting stops in one of three cases:

- a singleton bucket is dropped;
- a small bucket has its sketches compared pairwise;
- a large bucket of highly similar sets gains nothing from splitting, so all its sets are connected.

Repetitions are added until the collision probability of a pair at the threshold meets the target
recall, even at the maximum depth reached. Pairs are not materialized; only enough edges to connect
them are emitted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit

from tillbook.llm.arrays import GOLDEN_GAMMA, concat_ranges, mix64
from tillbook.llm.batches import (
    ColumnArrays,
    from_binary,
    find_group_offsets,
    map_batches,
    rebatch_by_group,
)
from tillbook.llm.components import merge_components
from tillbook.llm.words import RaggedArray
from tillbook.sources.workspace import ScratchDir

TOKENS = 128
PERMUTATIONS = mix64(np.arange(TOKENS, dtype=np.uint64)).astype(np.uint32) | np.uint32(
    1
)

# Depths at which bucket sizes are computed; the levels in between need no shuffle. Most sets are in
# singleton buckets by the first depth. Buckets still large at the last depth are treated as dense.
DEPTHS = (3, 12, 21, 30)
# The initial repetitions run together and are sufficient unless buckets exceed this depth.
EXPECTED_DEPTH = 12
# A bucket is dense if its mean similarity is at least this fraction of the threshold.
DENSE_SHARE = 0.75


class JoinConfig(NamedTuple):
    """Shingle width, similarity threshold, target recall and maximum sets compared at once."""

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    bucket_size: int = 256


def compute_minhash_sketches(sets: RaggedArray) -> np.ndarray:
    """Compute a 16-bit MinHash token per set and permutation. Sets must be non-empty."""
    members = sets.values.astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(members * multiplier, sets.bounds[:-1])
        for multiplier in PERMUTATIONS
    ]
    return mix64(np.column_stack(min_hashes).astype(np.uint64)).astype(np.uint16)


def compute_bit_signatures(sketches: np.ndarray) -> np.ndarray:
    """Pack one bit from each of 64 tokens. At similarity ``s``, about ``(1 + s) / 2`` match."""
    return np.packbits(sketches[:, :64] & 1).view(np.int64)


def min_matching_tokens(rule: JoinConfig) -> int:
    """Return how many tokens two sketches must share. Uses 1% of the false-negative budget."""
    return int(
        np.searchsorted(
            np.cumsum(_token_match_probabilities(rule)), (1 - rule.recall) / 100
        )
    )


def required_repetitions(rule: JoinConfig, depth: int) -> int:
    """Return the repetitions needed to meet the target recall at the threshold and ``depth``."""
    if not (0 < rule.threshold <= 1 and 0 < rule.recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    match_counts = np.arange(min_matching_tokens(rule), TOKENS + 1)
    extra_child_prob, num_children = math.modf(1 / rule.threshold)
    collision_probs = np.ones(len(match_counts))
    for _ in range(depth):
        miss_probs = 1 - collision_probs * match_counts / TOKENS
        collision_probs = 1 - miss_probs**num_children * (
            1 - extra_child_prob + extra_child_prob * miss_probs
        )
    match_probs = _token_match_probabilities(rule)[match_counts]
    return next(
        n
        for n in count(1)
        if match_probs @ (1 - (1 - collision_probs) ** n) >= rule.recall
    )


def find_candidate_edges(
    sets: DataFrame, rule: JoinConfig, scratch: ScratchDir
) -> DataFrame:
    """Return edges connecting the candidate pairs in ``sets`` (set_id, sketch, signature)."""
    edges, completed, depth = [], 0, EXPECTED_DEPTH
    while completed < (required := required_repetitions(rule, depth)):
        new_edges, depth_reached = _run_repetitions(
            sets, range(completed, required), rule, scratch
        )
        edges = edges + new_edges
        completed = required
        depth = max(depth, depth_reached)
    return reduce(DataFrame.union, edges)


def _run_repetitions(
    sets: DataFrame, repetitions: range, rule: JoinConfig, scratch: ScratchDir
) -> tuple[list[DataFrame], int]:
    """Run the given repetitions and return their edges and the maximum depth reached."""
    sketches = sets.select("set_id", "sketch", "signature")
    frontier = sketches.withColumn("paths", lit(list(repetitions)).cast("array<long>"))
    small_buckets, edges = [], []
    for prev_depth, depth in pairwise((0, *DEPTHS)):
        assignments = _find_shared_buckets(frontier, depth - prev_depth, rule, scratch)
        small_buckets.append(
            assignments.filter(col("size") <= rule.bucket_size).select("path", "set_id")
        )
        large_buckets = assignments.filter(col("size") > rule.bucket_size)
        if large_buckets.isEmpty():
            break
        similarities = scratch.stage(_estimate_mean_similarity(large_buckets))
        is_terminal = (col("similarity") >= DENSE_SHARE * rule.threshold) | lit(
            depth == DEPTHS[-1]
        )
        edges.append(
            large_buckets.join(similarities.filter(is_terminal), "path").select(
                "set_id", "first_set"
            )
        )
        if similarities.filter(~is_terminal).isEmpty():
            break
        remaining = large_buckets.join(
            similarities.filter(~is_terminal), "path"
        ).groupBy("set_id")
        frontier = remaining.agg(collect_list("path").alias("paths")).join(
            sketches, "set_id"
        )

    members = reduce(DataFrame.union, small_buckets).join(
        sketches.drop("signature"), "set_id"
    )
    buckets = members.repartition("path").sortWithinPartitions("path")
    compare = partial(_compare_within_buckets, agreement=min_matching_tokens(rule))
    return [*edges, map_batches(buckets, compare, "set_id long, first_set long")], depth


def _find_shared_buckets(
    frontier: DataFrame, levels: int, rule: JoinConfig, scratch: ScratchDir
) -> DataFrame:
    """Split buckets ``levels`` deeper, drop singletons and add the bucket size to each row."""
    split = partial(_split_buckets, levels=levels, threshold=rule.threshold)
    paths = scratch.stage(
        map_batches(frontier, split, "set_id long, signature long, path long")
    )
    bucket_sizes = paths.groupBy("path").agg(
        F.count("*").alias("size"), F.min("set_id").alias("first_set")
    )
    # Materialize both sides of the join so that AQE can split a skewed bucket across tasks.
    assignments = scratch.stage(
        paths.join(scratch.stage(bucket_sizes.filter("size > 1")), "path")
    )
    scratch.release(paths)
    return assignments


def _split_buckets(
    batches: Iterator[pa.RecordBatch], levels: int, threshold: float
) -> Iterator[ColumnArrays]:
    """Assign sets to child buckets. A bucket's path hash is both its ID and its random seed."""
    for batch in batches:
        sketches = from_binary(batch["sketch"], np.uint16)
        paths = batch["paths"].flatten().to_numpy().view(np.uint64)
        rows = batch["paths"].value_parent_indices().to_numpy()
        for _ in range(levels):
            num_children = (1 / threshold + mix64(paths) / 2.0**64).astype(np.int64)
            child_indices = concat_ranges(
                np.ones_like(num_children), num_children
            ).view(np.uint64)
            rows, seeds = (
                np.repeat(rows, num_children),
                np.repeat(paths, num_children) + child_indices * GOLDEN_GAMMA,
            )
            seeds = mix64(seeds)
            paths = mix64(seeds + sketches[rows, (seeds % TOKENS).view(np.int64)])
        passthrough = {
            name: batch[name].to_numpy()[rows] for name in ("set_id", "signature")
        }
        yield {**passthrough, "path": paths.view(np.int64)}


def _estimate_mean_similarity(members: DataFrame) -> DataFrame:
    """Estimate each bucket's mean pairwise similarity from the bias of its signature bits."""
    squared_bias_sql = " + ".join(
        f"pow(2 * avg(getbit(signature, {bit})) - 1, 2)" for bit in range(64)
    )
    return members.groupBy("path").agg(
        expr(f"({squared_bias_sql}) / 64").alias("similarity")
    )


def _compare_within_buckets(
    batches: Iterator[pa.RecordBatch], agreement: int
) -> Iterator[ColumnArrays]:
    """Compare sketches pairwise within each bucket, skipping pairs that are already connected."""
    for batch in rebatch_by_group(batches, "path", min_rows=50_000):
        sketches = from_binary(batch["sketch"], np.uint16)
        offsets = find_group_offsets(batch, "path")
        set_ids, nodes = np.unique(batch["set_id"].to_numpy(), return_inverse=True)
        roots = np.arange(len(set_ids))
        rows = np.arange(len(batch))
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        for shift in range(1, np.diff(offsets).max()):
            rows = rows[rows + shift < bucket_ends[rows]]
            unconnected = rows[roots[nodes[rows]] != roots[nodes[rows + shift]]]
            match_counts = (sketches[unconnected] == sketches[unconnected + shift]).sum(
                axis=1, dtype=np.uint8
            )
            matched = unconnected[match_counts >= agreement]
            roots = merge_components(roots, nodes[matched], nodes[matched + shift])
        is_non_root = roots != np.arange(len(set_ids))
        yield {"set_id": set_ids[is_non_root], "first_set": set_ids[roots[is_non_root]]}


def _token_match_probabilities(rule: JoinConfig) -> np.ndarray:
    """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
    match_prob = rule.threshold
    mismatch_prob = 1 - rule.threshold
    counts = range(TOKENS + 1)
    return np.array(
        [
            math.comb(TOKENS, n) * match_prob**n * mismatch_prob ** (TOKENS - n)
            for n in counts
        ]
    )
