"""Compute exact link counts within candidate neighbourhoods without materializing pairs.

Each neighbourhood is partitioned into blocks of bounded size. A task processes a tile (one block or
a pair of blocks) and computes all its intersection sizes with one matrix product.

A huge group of near-duplicates would need too many tiles. However, near-duplicates mostly differ in
private shingles (those unique to one set, such as around a serial number), and only their count
matters. Sets that are otherwise equal have the same links, so only one representative is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    lengths_to_offsets,
    chunk_by_size,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
)
from tillbook.llm.batches import (
    CHUNK_BYTES,
    ColumnArrays,
    find_group_offsets,
    map_batches,
    make_text_udf,
    sanitize_text,
    rebatch_by_group,
)
from tillbook.llm.chosen_path import JoinConfig
from tillbook.llm.components import merge_components
from tillbook.llm.words import RaggedArray, shingle_sets, to_list_array
from tillbook.sources.workspace import ScratchDir

SHINGLES_PER_BLOCK = 250_000
SHINGLES_PER_BATCH = 4096
TILE_KEYS = ("neighbourhood", "low_block", "high_block")


def find_equivalent_sets(
    members: DataFrame, rule: JoinConfig, scratch: ScratchDir
) -> DataFrame:
    """Find sets in large neighbourhoods that differ only in their private shingles.

    ``members`` has ``neighbourhood``, ``set_id``, ``copies``, ``text``, and the ``size`` and XOR
    ``checksum`` of the shingle set. The result maps each ``set_id`` to its representative
    (``stand_in``), its group's total copies (``all_copies``) and its link count within the group
    (``inner_links``).
    """

    def hash_shingles(texts: pa.Array) -> ColumnArrays:
        return {"shingles": to_list_array(shingle_sets(texts, rule.width))}

    sizes = members.groupBy("neighbourhood").count()
    large_neighbourhoods = scratch.stage(sizes.filter(col("count") > rule.bucket_size))
    shingle = explode(
        make_text_udf(hash_shingles, "shingles array<long>")("text").shingles
    )
    set_shingles = members.join(large_neighbourhoods, "neighbourhood").withColumn(
        "shingle", shingle
    )
    shingle_counts = set_shingles.groupBy("neighbourhood", "shingle").agg(
        count("*").alias("owners"), F.min("set_id").alias("set_id")
    )
    private_stats = (
        shingle_counts.filter("owners = 1")
        .groupBy("set_id")
        .agg(count("*").alias("private"), bit_xor("shingle").alias("private_checksum"))
    )
    shared_checksum = (
        col("checksum").bitwiseXOR(col("private_checksum")).alias("shared_checksum")
    )
    group_key = struct("neighbourhood", "size", "private", shared_checksum).alias(
        "profile"
    )
    keyed_sets = scratch.stage(
        members.join(private_stats, "set_id").select("set_id", "copies", group_key)
    )
    groups = keyed_sets.groupBy("profile").agg(
        F.min("set_id").alias("stand_in"), F.sum("copies").alias("all_copies")
    )
    size = col("profile.size")
    num_private = col("profile.private")
    other_copies = col("all_copies") - col("copies")
    inner_links = when(
        (size - num_private) / (size + num_private) >= rule.threshold, other_copies
    ).otherwise(0)
    equivalent_sets = keyed_sets.join(scratch.stage(groups), "profile").filter(
        other_copies > 0
    )
    return equivalent_sets.select(
        "set_id", "stand_in", "all_copies", inner_links.alias("inner_links")
    )


def tile_links(
    members: DataFrame, alike: DataFrame, rule: JoinConfig, scratch: ScratchDir
) -> DataFrame:
    """Return each linked set's ``links`` count and lowest reachable ``linked_set``, per tile.

    For the equivalent sets listed in ``alike``, only the representatives are compared.
    """
    representatives = members.join(alike, "set_id", "left").filter(
        "nvl(stand_in, set_id) = set_id"
    )
    num_blocks = greatest(
        count("*") / rule.bucket_size, F.sum("size") / SHINGLES_PER_BLOCK
    )
    block_counts = scratch.stage(
        representatives.groupBy("neighbourhood").agg(ceil(num_blocks).alias("n_blocks"))
    )
    blocks = representatives.join(block_counts, "neighbourhood").select(
        "*",
        pmod(xxhash64("set_id"), "n_blocks").alias("block"),
        explode(sequence(lit(0), col("n_blocks") - 1)).alias("other"),
    )
    tiles = blocks.select(
        "neighbourhood",
        least("block", "other").alias("low_block"),
        greatest("block", "other").alias("high_block"),
        "block",
        "set_id",
        coalesce("all_copies", "copies").alias("copies"),
        sanitize_text("text").alias("text"),
    )
    partitioned = tiles.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "set_id"
    )
    schema_ddl = "set_id long, linked_set long, links long"
    return map_batches(partitioned, partial(_verify_batches, rule=rule), schema_ddl)


def _verify_batches(
    batches: Iterator[pa.RecordBatch], rule: JoinConfig
) -> Iterator[ColumnArrays]:
    for batch in rebatch_by_group(batches, *TILE_KEYS):
        offsets = find_group_offsets(batch, *TILE_KEYS)
        tile_bytes = row_sums(pc.binary_length(batch["text"]).to_numpy(), offsets)
        for chunk in chunk_by_size(tile_bytes, CHUNK_BYTES):
            yield _verify_tiles(batch[offsets[chunk.start] : offsets[chunk.stop]], rule)


def _verify_tiles(batch: pa.RecordBatch, rule: JoinConfig) -> ColumnArrays:
    hashes, set_offsets = shingle_sets(batch["text"], rule.width)
    set_ids, copies, block_ids = (
        batch[name].to_numpy() for name in ("set_id", "copies", "block")
    )
    is_single_block = pc.equal(batch["low_block"], batch["high_block"]).to_numpy(False)
    # Two-block tiles count only cross-block pairs, so each pair is counted exactly once overall.
    sides = np.where(is_single_block, set_ids, block_ids)
    link_counts = np.zeros(len(batch), np.int64)
    roots = np.zeros(len(batch), np.int64)
    tile_offsets = find_group_offsets(batch, *TILE_KEYS).tolist()
    for tile in map(slice, tile_offsets, tile_offsets[1:]):
        offsets = set_offsets[tile.start : tile.stop + 1]
        sizes = np.diff(offsets)
        intersections = _intersection_sizes(
            RaggedArray(hashes[offsets[0] : offsets[-1]], offsets - offsets[0])
        )
        adjacency = (
            intersections / (sizes[:, None] + sizes - intersections) >= rule.threshold
        )
        adjacency &= sides[tile, None] != sides[tile]
        link_counts[tile] = adjacency @ copies[tile]
        roots[tile] = tile.start + merge_components(
            np.arange(len(sizes)), *np.nonzero(adjacency)
        )
    has_links = link_counts > 0
    return {
        "set_id": set_ids[has_links],
        "linked_set": set_ids[roots[has_links]],
        "links": link_counts[has_links],
    }


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared elements.

    Elements unique to one set are skipped, so the diagonal does not give the set sizes.
    """
    order = np.argsort(sets.values)
    counts = np.diff(find_run_offsets(sets.values[order]))
    rows = offsets_to_row_indices(sets.bounds)[order[np.repeat(counts > 1, counts)]]
    offsets = lengths_to_offsets(counts[counts > 1])
    intersections = np.zeros((len(sets.bounds) - 1,) * 2)
    for start in range(0, len(offsets) - 1, SHINGLES_PER_BATCH):
        batch_offsets = offsets[start : start + SHINGLES_PER_BATCH + 1]
        incidence = np.zeros((len(intersections), len(batch_offsets) - 1), np.float32)
        incidence[
            rows[batch_offsets[0] : batch_offsets[-1]],
            offsets_to_row_indices(batch_offsets),
        ] = 1
        intersections += incidence @ incidence.T
    return intersections
