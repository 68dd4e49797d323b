"""Near-duplicate detection using a Jaccard similarity self-join on word shingles.

1. Deduplicate identical shingle sets, so exact duplicates add no cost to the join.
2. Group candidate sets into neighbourhoods with the chosen-path join.
3. Compute exact similarities within each neighbourhood. This yields each set's link count and
   just enough edges to preserve connectivity.
4. Take the connected components of those edges as the clusters.

Text is lowercased and split on ASCII whitespace. A text shorter than the shingle width produces a
single shingle of all its words, so all texts without words, including nulls, count as duplicates.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    nvl,
    struct,
    when,
    zeroifnull,
)

from tillbook.llm.arrays import row_sums, mix64
from tillbook.llm.batches import (
    ColumnArrays,
    make_text_udf,
    to_binary,
    with_struct_fields,
)
from tillbook.llm.chosen_path import (
    JoinConfig,
    find_candidate_edges,
    compute_bit_signatures,
    compute_minhash_sketches,
)
from tillbook.llm.components import connected_components
from tillbook.llm.exact_links import find_equivalent_sets, tile_links
from tillbook.llm.row_keys import to_keyed_rows, row_key, split_by_keys
from tillbook.llm.words import shingle_sets
from tillbook.sources.workspace import ScratchDir, materialize

SET_SUMMARY = "digest binary, size long, checksum long, sketch binary, signature long"


def find_similarity_clusters(
    docs: DataFrame, rule: JoinConfig = JoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each row of ``docs``.

    Two rows are linked if their similarity meets the threshold, including duplicate rows. A cluster
    is a connected component of linked rows, and ``class_id`` is its lowest non-null ``doc_id``.
    There are no false positives, and each link is found with at least the configured recall.
    """
    with ScratchDir(docs.sparkSession, "jaccard-join") as scratch:
        assignments = _assign_clusters(docs, rule, scratch)
        class_id = col("keeper.doc_id").alias("class_id")
        return materialize(
            assignments.select("key.doc_id", class_id, "class_size", "n_links"),
            "classes",
        )


def drop_near_duplicates(docs: DataFrame, rule: JoinConfig = JoinConfig()) -> DataFrame:
    """Keep one row per cluster, with all columns. Its ``doc_id`` is the cluster's ``class_id``."""
    with ScratchDir(docs.sparkSession, "jaccard-join") as scratch:
        linked = _assign_clusters(docs, rule, scratch).filter("class_size > 1")
        keep_flags = linked.select("key", (col("key") == col("keeper")).alias("stays"))
        keep_flags = materialize(keep_flags.distinct(), "duplicates")
    candidates, singletons = split_by_keys(to_keyed_rows(docs), keep_flags)
    retained = candidates.join(keep_flags.filter(~col("stays")), "key", "left_anti")
    return singletons.union(retained.dropDuplicates(["key"])).select("row.*")


def _assign_clusters(
    docs: DataFrame, rule: JoinConfig, scratch: ScratchDir
) -> DataFrame:
    """Return each row's ``key``, canonical row key (``keeper``), ``class_size`` and ``n_links``."""
    texts = docs.select(row_key(), "text")
    fingerprint = make_text_udf(
        partial(_fingerprint_texts, width=rule.width), SET_SUMMARY
    )("text")
    rows = scratch.stage(with_struct_fields(texts, fingerprint).drop("text"))
    sets = rows.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min(struct(isnull("key.doc_id").alias("unnamed"), "key")).alias("first"),
        *[any_value(name).alias(name) for name in rows.drop("key", "digest").columns],
    )
    sets = scratch.stage(sets.withColumn("set_id", monotonically_increasing_id()))

    components = connected_components(
        find_candidate_edges(sets, rule, scratch), scratch
    )
    members = scratch.stage(_get_neighbourhood_members(components, sets, texts))
    linked = scratch.stage(_find_linked_sets(sets, members, rule, scratch))
    clusters = linked.groupBy("root").agg(
        F.min("first")["key"].alias("keeper"), F.sum("copies").alias("class_size")
    )
    return rows.join(
        linked.join(scratch.stage(clusters), "root"), "digest", "left"
    ).select(
        "key",
        coalesce("keeper", "key").alias("keeper"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _fingerprint_texts(texts: pa.Array, width: int) -> ColumnArrays:
    hashes, offsets = sets = shingle_sets(texts, width)
    sketches = compute_minhash_sketches(sets)
    digest_halves = [
        row_sums(values, offsets, np.uint64) for values in (hashes, mix64(hashes))
    ]
    return {
        "digest": to_binary(np.column_stack(digest_halves)),
        "size": np.diff(offsets),
        "checksum": np.bitwise_xor.reduceat(hashes, offsets[:-1]).view(np.int64),
        "sketch": to_binary(sketches),
        "signature": compute_bit_signatures(sketches),
    }


def _get_neighbourhood_members(
    components: DataFrame, sets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each set that has neighbours, with its ``neighbourhood`` and a representative text."""
    assignments = components.union(components.select("root", "root").distinct())
    assigned_sets = assignments.toDF("set_id", "neighbourhood").join(sets, "set_id")
    members = assigned_sets.select(
        "neighbourhood", "set_id", "first.key", "copies", "size", "checksum"
    )
    member_texts, _ = split_by_keys(texts, members)
    return member_texts.join(members, "key").drop("key").dropDuplicates(["set_id"])


def _find_linked_sets(
    sets: DataFrame, members: DataFrame, rule: JoinConfig, scratch: ScratchDir
) -> DataFrame:
    """Return the sets whose rows have links, with the per-row ``n_links`` and cluster ``root``."""
    equivalent_sets = find_equivalent_sets(members, rule, scratch)
    edges = scratch.stage(tile_links(members, equivalent_sets, rule, scratch))
    roots = connected_components(edges.select("set_id", "linked_set"), scratch).toDF(
        "stand_in", "root"
    )
    link_counts = edges.groupBy(col("set_id").alias("stand_in")).agg(
        F.sum("links").alias("links")
    )
    link_stats = scratch.stage(link_counts.join(roots, "stand_in", "left"))

    mapped_sets = sets.join(equivalent_sets, "set_id", "left").withColumn(
        "stand_in", nvl("stand_in", "set_id")
    )
    cross_set_links = zeroifnull("links") + zeroifnull("inner_links")
    root = when(cross_set_links > 0, nvl("root", "stand_in")).otherwise(col("set_id"))
    n_links = col("copies") - 1 + cross_set_links
    linked = mapped_sets.join(link_stats, "stand_in", "left").filter(n_links > 0)
    return linked.select(
        "digest", "copies", "first", root.alias("root"), n_links.alias("n_links")
    )
