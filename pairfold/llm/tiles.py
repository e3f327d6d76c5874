"""Verify near-duplicate matches within candidate groups, using tasks of bounded size.

A group that fits in one block is a single tile. Larger groups are hash-partitioned into blocks with
a few anchor texts replicated to each, which connects a cluster of near-duplicates in linear time.
If more than one block remains outside the largest component, as with templated pages, the prefix
filter splits the group and the process repeats on the subgroups. Any remaining blocks are then
compared with every other block in their group.

No match is lost. Instead of pairs, a tile emits only one `label` per text, identifying a text it is
connected to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.llm.minhash import MinHash
from pairfold.llm.prefix_filter import refine_groups
from pairfold.llm.skew import bloom_prefilter, salted_join, with_group_totals
from pairfold.llm.tasks import Batches, Record, map_partitions, records
from pairfold.operators.lookup import Lookup, apply_lookups
from pairfold.runtime.session import get_shuffle_partitions
from pairfold.runtime.workspace import SizedFrame, materialize_as_table

_TILE_KEY = "group", "block", "other_block"
_N_ANCHORS = 16


def _connect_tiles(scheme: MinHash, batches: Batches) -> Iterator[Record]:
    for _, rows in groupby(records(batches), itemgetter(*_TILE_KEY)):
        labels, texts = zip(*map(itemgetter("label", "text"), rows))
        first_index_by_label = {}
        components = [
            first_index_by_label.setdefault(tuple(label.values()), i)
            for i, label in enumerate(labels)
        ]
        roots = scheme.connect(pa.array(texts, pa.large_string()), np.array(components))
        for index in first_index_by_label.values():
            if roots[index] != index:
                yield {"node": labels[index], "label": labels[roots[index]]}


def _build_tile_edges(
    tiled: DataFrame, scheme: MinHash, *sort_cols: Column
) -> DataFrame:
    """Return (`node`, `label`) edges from each label in a tile to the first in its component."""
    ordered = (
        tiled.repartition(get_shuffle_partitions(tiled.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, *sort_cols, "label")
        .select(*_TILE_KEY, "label", "text")
    )
    label_type = tiled.schema["label"].dataType.simpleString()
    edges = map_partitions(
        ordered,
        partial(_connect_tiles, scheme),
        f"node {label_type}, label {label_type}",
    )
    return materialize_as_table(edges).frame


def _hash_bucket(count: Column, salt: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "node"), count)


def _build_intra_block_edges(members: DataFrame, scheme: MinHash) -> DataFrame:
    n_blocks = F.col("n_blocks")
    n_members = F.col("n_members")
    # Cap anchors at about half a block, regardless of text length.
    n_anchors = F.least(F.lit(_N_ANCHORS), F.ceil(n_members / n_blocks / 2))
    # Among texts that extend the same template, the shortest has the most matches.
    is_anchor = (n_blocks > 1) & (
        (_hash_bucket(n_members, "anchor") < n_anchors) | F.col("is_shortest")
    )
    blocks = F.when(is_anchor, F.sequence(F.lit(0), n_blocks - 1))
    tiled = members.select(
        "group",
        F.explode(blocks.otherwise(F.array(_hash_bucket(n_blocks, "block")))).alias(
            "block"
        ),
        F.lit(0).alias("other_block"),
        F.col("node").alias("label"),
        is_anchor.alias("is_anchor"),
        "text",
    )
    return _build_tile_edges(tiled, scheme, F.desc("is_anchor"))


def _find_unresolved_groups(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return multi-label groups with their `main` label and block counts for it and the rest."""
    label_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    plans = label_weights.groupBy("group").agg(
        F.max(F.struct("weight", "label"))["label"].alias("main"),
        F.ceil(F.max("weight") / block_shingles).alias("n_main"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("n_rest"),
    )
    return plans.where("n_rest > 0")


def _across_blocks(members: DataFrame, plans: DataFrame, scheme: MinHash) -> DataFrame:
    """Compare each block outside the main component with every other block in its group."""
    n_main = F.col("n_main")
    n_rest = F.col("n_rest")
    is_main = F.col("label") == F.col("main")
    own_block = F.when(is_main, n_rest + _hash_bucket(n_main, "block")).otherwise(
        _hash_bucket(n_rest, "block")
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_main, n_rest).otherwise(n_rest + n_main) - 1
    )
    tiled = (
        salted_join(members, plans, "group")
        .select(
            "group",
            "label",
            "text",
            own_block.alias("own"),
            F.explode(partner_blocks).alias("partner"),
        )
        .where("own != partner")
        .withColumn("block", F.least("own", "partner"))
        .withColumn("other_block", F.greatest("own", "partner"))
    )
    return _build_tile_edges(tiled, scheme)


def plan_blocks(grouped: SizedFrame, block_shingles: int) -> DataFrame:
    """Drop singleton groups and add `n_members`, `n_blocks` and `is_shortest` for blocking."""
    sort_key = F.struct("weight", "node")
    aggregates = {
        "n_members": F.count("*"),
        "group_weight": F.sum("weight"),
        "shortest": F.min(sort_key),
    }
    return (
        with_group_totals(grouped.frame, grouped.n_rows, "group", **aggregates)
        .where("n_members > 1")
        .withColumn("n_blocks", F.ceil(F.col("group_weight") / block_shingles))
        .withColumn("is_shortest", sort_key == F.col("shortest"))
        .drop("group_weight", "shortest")
    )


def _regroup_by_prefix(
    members: DataFrame, scheme: MinHash, block_shingles: int
) -> DataFrame:
    """Return the candidates that pass the prefix filter, assigned to its refined groups."""
    weights = members.select("node", "weight").hint("merge")
    grouped = materialize_as_table(refine_groups(members, scheme).join(weights, "node"))
    texts = bloom_prefilter(members.select("node", "text", "buckets"), grouped, "node")
    return texts.join(plan_blocks(grouped, block_shingles).hint("merge"), "node")


def build_verified_edges(
    candidates: DataFrame, scheme: MinHash, block_shingles: int, regrouped: bool = False
) -> DataFrame:
    """Return edges with the same connected components as the verified matches in each `group`.

    `candidates` has a struct `node`, `text`, `weight`, `buckets`, and the columns added by
    `plan_blocks`. After regrouping, a group with more blocks outside its main component than there
    are bands is only sparsely connected, so tiling per bucket shuffles less data than per group.
    """
    materialized = materialize_as_table(
        candidates, n_in_large=F.count_if(F.col("n_blocks") > 1)
    )
    edges = _build_intra_block_edges(materialized.frame, scheme)
    if not materialized.metrics["n_in_large"]:
        return edges

    labels = edges.groupBy("node").agg(F.min("label").alias("label"))
    multi_block_members = materialized.frame.where("n_blocks > 1").join(
        labels.hint("merge"), "node", "left"
    )
    members = materialize_as_table(
        multi_block_members.withColumn("label", F.coalesce("label", "node"))
    ).frame
    is_sparse = F.col("n_rest") > (scheme.n_bands if regrouped else 1)
    plans = materialize_as_table(
        _find_unresolved_groups(members, block_shingles), n=F.count_if(is_sparse)
    )
    if plans.n_rows > plans.metrics["n"]:
        edges = edges.union(
            _across_blocks(members, plans.frame.where(~is_sparse), scheme)
        )
    if not plans.metrics["n"]:
        return edges

    sparse_groups = Lookup(
        plans.where(is_sparse).select("group"), {"group": F.col("group")}
    )
    sparse_members = materialize_as_table(apply_lookups(members, sparse_groups)).frame
    if regrouped:
        bucket_members = sparse_members.withColumn("group", F.explode("buckets"))
        extra_edges = _across_blocks(
            bucket_members,
            _find_unresolved_groups(bucket_members, block_shingles),
            scheme,
        )
    else:
        refined_candidates = _regroup_by_prefix(sparse_members, scheme, block_shingles)
        extra_edges = build_verified_edges(
            refined_candidates, scheme, block_shingles, regrouped=True
        )
    return edges.union(extra_edges)
