"""Near-duplicate document detection using MinHash LSH and connected components.

1. Sketch every text in one pass. Texts with identical shingle sets collapse into one node.
2. Hash each signature band to a bucket. Near duplicates share several buckets, so each node can
   ignore its few largest ones. This removes the hot buckets caused by boilerplate.
3. Group nodes connected by buckets into candidate groups. Buckets are counted, never self-joined.
4. Within each group, filter pairs by signature and verify them on their full shingle sets.
   An exact prefix filter first splits large groups that are connected only by a shared template.
5. Compute connected components from the verified edges with large-star and small-star steps.

Every step is materialized in the shared checkpoint directory. Only the totals for a bounded number
of hot keys are collected, and all broadcast data has a bounded or checked size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairfold.functions.columns import column
from pairfold.llm.frames import (
    ROW,
    document_key,
    packed,
    eager_shuffle_cleanup,
    text_of,
    unpack_rows,
)
from pairfold.llm.minhash import SKETCH_TYPE, MinHash
from pairfold.llm.skew import bloom_prefilter, salted_join, with_group_totals
from pairfold.llm.star_components import connected_components
from pairfold.llm.tasks import apply_arrow_udf
from pairfold.llm.tiles import build_verified_edges, plan_blocks
from pairfold.runtime.workspace import SizedFrame, materialize_as_table

BLOCK_SHINGLES = 1 << 18


def _row_key(docs: DataFrame, doc_id: str, text: str) -> Column:
    """Build the row key in its stored type, so that joins avoid a cast and an extra shuffle."""
    key = document_key(column(doc_id), F.xxhash64(text_of(text)))
    return key.cast(docs.select(key).schema.toNullable()[0].dataType)


def _with_component_roots(
    nodes: DataFrame, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the smallest node in the connected component of each `node`."""
    roots = nodes.join(connected_components(edges).hint("merge"), "node", "left")
    return roots.withColumn(output_col, F.coalesce("root", "node")).drop("root")


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Keep the sketch with the smallest key per non-empty shingle set, and assign a `node` id."""
    first_sketch = F.min(F.struct("key", "n_shingles", "buckets")).alias("copy")
    sets = (
        sketches.where(F.col("digest").isNotNull()).groupBy("digest").agg(first_sketch)
    )
    return sets.select(
        F.monotonically_increasing_id().alias("node"), "digest", "copy.*"
    )


def _candidate_buckets(sets: SizedFrame, minhash: MinHash) -> DataFrame:
    """Return each candidate node's smallest shared `buckets` and their lowest node ids.

    Two near-duplicate nodes share at least t buckets. The smallest of these cannot be among the
    t - 1 largest buckets of either node, so both can safely drop their t - 1 largest.
    """
    members = sets.frame.select("node", F.explode("buckets").alias("bucket"))
    n_members = sets.n_rows * minhash.n_bands
    ranked = F.sort_array(F.collect_list(F.struct("size", "bucket", "lowest"))).alias(
        "ranked"
    )
    smallest_buckets = F.slice(
        "ranked", 1, F.size("ranked") - (minhash.min_shared_bands - 1)
    )
    return (
        with_group_totals(
            members, n_members, "bucket", size=F.count("*"), lowest=F.min("node")
        )
        .where("size > 1")
        .groupBy("node")
        .agg(ranked)
        .where(F.size("ranked") >= minhash.min_shared_bands)
        .select(
            "node",
            smallest_buckets["bucket"],
            F.array_distinct(smallest_buckets["lowest"]),
        )
        .toDF("node", "buckets", "lowest")
    )


def _candidates(
    sets: SizedFrame, texts: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return candidate texts with their `group`. From here on, `node` holds the row key."""
    node_buckets = materialize_as_table(_candidate_buckets(sets, minhash)).frame
    # A signature uses about as much memory as `n_bands` shingles.
    weight = (F.col("n_shingles") + minhash.n_bands).alias("weight")
    weights = sets.frame.select("node", "key", weight).hint("merge")
    weighted_nodes = node_buckets.drop("lowest").join(weights, "node")
    bucket_edges = node_buckets.select("node", F.explode("lowest"))
    grouped = materialize_as_table(
        _with_component_roots(weighted_nodes, bucket_edges, "group")
    )
    members = plan_blocks(grouped, block_shingles).drop("node")
    prefiltered = bloom_prefilter(texts, grouped, "key")
    with_texts = _deduplicate_by_key(prefiltered, F.col("key")).join(
        members.hint("merge"), "key"
    )
    return with_texts.withColumnRenamed("key", "node")


def _deduplicate_by_key(df: DataFrame, order_by: Column) -> DataFrame:
    """Keep the first row per key. Spark prunes rows before the shuffle, so hot keys are safe."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(order_by))
    return df.withColumn("place", row_number).where("place = 1").drop("place")


def _connected_components(
    docs: DataFrame, minhash: MinHash, block_shingles: int, text: str, doc_id: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key`, `n_shingles` and `digest`, and a DataFrame of non-null digests.

    In the latter, `node` is the smallest key per digest and `first` the smallest in its component.
    """
    texts = docs.select(
        _row_key(docs, doc_id, text).alias("key"), text_of(text).alias("text")
    )
    sketch = apply_arrow_udf(minhash.sketch, SKETCH_TYPE, F.col("text")).alias("sketch")
    with eager_shuffle_cleanup(docs.sparkSession):
        sketches = materialize_as_table(
            texts.select("key", sketch).select("key", "sketch.*")
        ).frame
        sets = materialize_as_table(_distinct_sets(sketches))
        candidates = _candidates(sets, texts, minhash, block_shingles)
        edges = build_verified_edges(candidates, minhash, block_shingles)
        nodes = sets.frame.select(F.col("key").alias("node"), "digest")
        return sketches.drop("buckets"), _with_component_roots(nodes, edges, "first")


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_shingles: int = BLOCK_SHINGLES,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the document's connected component, and `kept` is true if
    it equals `doc_id`. `block_shingles` limits memory per task and does not affect the result.

    Null texts and texts without words never match. Rows that share an id are each compared on
    their own text. Null ids sort last. Other columns are ignored.
    """
    sketches, components = _connected_components(
        docs, minhash, block_shingles, text, doc_id
    )
    row_id = F.col("key.id")
    component_id = F.coalesce("first", "key")["id"]
    return salted_join(sketches, components.drop("node"), "digest", "left").select(
        row_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        row_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_shingles: int = BLOCK_SHINGLES,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept, with ties broken by a row hash. Rows without words are
    only deduplicated on id and text.
    """
    sketches, components = _connected_components(
        docs, minhash, block_shingles, text, doc_id
    )
    empty_text_keys = sketches.where(F.col("digest").isNull()).select("key").distinct()
    keys_to_keep = empty_text_keys.union(
        components.where(F.col("node") == F.col("first")).select("node")
    )
    deduped = _deduplicate_by_key(
        packed(docs, key=_row_key(docs, doc_id, text)), F.xxhash64(F.to_json(ROW))
    )
    return unpack_rows(deduped.join(keys_to_keep.hint("merge"), "key", "left_semi"))
