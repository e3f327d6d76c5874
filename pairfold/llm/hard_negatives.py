"""Mine hard negatives for contrastive training: rows of other labels scoring close to a positive.

1. Vectors are quantized to integers, so scores are exact on any machine.
2. Spark range-partitions and sorts them by label and first coordinate, and each partition is
   bulk-loaded into size-bounded R-trees. The trees are materialized and reused for both the
   positive and the negative search.
3. Anchors are hashed into blocks and trees into groups. Each task holds one block in memory and
   streams one tree group, using the k-th best scores so far to prune the next tree.
4. The top-k results from each tree group are merged per anchor.

Nothing is broadcast or collected. A skewed label or heavily duplicated vector only adds more trees.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairfold.functions.columns import column, finite
from pairfold.llm.frames import div, eager_shuffle_cleanup
from pairfold.llm.rtree import HIGHEST, LOWEST, RTree, Search
from pairfold.llm.tasks import Batches, map_batches, rebatch
from pairfold.runtime.session import get_shuffle_partitions
from pairfold.runtime.workspace import SizedFrame, materialize_as_table

_ANCHORS_PER_QUEUE = 1_024
_HITS_SCHEMA = "id bigint, window bigint, found bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Selection criteria and memory limits for hard negative mining.

    An anchor's positives are the top `n_positives` other rows with the same label. Each positive
    is paired with the top `n_negatives` rows of other labels that score between `min_percent` and
    `max_percent` of its score. Each vector component x is quantized to floor(`scale` * x).

    `tree_values` and `block_values` limit the number of values per tree and per anchor block.
    They bound a task's memory and do not affect the result.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    tree_values: int = 1 << 19
    block_values: int = 1 << 23

    def __post_init__(self):
        counts = (
            self.n_positives,
            self.n_negatives,
            self.scale,
            self.tree_values,
            self.block_values,
        )
        if min(counts) < 1:
            raise ValueError("counts, sizes and the scale must be positive")
        if self.min_percent > self.max_percent:
            raise ValueError("min_percent must not exceed max_percent")


def _matrix(lists: pa.Array, fill_value: int = 0) -> np.ndarray:
    """Convert integer lists to a matrix, padding each row to the length of the longest list."""
    lengths = lists.value_lengths().to_numpy()
    has_value = np.arange(max(lengths.max(), 1)) < lengths[:, None]
    matrix = np.full(has_value.shape, fill_value, np.int64)
    matrix[has_value] = lists.flatten().to_numpy()
    return matrix


def _to_point_arrays(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.array(batch["id"]), np.array(batch["label"]), _matrix(batch["vector"])


def _pack_trees(tree_rows: int, batches: Batches) -> Batches:
    for batch in rebatch(batches, tree_rows):
        tree = RTree.pack(*_to_point_arrays(batch))
        yield pa.record_batch({"id": [tree.ids.min()], "tree": [tree.to_bytes()]})


def _search_tree_group(k: int, same_label: bool, batches: Batches) -> Batches:
    """Run the top-k search for one partition. Anchor rows must precede tree rows."""
    searches, tree_batches = [], []

    def iter_anchor_batches() -> Batches:
        for batch in batches:
            yield batch.filter(batch["tree"].is_null())
            if batch["tree"].null_count < len(batch):
                tree_batches.append(batch)
                return

    for rows in rebatch(iter_anchor_batches(), _ANCHORS_PER_QUEUE):
        windows = np.dstack(
            [_matrix(rows["floors"], HIGHEST), _matrix(rows["ceilings"], LOWEST)]
        )
        searches.append(Search(*_to_point_arrays(rows), windows, k, same_label))
    for batch in chain(tree_batches, batches):
        for tree in map(RTree.from_bytes, batch["tree"].drop_null().to_pylist()):
            for search in searches:
                search.visit(tree)
    for search in searches:
        yield pa.record_batch(
            list(search.results()), names=["id", "window", "found", "score"]
        )


@dataclass(frozen=True)
class _TreeIndex:
    """Materialized R-trees over all rows, and the number of anchor blocks used to query them.

    Every tree group emits its own top-k rows per anchor, so `most_groves` caps the number of
    groups to give each at least a tree's worth of rows.
    """

    trees: SizedFrame
    n_blocks: int
    most_groves: int

    @classmethod
    def of(cls, points: SizedFrame, config: MiningConfig) -> _TreeIndex:
        n_dims = max(points.metrics["width"] or 0, 1)
        tree_rows = math.ceil(config.tree_values / n_dims)
        sort_keys = ["label", F.get("vector", 0), "id"]
        n_partitions = min(
            points.n_rows // tree_rows + 1,
            get_shuffle_partitions(points.frame.sparkSession),
        )
        sorted_df = points.frame.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        build_trees = partial(_pack_trees, tree_rows)
        trees = materialize_as_table(
            map_batches(sorted_df, build_trees, "id bigint, tree binary")
        )
        values_per_anchor = n_dims + 2 * config.n_positives * config.n_negatives
        n_blocks = math.ceil(
            points.metrics["n_anchors"] * values_per_anchor / config.block_values
        )
        return cls(trees, max(n_blocks, 1), n_partitions)

    def search(self, anchors_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top k matches (`found`, `score`, `rank`) per anchor `id` and score `window`.

        `anchors_df` must have `id`, `label` and `vector` columns, plus `floors` and `ceilings`,
        the lower and upper bounds of each score window.
        """
        n_blocks = self.n_blocks
        n_tasks = get_shuffle_partitions(anchors_df.sparkSession)
        n_groups = min(math.ceil(n_tasks / n_blocks), self.most_groves)

        def bucket_and_replicate(
            df: DataFrame,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            bucketed_df = df.withColumn(
                bucket_col, F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")
            )
            return bucketed_df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )

        combined_df = bucket_and_replicate(
            anchors_df, "block", n_blocks, "grove", n_groups
        ).unionByName(
            bucket_and_replicate(
                self.trees.frame, "grove", n_groups, "block", n_blocks
            ),
            allowMissingColumns=True,
        )
        partition_id = F.col("block") * n_groups + F.col("grove")
        partitioned_df = combined_df.repartitionById(n_blocks * n_groups, partition_id)
        sorted_df = partitioned_df.sortWithinPartitions(
            F.col("tree").isNotNull(), "label", "id"
        )
        hits_df = map_batches(
            sorted_df, partial(_search_tree_group, k, same_label), _HITS_SCHEMA
        )
        rank_window = Window.partitionBy("id", "window").orderBy(
            F.desc("score"), "found"
        )
        return hits_df.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= k
        )


def _materialize_points(df: DataFrame, scale: int) -> SizedFrame:
    is_finite = F.forall("vector", lambda x: finite(x).isNotNull())
    quantized = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    valid_df = (
        df.dropna(subset=["id", "label"])
        .where(is_finite)
        .withColumn("vector", quantized)
    )
    deduplicated_df = valid_df.groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("point"),
        F.bool_or("is_anchor").alias("is_anchor"),
    )
    return materialize_as_table(
        deduplicated_df.select("id", "point.*", "is_anchor"),
        width=F.max(F.size("vector")),
        n_anchors=F.count_if("is_anchor"),
    )


def _floor_of_percent(score: Column, percent: int) -> Column:
    product = score.cast("decimal(20, 0)") * percent
    return div(product - F.pmod(product, F.lit(100)), 100)


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from labelled vectors.

    Returns `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and
    `negative_score`.

    Rows matching `is_anchor` are searched against all rows. The score is the inner product of the
    quantized vectors. Matches are ranked by descending score, with ties broken by the smaller id.
    `rank` is a negative's 1-based rank for its positive. Positives with no negatives are omitted.

    Ids and labels must be integers. Rows with a null id, label or vector, or with a null or
    non-finite component, are dropped. Rows are deduplicated by id, keeping the smallest
    (label, vector). Short and empty vectors are zero-padded, and inputs whose scores could overflow
    64 bits are rejected. Other columns are ignored, and empty input produces an empty result.
    """
    input_df = df.select(
        column(vec_id).cast("bigint").alias("id"),
        column(label).cast("bigint").alias("label"),
        column(vector).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    with eager_shuffle_cleanup(df.sparkSession):
        points = _materialize_points(input_df, config.scale)
        index = _TreeIndex.of(points, config)
        anchors_df = points.frame.where("is_anchor").drop("is_anchor")
        full_range = {
            "floors": F.array(F.lit(LOWEST)),
            "ceilings": F.array(F.lit(HIGHEST)),
        }
        hits_df = index.search(
            anchors_df.withColumns(full_range), config.n_positives, same_label=True
        )
        numbered_df = hits_df.select("id", F.col("rank") - 1, "found", "score")
        renamed_df = numbered_df.toDF("id", "window", "positive_id", "positive_score")
        positives_df = materialize_as_table(renamed_df).frame

    scores = F.sort_array(F.collect_list("positive_score"), asc=False)
    score_bounds_df = positives_df.groupBy("id").agg(
        F.transform(scores, lambda s: -_floor_of_percent(-s, config.min_percent)).alias(
            "floors"
        ),
        F.transform(scores, lambda s: _floor_of_percent(s, config.max_percent)).alias(
            "ceilings"
        ),
    )
    queries_df = anchors_df.join(score_bounds_df.hint("merge"), "id")
    negatives_df = index.search(queries_df, config.n_negatives, same_label=False)
    return negatives_df.join(positives_df.hint("merge"), ["id", "window"]).select(
        F.col("id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("found").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
