"""Connected components by alternating large-star and small-star steps.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected components in MapReduce
and beyond", 2014. An edge is a row (`node`, `root`) with node > root. Both steps preserve
connectivity and redirect edges towards smaller nodes until each component is a star.

A hub is a node with too many edges for a single task. Its minimum neighbour is pre-aggregated and
broadcast, so its edges need not be co-located and can be salted across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairfold.functions.columns import literal_array
from pairfold.llm.skew import get_skew_split_count
from pairfold.runtime.workspace import SizedFrame, materialize_as_table, measure

_MIN_HUB_DEGREE = 32


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def build_directed_edge(centre: str, other: str) -> Column:
        return F.struct(F.col(centre).alias("centre"), F.col(other).alias("other"))

    return edges.select(
        F.inline(
            F.array(
                build_directed_edge("node", "root"), build_directed_edge("root", "node")
            )
        )
    )


def _check_convergence_and_find_hubs(edges: SizedFrame) -> tuple[bool, DataFrame]:
    """Return whether all components are stars, and each hub (`centre`) with its minimum neighbour.

    The number of hubs is less than twice the skew split count, regardless of graph size.
    """
    spark = edges.frame.sparkSession
    hub_threshold = max(edges.n_rows / get_skew_split_count(spark), _MIN_HUB_DEGREE)
    min_neighbour = F.min("other").alias("hub_lowest")
    degree = F.count("*").alias("degree")
    nodes = _symmetrize_edges(edges.frame).groupBy("centre").agg(min_neighbour, degree)
    hub = F.when(F.col("degree") > hub_threshold, F.struct("centre", "hub_lowest"))
    is_unconverged = F.expr("hub_lowest < centre AND degree > 1")
    summary = nodes.agg(F.count_if(is_unconverged), F.collect_list(hub).alias("hubs"))
    n_unconverged, hubs = summary.first()
    hub_type = summary.schema["hubs"].dataType.elementType.simpleString()
    hub_array = literal_array([row.asDict(recursive=True) for row in hubs], hub_type)
    return not n_unconverged, F.broadcast(
        spark.range(1, numPartitions=1).select(F.inline(hub_array))
    )


def _with_min_neighbour(neighbours: DataFrame, hubs: DataFrame) -> DataFrame:
    """Add `lowest`, the minimum of each row's `centre` and that centre's neighbours."""
    salt = F.when(
        F.col("hub_lowest").isNotNull(), F.xxhash64("other", F.spark_partition_id())
    )
    window_min = F.min("other").over(Window.partitionBy("centre", "salt"))
    salted = neighbours.join(hubs, "centre", "left").withColumn("salt", salt)
    return salted.withColumn("lowest", F.least("centre", "hub_lowest", window_min))


def _large_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges), hubs).where(
        "other > centre"
    )
    return larger_neighbours.select("other", "lowest").toDF("node", "root")


def _small_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = _with_min_neighbour(edges.toDF("centre", "other"), hubs)
    new_edges = smaller_neighbours.select(
        F.explode(F.array("centre", "other")), "lowest"
    ).toDF("node", "root")
    return new_edges.where("node != root").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots themselves get no row.

    `edges` has two columns, in either order, and is read more than once. Duplicate edges,
    self-loops and edges with a null endpoint are ignored. Each iteration is materialized in the
    shared checkpoint directory, so losing an executor only requires recomputing its two steps.
    """
    valid_edges = edges.toDF("one", "other").where("one != other")
    oriented_edges = valid_edges.select(
        F.greatest("one", "other"), F.least("one", "other")
    )
    current = measure(oriented_edges.toDF("node", "root"))
    while True:
        converged, hubs = _check_convergence_and_find_hubs(current)
        if converged:
            return current.frame
        current = materialize_as_table(
            _small_star(_large_star(current.frame, hubs), hubs)
        )
