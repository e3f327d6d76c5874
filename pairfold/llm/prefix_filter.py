"""Exact prefix filter that splits groups of texts that share a template but aren't near duplicates.

Shingles are ordered globally by ascending frequency. The overlap of two sets is bounded by the
length of each one's suffix from their first common shingle. Each shingle in a set therefore has a
`reach`: the size of the largest candidate set for which that suffix could still meet the similarity
threshold. Only a short prefix of each set has enough reach, and frequent template shingles fall
outside it (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).

Texts are never compared pairwise. Each shingle is aggregated to its smallest set and maximum reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.llm.frames import div
from pairfold.llm.minhash import MinHash
from pairfold.llm.skew import with_group_totals
from pairfold.llm.star_components import connected_components
from pairfold.llm.tasks import apply_arrow_udf
from pairfold.runtime.workspace import SizedFrame, materialize_as_table


def _prefixes(shingle_sets: SizedFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix shingles that occur more than once, with their `reach`."""
    size = F.col("size")

    def with_reach(entry: Column, position: Column) -> Column:
        suffix_length = (F.size("shared") - position).cast("bigint")
        reach = div(suffix_length * (100 + min_percent), min_percent) - size
        return F.struct(entry["shingle"].alias("shingle"), reach.alias("reach"))

    exploded_df = shingle_sets.frame.select(
        "number", "size", F.explode("shingles").alias("shingle")
    )
    counts_df = with_group_totals(
        exploded_df, shingle_sets.metrics["n"], "shingle", count=F.count("*")
    )
    shingles_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "shingle"))
    ).alias("shared")
    sorted_sets_df = (
        counts_df.where("count > 1")
        .groupBy("number", "size")
        .agg(shingles_by_frequency)
    )
    reach_df = sorted_sets_df.select(
        "number", "size", F.inline(F.transform("shared", with_reach))
    )
    return reach_df.where(100 * F.col("reach") >= min_percent * size)


def refine_groups(members_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign a new `group` to each `node` whose `text` may still have a near duplicate.

    Near duplicates always get the same group.
    """
    shingles = apply_arrow_udf(
        minhash.shingle_sets, "array<bigint>", F.col("text")
    ).alias("shingles")
    indexed_df = members_df.select(
        F.monotonically_increasing_id().alias("number"), "node", shingles
    )
    sized_df = indexed_df.withColumn("size", F.size("shingles").cast("bigint"))
    shingle_sets = materialize_as_table(sized_df, n=F.sum("size"))
    prefixes = materialize_as_table(_prefixes(shingle_sets, minhash.min_percent))
    aggregates = {
        "smallest": F.min(F.struct("size", "number")),
        "longest_reach": F.max("reach"),
    }
    stats_df = with_group_totals(
        prefixes.frame, prefixes.n_rows, "shingle", **aggregates
    )
    candidates_df = stats_df.where("smallest.size <= reach AND size <= longest_reach")
    edges_df = candidates_df.select(
        "number", F.col("smallest.number").alias("other")
    ).distinct()
    components_df = connected_components(materialize_as_table(edges_df).frame)
    membership_df = components_df.select(
        F.explode(F.array("node", "root")), "root"
    ).toDF("number", "group")
    groups_df = membership_df.distinct().join(
        shingle_sets.frame.select("number", "node").hint("merge"), "number"
    )
    return groups_df.drop("number")
