import pytest
from pyspark.sql import functions as F

from pairfold.llm.skew import bloom_prefilter, with_group_totals
from pairfold.runtime.workspace import measure
from tests.support import to_multiset


@pytest.mark.usefixtures("many_partitions")
def test_group_totals_are_exact_and_hot_key_is_spread_across_partitions(spark):
    key = F.when(F.col("id") < 6_000, -1).otherwise(F.col("id") % 1_000)
    skewed_df = spark.range(9_000).withColumn("key", key)
    totals_df = with_group_totals(
        skewed_df, 9_000, "key", size=F.count("*"), lowest=F.min("id")
    )
    result_rows = totals_df.withColumn("task", F.spark_partition_id()).collect()
    hot_key_rows = [(i, -1, 6_000, 0) for i in range(6_000)]
    other_rows = [(i, i % 1_000, 3, 6_000 + i % 1_000) for i in range(6_000, 9_000)]
    assert to_multiset(row[:4] for row in result_rows) == to_multiset(
        hot_key_rows + other_rows
    )
    assert len({row.task for row in result_rows if row.key == -1}) == 8


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(50_000), measure(spark.range(0, 50_000, 100)), "id"
    )
    ids = {row.id for row in filtered_df.collect()}
    assert ids >= set(range(0, 50_000, 100)) and len(ids) < 1_500
