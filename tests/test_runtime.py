from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from pairfold.runtime import workspace
from pairfold.runtime.parallel import run_in_parallel
from pairfold.runtime.storage import StoragePath
from pairfold.runtime.workspace import create_scratch_dir, get_checkpoint_dir
from tests.support import physical_plan, override_spark_conf


def stub_session_without_checkpoint_dir(master, checkpoint_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first != second and first.startswith(get_checkpoint_dir(spark).path)


def test_cluster_requires_explicit_checkpoint_dir():
    checkpoint_dirs = []
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_session_without_checkpoint_dir("yarn", checkpoint_dirs))
    assert not checkpoint_dirs
    assert [
        get_checkpoint_dir(
            stub_session_without_checkpoint_dir("local[2]", checkpoint_dirs)
        ).path
    ] == checkpoint_dirs


def test_removes_only_dirs_created_by_this_application(spark, tmp_path):
    external_dir = StoragePath(spark, str(tmp_path))
    owned_dir = external_dir.new_folder("own-")
    assert not external_dir.remove_if_own() and Path(owned_dir.path).exists()
    assert owned_dir.remove_if_own() and list(tmp_path.iterdir()) == []


def test_materialize_partitioned_does_not_modify_session_conf(spark, monkeypatch):
    def store_spy(df, *args):
        sessions = spark, df.sparkSession
        aqe_settings.extend(
            session.conf.get("spark.sql.adaptive.enabled") for session in sessions
        )
        return original_store(df, *args)

    aqe_settings = []
    original_store = workspace._store
    monkeypatch.setattr(workspace, "_store", store_spy)
    with override_spark_conf(spark, "spark.sql.shuffle.partitions", 3):
        materialized_df = workspace.materialize_partitioned(
            spark.range(10).repartition("id")
        ).frame
    assert aqe_settings == ["true", "false"]
    assert materialized_df.sparkSession is spark and SparkSession.active() is spark
    assert materialized_df.rdd.getNumPartitions() == 3
    assert "Exchange" not in physical_plan(materialized_df.groupBy("id").count())


def test_parallel_steps_return_results_in_submission_order(spark):
    assert run_in_parallel(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]


def test_failed_step_cancels_other_parallel_steps(spark):
    completed = []

    def run_long_job():
        completed.append(
            spark.range(10**11, numPartitions=200).selectExpr("max(hash(id))").first()
        )

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, run_long_job, lambda: 1 / 0)
    assert not completed
