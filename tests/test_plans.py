"""Tests for the main job's physical plans, which determine whether it scales to large screens."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pairfold import (
    FeatureTable,
    Output,
    Settings,
    at_random,
    by_drug_pair,
    prepare_folds,
    run_preparation,
)
from pairfold.operators.filters import top_cell_lines, filter_usable_rows
from pairfold.queries.features import drop_constant_features
from pairfold.runtime import workspace
from pairfold.sources import fold_csv
from pairfold.sources.tables import load_screen
from tests.support import frame, physical_plan, override_spark_conf


@pytest.fixture
def plans_of_job(spark, small_data, tmp_path, monkeypatch):
    """Return a job runner that captures the plan of every materialized or written DataFrame."""

    def capture_plans(module, name):
        plans, original = [], getattr(module, name)

        def wrapper(df, *args):
            plans.append(physical_plan(df))
            return original(df, *args)

        monkeypatch.setattr(module, name, wrapper)
        return plans

    def run_job(rule):
        materialize_plans = capture_plans(workspace, "_store")
        write_plans = capture_plans(fold_csv, "without_nan")
        settings = Settings(
            rule, seed=3, max_cell_lines=3, mirror=True, files_per_fold=4
        )
        run_preparation(load_screen(spark, small_data), settings, Output(str(tmp_path)))
        assert materialize_plans and len(write_plans) == 2
        return materialize_plans, write_plans

    return run_job


@pytest.mark.parametrize("rule", [at_random, by_drug_pair])
def test_job_runs_in_jvm_and_writes_without_shuffle(plans_of_job, rule):
    materialize_plans, write_plans = plans_of_job(rule)
    for operator in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition"):
        assert not any(operator in plan for plan in materialize_plans + write_plans)
    for plan in write_plans:
        assert plan.count("Sort [") == 1
        assert plan.count("Exchange") == plan.count("BroadcastExchange")


@pytest.mark.usefixtures("no_broadcasts")
def test_job_runs_without_broadcasts(plans_of_job):
    materialize_plans, write_plans = plans_of_job(by_drug_pair)
    assert not any("Broadcast" in plan for plan in materialize_plans + write_plans)


def test_filters_read_only_id_columns(spark, small_data):
    screen = load_screen(spark, small_data, drugs="drug_fingerprints")
    plan = physical_plan(top_cell_lines(filter_usable_rows(screen), 3))
    assert "ReadSchema: struct<smiles:string>" in plan
    assert not any(name in plan for name in ("fp_0000", "g01", "synergy"))


def iter_plan_nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from iter_plan_nodes(children.apply(i))


def get_operator_input_schemas(df, operator):
    """Return the input schema string of each physical plan node named `operator`."""
    nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan().initialPlan())
    return [
        node.child().schema().catalogString()
        for node in nodes
        if node.nodeName() == operator
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_large_feature_tables_are_joined_without_shuffling_experiments(
    spark, small_data
):
    prepared = prepare_folds(load_screen(spark, small_data), Settings(seed=3))
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    for layout in (prepared.layout, prepared.layout.only([1, 2])):
        shuffle_schemas = get_operator_input_schemas(
            replace(prepared, layout=layout).feature_matrix(), "Exchange"
        )
        assert shuffle_schemas and not any(
            "synergy" in schema for schema in shuffle_schemas
        )


def test_no_experiment_is_shuffled_with_its_features(spark, small_data):
    prepared = prepare_folds(load_screen(spark, small_data), Settings(seed=3))
    with override_spark_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        shuffle_schemas = get_operator_input_schemas(
            prepared.feature_matrix(), "Exchange"
        )
    assert sum("synergy" in schema for schema in shuffle_schemas) == 1
    assert not any(
        "synergy" in schema and "block_0" in schema for schema in shuffle_schemas
    )


def test_profiling_string_feature_does_not_sort_arrays(spark):
    table = FeatureTable(
        frame(spark, [("k", 1.0, "lung")], "id string, x double, t string"), "id"
    )
    profile_df = table.packing.aggregate(
        table.entities().frame,
        [],
        lambda value, _: {"varies": F.min(value) != F.max(value)},
    )
    sort_schemas = get_operator_input_schemas(profile_df, "Sort")
    assert sort_schemas and not any("array" in schema for schema in sort_schemas)


def test_feature_vectors_are_not_rebuilt_per_element(spark, small_data):
    plan = physical_plan(drop_constant_features(spark, small_data))
    assert not re.search(r"lambdafunction\(.*array\(", plan)
