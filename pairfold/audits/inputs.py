"""Input data quality checks and filter attrition reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairfold.functions.columns import column, columns, nan_as_null
from pairfold.functions.pairs import canonical_pair, is_self_pair
from pairfold.operators.filters import (
    KNOWN_A,
    KNOWN_B,
    KNOWN_CELL_LINE,
    SELF_PAIR,
    STATUS,
    VALID,
    classify_rows,
    flag_known_entities,
    top_cell_lines,
)
from pairfold.operators.lookup import Lookup, apply_lookups
from pairfold.roles import CELL_LINE, DRUG, ENTITY, N_ROWS, Roles
from pairfold.runtime.workspace import materialize
from pairfold.screen import Dimension, Screen

STAGES = ("input", "no_self_pairs", "known_entities", "top_cell_lines")


def _aggregate_checks(df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    checks = [
        F.struct(
            F.lit(name).alias("check_name"), F.coalesce(count, F.lit(0)).alias("n")
        )
        for name, count in counts.items()
    ]
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def _key_checks(dimension: Dimension) -> DataFrame:
    table = dimension.table
    key_counts = table.frame.groupBy(
        nan_as_null(table.frame, table.key).alias(ENTITY)
    ).count()
    is_null = F.col(ENTITY).isNull()
    n_rows = F.col("count")
    return _aggregate_checks(
        key_counts,
        {
            f"null_{dimension.kind}_key": F.sum(F.when(is_null, n_rows)),
            f"repeated_{dimension.kind}_key": F.count_if(~is_null & (n_rows > 1)),
        },
    )


def validate_inputs(screen: Screen) -> DataFrame:
    """Run each data quality check independently, returning its `check_name` and count `n`.

    Missing columns and ids of the wrong type raise an error instead of being counted.
    """
    screen.require_response()
    roles = screen.roles
    df = flag_known_entities(screen.narrowed(roles.response))
    has_a, has_b, has_cell_line = (
        nan_as_null(df, name).isNotNull() for name in roles.ids
    )
    known_a, known_b, known_cell_line = columns([KNOWN_A, KNOWN_B, KNOWN_CELL_LINE])
    valid = known_a & known_b & known_cell_line & ~is_self_pair(df, roles)
    counts = {
        "null_drug": F.count_if(~has_a | ~has_b),
        "null_cell_line": F.count_if(~has_cell_line),
        "self_pair": F.count_if(is_self_pair(df, roles)),
        "unknown_drug": F.count_if((has_a & ~known_a) | (has_b & ~known_b)),
        "unknown_cell_line": F.count_if(has_cell_line & ~known_cell_line),
        f"missing_{roles.response}": F.count_if(
            nan_as_null(df, roles.response).isNull()
        ),
        "valid_rows": F.count_if(valid),
        "valid_pairs": F.count_distinct(
            *(F.when(valid, drug) for drug in canonical_pair(roles))
        ),
    }
    drug_checks, cell_line_checks = map(_key_checks, screen.dimensions)
    return _aggregate_checks(df, counts).union(drug_checks).union(cell_line_checks)


def missing_entities(screen: Screen) -> DataFrame:
    """Return drugs and cell lines that have no features, with the number of affected experiments.

    `n_recoverable` counts rows that would become valid by adding features for that entity alone.
    Self-pairs and rows with a missing id are excluded because they are dropped regardless.
    """
    a, b, cell_line = columns(screen.roles.ids)
    complete_df = screen.narrowed().combinations.where((a != b) & cell_line.isNotNull())
    known_flags = columns([KNOWN_A, KNOWN_B, KNOWN_CELL_LINE])
    n_unknown = sum((~flag).cast("int") for flag in known_flags)
    entity_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            value.cast("string").alias(ENTITY),
            flag.alias("known"),
        )
        for kind, value, flag in zip(
            (DRUG, DRUG, CELL_LINE), (a, b, cell_line), known_flags
        )
    ]
    return (
        flag_known_entities(screen.with_rows(complete_df))
        .where(n_unknown > 0)
        .select(F.inline(F.array(*entity_structs)), (n_unknown == 1).alias("alone"))
        .where(~F.col("known"))
        .groupBy("kind", ENTITY)
        .agg(F.count("*").alias(N_ROWS), F.count_if("alone").alias("n_recoverable"))
    )


def _with_last_stage(screen: Screen, max_cell_lines: int) -> DataFrame:
    """Return the id columns and `stage`, the number of the last filter stage each row passes."""
    roles, status = screen.roles, F.col(STATUS)
    classified = materialize(classify_rows(screen.narrowed())).frame
    limit = max_cell_lines or screen.cell_lines.keys().n_rows
    top = top_cell_lines(classified.where(status == VALID), limit, roles)
    ranks = materialize(top.select(column(roles.cell_line).alias(ENTITY), "place"))
    stage = (
        F.when(status == SELF_PAIR, 1)
        .when(status != VALID, 2)
        .when(F.col("place").isNull(), 3)
        .otherwise(4)
    )
    ranked = apply_lookups(
        classified, Lookup(ranks, {ENTITY: column(roles.cell_line)}, "left")
    )
    return ranked.select(*columns(roles.ids), stage.alias("stage"))


def _last_stage_per_item(df: DataFrame, roles: Roles) -> DataFrame:
    """Return the last `stage` and the `count` for each distinct key of each `measure`.

    The `n_rows` measure is keyed by the stage number itself.
    """
    a, b, cell_line = columns(roles.ids)
    measure_keys = [
        (N_ROWS, column("stage")),
        ("n_drugs", a),
        ("n_drugs", b),
        ("n_cell_lines", cell_line),
        ("n_pairs", *canonical_pair(roles)),
    ]

    def build_key(measure: str, first: Column, second: Column | None = None) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            first.cast("string").alias("first"),
            F.lit(second).cast("string").alias("second"),
        )

    return (
        df.select(
            F.inline(F.array(*(build_key(*parts) for parts in measure_keys))), "stage"
        )
        .dropna(subset="first")
        .groupBy("measure", "first", "second")
        .agg(F.max("stage").alias("stage"), F.count("*").alias("count"))
    )


def filter_attrition(screen: Screen, max_cell_lines: int) -> DataFrame:
    """Count the rows, drugs, cell lines and pairs remaining after each filter of the main job.

    Filters are cumulative, so an entity's last stage is the maximum stage across its rows.
    This lets one aggregation replace twelve distinct counts.
    """
    last_stages = _last_stage_per_item(
        _with_last_stage(screen, max_cell_lines), screen.roles
    )
    stage = column("stage")

    def total(measure: str, in_stage: Column) -> Column:
        weight = F.col("count") if measure == N_ROWS else F.lit(1)
        return F.coalesce(
            F.sum(F.when((F.col("measure") == measure) & in_stage, weight)), F.lit(0)
        )

    report = [
        F.struct(
            F.lit(number).alias("stage_no"),
            F.lit(name).alias("stage"),
            total(N_ROWS, stage >= number).alias(N_ROWS),
            total(N_ROWS, stage == number - 1).alias("n_dropped"),
            *(
                total(m, stage >= number).alias(m)
                for m in ("n_drugs", "n_cell_lines", "n_pairs")
            ),
        )
        for number, name in enumerate(STAGES, start=1)
    ]
    return last_stages.agg(F.array(*report).alias("report")).select(F.inline("report"))
