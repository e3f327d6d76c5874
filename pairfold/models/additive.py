"""Additive model with one main effect per drug and per cell line, and no pair interactions.

There is one unknown per entity, so the unknowns stay in a table and are never collected to the
driver. The normal equations are solved with the Chronopoulos and Gear (1989) variant of diagonally
preconditioned conjugate gradients, which needs one matrix-vector product per iteration. The matrix
is an edge table linking entities that co-occur in a row. It is salted and partitioned once, so only
the vector is redistributed. If the cell line values can be broadcast, each edge between a drug and
a cell line is stored only on the drug side and used in both directions, so that its contributions
are partially aggregated before the shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairfold.functions.columns import column, columns, finite
from pairfold.functions.sizes import FIELD_BYTES, ROW_BYTES
from pairfold.operators.lookup import Lookup, apply_lookups
from pairfold.roles import CELL_LINE, DRUG, ENTITY, N_ROWS, Roles
from pairfold.runtime.session import get_shuffle_partitions
from pairfold.runtime.workspace import SizedFrame, materialize, materialize_as_table

_KINDS = (DRUG, DRUG, CELL_LINE)
_ENTITY_COLUMNS = ("drug_a", "drug_b", "cell_line")
_NODE_FILTERS = {DRUG: "node >= 0", CELL_LINE: "node < 0"}
_EDGE_KEY = ["node", "salt"]
_SCALED_RESIDUAL = "residual / diagonal"


@dataclass(frozen=True)
class _Edges:
    """Cached edge table. If `one_way` is set, no edge has a cell line as its source."""

    frame: DataFrame
    one_way: bool


def fit_additive_effects(
    df: DataFrame,
    roles: Roles = Roles(),
    penalty: float = 10.0,
    tolerance: float = 0.1,
    max_steps: int = 1_000,
) -> DataFrame:
    """Fit the additive model and return `kind`, `entity_id`, `n_rows` and `effect` per entity.

    Only rows with a finite response are used. Each is modelled as the global mean plus the effects
    of its three entities. The effects minimise the squared error plus an L2 term weighted by
    `penalty`, and each is guaranteed to be within `tolerance` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, got {penalty}")
    id_columns = [
        col.cast("string").alias(name)
        for col, name in zip(columns(roles.ids), _ENTITY_COLUMNS)
    ]
    labelled_df = df.select(
        *id_columns, finite(column(roles.response)).alias("y")
    ).dropna(subset="y")
    observations = materialize(labelled_df, mean=F.avg("y"))
    entities = _index_entities(observations)
    initial_state_df = entities.frame.select(
        "node",
        "n_salts",
        (F.col(N_ROWS) + F.lit(float(penalty))).alias("diagonal"),
        F.col("excess").alias("residual"),
        *(
            F.lit(0.0).alias(name)
            for name in ("effect", "direction", "direction_image")
        ),
    )
    edges = _build_partitioned_edges(observations.frame, entities)
    try:
        # No eigenvalue is below the penalty, so the residual bounds the error of every effect.
        state = _solve(
            entities.derive(initial_state_df), edges, tolerance * penalty, max_steps
        )
    finally:
        edges.frame.unpersist()
    effects_df = entities.frame.join(state.select("node", "effect").for_join(), "node")
    return effects_df.select("kind", ENTITY, N_ROWS, "effect")


def _solve(
    initial_state: SizedFrame, edges: _Edges, max_residual: float, max_steps: int
) -> SizedFrame:
    state = _apply_system_matrix(initial_state, edges)
    alpha = previous_gamma = None
    for _ in range(max_steps):
        if math.sqrt(state.metrics["squared_residual"] or 0.0) <= max_residual:
            return state
        gamma = state.metrics["fit"]
        curvature = state.metrics["curvature"]
        beta = gamma / previous_gamma if previous_gamma else 0.0
        alpha = gamma / (curvature - beta * gamma / alpha if alpha else curvature)
        state = _apply_system_matrix(
            state.derive(_update_solver_state(state.frame, alpha, beta)), edges
        )
        previous_gamma = gamma
    raise RuntimeError(f"the effects did not converge within {max_steps} steps")


def _index_entities(observations: SizedFrame) -> SizedFrame:
    """Assign each entity a compact `node` id and compute its row count and `excess`.

    `excess` is the sum of the entity's mean-centred responses. `n_salts` is the number of tasks
    to spread its edges across.
    """
    entity_structs = [
        F.struct(F.lit(kind).alias("kind"), F.col(col_name).alias(ENTITY))
        for kind, col_name in zip(_KINDS, _ENTITY_COLUMNS)
    ]
    unique_id = F.monotonically_increasing_id()
    mean = observations.metrics["mean"] or 0.0
    rows_per_salt = max(
        observations.n_rows / get_shuffle_partitions(observations.frame.sparkSession),
        1.0,
    )
    return materialize(
        observations.frame.select(F.inline(F.array(*entity_structs)), "y")
        .groupBy("kind", ENTITY)
        .agg(F.count("*").alias(N_ROWS), F.sum(F.col("y") - mean).alias("excess"))
        .withColumn(
            "node", F.when(F.col("kind") == DRUG, unique_id).otherwise(-1 - unique_id)
        )
        .withColumn("n_salts", F.ceil(F.col(N_ROWS) / rows_per_salt))
    )


def _build_partitioned_edges(df: DataFrame, entities: SizedFrame) -> _Edges:
    """Build the edge table, with a co-occurrence `count` and a `salt` per `node` and `neighbour`.

    The edges are materialized, then cached with the partitioning and sort order that each
    iteration's join requires.
    """
    node_index = entities.select(ENTITY, "node", "n_salts")
    lookups = [
        Lookup(
            node_index.where(_NODE_FILTERS[kind]).named(
                ENTITY, f"{col_name}_node", f"{col_name}_salts"
            ),
            {ENTITY: column(col_name)},
        )
        for kind, col_name in zip(_KINDS, _ENTITY_COLUMNS)
    ]
    one_way = lookups[-1].table.fits_broadcast()
    edge_exprs = [
        f"named_struct('node', {src}_node, 'neighbour', {dst}_node,"
        f" 'salt', pmod(xxhash64({dst}_node), {src}_salts))"
        for src, dst in permutations(_ENTITY_COLUMNS, 2)
        if not (one_way and src == "cell_line")
    ]
    raw_edges_df = apply_lookups(df, *lookups).selectExpr(
        f"inline(array({', '.join(edge_exprs)}))"
    )
    edge_counts_df = materialize_as_table(
        raw_edges_df.groupBy(*raw_edges_df.columns).count()
    ).frame
    n_partitions = get_shuffle_partitions(df.sparkSession)
    edges_df = (
        edge_counts_df.repartition(n_partitions, *_EDGE_KEY)
        .sortWithinPartitions(*_EDGE_KEY)
        .persist()
    )
    # The planner only uses a cache's partitioning and ordering once the cache is materialized.
    edges_df.count()
    return _Edges(edges_df, one_way)


def _compute_edge_contributions(state: SizedFrame, edges: _Edges) -> DataFrame:
    """Compute each edge's contribution to `image`, the matrix-vector product, at its destination.

    An edge with no stored reverse edge also contributes to its source node.
    """
    salted_df = state.frame.selectExpr(
        "node",
        "explode(sequence(0L, n_salts - 1)) AS salt",
        f"{_SCALED_RESIDUAL} AS value",
    )
    n_replicas = len(_ENTITY_COLUMNS) * get_shuffle_partitions(salted_df.sparkSession)
    n_bytes = (state.n_rows + n_replicas) * (
        ROW_BYTES + FIELD_BYTES * len(salted_df.columns)
    )
    values_df = SizedFrame(salted_df, state.n_rows + n_replicas, n_bytes).for_join()
    contribution = "count * value AS image"
    outgoing_df = edges.frame.join(values_df, _EDGE_KEY).selectExpr(
        "neighbour AS node", contribution
    )
    if not edges.one_way:
        return outgoing_df
    cell_lines_df = state.frame.where(_NODE_FILTERS[CELL_LINE])
    cell_line_values_df = F.broadcast(
        cell_lines_df.selectExpr("node AS neighbour", f"{_SCALED_RESIDUAL} AS value")
    )
    return outgoing_df.union(
        edges.frame.join(cell_line_values_df, "neighbour").selectExpr(
            "node", contribution
        )
    )


def _apply_system_matrix(state: SizedFrame, edges: _Edges) -> SizedFrame:
    """Materialize the state with `image`, the system matrix times the scaled residual."""
    # The diagonal term equals the residual. Keeping the state columns on these rows avoids a join.
    diagonal_df = state.frame.selectExpr("*", "residual AS image")
    contributions_df = diagonal_df.unionByName(
        _compute_edge_contributions(state, edges), allowMissingColumns=True
    )
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in diagonal_df.columns[1:]]
    return materialize_as_table(
        contributions_df.groupBy("node").agg(*sum_exprs),
        fit=F.expr(f"sum(residual * {_SCALED_RESIDUAL})"),
        curvature=F.expr(f"sum(image * {_SCALED_RESIDUAL})"),
        squared_residual=F.expr("sum(residual * residual)"),
    )


def _update_solver_state(state_df: DataFrame, alpha: float, beta: float) -> DataFrame:
    """Apply one conjugate gradient update.

    `alpha` is the step size and `beta` is the weight of the previous search direction.
    """
    direction = f"({_SCALED_RESIDUAL} + {beta:.17e} * direction)"
    direction_image = f"(image + {beta:.17e} * direction_image)"
    return state_df.selectExpr(
        "node",
        "n_salts",
        "diagonal",
        f"residual - {alpha:.17e} * {direction_image} AS residual",
        f"effect + {alpha:.17e} * {direction} AS effect",
        f"{direction} AS direction",
        f"{direction_image} AS direction_image",
    )
