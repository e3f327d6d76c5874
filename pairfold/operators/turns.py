"""Greedy fold balancing, computed from group counts instead of individual groups.

Groups are assigned, largest first, to the fold with the fewest rows so far. For groups of equal
size this reduces to round-robin over the least-loaded folds, so even a billion such groups can
be assigned arithmetically. With n rows there are at most sqrt(2n) distinct group sizes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa

ROTATION_FIELDS = [
    pa.field("first_place", pa.int64()),
    pa.field("end_place", pa.int64()),
    pa.field("rotation", pa.list_(pa.int32())),
]


def assign_round_robin(
    loads: list[int], size: int, n_groups: int
) -> Iterator[tuple[int, list[int]]]:
    """Assign `n_groups` groups of `size` rows to folds, updating `loads` in place.

    Yields (count, rotation): the next `count` groups cycle through the 1-based folds in `rotation`.
    """
    while n_groups:
        load_levels = sorted({load // size for load in loads})
        least_loaded = [
            fold for fold, load in enumerate(loads) if load // size == load_levels[0]
        ]
        least_loaded.sort(key=loads.__getitem__)
        count = n_groups
        if len(load_levels) > 1:
            count = min(count, (load_levels[1] - load_levels[0]) * len(least_loaded))
        n_rounds, remainder = divmod(count, len(least_loaded))
        for i, fold in enumerate(least_loaded):
            loads[fold] += size * (n_rounds + (i < remainder))
        yield count, [fold + 1 for fold in least_loaded[:count]]
        n_groups -= count


def plan_fold_rotations(
    runs: pa.Table, start_loads: Sequence[int], min_groups: int
) -> pa.Table:
    """Expand each run to one row per fold rotation, adding the ROTATION_FIELDS columns.

    A run is `n_groups` groups of `n_rows` rows each, at consecutive positions from `run_start`.
    The result is empty if there are fewer than `min_groups` groups in total.
    """
    runs = runs.sort_by("run_start")
    run_data = runs.select(["run_start", "n_rows", "n_groups"]).to_pydict()
    loads = list(start_loads)
    run_indices = []
    assignments = []
    if sum(run_data["n_groups"]) >= min_groups:
        for run_index, (position, size, n_groups) in enumerate(zip(*run_data.values())):
            for count, rotation in assign_round_robin(loads, size, n_groups):
                run_indices.append(run_index)
                assignments.append((position, position + count, rotation))
                position += count
    plan = runs.take(pa.array(run_indices, pa.int64()))
    for i, field in enumerate(ROTATION_FIELDS):
        plan = plan.append_column(
            field, pa.array([assignment[i] for assignment in assignments], field.type)
        )
    return plan.drop_columns(["run_start", "n_groups"])
