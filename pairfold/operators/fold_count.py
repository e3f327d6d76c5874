"""Validation of the number of folds."""

from __future__ import annotations


def check_fold_count(
    n_folds: int, n_units: int | None = None, unit: str = "rows"
) -> None:
    """Raise ValueError if `n_folds` is less than 2 or exceeds `n_units`, when given."""
    if n_folds < 2:
        raise ValueError(f"at least 2 folds are needed, got {n_folds}")
    if n_units is not None and n_folds > n_units:
        raise ValueError(f"cannot make {n_folds} folds from {n_units} {unit}")
