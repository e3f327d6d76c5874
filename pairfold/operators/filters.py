"""Filters for usable experiments: two distinct drugs and a cell line, all with features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairfold.functions.columns import column, columns, nan_as_null, require_free_names
from pairfold.functions.pairs import is_self_pair
from pairfold.operators.lookup import Lookup, anti_join, apply_lookups
from pairfold.roles import ENTITY, Roles
from pairfold.runtime.workspace import SizedFrame, materialize
from pairfold.screen import Screen

KNOWN_A = "__known_a"
KNOWN_B = "__known_b"
KNOWN_CELL_LINE = "__known_cell_line"

STATUS = "status"
SELF_PAIR = "self_pair"
UNKNOWN_DRUG = "unknown_drug"
UNKNOWN_CELL_LINE = "unknown_cell_line"
VALID = "valid"


def drop_monotherapies(combinations: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Remove experiments that pair a drug with itself. Rows with a missing drug id are kept."""
    if not combinations.columns:
        return combinations
    return combinations.where(~is_self_pair(combinations, roles))


@dataclass(frozen=True)
class _IdFilter:
    """Checks whether the ids in one column have features.

    `ids` holds the known ids if `are_known` is true, and the unknown ids otherwise.
    """

    id_column: str
    ids: SizedFrame
    are_known: bool

    def filter(self) -> Lookup:
        how = "left_semi" if self.are_known else "left_anti"
        return Lookup(self.ids, {ENTITY: column(self.id_column)}, how)

    def marker(self, name: str) -> Lookup:
        flagged_ids = self.ids.derive(
            self.ids.frame.distinct().withColumn(name, F.lit(True))
        )
        return Lookup(flagged_ids, {ENTITY: column(self.id_column)}, "left")


def _build_id_filters(screen: Screen) -> list[_IdFilter]:
    """Build the id filters for drug A, drug B and the cell line.

    If a table has too many keys to broadcast, filter on the ids missing from it instead. There
    are usually few of them, and finding them shuffles only distinct ids instead of whole rows.
    """
    rows, id_filters = screen.combinations, []
    for dimension, ids in zip(screen.dimensions, screen.keys()):
        id_columns = screen.id_columns(dimension)
        are_known = ids.fits_broadcast()
        if not are_known:
            referenced_ids = rows.select(
                F.explode(F.array(*columns(id_columns))).alias(ENTITY)
            )
            ids = materialize(
                anti_join(ids.frame, materialize(referenced_ids.distinct()), ENTITY)
            )
        id_filters += [_IdFilter(name, ids, are_known) for name in id_columns]
    return id_filters


def filter_known_entities(screen: Screen) -> DataFrame:
    """Keep the experiments whose two drugs and cell line all have a feature row."""
    *drug_lookups, cell_line_lookup = (
        id_filter.filter() for id_filter in _build_id_filters(screen)
    )
    return apply_lookups(screen.combinations, cell_line_lookup, *drug_lookups)


def filter_usable_rows(screen: Screen, max_cell_lines: int | None = None) -> DataFrame:
    """Filter out self-pairs and experiments with unknown entities.

    `max_cell_lines` keeps only the top cell lines by usable row count; 0 means no limit.
    """
    check_cell_line_limit(max_cell_lines)
    *drug_lookups, cell_line_lookup = (
        id_filter.filter() for id_filter in _build_id_filters(screen)
    )
    pairs = drop_monotherapies(screen.combinations, screen.roles)
    usable_rows = apply_lookups(pairs, cell_line_lookup, *drug_lookups)
    if not max_cell_lines or max_cell_lines >= screen.cell_lines.keys().n_rows:
        return usable_rows
    name = screen.roles.cell_line
    top_ids = materialize(
        top_cell_lines(usable_rows, max_cell_lines, screen.roles).select(column(name))
    )
    return apply_lookups(
        pairs, Lookup(top_ids, {name: column(name)}, "left_semi"), *drug_lookups
    )


def prepare_screen_for_reuse(
    screen: Screen, max_cell_lines: int | None = None
) -> Screen:
    """Return the screen after `filter_usable_rows`, prepared for repeated reads.

    The rows are materialized unless the filter is a plain scan that keeps most rows, in which
    case recomputing it costs no more than reading a materialized copy.
    """
    usable_rows = filter_usable_rows(screen, max_cell_lines)
    is_plain_scan = not max_cell_lines and all(
        ids.fits_broadcast() for ids in screen.keys()
    )
    return screen.with_rows(
        usable_rows if is_plain_scan else materialize(usable_rows).frame
    )


def flag_known_entities(screen: Screen) -> DataFrame:
    """Add KNOWN_A, KNOWN_B and KNOWN_CELL_LINE flags indicating whether each id has features."""
    id_filters = dict(
        zip((KNOWN_A, KNOWN_B, KNOWN_CELL_LINE), _build_id_filters(screen))
    )
    flagged = apply_lookups(
        screen.combinations,
        *(id_filter.marker(flag) for flag, id_filter in id_filters.items()),
    )
    return flagged.withColumns(
        {
            flag: column(flag).isNotNull() == id_filter.are_known
            for flag, id_filter in id_filters.items()
        }
    )


def classify_rows(screen: Screen) -> DataFrame:
    """Add a `status` column with each row's first failed check, or `valid` if all pass."""
    require_free_names(screen.combinations, STATUS)
    flagged = flag_known_entities(screen)
    status = (
        F.when(is_self_pair(flagged, screen.roles), SELF_PAIR)
        .when(~(F.col(KNOWN_A) & F.col(KNOWN_B)), UNKNOWN_DRUG)
        .when(~F.col(KNOWN_CELL_LINE), UNKNOWN_CELL_LINE)
        .otherwise(VALID)
    )
    return flagged.withColumn(STATUS, status).drop(KNOWN_A, KNOWN_B, KNOWN_CELL_LINE)


def check_cell_line_limit(limit: int | None) -> None:
    if limit is not None and limit < 0:
        raise ValueError(f"the cell-line limit must not be negative, got {limit}")


def cell_line_frequencies(combinations: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Count the rows per cell line as `freq`, skipping missing ids."""
    ids = combinations.select(nan_as_null(combinations, roles.cell_line))
    cell_line = column(roles.cell_line)
    return (
        ids.where(cell_line.isNotNull())
        .groupBy(cell_line)
        .agg(F.count("*").alias("freq"))
    )


def frequency_order(roles: Roles) -> list[Column]:
    """Return sort columns for descending frequency, breaking ties by ascending id."""
    return [F.desc("freq"), column(roles.cell_line)]


def rank_frequencies(
    frequencies: DataFrame, limit: int, roles: Roles = Roles()
) -> DataFrame:
    """Return the top `limit` cell lines by frequency, with their 1-based rank in `place`."""
    check_cell_line_limit(limit)
    order = frequency_order(roles)
    rank = F.row_number().over(Window.orderBy(*order)).alias("place")
    return frequencies.orderBy(*order).limit(limit).select(rank, "*")


def top_cell_lines(
    combinations: DataFrame, limit: int, roles: Roles = Roles()
) -> DataFrame:
    """Return the `limit` most frequent cell lines, with `place` and `freq`."""
    return rank_frequencies(cell_line_frequencies(combinations, roles), limit, roles)
