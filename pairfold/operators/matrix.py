"""The feature matrix: drug A, drug B and cell-line features joined to each experiment.

Features are joined last, so that all filtering, splitting and mirroring runs on narrow rows.
Each output format (columns, a vector, CSV text) is encoded once per entity and passed through
the join as a single column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    ShortType,
    StructField,
)

from pairfold.functions.columns import (
    column,
    nan_as_null,
    nan_as_null_sql,
    quoted,
    select_named,
)
from pairfold.functions.hashing import id_code
from pairfold.functions.packing import Packing
from pairfold.operators.entities import distinct_ids, referenced_entities
from pairfold.operators.lookup import (
    PARTITION_ID,
    Lookup,
    colocate_rows,
    has_unique_codes,
    apply_lookups,
)
from pairfold.operators.mirroring import augment_reversed_pairs
from pairfold.operators.variability import Selection, select_varying_features
from pairfold.roles import DRUG_A, DRUG_B, ENTITY, MIRRORED, feature_name
from pairfold.runtime.parallel import run_in_parallel
from pairfold.runtime.workspace import SizedFrame, materialize
from pairfold.screen import Dimension, FeatureTable, Screen

# Maximum formatted width, including the separator, for types that differ much from a double.
_TEXT_WIDTHS = {ByteType: 5, ShortType: 7, IntegerType: 12, DecimalType: 42}
# Fingerprints are mostly zeros, so these placeholders replace zero runs until a record is written.
_ZERO_RUNS = {"\x02": "0," * 16, "\x03": "0," * 4, "\x04": "0,"}


def project_features(table: FeatureTable, names: Sequence[str]) -> FeatureTable:
    """Select the key and the named features, in table order."""
    required_names = {table.key, *names}
    selected_names = [name for name in table.frame.columns if name in required_names]
    return FeatureTable(select_named(table.frame, selected_names), table.key)


def prefix_features(table: FeatureTable, role: str) -> DataFrame:
    """Select the features under their role-prefixed matrix names, dropping the key."""
    return table.frame.selectExpr(
        *(
            f"{quoted(name)} AS {quoted(feature_name(role, name))}"
            for name in table.names
        )
    )


def _role_column_name(role: str) -> str:
    return f"__{role}"


def _with_id_column(lookup: Lookup, name: str) -> Lookup:
    """Return a lookup that joins on the id's hash code and adds the original id as `name`."""
    table, entity = lookup.table, F.col(ENTITY)
    rekeyed = table.frame.withColumn(name, entity).withColumn(ENTITY, id_code(entity))
    return Lookup(table.derive(rekeyed), lookup.on)


@dataclass(frozen=True)
class _FeatureEncoding:
    """A single-column feature encoding, with the maximum bytes added per value of each type."""

    build: Callable[[Packing, Sequence[str]], Column]
    value_bytes: Callable[[DataType], int]


def _encode_set_bits(packing: Packing, names: Sequence[str]) -> Column:
    positions = F.transform(
        packing.numbers(names), lambda bit, i: F.when(bit == 1, i + 1)
    )
    return F.array_compact(positions)


def _encode_text(packing: Packing, names: Sequence[str]) -> Column:
    string_values = packing.values(names, lambda value, _: value.cast("string"))
    text = F.array_join(string_values, ",", null_replacement="")
    for placeholder, zeros in _ZERO_RUNS.items():
        text = F.replace(text, F.lit(zeros), F.lit(placeholder))
    return text


def _expand_zero_runs(text: Column) -> Column:
    for placeholder, zeros in reversed(_ZERO_RUNS.items()):
        text = F.replace(text, F.lit(placeholder), F.lit(zeros))
    return text


_PACKED = _FeatureEncoding(lambda packing, _: F.struct(*packing.blocks), lambda _: 0)
_VECTOR = _FeatureEncoding(Packing.numbers, lambda _: 8)
_SET_BITS = _FeatureEncoding(_encode_set_bits, lambda _: 4)
_TEXT = _FeatureEncoding(
    _encode_text, lambda data_type: _TEXT_WIDTHS.get(type(data_type), 26)
)


@dataclass(frozen=True)
class FeatureMatrix:
    """The selected features of a screen, to be joined to its experiments or mirrored copies.

    Experiments with an unknown entity are dropped.
    """

    screen: Screen
    selection: Selection
    _in_use: dict[str, SizedFrame] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def of_varying_features(cls, screen: Screen) -> FeatureMatrix:
        """Build the matrix of all features that vary across the screen's experiments.

        A table too large to broadcast is joined to the referenced ids once, and the result is
        reused both to select and to attach features.
        """
        tables = run_in_parallel(
            screen.spark, *(dimension.table.entities for dimension in screen.dimensions)
        )
        flagged, referenced_by_kind = {}, {}
        for dimension, table in zip(screen.dimensions, tables):
            if not table.fits_broadcast():
                materialized = materialize(referenced_entities(screen, dimension))
                flagged[dimension.kind] = materialized.frame
                referenced_by_kind[dimension.kind] = materialized.select(
                    *table.frame.columns
                )
        return cls(screen, select_varying_features(screen, flagged), referenced_by_kind)

    @property
    def fields(self) -> list[StructField]:
        """The schema fields of the feature columns, ordered by role, then in table order."""
        return [
            StructField(
                feature_name(role, name),
                self.screen.table_for(role).packing.types[name],
            )
            for role, names in self.selection.items()
            for name in names
        ]

    def _lookups(self, encoding: _FeatureEncoding) -> list[Lookup]:
        """Build one lookup per role that adds its selected features in the given encoding."""

        def build_lookups(dimension: Dimension) -> list[Lookup]:
            get_table = cache(partial(self._prepared_table, dimension, encoding))
            return [
                Lookup(
                    get_table(tuple(self.selection[role])).named(
                        ENTITY, _role_column_name(role)
                    ),
                    {ENTITY: column(self.screen.roles.id_column(role))},
                )
                for role in dimension.roles
                if role in self.selection
            ]

        builders = [
            partial(build_lookups, dimension) for dimension in self.screen.dimensions
        ]
        return list(chain(*run_in_parallel(self.screen.spark, *builders)))

    def _prepared_table(
        self, dimension: Dimension, encoding: _FeatureEncoding, names: Sequence[str]
    ) -> SizedFrame:
        """Encode all entities if the result can be broadcast, otherwise only referenced ones."""
        table = dimension.table
        n_bytes = sum(encoding.value_bytes(table.packing.types[name]) for name in names)

        def encode_features(entities: SizedFrame) -> SizedFrame:
            encoded_column = encoding.build(table.packing, names).alias("part")
            return entities.derive(
                entities.frame.select(ENTITY, encoded_column), n_bytes
            )

        full_table = encode_features(table.entities())
        if full_table.fits_broadcast():
            return full_table
        if dimension.kind not in self._in_use:
            referenced_ids = distinct_ids(
                self.screen.combinations, self.screen.id_columns(dimension)
            )
            self._in_use[dimension.kind] = materialize(
                table.features_of(referenced_ids)
            )
        referenced = self._in_use[dimension.kind]
        encoded = encode_features(referenced)
        # The size estimate is conservative, so materialize a borderline table to measure it.
        is_borderline = referenced.fits_broadcast() and not encoded.fits_broadcast()
        return materialize(encoded.frame) if is_borderline else encoded

    def column_lookups(self) -> list[Lookup]:
        """Return the lookups required by `unpack`."""
        return self._lookups(_PACKED)

    def unpack(
        self, joined: DataFrame, first: Sequence[str], last: Sequence[str]
    ) -> DataFrame:
        """Select `first`, each feature in its original type, then `last` with NaN as null."""
        features = [
            f"{self.screen.table_for(role).packing.unpack_sql(_role_column_name(role), name)}"
            f" AS {quoted(feature_name(role, name))}"
            for role, names in self.selection.items()
            for name in names
        ]
        trailing = [
            f"{nan_as_null_sql(joined.schema[name])} AS {quoted(name)}" for name in last
        ]
        return joined.selectExpr(*map(quoted, first), *features, *trailing)

    def attach_columns(self, rows: DataFrame, last: Sequence[str] = ()) -> DataFrame:
        """Add one named column per feature, before the columns in `last`."""
        first = [name for name in rows.columns if name not in last]
        return self.unpack(apply_lookups(rows, *self.column_lookups()), first, last)

    def vector_lookups(self) -> list[Lookup]:
        """Return the lookups required by `with_vector`."""
        return self._lookups(_VECTOR)

    def with_vector(self, joined: DataFrame) -> DataFrame:
        """Add a `features` column with all selected features as one array of doubles."""
        role_columns = [_role_column_name(role) for role in self.selection]
        return joined.withColumn("features", F.concat(*role_columns)).drop(
            *role_columns
        )

    def attach_vector(self, rows: DataFrame) -> DataFrame:
        """Join the features to arbitrary rows and add them as a `features` array."""
        return self.with_vector(apply_lookups(rows, *self.vector_lookups()))

    def attach_vector_by_pair(
        self, usable_rows: DataFrame, mirrored: bool = False
    ) -> DataFrame:
        """Add `features` like `attach_vector`, assuming all three roles and no unknown ids.

        Unless the vectors can be broadcast, `colocate_rows` partitions the rows by their drugs.
        Drug ids are replaced by hash codes for the shuffle and restored by the vector join. If the
        rows are `mirrored`, as by `augment_reversed_pairs`, only the originals are shuffled.
        """
        lookups = self.vector_lookups()
        if all(lookup.table.fits_broadcast() for lookup in lookups):
            return self.with_vector(apply_lookups(usable_rows, *lookups))
        id_aliases = {
            self.screen.roles.id_column(role): f"__id_of_{role}"
            for role in (DRUG_A, DRUG_B)
        }
        ids = [column(name) for name in id_aliases]

        def colocate_by_pair(rows: DataFrame) -> DataFrame:
            if not mirrored:
                return colocate_rows(rows, ids)
            originals = colocate_rows(
                rows.where(~F.col(MIRRORED)).drop(MIRRORED), ids, n_copies=2
            )
            augmented = augment_reversed_pairs(originals, self.screen.roles)
            return select_named(augmented, [*rows.columns, PARTITION_ID])

        if not has_unique_codes(self.screen.drugs.entities().frame, ENTITY):
            return self.with_vector(
                apply_lookups(colocate_by_pair(usable_rows), *lookups).drop(
                    PARTITION_ID
                )
            )
        *drug_lookups, cell_line_lookup = lookups
        encoded_rows = colocate_by_pair(
            usable_rows.withColumns(dict(zip(id_aliases, map(id_code, ids))))
        )
        joined = apply_lookups(
            encoded_rows,
            *map(_with_id_column, drug_lookups, id_aliases.values()),
            cell_line_lookup,
        )
        decoded_rows = joined.withColumns(
            {name: F.col(alias) for name, alias in id_aliases.items()}
        )
        return self.with_vector(decoded_rows.drop(PARTITION_ID, *id_aliases.values()))

    def attach_set_bits(self, rows: DataFrame) -> DataFrame:
        """Add `<role>_set` per role: the 1-based positions of its selected features that are 1."""
        joined = apply_lookups(rows, *self._lookups(_SET_BITS))
        return joined.withColumnsRenamed(
            {_role_column_name(role): f"{role}_set" for role in self.selection}
        )

    def text_lookups(self) -> list[Lookup]:
        """Return the lookups for `text_record`. Numbers are formatted per entity, not per row."""
        return self._lookups(_TEXT)

    def text_record(self, joined: DataFrame) -> Column:
        """Format a row's numeric features and response as CSV, leaving missing values empty."""
        feature_strings = [
            _expand_zero_runs(F.col(_role_column_name(role)))
            for role, names in self.selection.items()
            if names
        ]
        response = nan_as_null(joined, self.screen.roles.response).cast("string")
        return F.concat_ws(",", *feature_strings, F.coalesce(response, F.lit("")))
