"""The three inputs of every job: experiments, drug features and cell-line features."""

from __future__ import annotations

import threading
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold.functions.columns import nan_as_null, require_columns, select_named
from pairfold.functions.hashing import content_digest
from pairfold.functions.packing import Packing
from pairfold.functions.sizes import FIELD_BYTES
from pairfold.roles import CELL_LINE, DRUG, DRUG_A, DRUG_B, ENTITY, GENE, Roles
from pairfold.runtime.parallel import run_in_parallel
from pairfold.runtime.session import get_broadcast_threshold
from pairfold.runtime.workspace import SizedFrame, materialize, measure

DRUG_KEY = "smiles"
CELL_LINE_KEY = "name"

_WIDE_TABLE_THRESHOLD = 200
_WIDE_ROWS_PER_TASK = 100_000


class FeatureTable:
    """A table with one row per entity: a `key` column and any number of scalar feature columns.

    Identical rows are deduplicated, and rows with a missing key are ignored.
    """

    def __init__(self, frame: DataFrame, key: str):
        require_columns(frame.columns, [key], "the feature table")
        self.frame = frame
        self.key = key
        self.key_type = frame.schema[key].dataType
        self.packing = Packing([field for field in frame.schema if field.name != key])
        self._keys: SizedFrame | None = None
        self._keys_lock = threading.Lock()
        self._entities: SizedFrame | None = None

    @property
    def names(self) -> list[str]:
        """The feature column names, in schema order."""
        return self.packing.names

    def packed_rows(self) -> DataFrame:
        """Return `entity_id` and packed features for all rows, keeping duplicates and null keys."""
        key = nan_as_null(self.frame, self.key).alias(ENTITY)
        return self.frame.select(key, *self.packing.pack())

    def keys(self) -> SizedFrame:
        """Return the IDs as `entity_id`, reading only the key column.

        IDs are deduplicated only if they exceed the broadcast threshold.
        """
        with self._keys_lock:
            if self._keys is None:
                ids_df = self.frame.select(
                    nan_as_null(self.frame, self.key).alias(ENTITY)
                ).dropna()
                sized_ids = measure(ids_df)
                self._keys = (
                    sized_ids
                    if sized_ids.fits_broadcast()
                    else materialize(ids_df.distinct())
                )
        return self._keys

    def entities(self) -> SizedFrame:
        """Return one materialized row of packed features per ID. Raise if an ID's rows conflict."""
        if self._entities is None:
            deduplicated = self._unique_rows()
            self._entities = replace(
                deduplicated, frame=deduplicated.frame.drop("conflict")
            )
        return self._entities

    def _compared(self, df: DataFrame) -> DataFrame:
        """Deduplicate by ID, setting `conflict` for IDs whose rows have different features."""
        features = F.struct(*self.packing.blocks)
        has_conflict = F.min(features) != F.max(features)
        return (
            df.groupBy(ENTITY)
            .agg(F.min(features).alias("features"), has_conflict.alias("conflict"))
            .select(ENTITY, "features.*", "conflict")
        )

    def _compared_where_repeated(self, df: DataFrame) -> DataFrame:
        """Like `_compared`, but shuffle only the keys and the rows with duplicate keys."""
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        if (
            len(self.names) > _WIDE_TABLE_THRESHOLD
            and self.keys().n_rows < _WIDE_ROWS_PER_TASK * n_cores
        ):
            # Wide rows compress so well that Spark creates too few partitions for the workload.
            df = df.repartition(n_cores, ENTITY)
        packed_df = materialize(df).frame
        duplicate_keys = materialize(
            packed_df.groupBy(ENTITY).count().where("count > 1").select(ENTITY)
        )
        if not duplicate_keys.fits_broadcast():
            return self._compared(packed_df)
        unique_df = packed_df.join(duplicate_keys.for_join(), ENTITY, "left_anti")
        duplicates_df = packed_df.join(duplicate_keys.for_join(), ENTITY, "left_semi")
        return unique_df.withColumn("conflict", F.lit(False)).union(
            self._compared(duplicates_df)
        )

    def _unique_rows(self) -> SizedFrame:
        packed_df = self.packed_rows().dropna(subset=ENTITY)
        n_bytes = self.keys().n_rows * len(self.names) * FIELD_BYTES
        is_small = n_bytes <= get_broadcast_threshold(packed_df.sparkSession)
        deduplicated_df = (
            self._compared(packed_df)
            if is_small
            else self._compared_where_repeated(packed_df)
        )
        materialized = materialize(
            deduplicated_df,
            digest=content_digest(deduplicated_df),
            n_conflicts=F.count_if("conflict"),
            example=F.expr(f"min(if(conflict, string({ENTITY}), null))"),
        )
        if materialized.metrics["n_conflicts"]:
            raise ValueError(
                f"{materialized.metrics['n_conflicts']} value(s) of {self.key!r} have conflicting "
                f"feature rows, for example {materialized.metrics['example']!r}"
            )
        return materialized

    def features_of(self, ids_df: DataFrame) -> DataFrame:
        """Join the packed features to a DataFrame with only a few rows per `entity_id`.

        Unknown IDs are dropped. The narrow ID side is broadcast when it fits, to avoid shuffling
        the wide feature rows.
        """
        return self.entities().frame.join(materialize(ids_df).for_join(), ENTITY)

    def digest(self) -> str:
        """Return a short content hash that changes when any entity's features change."""
        return self.entities().metrics["digest"]


@dataclass(frozen=True)
class Dimension:
    """A feature table with its entity type and the roles in which it is used."""

    kind: str
    table: FeatureTable
    roles: tuple[str, ...]


@dataclass(frozen=True)
class Screen:
    """Experiments that each test two drugs on a cell line, with the features of those entities.

    `row_key` optionally names a unique, non-null column. Without it, rows are identified by
    their content, which requires a shuffle wherever randomness is needed.
    """

    combinations: DataFrame
    drugs: FeatureTable
    cell_lines: FeatureTable
    roles: Roles = Roles()
    row_key: str | None = None

    def __post_init__(self) -> None:
        required_cols = [*self.roles.ids, *filter(None, [self.row_key])]
        require_columns(
            self.combinations.columns, required_cols, "the experiment table"
        )
        for dimension in self.dimensions:
            for name in self.id_columns(dimension):
                id_type = self.combinations.schema[name].dataType
                table = dimension.table
                if id_type != table.key_type:
                    raise ValueError(
                        f"{name!r} has type {id_type.simpleString()}, but the feature key "
                        f"{table.key!r} has type {table.key_type.simpleString()}"
                    )

    @property
    def spark(self) -> SparkSession:
        return self.combinations.sparkSession

    @property
    def dimensions(self) -> tuple[Dimension, Dimension]:
        return (
            Dimension(DRUG, self.drugs, (DRUG_A, DRUG_B)),
            Dimension(CELL_LINE, self.cell_lines, (GENE,)),
        )

    def id_columns(self, dimension: Dimension) -> list[str]:
        """Return the experiment table's foreign key columns for a dimension."""
        return [self.roles.id_column(role) for role in dimension.roles]

    def table_for(self, role: str) -> FeatureTable:
        """Return the feature table for a role."""
        return self.cell_lines if role == GENE else self.drugs

    def require_response(self) -> None:
        """Raise if the response column, which only some jobs need, is missing."""
        require_columns(
            self.combinations.columns, [self.roles.response], "the experiment table"
        )

    def keys(self) -> list[SizedFrame]:
        """Return the IDs in the drug and cell-line feature tables."""
        return run_in_parallel(self.spark, self.drugs.keys, self.cell_lines.keys)

    def with_rows(self, combinations: DataFrame) -> Screen:
        """Return a copy with the given experiments and the same feature tables and roles."""
        row_key = self.row_key if self.row_key in combinations.columns else None
        return replace(self, combinations=combinations, row_key=row_key)

    def narrowed(self, *extra_cols: str) -> Screen:
        """Return a copy with the experiments projected to `extra_cols` and the three ID columns."""
        return self.with_rows(
            select_named(self.combinations, [*extra_cols, *self.roles.ids])
        )
