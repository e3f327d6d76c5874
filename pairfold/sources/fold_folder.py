"""The output directory of a preparation run.

    _manifests/0000000001.json
    folds-<id>/features/fold=1/part-00000-...    drug_a_*, drug_b_*, gene_*, response
    folds-<id>/meta/fold=1/part-00000-...        every input column

Within a fold, feature and metadata files with the same part number are row-aligned. The latest
manifest maps each fold to its `folds-<id>` directory and records whether the run is complete.
An incomplete manifest embeds the previously published one, which readers continue to use.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pairfold.functions.columns import quoted, select_named, without_nan
from pairfold.operators.layout import FoldLayout
from pairfold.operators.lookup import Lookup
from pairfold.operators.matrix import FeatureMatrix
from pairfold.roles import FOLD, N_ROWS
from pairfold.runtime.parallel import run_in_parallel
from pairfold.runtime.storage import StoragePath, is_pyarrow_accessible
from pairfold.sources.file_pairs import SUFFIXES, read_paired_records
from pairfold.sources.fold_csv import (
    GZIP_OPTIONS,
    ZSTANDARD_OPTIONS,
    fold_csv_writer,
    can_write_unquoted,
    parse_record,
    read_fold_csv,
    record_writer,
)
from pairfold.sources.manifest import MANIFEST_FOLDER, Manifest, read_latest_manifest

CSV = "csv"
PARQUET = "parquet"
FEATURES = "features"
META = "meta"

MAX_PLAIN_VALUES = 50_000_000

_GZIP_WINDOW_BYTES = 32 << 10
_PART_NUMBER_PATTERN = r"^part-([0-9]+)"
_PART_COL = "part"
_LINE_COL = "line"


class UnfinishedOutput(RuntimeError):
    """Raised when the directory does not contain a complete set of folds."""


class FoldWriter:
    """Writes row-aligned feature and metadata files for all or a subset of the folds.

    The matrix repeats each entity's features in every row, so its text form is many times larger
    than the inputs. Unless `compression` is set, CSV output with more than MAX_PLAIN_VALUES values
    is compressed automatically: with gzip if all entity features fit in its sliding window, so
    repeats can be matched, and otherwise with Zstandard, which has a much larger window.
    """

    def __init__(
        self,
        matrix: FeatureMatrix,
        meta_columns: Sequence[str],
        file_format: str = CSV,
        compression: str | None = None,
    ):
        self._matrix = matrix
        self._file_format = file_format
        input_schema = matrix.screen.combinations.schema
        response_col = matrix.screen.roles.response
        self.schemas = {
            FEATURES: StructType(
                [*matrix.fields, input_schema[response_col]]
            ).toNullable(),
            META: StructType(
                [input_schema[name] for name in meta_columns]
            ).toNullable(),
        }
        self._from_text = file_format == CSV and can_write_unquoted(
            self.schemas[FEATURES]
        )
        self._lookups: list[Lookup] | None = None
        # Force one file per task and fold regardless of session config, so part numbers match.
        self._options: dict[str, object] = {"maxRecordsPerFile": 0}
        if compression:
            self._options["compression"] = compression

    def write(self, layout: FoldLayout, output_dir: StoragePath) -> None:
        """Write `features` and `meta` for the folds in `layout` to a new directory."""
        n_feature_rows, n_meta_rows = run_in_parallel(
            output_dir.spark,
            lambda: self._write_features(layout, output_dir / FEATURES),
            lambda: self._write_meta(layout, output_dir / META),
        )
        if n_feature_rows != n_meta_rows:
            raise ValueError(
                f"only {n_feature_rows} of {n_meta_rows} rows have features; "
                "a fold rule must not change ids, and the inputs must not change while being read"
            )

    def _options_for(self, layout: FoldLayout) -> dict[str, object]:
        n_values = layout.n_rows * sum(map(len, self.schemas.values()))
        is_large_csv = self._file_format == CSV and n_values > MAX_PLAIN_VALUES
        if not is_large_csv or "compression" in self._options:
            return self._options
        n_bytes = sum(
            dim.table.entities().n_bytes for dim in self._matrix.screen.dimensions
        )
        codec_options = (
            GZIP_OPTIONS if n_bytes <= _GZIP_WINDOW_BYTES else ZSTANDARD_OPTIONS
        )
        return self._options | codec_options

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self._file_format == CSV:
            return fold_csv_writer(rows)
        return without_nan(rows).write.partitionBy(FOLD).format(PARQUET)

    def _save(
        self, writer: DataFrameWriter, layout: FoldLayout, target: StoragePath
    ) -> None:
        options = self._options_for(layout)
        writer.save(target.path, **options)
        if options.get("compression") == ZSTANDARD_OPTIONS["compression"]:
            # The codec writes .zstd, but Spark, pandas and PyArrow detect the format by .zst.
            for fold in layout.folds:
                (target / f"{FOLD}={fold}").replace_suffix(".zstd", ".zst")

    def _write_meta(self, layout: FoldLayout, target: StoragePath) -> int:
        observation = Observation()
        df = select_named(
            layout.in_file_order(observation), [*self.schemas[META].names, FOLD]
        )
        self._save(self._writer(df), layout, target)
        return observation.get[N_ROWS]

    def _write_features(self, layout: FoldLayout, target: StoragePath) -> int:
        matrix, observation = self._matrix, Observation()
        if self._lookups is None:
            self._lookups = (
                matrix.text_lookups() if self._from_text else matrix.column_lookups()
            )
        df = layout.joined_in_file_order(self._lookups, observation)
        if self._from_text:
            writer = record_writer(
                df, matrix.text_record(df), self.schemas[FEATURES].names
            )
        else:
            writer = self._writer(
                matrix.unpack(df, [FOLD], [matrix.screen.roles.response])
            )
        self._save(writer, layout, target)
        return observation.get[N_ROWS]


class FoldFolder:
    """Reads the latest complete set of folds. Reads raise `UnfinishedOutput` if there is none."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = StoragePath(spark, str(path))

    def manifest(self) -> Manifest | None:
        """Return the latest manifest, which includes the seed and schemas, or None."""
        return read_latest_manifest(self.location)

    def published(self) -> Manifest | None:
        """Return the latest complete manifest (the one readers use), or None."""
        manifest = self.manifest()
        return (
            manifest.get("published")
            if manifest and not manifest["finished"]
            else manifest
        )

    def is_finished(self) -> bool:
        """Return whether the latest run wrote all its folds."""
        return bool((self.manifest() or {}).get("finished"))

    def read_meta(self) -> DataFrame:
        """Read the experiment rows for all folds, including the `fold` column."""
        return self._read(META)

    def read_features(self) -> DataFrame:
        """Read the feature matrix for all folds, including the `fold` column."""
        return self._read(FEATURES)

    def read_matched(self) -> DataFrame:
        """Return `fold` and the `meta` and `features` structs, matched by row position.

        Where possible, one task reads each CSV file pair in lockstep. Other files use a join.
        """
        manifest = self._finished_manifest()
        pairs = self._csv_pairs(manifest)
        if not pairs:
            return self._matched_by_join()
        schemas = {
            name: StructType.fromJson(manifest["schemas"][name])
            for name in (META, FEATURES)
        }
        raw_df = read_paired_records(
            self.spark, pairs, {name: schemas[name].names for name in schemas}
        )
        parsed_cols = (
            parse_record(F.col(name), schemas[name]).alias(name) for name in schemas
        )
        return raw_df.select(FOLD, *parsed_cols)

    def _csv_pairs(self, manifest: Manifest) -> list[tuple[int, str, str]]:
        """List (fold, meta URI, feature URI), or [] unless all are CSV pairs tasks can open."""
        if not is_pyarrow_accessible(self.location):
            return []
        pairs = []
        for fold in manifest["folds"]:
            meta, features = (
                self._parts(manifest, dataset, fold) for dataset in (META, FEATURES)
            )
            is_csv = (
                file.name.endswith(SUFFIXES)
                for file in [*meta.values(), *features.values()]
            )
            if meta.keys() != features.keys() or not all(is_csv):
                return []
            pairs += [
                (fold, meta[part_no].uri, features[part_no].uri) for part_no in meta
            ]
        return pairs

    def _matched_by_join(self) -> DataFrame:
        meta_df, features_df = (
            self._read(name, numbered=True) for name in (META, FEATURES)
        )
        return meta_df.join(features_df, [FOLD, _PART_COL, _LINE_COL], "full").select(
            FOLD, META, FEATURES
        )

    def files(self, fold: int) -> list[tuple[str, str]]:
        """List a fold's (feature file, metadata file) pairs in row order, for non-Spark readers."""
        manifest = self._finished_manifest()
        part_files = (
            self._parts(manifest, dataset, fold).values()
            for dataset in (FEATURES, META)
        )
        return [
            (features.path, meta.path)
            for features, meta in zip(*part_files, strict=True)
        ]

    def _parts(
        self, manifest: Manifest, dataset: str, fold: int
    ) -> dict[int, StoragePath]:
        fold_dir = (
            self.location / manifest["written"][str(fold)] / dataset / f"{FOLD}={fold}"
        )
        matches = (
            (re.match(_PART_NUMBER_PATTERN, name), name) for name in fold_dir.names()
        )
        files_by_part = {
            int(match[1]): fold_dir / name for match, name in matches if match
        }
        return {part_no: files_by_part[part_no] for part_no in sorted(files_by_part)}

    def leftovers(self) -> list[StoragePath]:
        """List orphaned paths that belong to neither the published nor the in-progress folds."""
        referenced = {MANIFEST_FOLDER}
        for manifest in (self._finished_manifest(), self.manifest()):
            referenced.update(manifest["written"].values(), manifest["attachments"])
        return [
            self.location / name
            for name in self.location.names()
            if name not in referenced
        ]

    def _finished_manifest(self) -> Manifest:
        manifest = self.published()
        if not manifest:
            raise UnfinishedOutput(
                f"{self.location.path} holds no finished preparation"
            )
        return manifest

    def _read(self, dataset: str, numbered: bool = False) -> DataFrame:
        manifest = self._finished_manifest()
        file_schema = StructType.fromJson(manifest["schemas"][dataset])
        schema = StructType([*file_schema, StructField(FOLD, IntegerType())])

        def read_directory(dir_name: str) -> DataFrame:
            path = (self.location / dir_name / dataset).path
            if manifest["file_format"] == CSV:
                df = read_fold_csv(self.spark, path, schema)
                position = F.monotonically_increasing_id()
            else:
                df = self.spark.read.schema(schema).parquet(path)
                position = F.col("_metadata.row_index")
            if not numbered:
                return df
            part_no = F.regexp_extract(
                "_metadata.file_name", _PART_NUMBER_PATTERN, 1
            ).cast("int")
            record = F.expr(f"struct({', '.join(map(quoted, file_schema.names))})")
            return df.select(
                FOLD,
                part_no.alias(_PART_COL),
                position.alias(_LINE_COL),
                record.alias(dataset),
            )

        df = reduce(
            DataFrame.union,
            map(read_directory, sorted(set(manifest["written"].values()))),
        )
        if not numbered:
            return df
        file_window = Window.partitionBy(FOLD, _PART_COL).orderBy(_LINE_COL)
        return df.withColumn(_LINE_COL, F.row_number().over(file_window))
