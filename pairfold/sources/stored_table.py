"""A Parquet table that supports atomic, idempotent appends and upserts.

The table consists of the writes listed in its latest manifest: `base` writes, and `deltas` whose
upserted rows override the base on read. Only one writer at a time is supported.

For a keyed table, the manifest also stores each write's min and max key. Key lookups use these
ranges for data skipping, opening only candidate writes no matter how many a stream has appended.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from pairfold.functions.columns import column, columns, literal_array, select_named
from pairfold.operators.lookup import anti_join, semi_join
from pairfold.runtime.storage import StoragePath
from pairfold.runtime.workspace import SizedFrame, materialize
from pairfold.sources.manifest import Manifest, commit_manifest, read_latest_manifest

# Maps each write ID to its row count.
Writes = dict[str, int]

_WRITE_ID_COL = "write_id"
# Compaction thresholds: deltas are merged when they exceed this count, and compacted into the base
# when they exceed this fraction of its rows.
_MAX_DELTAS = 32
_MAX_DELTA_FRACTION = 0.25
# Types whose sort order is preserved in a manifest. No range is recorded for other key types.
_RANGED_TYPES = ByteType(), ShortType(), IntegerType(), LongType(), StringType()


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by the `version` columns.

    Uses an aggregation instead of a window so that skewed keys are reduced before the shuffle.
    """
    latest = F.max_by(F.struct(*columns(rows.columns)), F.struct(*columns(version)))
    return (
        rows.groupBy(*columns(key)).agg(latest.alias("__latest")).select("__latest.*")
    )


class StoredTable:
    """A table stored at `path` and partitioned by the `partition_by` columns.

    `key` is the column that `unseen` deduplicates on.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        key: str | None = None,
    ):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.partition_by = list(partition_by)
        self.key = key
        self._uncommitted_ranges: dict[str, dict[str, list]] = {}

    def exists(self) -> bool:
        return read_latest_manifest(self.folder) is not None

    def _manifest(self) -> Manifest:
        manifest = read_latest_manifest(self.folder)
        if manifest is None:
            raise FileNotFoundError(f"no table has been stored in {self.folder.path}")
        return manifest

    @property
    def version(self) -> int:
        """The table version, starting at 1 and incremented on each commit."""
        return self._manifest()["version"]

    @property
    def properties(self) -> dict:
        """The table properties set by `replace`."""
        return self._manifest()["properties"]

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later commits."""
        return self._current(self._manifest())

    def replace(self, rows: DataFrame, **properties: object) -> None:
        """Overwrite the table with `rows`, creating it if needed."""
        manifest = read_latest_manifest(self.folder)
        self._commit(
            manifest, rows, base=self._write(rows), deltas={}, properties=properties
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. Streaming jobs pass `batch_id` so that replayed batches are skipped."""
        manifest = read_latest_manifest(self.folder)
        if _is_replay(manifest, batch_id):
            return
        self._require_stored_columns(manifest, rows)
        existing_writes = manifest["base"] if manifest else {}
        self._commit(manifest, rows, batch_id, base=existing_writes | self._write(rows))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Deduplicate `rows` on the table's `key` and drop keys that are already stored.

        Reads only the key column, and only from writes whose range contains a key in `rows`.
        """
        manifest = read_latest_manifest(self.folder)
        key = column(self.key)
        deduplicated_df = get_latest_per_key(rows, [self.key], [self.key])
        incoming = materialize(deduplicated_df, low=F.min(key), high=F.max(key))
        if manifest is None or incoming.metrics["low"] is None:
            return incoming.frame
        if not (writes := self._writes_that_may_hold(manifest, incoming)):
            return incoming.frame
        in_range = key.between(incoming.metrics["low"], incoming.metrics["high"])
        stored_df = self._read_writes(manifest, writes).where(in_range)
        return materialize(anti_join(stored_df, incoming, self.key)).frame

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        version: Sequence[str],
        batch_id: int | None = None,
    ) -> None:
        """Insert rows with new keys and replace stored rows that have a lower `version`.

        Keys must not be null; null versions sort lowest. Unless compaction is triggered, only the
        key and version columns are read and only changed rows are written. This is a no-op if
        there are no inserts or updates. See `append` for `batch_id`.
        """
        manifest = read_latest_manifest(self.folder)
        key = list(key)
        version = list(version)
        if manifest is None:
            self.append(get_latest_per_key(rows, key, version), batch_id)
            return
        if _is_replay(manifest, batch_id):
            return
        self._require_stored_columns(manifest, rows)
        if manifest["deltas"] and manifest["merge_by"] != [key, version]:
            raise ValueError(f"{self.folder.path} is merged by {manifest['merge_by']}")
        latest = materialize(get_latest_per_key(rows, key, version))
        row_version = F.struct(*columns(version))
        stored_df = self._read_writes(manifest, manifest["base"] | manifest["deltas"])
        matched_by_key = semi_join(stored_df, latest, key).groupBy(*columns(key))
        versions_df = matched_by_key.agg(F.max(row_version).alias("__held"))
        is_change = F.col("__held").isNull() | (row_version > F.col("__held"))
        changes_df = latest.frame.join(versions_df.hint("merge"), key, "left").where(
            is_change
        )
        if delta := self._write(changes_df.drop("__held")):
            key_bytes = manifest["delta_key_bytes"] if manifest["deltas"] else 0
            updated_manifest = manifest | {
                "deltas": manifest["deltas"] | delta,
                "delta_key_bytes": key_bytes + latest.select(*key).n_bytes,
                "merge_by": [key, version],
            }
            self._commit(
                updated_manifest,
                stored_df,
                batch_id,
                **self._compacted(updated_manifest),
            )

    def unused_files(self) -> list[str]:
        """List files left by old versions and failed writes. The library never deletes them."""
        manifest = self._manifest()
        pattern = self._pattern("*")
        active_dirs = {
            f"{_WRITE_ID_COL}={write}"
            for write in manifest["base"] | manifest["deltas"]
        }
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load(pattern.path).inputFiles() if pattern.matches() else []
        return sorted(
            unquote(file) for file in files if file.split("/")[-2] not in active_dirs
        )

    def _writes_that_may_hold(self, manifest: Manifest, incoming: SizedFrame) -> Writes:
        writes = manifest["base"] | manifest["deltas"]
        write_stats = manifest.get("ranges", {})
        ranges = {
            write: stats[self.key]
            for write, stats in write_stats.items()
            if self.key in stats
        }
        min_key = incoming.metrics["low"]
        max_key = incoming.metrics["high"]
        overlapping = [
            {"write": write, "low": bounds[0], "high": bounds[1]}
            for write, bounds in ranges.items()
            if None not in bounds and bounds[0] <= max_key and min_key <= bounds[1]
        ]
        candidates = {entry["write"] for entry in overlapping}
        if len(overlapping) > 1:
            # One late key can make a batch's range overlap every write, so also prune per key.
            key = column(self.key)
            key_type = incoming.frame.schema[self.key].dataType
            bound_type = "string" if key_type == StringType() else "bigint"
            range_array = literal_array(
                overlapping,
                f"struct<write string, low {bound_type}, high {bound_type}>",
            )
            matching_ranges = F.filter(
                range_array, lambda entry: key.between(entry["low"], entry["high"])
            )
            write_ids_df = incoming.frame.select(
                F.explode(matching_ranges["write"])
            ).distinct()
            candidates = {write for (write,) in write_ids_df.collect()}
        return {
            write: n
            for write, n in writes.items()
            if write in candidates or write not in ranges
        }

    def _compacted(self, manifest: Manifest) -> Manifest:
        """Compact the deltas if a threshold is exceeded and return the changed manifest entries."""
        if sum(manifest["deltas"].values()) > _MAX_DELTA_FRACTION * sum(
            manifest["base"].values()
        ):
            return {"base": self._write(self._current(manifest)), "deltas": {}}
        if len(manifest["deltas"]) > _MAX_DELTAS:
            return {"deltas": self._write(self._changed_rows(manifest))}
        return {}

    def _changed_rows(self, manifest: Manifest) -> DataFrame:
        deltas_df = self._read_writes(manifest, manifest["deltas"])
        return get_latest_per_key(deltas_df, *manifest["merge_by"])

    def _current(self, manifest: Manifest) -> DataFrame:
        """Apply the deltas to the base, which is not shuffled if their keys can be broadcast."""
        base_df = self._read_writes(manifest, manifest["base"])
        if not manifest["deltas"]:
            return base_df
        key, _ = manifest["merge_by"]
        keys_df = select_named(self._read_writes(manifest, manifest["deltas"]), key)
        delta_keys = SizedFrame(
            keys_df, sum(manifest["deltas"].values()), manifest["delta_key_bytes"]
        )
        unchanged_df = select_named(
            base_df.join(delta_keys.for_join(), key, "left_anti"), base_df.columns
        )
        return unchanged_df.unionByName(self._changed_rows(manifest))

    def _pattern(self, write_id: str) -> StoragePath:
        parts = [
            *(f"{name}=*" for name in self.partition_by),
            f"{_WRITE_ID_COL}={write_id}",
        ]
        return self.folder / "/".join(parts)

    def _read_writes(self, manifest: Manifest, writes: Writes) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        paths = [self._pattern(write_id).path for write_id in writes]
        return select_named(reader.parquet(*paths), schema.names)

    def _require_stored_columns(
        self, manifest: Manifest | None, rows: DataFrame
    ) -> None:
        if not manifest or not manifest["base"]:
            return
        schema = StructType.fromJson(manifest["schema"])
        if {(f.name, f.dataType.simpleString()) for f in schema} != set(rows.dtypes):
            raise ValueError(
                f"{self.folder.path} holds {schema.simpleString()}; got other columns"
            )

    def _write(self, rows: DataFrame) -> Writes:
        write_id = f"w{uuid.uuid4().hex[:12]}"
        observation = Observation()
        has_range = self.key and rows.schema[self.key].dataType in _RANGED_TYPES
        key = column(self.key) if has_range else F.lit(0)
        metrics = (
            F.count("*").alias("n"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        observed_df = rows.observe(observation, *metrics).withColumn(
            _WRITE_ID_COL, F.lit(write_id)
        )
        observed_df.write.parquet(
            self.folder.path, "append", [*self.partition_by, _WRITE_ID_COL]
        )
        if has_range:
            self._uncommitted_ranges[write_id] = {
                self.key: [observation.get["low"], observation.get["high"]]
            }
        return {write_id: observation.get["n"]} if observation.get["n"] else {}

    def _commit(
        self,
        manifest: Manifest | None,
        rows: DataFrame,
        batch_id: int | None = None,
        **entries,
    ) -> None:
        content = {
            **(manifest or {"properties": {}, "deltas": {}}),
            **entries,
            **({} if batch_id is None else {"batch_id": batch_id}),
            "schema": rows.schema.toNullable().jsonValue(),
        }
        ranges, self._uncommitted_ranges = (
            content.get("ranges", {}) | self._uncommitted_ranges,
            {},
        )
        active_writes = content["base"] | content["deltas"]
        content["ranges"] = {
            write: ranges[write] for write in active_writes if write in ranges
        }
        commit_manifest(self.folder, manifest, content)


def _is_replay(manifest: Manifest | None, batch_id: int | None) -> bool:
    return batch_id is not None and batch_id <= (manifest or {}).get("batch_id", -1)
