"""Materialize intermediate results in the cluster's shared checkpoint directory.

Nothing relies on executor-local storage, so a job survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pairfold.functions.columns import select_named
from pairfold.functions.sizes import FIELD_BYTES, ROW_BYTES, payloads_sql
from pairfold.runtime.session import get_broadcast_threshold
from pairfold.runtime.storage import StoragePath

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"

_AQE_CONF_KEY = "spark.sql.adaptive.enabled"

_setup_lock = threading.Lock()


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with its measured size, used to decide whether to broadcast it."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)
    payload_bytes: Mapping[str, int] = field(default_factory=dict)

    def derive(self, frame: DataFrame, added_row_bytes: int = 0) -> SizedFrame:
        """Wrap a derived DataFrame with an upper bound on its size.

        Assumes that `frame` adds no rows and at most `added_row_bytes` of payload per row.
        """
        added_fields = max(len(frame.columns) - len(self.frame.columns), 0)
        added_bytes = self.n_rows * (added_fields * FIELD_BYTES + added_row_bytes)
        return SizedFrame(frame, self.n_rows, self.n_bytes + added_bytes)

    def named(self, *names: str) -> SizedFrame:
        """Rename the columns by position."""
        return self.derive(self.frame.toDF(*names))

    def select(self, *names: str) -> SizedFrame:
        """Select the given columns and subtract the dropped ones from the size."""
        dropped_cols = set(self.frame.columns) - set(names)
        dropped_bytes = sum(
            self.n_rows * FIELD_BYTES + self.payload_bytes.get(name, 0)
            for name in dropped_cols
        )
        return SizedFrame(
            select_named(self.frame, names), self.n_rows, self.n_bytes - dropped_bytes
        )

    def where(self, condition: Column | str) -> SizedFrame:
        """Filter rows, re-measuring the size if the unfiltered data is too large to broadcast."""
        filtered_df = self.frame.where(condition)
        return (
            self.derive(filtered_df) if self.fits_broadcast() else measure(filtered_df)
        )

    def fits_broadcast(self) -> bool:
        return self.n_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or a sort-merge hint if not.

        Spark's own size estimate is unreliable here: it assumes that arrays have one element.
        """
        return (
            F.broadcast(self.frame)
            if self.fits_broadcast()
            else self.frame.hint("merge")
        )


def get_checkpoint_dir(spark: SparkSession) -> StoragePath:
    """Return the directory set by `spark.checkpoint.dir`, which is optional only in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_CONF_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_CONF_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="pairfold-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return StoragePath(spark, checkpoint_dir)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    scratch_dir = get_checkpoint_dir(spark).new_folder("pairfold-")
    scratch_dir.remove_if_own(at_exit=True)
    return scratch_dir.path


def _size_agg_expr(frame: DataFrame) -> Column:
    """Build an aggregate of the row count, then the payload bytes of each column with a payload."""
    payload_sums = [
        f"coalesce(sum({sql}), 0)" for sql in payloads_sql(frame.schema).values()
    ]
    return F.expr(f"array({', '.join(['count(*)', *payload_sums])}) AS size")


def _build_sized_frame(
    frame: DataFrame, size: Sequence[int], metrics: Mapping[str, Any]
) -> SizedFrame:
    n_rows, *payload_sizes = size
    n_bytes = n_rows * (ROW_BYTES + FIELD_BYTES * len(frame.columns)) + sum(
        payload_sizes
    )
    payload_by_column = dict(zip(payloads_sql(frame.schema), payload_sizes))
    return SizedFrame(frame, n_rows, n_bytes, metrics, payload_by_column)


def measure(frame: DataFrame) -> SizedFrame:
    """Measure the size of a DataFrame that is cheap to recompute, such as a plain scan."""
    return _build_sized_frame(
        frame, frame.agg(_size_agg_expr(frame)).collect()[0][0], {}
    )


def _store(
    frame: DataFrame,
    store: Callable[[DataFrame], DataFrame],
    metrics: Mapping[str, Column],
) -> SizedFrame:
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in metrics.items()]
    stored_df = store(frame.observe(observation, _size_agg_expr(frame), *metric_exprs))
    observed_metrics = dict(observation.get)
    return _build_sized_frame(stored_df, observed_metrics.pop("size"), observed_metrics)


def materialize(frame: DataFrame, **metrics: Column) -> SizedFrame:
    """Checkpoint a DataFrame, collecting its size and any extra metrics in the same pass."""
    get_checkpoint_dir(frame.sparkSession)
    return _store(frame, lambda observed_df: observed_df.checkpoint(), metrics)


def _rebind_to_session(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Rebind a DataFrame's plan to another session in the same application."""
    view_name = f"pairfold_{uuid.uuid4().hex}"
    frame.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def materialize_partitioned(frame: DataFrame, **metrics: Column) -> SizedFrame:
    """Like `materialize`, but preserve the partitioning so that later joins avoid a shuffle.

    Checkpointing an adaptive plan loses its partitioning metadata. This step therefore runs with
    AQE disabled, in a separate session so that the caller's other queries keep their settings.
    """
    spark = frame.sparkSession
    isolated_session = frame.sparkSession.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    isolated_session.conf.set(_AQE_CONF_KEY, "false")
    materialized = materialize(_rebind_to_session(isolated_session, frame), **metrics)
    return replace(materialized, frame=_rebind_to_session(spark, materialized.frame))


def materialize_as_table(
    frame: DataFrame, compression: str | None = None, **metrics: Column
) -> SizedFrame:
    """Like `materialize`, but backed by Parquet files. Use it for state in iterative algorithms.

    A checkpoint inherits the planner's size estimate, which multiplies with every join and in a
    loop soon has so many digits that planning stalls. Files report their actual size.
    `compression` defaults to the session's codec.
    """
    spark = frame.sparkSession

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        path = create_scratch_dir(spark)
        observed_df.write.mode("append").parquet(path, compression=compression)
        return spark.read.schema(frame.schema).parquet(path)

    return _store(frame, write_and_reload, metrics)
