"""Run the main job and write its output, optionally replacing or resuming an earlier run."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from pairfold.plans.prepare import PreparedFolds, Settings, prepare_folds
from pairfold.screen import Screen
from pairfold.sources.fold_folder import CSV, PARQUET, FoldFolder, FoldWriter
from pairfold.sources.manifest import Manifest, commit_manifest

REFUSE = "refuse"
REPLACE = "replace"
RESUME = "resume"

REJECTED_PREFIX = "rejected-"
_FOLDS_PREFIX = "folds-"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """Output path and write options.

    `if_used` is the save mode for a non-empty folder: refuse, replace or resume.
    Progress is checkpointed after every `folds_per_step` folds (by default, all in one batch), and
    `max_steps` stops the job early, for runs that must fit a time window. If `compression`
    is not set, large CSV folds are gzipped; "none" disables compression at any size.
    """

    path: str
    if_used: str = REFUSE
    file_format: str = CSV
    compression: str | None = None
    folds_per_step: int | None = None
    max_steps: int | None = None

    def __post_init__(self) -> None:
        if self.if_used not in (REFUSE, REPLACE, RESUME):
            raise ValueError(
                f"if_used must be refuse, replace or resume, got {self.if_used!r}"
            )
        if self.file_format not in (CSV, PARQUET):
            raise ValueError(
                f"the file format must be csv or parquet, got {self.file_format!r}"
            )
        if any(
            count is not None and count < 1
            for count in (self.folds_per_step, self.max_steps)
        ):
            raise ValueError("folds_per_step and max_steps must be positive")


class PreparationRun:
    """A single run of the job. In refuse mode, the constructor fails fast on a non-empty folder."""

    def __init__(self, spark: SparkSession, output: Output):
        self._output = output
        self._folder = FoldFolder(spark, output.path)
        if output.if_used == REFUSE and self._folder.location.names():
            raise FileExistsError(
                f"{output.path} is not empty; ask to replace or to resume"
            )
        self._manifest = self._folder.manifest()
        self._resumed = self._manifest if output.if_used == RESUME else None
        self._attachments: list[str] = []

    def attach_folder(self, prefix: str) -> str:
        """Register a new subfolder for additional output of this run and return its path."""
        folder = self._folder.location.new_folder(prefix)
        self._attachments.append(folder.name)
        return folder.path

    def prepare(self, screen: Screen, settings: Settings) -> PreparedFolds:
        """Compute the folds without writing output. A resumed run defaults to its original seed."""
        if self._resumed and settings.seed is None:
            settings = replace(settings, seed=self._resumed["seed"])
        return prepare_folds(screen, settings)

    def write(self, prepared: PreparedFolds) -> PreparedFolds:
        """Write the folds that are not yet in the output folder.

        A resumed run first validates that its rows, folds and features exactly match those of
        the interrupted run.
        """
        output = self._output
        checkpoint = self._resumed
        screen = prepared.matrix.screen
        writer = FoldWriter(
            prepared.matrix,
            prepared.meta_columns,
            output.file_format,
            output.compression,
        )
        layout = prepared.layout
        run_metadata = {
            "seed": prepared.settings.seed,
            "folds": layout.folds,
            "file_format": output.file_format,
            "digests": [
                layout.digest,
                screen.drugs.digest(),
                screen.cell_lines.digest(),
            ],
            "schemas": {
                name: schema.jsonValue() for name, schema in writer.schemas.items()
            },
        }
        if checkpoint and any(
            checkpoint[name] != value for name, value in run_metadata.items()
        ):
            raise ValueError(
                f"cannot resume {output.path} with other inputs or settings"
            )

        written = dict(checkpoint["written"]) if checkpoint else {}
        for folds in self._steps(
            [fold for fold in layout.folds if str(fold) not in written]
        ):
            target = self._folder.location.new_folder(_FOLDS_PREFIX)
            writer.write(layout.only(folds), target)
            written |= {str(fold): target.name for fold in folds}
            self._record(run_metadata, written)
            log.info("wrote folds %s to %s", folds, target.path)
        return (
            replace(prepared, leftovers=self._tidy())
            if self._manifest["finished"]
            else prepared
        )

    def _steps(self, pending_folds: Sequence[int]) -> list[Sequence[int]]:
        batch_size = self._output.folds_per_step or len(pending_folds) or 1
        batches = [
            pending_folds[start : start + batch_size]
            for start in range(0, len(pending_folds), batch_size)
        ]
        return batches[: self._output.max_steps]

    def _record(self, run_metadata: Manifest, written: dict[str, str]) -> None:
        finished = len(written) == len(run_metadata["folds"])
        progress = {
            "finished": finished,
            "written": written,
            "attachments": self._attachments,
            "published": None if finished else self._folder.published(),
        }
        location = self._folder.location
        self._manifest = commit_manifest(
            location, self._manifest, progress | run_metadata
        )

    def _tidy(self) -> tuple[str, ...]:
        """Delete stale folders created by this application and report those left by others."""
        remaining = [
            folder for folder in self._folder.leftovers() if not folder.remove_if_own()
        ]
        for folder in remaining:
            log.warning(
                "%s is not part of these folds; it was left in place", folder.path
            )
        return tuple(
            f.path
            for f in remaining
            if f.name.startswith((_FOLDS_PREFIX, REJECTED_PREFIX))
        )


def run_preparation(
    screen: Screen, settings: Settings, output: Output
) -> PreparedFolds:
    """Prepare the folds and write them to `output.path`, creating it if it does not exist."""
    run = PreparationRun(screen.spark, output)
    return run.write(run.prepare(screen, settings))
