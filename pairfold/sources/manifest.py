"""Versioned JSON manifests that track the current data in a directory.

Data is always written to a new location first and then referenced by the next manifest. A job that
fails midway therefore has no effect on readers, and data can be replaced without deleting it.
"""

from __future__ import annotations

import json
from typing import Any

from pairfold.runtime.storage import StoragePath

Manifest = dict[str, Any]

MANIFEST_FOLDER = "_manifests"


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"


def read_latest_manifest(base_dir: StoragePath) -> Manifest | None:
    """Return the latest manifest, or None if nothing has been committed.

    Versions are contiguous, so an exponential search finds the latest without a directory listing.
    """
    manifest_dir = base_dir / MANIFEST_FOLDER
    version = 0
    step = 1
    while (manifest_dir / _manifest_file_name(step)).exists():
        version, step = step, 2 * step
    while step := step // 2:
        version += step * (manifest_dir / _manifest_file_name(version + step)).exists()
    return (
        json.loads((manifest_dir / _manifest_file_name(version)).read_text())
        if version
        else None
    )


def commit_manifest(
    base_dir: StoragePath, previous: Manifest | None, content: Manifest
) -> Manifest:
    """Commit `content` as the next version. Fails if another job has committed since `previous`."""
    manifest = {**content, "version": previous["version"] + 1 if previous else 1}
    file_name = _manifest_file_name(manifest["version"])
    (base_dir / MANIFEST_FOLDER).publish_text(file_name, json.dumps(manifest, indent=1))
    return manifest
