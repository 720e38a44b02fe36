"""Versioned outputs that are replaced without overwriting or deleting data.

Each write creates a new directory ``v000001``, ``v000002``, ... under the output path and commits it with a small
``_FINISHED`` marker file. Readers use the latest directory that has a marker. A failed job therefore leaves the
previous version current, and a partial write is never mistaken for a committed one. Each output supports only
one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from riskloom.sources.files import HadoopFileSystem

COMMIT_MARKER = "_FINISHED"

_VERSION_PATTERN = re.compile(r"v([0-9]{6,})")


@dataclass(frozen=True)
class Version:
    """A committed version: its directory and the metadata recorded by its writer."""

    folder: str
    notes: Mapping[str, Any]

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]


def latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version of an output, or ``None`` if there is none."""
    fs = HadoopFileSystem(spark)
    for version_no in sorted(_list_version_numbers(fs, path), reverse=True):
        version_dir = _version_dir(path, version_no)
        if fs.exists(f"{version_dir}/{COMMIT_MARKER}"):
            return Version(version_dir, read_metadata(spark, version_dir))
    return None


def read_metadata(spark: SparkSession, version_dir: str) -> dict[str, Any]:
    """Read the metadata of the committed version in ``version_dir``."""
    return json.loads(
        HadoopFileSystem(spark).read_text(f"{version_dir}/{COMMIT_MARKER}")
    )


def latest_version_if_matching(
    spark: SparkSession, path: str, settings: Mapping[str, Any]
) -> Version | None:
    """Return the latest committed version if its metadata has the same ``settings``, else ``None``."""
    version = latest_version(spark, path)
    return (
        version
        if version and version.notes.get("settings") == json.loads(json.dumps(settings))
        else None
    )


def require_version(spark: SparkSession, path: str) -> Version:
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"There is no finished output at {path}.")
    return version


def publish(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], Mapping[str, Any] | None] | None = None,
    notes: Mapping[str, Any] | None = None,
) -> Version:
    """Call ``write_fn`` to populate a new directory, then commit it as the current version.

    ``notes`` must be JSON-serializable. Any metadata that ``write_fn`` returns, such as write metrics, is merged in.
    """
    fs = HadoopFileSystem(spark)
    version_dir = _next_version_dir(fs, path)
    notes = json.loads(json.dumps(notes or {}))
    if write_fn:
        notes |= write_fn(version_dir) or {}
    fs.create_text(f"{version_dir}/{COMMIT_MARKER}", json.dumps(notes))
    return Version(version_dir, notes)


def publish_as(
    spark: SparkSession, path: str, name: str, write_fn: Callable[[str], None]
) -> str:
    """Call ``write_fn`` on a staging directory, then rename it to ``<path>/<name>`` for version-unaware readers.

    Any existing output with that name is archived alongside it as the next ``v000001``, ``v000002``, ...
    """
    fs = HadoopFileSystem(spark)
    target_dir = f"{path}/{name}"
    staging_dir = f"{path}/draft-{uuid.uuid4().hex}"
    write_fn(staging_dir)
    if fs.exists(target_dir):
        fs.rename(target_dir, _next_version_dir(fs, path))
    fs.rename(staging_dir, target_dir)
    return target_dir


def _next_version_dir(fs: HadoopFileSystem, path: str) -> str:
    return _version_dir(path, max(_list_version_numbers(fs, path), default=0) + 1)


def _list_version_numbers(fs: HadoopFileSystem, path: str) -> list[int]:
    return [
        int(match[1])
        for match in map(_VERSION_PATTERN.fullmatch, fs.names_in(path))
        if match
    ]


def _version_dir(path: str, version_no: int) -> str:
    return f"{path.rstrip('/')}/v{version_no:06}"
