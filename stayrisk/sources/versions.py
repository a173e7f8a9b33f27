"""Atomic, versioned job outputs.

Each job run writes a new numbered version under its output folder and commits it by writing a completion
marker last. Readers use the latest complete version. As a result, a rerun atomically supersedes earlier
outputs, a failed run has no visible effect, and no job ever deletes data.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from stayrisk.runtime import create_scratch_folder
from stayrisk.sources.folders import Folder

_VERSION = re.compile(r"v\d{8}")


def resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return the folder at ``output``, or a scratch folder if the caller does not need persistent output."""
    return Folder(spark, output) if output else create_scratch_folder(spark)


def _list_version_names(root: Folder) -> list[str]:
    return [name for name in root.names() if _VERSION.fullmatch(name)]


@contextmanager
def new_version(root: Folder) -> Iterator[Folder]:
    """Yield an empty folder that is committed as the latest version of ``root`` if the block succeeds."""
    max_version = max((int(name[1:]) for name in _list_version_names(root)), default=0)
    version = root / f"v{max_version + 1:08d}"
    yield version
    version.write_json("_complete", {"completed_at": datetime.now(UTC).isoformat()})


@contextmanager
def publish(spark: SparkSession, output: str | None) -> Iterator[Folder]:
    """Yield a new version of a job's output folder. See :func:`new_version`."""
    with new_version(resolve_output_folder(spark, output)) as version:
        yield version


def iter_complete_versions(root: Folder) -> Iterator[Folder]:
    """Iterate over the complete versions, newest first."""
    versions = (root / name for name in reversed(_list_version_names(root)))
    return (version for version in versions if version.has("_complete.json"))


def get_latest_version(spark: SparkSession, output: str) -> Folder:
    """Return the latest complete version under ``output``."""
    version = next(iter_complete_versions(Folder(spark, output)), None)
    if version is None:
        raise FileNotFoundError(f"no complete run in {output}")
    return version
