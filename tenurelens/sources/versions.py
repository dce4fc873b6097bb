"""Sets of tables that readers see only when they are complete.

A versioned folder holds every run's tables in a folder of their own under
``versions``, and an empty file per finished run under ``finished``. The file
with the greatest name names the latest set. Creating it is one step of the
file system, so a reader gets either the set before or the new one, runs at
the same time don't touch each other's files, and a stopped run leaves the
latest set as it was. Nothing that a reader may have open is overwritten:
:func:`older_versions` lists what can be deleted once its readers are done.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tenurelens.sources import paths


def _finished(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished runs' files, in the order in which they count."""
    return sorted(paths.child_names(spark, f"{folder}/finished"))


def _version(folder: str, name: str) -> str:
    return f"{folder}/versions/{name.split('-')[1]}"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """A new folder for one run's tables; readers of ``folder`` switch to it when the block ends.

    If the block fails, its tables are removed and the latest set stays.
    """
    folder = folder.rstrip("/")
    run = uuid.uuid4().hex
    version = f"{folder}/versions/{run}"
    try:
        yield version
    except BaseException:
        paths.remove_folder(spark, version)
        raise
    names = _finished(spark, folder)
    number = int(names[-1].split("-")[0]) + 1 if names else 1
    paths.create_empty(spark, f"{folder}/finished/{number:012d}-{run}")


def latest_version(spark: SparkSession, folder: str) -> str:
    """Where the latest complete set of ``folder`` lies; ``folder`` itself if it isn't versioned."""
    names = _finished(spark, folder.rstrip("/"))
    return _version(folder.rstrip("/"), names[-1]) if names else folder


def older_versions(spark: SparkSession, folder: str, keep: int = 1) -> list[str]:
    """Complete sets before the latest ``keep``, oldest first. Deleting them is up to the caller."""
    names = _finished(spark, folder.rstrip("/"))
    return [_version(folder.rstrip("/"), name) for name in names[: max(len(names) - keep, 0)]]
