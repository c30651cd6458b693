"""Publish a set of files as a release that atomically replaces the previous one."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from clinicmart.storage.commits import CommitLog, list_superseded_folders
from clinicmart.storage.files import RunOwnedFolder
from clinicmart.storage.scratch import Location

# Releases started by this run, keyed by path.
_own_releases: dict[str, RunOwnedFolder] = {}


@contextmanager
def new_release(
    spark: SparkSession, output: Location, successor_of: str | None = None
) -> Iterator[str]:
    """Yield a new folder to write to, and commit it as the current release of ``output`` if the block succeeds.

    Args:
        successor_of: the release that the new one is based on. If another run replaces it at any point before the
            block exits, ``FileExistsError`` is raised and that run's release stays current.
    """
    log = CommitLog(spark, output)
    if successor_of is not None and _get_release_path(log) != successor_of:
        raise FileExistsError(f"{successor_of} was replaced by another run")
    folder = log.fresh_folder()
    _own_releases[folder.path] = folder
    yield folder.path
    log.commit({"parts": {"release": [folder.name]}})


def get_current_release(spark: SparkSession, output: Location) -> str:
    """Return the path of the latest committed release in ``output``."""
    return _get_release_path(CommitLog(spark, output))


def invalidate_other_releases(
    spark: SparkSession, output: Location, release: str
) -> list[str]:
    """Invalidate all releases except the current ``release``. In-progress releases can then no longer be committed.

    Deletes those created by this run, and returns the paths of those created by other runs for their owners to delete.
    """
    log = CommitLog(spark, output)
    if _get_release_path(log) != release:
        raise FileExistsError(f"{release} was replaced by another run")
    log.commit(log.record)
    for path in _own_releases.keys() & list_superseded_folders(spark, output):
        _own_releases.pop(path).remove()
    return list_superseded_folders(spark, output)


def _get_release_path(log: CommitLog) -> str:
    (name,) = log.current()["parts"]["release"]
    return f"{log.folder}/{name}"
