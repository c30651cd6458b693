"""Atomic writes on plain files, using a commit log.

A job writes its data to a new subfolder, then adds a small numbered commit record listing the current data. Readers
use the latest record, so an interrupted run has no visible effect and is safe to retry. Files are never overwritten,
and data written by earlier runs is never deleted.
"""

import json
import os
import re
import uuid

from pyspark.sql import SparkSession

from clinicmart.storage.files import RunOwnedFolder, create_file, list_names, read_text
from clinicmart.storage.scratch import Location


class CommitLog:
    """Commit log for one output folder. ``record`` holds the latest commit and is empty before the first one.

    Every record has a ``parts`` entry mapping each partition of the output to its current subfolders.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self.spark = spark
        self.folder = os.fspath(folder).rstrip("/")
        commit_files = [
            name
            for name in list_names(spark, f"{self.folder}/_commits")
            if name.endswith(".json")
        ]
        self.number = int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        self.record: dict = (
            json.loads(read_text(spark, self._path(self.number)))
            if commit_files
            else {}
        )

    def _path(self, commit_number: int) -> str:
        return f"{self.folder}/_commits/{commit_number:010d}.json"

    def fresh_name(self) -> str:
        """Generate a data folder name for the next commit, unique to this attempt."""
        return f"v{self.number + 1:06d}-{uuid.uuid4().hex[:8]}"

    def fresh_folder(self) -> RunOwnedFolder:
        """Return a data folder for the next commit, named as in ``fresh_name``, that this run may delete."""
        return RunOwnedFolder(
            self.spark, self.folder, f"v{self.number + 1:06d}", random_digits=8
        )

    def commit(self, record: dict) -> None:
        """Append ``record`` to the log. Raises ``FileExistsError`` if a concurrent run has committed first."""
        create_file(
            self.spark, self._path(self.number + 1), json.dumps(record).encode()
        )
        self.number += 1
        self.record = record

    def current(self) -> dict:
        """Return the latest commit record. Raises ``FileNotFoundError`` if there is none."""
        if not self.record:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        return self.record


def list_superseded_folders(spark: SparkSession, folder: Location) -> list[str]:
    """List an output's data folders that are no longer current or were orphaned by an interrupted run.

    They are safe to delete once no reader is using an older commit. Folders of in-progress runs are never listed.
    """
    log = CommitLog(spark, folder)
    referenced = {name for names in log.current()["parts"].values() for name in names}
    # A restarted stream rereads the folders that the latest commit removed and added.
    referenced.update(log.record.get("removed", ()), log.record.get("added", ()))
    superseded = []
    for version in list_names(spark, log.folder):
        version_match = re.fullmatch(r"v(\d+)-[0-9a-f]{8}", version)
        if (
            not version_match
            or int(version_match[1]) > log.number
            or version in referenced
        ):
            continue
        partitions = {
            f"{version}/{entry}"
            for entry in list_names(spark, f"{log.folder}/{version}")
            if "=" in entry
        }
        superseded += (
            sorted(partitions - referenced) if partitions & referenced else [version]
        )
    return [f"{log.folder}/{name}" for name in superseded]
