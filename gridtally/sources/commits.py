"""Atomic publishing using a file-based commit log.

Data is always written to a new folder. It becomes visible only once a small, versioned commit file
references that folder, so a job that fails midway does not affect readers. Data from earlier runs
is never deleted; :func:`list_stale_folders` lists what an administrator can remove.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gridtally.sources.filesystem import Folder, NewFolder

_FOLDER_NAME = re.compile(r"v(\d+)-[0-9a-f]{12}")


class CommitLog:
    """A snapshot of a location's versioned commit log, taken when it is opened.

    ``latest`` is the latest commit record, or empty if there are no commits. If two writers start
    from the same version, the second to commit fails instead of overwriting the first.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = Folder(spark, f"{location}/_commits")
        self.version = self._newest_version()
        self.latest: dict = {}
        if self.version:
            self.latest = json.loads(
                self._folder.read_text(_commit_file_name(self.version))
            )

    @property
    def folders(self) -> list[str]:
        """The active data folders: the latest commit's ``earlier`` and ``added`` entries."""
        record = self.latest
        return record.get("earlier", []) + record.get("added", [])

    def new_folder_name(self) -> str:
        """Generate a folder name for the next commit that won't collide with aborted attempts."""
        return f"v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def commit(self, record: dict) -> None:
        self._folder.write_new_text(
            _commit_file_name(self.version + 1), json.dumps(record, indent=1)
        )
        self.version += 1
        self.latest = record

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so no directory listing is needed.
        """
        version, step = 0, 1
        while step:
            if self._folder.contains(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


@contextmanager
def new_release(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new folder path and commit it as the current release if the block succeeds."""
    commit_log = CommitLog(spark, location)
    name = commit_log.new_folder_name()
    with NewFolder(spark, f"{location}/{name}") as release:
        yield release.path
    commit_log.commit({"added": [name]})


def get_current_release(spark: SparkSession, location: str) -> str:
    """Return the latest published release path, or ``location`` if it is itself a release."""
    if _FOLDER_NAME.fullmatch(location.rstrip("/").rpartition("/")[2]):
        return location
    record = CommitLog(spark, location).latest
    if not record:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return f"{location}/{record['added'][0]}"


def list_stale_folders(spark: SparkSession, location: str) -> list[str]:
    """List data folders superseded by later commits or orphaned by aborted writes.

    Folders newer than the latest commit are excluded, as a running job may still be writing them.
    """
    commit_log = CommitLog(spark, location)
    active_folders = set(commit_log.folders)
    stale_folders = []
    for name in Folder(spark, location).names():
        version_match = _FOLDER_NAME.fullmatch(name)
        if (
            version_match
            and int(version_match[1]) <= commit_log.version
            and name not in active_folders
        ):
            child_paths = {
                f"{name}/{child}"
                for child in Folder(spark, f"{location}/{name}").names()
            }
            stale_folders += (
                child_paths - active_folders if child_paths & active_folders else [name]
            )
    return sorted(f"{location}/{name}" for name in stale_folders)
