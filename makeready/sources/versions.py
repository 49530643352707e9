"""Numbered version folders that become visible only once committed."""

import json
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from makeready.sources.folders import Folder

_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-\d+")
_COMMIT_MARKER = "_committed.json"


@dataclass(frozen=True)
class VersionStore:
    """Tracks the versions under ``path``. A later attempt at a version supersedes earlier ones."""

    spark: SparkSession
    path: str

    def latest(self, before: int | None = None) -> str | None:
        """Return the folder name of the latest committed version, or None if there is none."""
        folder = Folder(self.spark, self.path)
        names = (
            name
            for name in self.names()
            if before is None or _parse_version_number(name) < before
        )
        newest_first = sorted(names, reverse=True)
        return next(
            (name for name in newest_first if folder.holds(f"{name}/{_COMMIT_MARKER}")),
            None,
        )

    def note(self, before: int | None = None) -> dict:
        """Return the metadata of the latest committed version, or ``{}`` if there is none."""
        name = self.latest(before)
        return json.loads(self._folder(name).read_text(_COMMIT_MARKER)) if name else {}

    def next_number(self) -> int:
        """Return the latest committed version number plus one, or 0 if there is none."""
        name = self.latest()
        return _parse_version_number(name) + 1 if name else 0

    def new_name(self, version: int | None = None) -> str:
        """Return a folder name for writing the next version or retrying the latest one."""
        next_version = self.next_number()
        version = next_version if version is None else version
        if version < next_version - 1:
            raise ValueError(f"{self.path} is already past version {version}")
        attempt = sum(_parse_version_number(name) == version for name in self.names())
        return f"{version:010d}-{attempt:04d}"

    def commit(self, name: str, metadata: dict) -> None:
        """Write the version's commit marker. Call this only after all its files are written."""
        self._folder(name).write_text(_COMMIT_MARKER, json.dumps(metadata))

    def names(self) -> list[str]:
        """Return the folder names of all attempts, committed or not."""
        return list(
            filter(
                _VERSION_FOLDER_PATTERN.fullmatch, Folder(self.spark, self.path).names()
            )
        )

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")


def _parse_version_number(name: str) -> int:
    return int(_VERSION_FOLDER_PATTERN.fullmatch(name)[1])
