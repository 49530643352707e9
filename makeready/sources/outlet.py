"""Publish output to a fixed path that downstream consumers read as plain files.

New files are staged and committed before being renamed into place. Replaced files are moved to
a sibling history folder; nothing is deleted. Between renames, a reader may find the folder or one
of its partitions missing, but never sees partial or duplicate data. If a run fails mid-swap, the
next run completes it. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from makeready.sources.folders import Folder
from makeready.sources.versions import VersionStore


class PublishLocation:
    """The output path ``<folder>/<name>``. Only this path and its history folder are modified."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.path = f"{folder}/{name}"
        self.versions = VersionStore(spark, f"{folder}/_{name}.history")
        self._spark = spark

    def replace(
        self,
        write_fn: Callable[[str], object],
        partitions: Sequence[str] | None = None,
        version: int | None = None,
    ) -> None:
        """Call ``write_fn`` with a new staging path and publish its output.

        Replaces the whole folder, or only the subfolders listed in ``partitions``. A listed
        partition is replaced even if ``write_fn`` wrote nothing to it.
        """
        self.settle()
        version_name = self.versions.new_name(version)
        write_fn(f"{self.versions.path}/{version_name}/new/files")
        suffixes = (
            [""]
            if partitions is None
            else [f"/{partition}" for partition in partitions]
        )
        for suffix in suffixes:
            Folder(
                self._spark, f"{self.versions.path}/{version_name}/new/files{suffix}"
            ).create()
        self.versions.commit(version_name, {"replaces": suffixes})
        self.settle()

    def settle(self) -> None:
        """Move any remaining staged files of the latest committed version into place."""
        version_path = f"{self.versions.path}/{self.versions.latest()}"
        for suffix in self.versions.note().get("replaces", []):
            staged = Folder(self._spark, f"{version_path}/new/files{suffix}")
            published = Folder(self._spark, f"{self.path}{suffix}")
            if staged.exists():
                if published.exists():
                    published.move_to(f"{version_path}/replaced/files{suffix}")
                staged.move_to(published.path)
