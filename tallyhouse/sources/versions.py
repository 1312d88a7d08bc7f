"""Atomic replacement of a table's files, so readers never see missing or partial data."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tallyhouse import files


@dataclass(frozen=True)
class Version:
    """A complete data directory and the metadata recorded by its writer."""

    folder: str
    facts: dict[str, Any]

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]


class VersionStore:
    """Versioned data directories under `location`. The latest published version is current.

    A writer writes to a `new_folder`, then publishes it by creating a small commit marker. A
    failure before the commit leaves the previous version in place. Nothing is deleted, so active
    readers are unaffected; `superseded` lists what a retention policy may remove. Markers are
    numbered contiguously, so the latest is found in a few lookups without a directory listing.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._markers = f"{self._location}/_published"
        self._seen = 0

    def new_folder(self) -> str:
        folder = f"{self._location}/data-{uuid.uuid4().hex}"
        files.make_dir(self._spark, folder)
        return folder

    def publish(self, version: Version) -> None:
        self.publish_change(lambda _: version)

    def publish_change(self, update_fn: Callable[[Version | None], Version]) -> None:
        """Apply `update_fn` to the current version and publish it, retrying on write conflicts."""
        while True:
            version = update_fn(self.current())
            content = {"folder": version.name, "facts": version.facts}
            with suppress(FileExistsError):
                return files.create_json(
                    self._spark, self._marker(self._seen + 1), content
                )

    def current(self) -> Version | None:
        stride = 1
        while self._exists(self._seen + stride):
            self._seen, stride = self._seen + stride, 2 * stride
        candidates = range(self._seen + 1, self._seen + stride)
        self._seen += bisect_left(
            candidates, True, key=lambda number: not self._exists(number)
        )
        return self._read(self._seen) if self._seen else None

    def superseded(self) -> list[str]:
        """Return the directories referenced only by previous versions."""
        current = self.current()
        old_folders = dict.fromkeys(
            self._read(number).folder for number in range(1, self._seen)
        )
        return [folder for folder in old_folders if folder != current.folder]

    def _marker(self, number: int) -> str:
        return f"{self._markers}/{number:012d}.json"

    def _exists(self, number: int) -> bool:
        return files.exists(self._spark, self._marker(number))

    def _read(self, number: int) -> Version:
        content = files.read_json(self._spark, self._marker(number))
        return Version(f"{self._location}/{content['folder']}", content["facts"])
