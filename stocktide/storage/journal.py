"""A commit log of small JSON entries, where only one writer can claim each sequence number."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from stocktide.storage.files import FileSystem


class WriteConflict(RuntimeError):
    """A concurrent writer committed first; no part of this change was published."""


class Journal:
    """An append-only log of immutable entries, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._last_seen = 0

    def last_number(self) -> int:
        """Return the latest entry number, or 0. Uses exponential search to avoid listing files."""
        number, step = self._last_seen, 1
        while step:
            if self._files.exists(self._entry_folder(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._last_seen = number
        return number

    def entry(self, number: int) -> dict[str, Any]:
        """Read the entry with the given sequence number."""
        return self._read(number)["entry"]

    def add(self, number: int, entry: dict[str, Any]) -> None:
        """Like ``try_add``, but raises ``WriteConflict`` if the number is taken."""
        if not self.try_add(number, entry):
            raise WriteConflict(
                f"another writer has added entry {number} to {self._folder}"
            )

    def try_add(self, number: int, entry: dict[str, Any]) -> bool:
        """Commit ``entry`` under ``number``; return False if another writer committed first.

        A rename never replaces a non-empty folder, so reading the entry back shows which
        writer's commit succeeded.
        """
        writer_id = uuid4().hex
        staging_folder = f"{self._folder}/draft-{writer_id}"
        content = json.dumps({"writer": writer_id, "entry": entry})
        self._files.create_text(f"{staging_folder}/entry.json", content)
        self._files.rename(staging_folder, self._entry_folder(number))
        return self._read(number)["writer"] == writer_id

    def _entry_folder(self, number: int) -> str:
        return f"{self._folder}/{number:010d}"

    def _read(self, number: int) -> dict[str, Any]:
        return json.loads(
            self._files.read_text(f"{self._entry_folder(number)}/entry.json")
        )
