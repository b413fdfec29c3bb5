"""Append-only log for persisting job progress."""

import json
from collections.abc import Sequence
from threading import Lock
from typing import Any

from ledgerclose.sources.folders import Folder


class RecordLog(Sequence[dict[str, Any]]):
    """An append-only sequence of records, stored as numbered JSON files and loaded lazily."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._length = folder.count("*.json")
        self._known: dict[int, dict[str, Any]] = {}
        self._lock = Lock()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> dict[str, Any]:
        offset = range(self._length)[index]
        if offset not in self._known:
            self._known[offset] = json.loads(self._folder.read_text(_file_name(offset)))
        return self._known[offset]

    def append(self, **record: Any) -> None:
        """Append a record. Values that are not JSON-serializable are stored as strings."""
        payload = json.dumps(record, default=str)
        with self._lock:
            self._folder.create_text(_file_name(self._length), payload)
            self._known[self._length] = json.loads(payload)
            self._length += 1


def _file_name(offset: int) -> str:
    return f"{offset:010d}.json"
