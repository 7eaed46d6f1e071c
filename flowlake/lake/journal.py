"""An append-only log of small JSON records, where the latest record is the current state."""

from __future__ import annotations

import json
from typing import Any

from flowlake.lake.files import Folder


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed the same sequence number."""


class Journal:
    """A log of immutable records with contiguous sequence numbers starting at 1."""

    def __init__(self, folder: Folder, subfolder: str) -> None:
        self._folder = folder
        self._subfolder = subfolder
        self._known = 0

    def latest(self) -> int:
        """Return the latest sequence number, or 0 if the journal is empty.

        Uses exponential search to avoid listing a large directory.
        """
        seq_num, step = self._known, 1
        while step:
            if self._folder.exists(self._name(seq_num + step)):
                seq_num, step = seq_num + step, step * 2
            else:
                step //= 2
        self._known = seq_num
        return seq_num

    def read(self, seq_num: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(self._name(seq_num)))

    def write(self, seq_num: int, record: dict[str, Any]) -> None:
        try:
            self._folder.write_text(self._name(seq_num), json.dumps(record, indent=1))
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"{exc} was written by someone else") from exc
        self._known = seq_num

    def _name(self, seq_num: int) -> str:
        return f"{self._subfolder}/{seq_num:010d}.json"
