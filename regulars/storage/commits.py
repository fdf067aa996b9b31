"""A job's commit pointer to its tables: versioned JSON files, of which the latest is current."""

import json
from typing import Any

from regulars.storage.files import Location

State = dict[str, Any]


class ConcurrentWriteError(RuntimeError):
    """Raised when a table has a conflicting writer. The rejected writer commits nothing."""


class Pointer:
    """The versioned states that one job has committed to ``folder``. Version 0 is empty."""

    def __init__(self, folder: Location):
        self._folder, self._latest = folder, (0, {})

    def state_at(self, version: int) -> State:
        return json.loads(self._file(version).read_text())

    def latest(self) -> tuple[int, State]:
        """Return the latest version and its state.

        Versions are contiguous, so an exponential search finds it without listing the folder.
        """
        version, step = self._latest[0], 1
        while step:
            exists = self._file(version + step).exists()
            version, step = (
                (version + step, step * 2) if exists else (version, step // 2)
            )
        if version != self._latest[0]:
            self._latest = version, self.state_at(version)
        return self._latest

    def advance(self, version: int, state: State) -> None:
        if not self._file(version).publish(json.dumps(state)):
            raise ConcurrentWriteError(
                f"another run of this job has committed to {self._folder}"
            )

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"
