"""A task-local priority queue that spills sorted runs to storage when it is full."""

from __future__ import annotations

import heapq
import io
import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack

from caregrid.sources import task_files


class SpillingQueue(ExitStack):
    """A min-priority queue whose entries are lists of JSON values. Deletes its spill files on exit.

    It holds at most ``capacity`` entries in memory, plus the head of each spilled run.
    """

    def __init__(self, folder: str, capacity: int) -> None:
        super().__init__()
        self.folder = folder
        self.capacity = capacity
        self.n_runs = 0
        self._recent: list[list] = []
        self._runs: list[tuple[list, int, Iterator[list]]] = []

    def push(self, entry: list) -> None:
        """Add an entry, spilling to storage if the queue exceeds its capacity."""
        heapq.heappush(self._recent, entry)
        if len(self._recent) > self.capacity:
            self._spill()

    def pop_through(self, key: object) -> Iterator[list]:
        """Pop and yield all entries whose first value is at most ``key``."""
        while self._recent and self._recent[0][0] <= key:
            yield heapq.heappop(self._recent)
        while self._runs and self._runs[0][0][0] <= key:
            entry, run_id, run = heapq.heappop(self._runs)
            self._advance(run_id, run)
            yield entry

    def _advance(self, run_id: int, run: Iterator[list]) -> None:
        if (head := next(run, None)) is not None:
            heapq.heappush(self._runs, (head, run_id, run))

    def _spill(self) -> None:
        fs, path = task_files.resolve_filesystem(
            f"{self.folder}/queue-run-{uuid.uuid4().hex}.jsonl"
        )
        with fs.open_output_stream(path) as sink:
            self.callback(fs.delete_file, path)
            sink.write("\n".join(map(json.dumps, sorted(self._recent))).encode())

        def read_entries() -> Iterator[list]:
            with io.TextIOWrapper(fs.open_input_stream(path), "utf-8") as lines:
                yield from map(json.loads, lines)

        run, self._recent = read_entries(), []
        self.callback(run.close)
        self.n_runs += 1
        self._advance(self.n_runs, run)
