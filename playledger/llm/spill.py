"""Arrays and a priority queue that spill to disk when they exceed a memory budget.

Spill files are anonymous temporary files in Spark's local directory and are deleted when the task
ends. Nothing reads them afterwards, so losing an executor only requires retrying the task.
"""

from __future__ import annotations

import io
import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_HEAD_SIZE = 16384
_SAMPLE_STRIDE = 64
_MAX_RUNS = 64
NO_KEY = np.iinfo(np.int64).max


def _create_spill_file() -> BinaryIO:
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0]
    return tempfile.TemporaryFile(dir=spill_dir or None)


@dataclass(frozen=True)
class MemoryBudget:
    """The maximum number of bytes that a single array or queue may keep in memory."""

    memory_bytes: int

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled random-access array, memory-mapped if it exceeds the budget."""
        if size * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(size, dtype)
        with _create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def parts(self, size: int) -> Iterator[slice]:
        """Split a scan over `size` elements into chunks whose working copies fit in memory."""
        chunk_size = max(1, self.memory_bytes // 64)
        return (
            slice(start, min(start + chunk_size, size))
            for start in range(0, size, chunk_size)
        )


class AppendOnlyArray:
    """A spillable array that is written sequentially and whose length is not known in advance."""

    def __init__(self, budget: MemoryBudget, dtype: type) -> None:
        self._budget, self._dtype = budget, dtype
        self._file: BinaryIO = io.BytesIO()
        self.size = 0

    def append(self, values: np.ndarray) -> None:
        """Append values, spilling to disk once the budget is exceeded."""
        self._file.write(np.ascontiguousarray(values, self._dtype).data)
        self.size += len(values)
        if (
            isinstance(self._file, io.BytesIO)
            and self._file.tell() > self._budget.memory_bytes
        ):
            buffer, self._file = self._file, _create_spill_file()
            self._file.write(buffer.getbuffer())

    def finish(self) -> np.ndarray:
        """Return all appended values as one array."""
        if isinstance(self._file, io.BytesIO):
            return np.frombuffer(self._file.getbuffer(), self._dtype)
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class PriorityQueue:
    """A priority queue with bulk push and pop of entries as two-row arrays: keys and values.

    Keys must be unique. The smallest entries are kept in a sorted head buffer; the rest are stored
    in sorted runs, which spill to disk beyond the budget and are only read sequentially (Bingmann,
    Keh and Sanders, "A Bulk-Parallel Priority Queue in External Memory with STXXL").
    """

    def __init__(self, budget: MemoryBudget) -> None:
        self._budget = budget
        self._head = np.empty((2, 0), np.int64)
        self._unsorted: list[np.ndarray] = []
        self._unsorted_bytes = 0
        self._runs: list[np.ndarray] = []
        self._held_bytes = 0

    def push(self, entries: np.ndarray) -> None:
        """Add entries, which must be sorted by key."""
        if self._head.size and (
            split_index := entries[0].searchsorted(self._head[0, -1])
        ):
            self._head = _merge_runs([self._head, entries[:, :split_index]])
            entries = entries[:, split_index:]
        if entries.size:
            self._unsorted.append(entries)
            self._unsorted_bytes += entries.nbytes
        if 4 * self._unsorted_bytes > self._budget.memory_bytes:
            self._start_run()

    def peek(self, count: int) -> np.ndarray:
        """Return up to `count` smallest entries in order; empty only if the queue is empty."""
        if not self._head.size:
            self._start_run()
            if self._runs:
                self._head = _pop_smallest(self._runs)
        return self._head[:, :count]

    def drop(self, count: int) -> None:
        """Remove the first `count` entries returned by `peek`."""
        self._head = self._head[:, count:]

    def _start_run(self) -> None:
        if self._unsorted:
            run = _merge_runs(self._unsorted)
            self._unsorted, self._unsorted_bytes = [], 0
            self._runs.append(self._room_for(run.shape[1]))
            self._runs[-1][:] = run
        if len(self._runs) > _MAX_RUNS:
            self._merge_shortest_runs()

    def _merge_shortest_runs(self) -> None:
        self._runs.sort(key=np.size)
        shortest_runs, self._runs = (
            self._runs[: _MAX_RUNS // 2],
            self._runs[_MAX_RUNS // 2 :],
        )
        merged_run = self._room_for(sum(run.shape[1] for run in shortest_runs))
        write_offset = 0
        while shortest_runs:
            chunk = _pop_smallest(shortest_runs)
            merged_run[:, write_offset : write_offset + chunk.shape[1]] = chunk
            write_offset += chunk.shape[1]
        self._runs.append(merged_run)

    def _room_for(self, count: int) -> np.ndarray:
        remaining_budget = MemoryBudget(self._budget.memory_bytes - self._held_bytes)
        run = remaining_budget.zeros(2 * count, np.int64).reshape(2, count)
        self._held_bytes += run.nbytes
        return run


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    entries = np.concatenate(runs, axis=1)
    return entries.take(entries[0].argsort(kind="stable"), axis=1)


def _pop_smallest(runs: list[np.ndarray]) -> np.ndarray:
    """Remove roughly `_HEAD_SIZE` of the smallest entries from `runs` and return them in order."""
    samples = np.concatenate(
        [run[0, : _HEAD_SIZE + 1 : _SAMPLE_STRIDE] for run in runs]
    )
    pivot_index = _HEAD_SIZE // _SAMPLE_STRIDE
    pivot_key = (
        np.partition(samples, pivot_index)[pivot_index]
        if len(samples) > pivot_index
        else NO_KEY
    )
    split_indices = [run[0].searchsorted(pivot_key) for run in runs]
    popped = [
        run[:, :split_index]
        for run, split_index in zip(runs, split_indices)
        if split_index
    ]
    runs[:] = [
        run[:, split_index:]
        for run, split_index in zip(runs, split_indices)
        if split_index < run.shape[1]
    ]
    return _merge_runs(popped)
