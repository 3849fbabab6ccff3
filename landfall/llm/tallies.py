"""Counting inside a task before anything is shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Entries that a task holds before it hands them on.
HELD = 1 << 19


def merged(parts: list[tuple[np.ndarray, np.ndarray, pa.Table]]) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """One entry for each key, with the sum of its counts."""
    keys, first, place = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
    counts = np.zeros(len(keys), dtype=np.int64)
    np.add.at(counts, place, np.concatenate([p[1] for p in parts]))
    return keys, counts, pa.concat_tables([p[2] for p in parts]).take(pa.array(first))


def tallied(parts: Iterator[tuple[np.ndarray, np.ndarray, pa.Table]], held: int = HELD) -> Iterator[pa.RecordBatch]:
    """Add up equal entries: each part has 64-bit keys, counts, and the columns that a key stands for.

    Yields the columns and their count ``n``. An entry may come more than once, as a
    task holds no more than about ``held`` of them, so a sum over all tasks must follow.
    """
    waiting: list[tuple[np.ndarray, np.ndarray, pa.Table]] = []
    size = 0

    def hand_on() -> Iterator[pa.RecordBatch]:
        for _, counts, columns in waiting:
            yield from columns.append_column("n", pa.array(counts)).combine_chunks().to_batches()

    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size > held:
            waiting = [merged(waiting)]
            size = len(waiting[0][0])
            if size > held // 2:
                yield from hand_on()
                waiting, size = [], 0
    if size:
        waiting = [merged(waiting)]
        yield from hand_on()
