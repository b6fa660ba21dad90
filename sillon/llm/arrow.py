"""Small helpers for functions that run over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, so results derived from them stay small.

    A single longer text makes a batch of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def key_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
               arrays: Callable[[pa.Table], dict[str, np.ndarray]]) -> Iterator[dict[str, np.ndarray]]:
    """Runs of equal keys from batches sorted by ``keys``, as slices of ``arrays(table)``.

    Only one batch and the run it leaves open are held at a time.
    """
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        starts = _run_starts(table, keys)
        yield from _slices(arrays(table.slice(0, starts[-1])), starts)
        rest = table.slice(starts[-1])
    if rest is not None:
        yield from _slices(arrays(rest), np.array([0, rest.num_rows]))


def _run_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for k in keys:
        values = table.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _slices(values: dict[str, np.ndarray], starts: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    for a, b in zip(starts[:-1], starts[1:]):
        yield {name: v[a:b] for name, v in values.items()}
