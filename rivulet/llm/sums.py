"""Sums of arrays over all partitions of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rivulet.llm.tables import tidy

_SLICE = 1 << 14
#: Tasks whose totals are added up together before all are.
_TOGETHER = 256


def summed(rows: DataFrame, size: int, parts: Callable[[pa.RecordBatch], Iterable[np.ndarray]]) -> np.ndarray:
    """The sum of all arrays of ``size`` numbers that ``parts`` makes of the batches.

    Each task adds up its own. The totals are then added slice by slice, first those of
    neighbouring tasks and then the rest, so that no task reads an array from every other
    one, and only one array of the given size reaches the driver.
    """

    @tidy
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-size // _SLICE) * _SLICE)
        for batch in batches:
            for part in parts(batch):
                total[:size] += part
        slices = total.astype("<f4").reshape(-1, _SLICE)
        near = np.full(len(slices), TaskContext.get().partitionId() // _TOGETHER)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(slices))), pa.array(near), pa.array([s.tobytes() for s in slices])], ["slice", "near", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, None
        for batch in batches:
            for *place, sums in zip(*(column.to_pylist() for column in batch.columns)):
                if place != at:
                    if at:
                        yield _row(*at, total)
                    at, total = place, np.zeros(_SLICE)
                total += np.frombuffer(sums, f"<f{len(sums) // _SLICE}")  # single precision from the tasks, double after
        if at:
            yield _row(*at, total)

    kind = "slice long, near long, sums binary"
    near = rows.mapInArrow(own, kind).repartition("slice", "near").sortWithinPartitions("slice", "near").mapInArrow(added, kind)
    every = near.selectExpr("slice", "0L AS near", "sums").repartition("slice").sortWithinPartitions("slice").mapInArrow(added, kind)
    out = np.zeros((-(-size // _SLICE), _SLICE))
    for number, _, sums in every.collect():
        out[number] = np.frombuffer(sums, "<f8")
    return out.ravel()[:size]


def _row(number: int, near: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([near]), pa.array([total.tobytes()])], ["slice", "near", "sums"])
