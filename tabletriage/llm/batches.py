"""Reading the sorted rows of a partition group by group, whatever Arrow batches they come in."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that each hold all rows of one or more values of the integer column ``key``.

    The partition has to be sorted by ``key``, without nulls in it. Only the rows of the
    last value seen wait in memory for the next batch.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        last = int(np.searchsorted(keys, keys[-1], side="left"))
        if last:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)
