"""The stateful processor behind joins of two streams, for ``transformWithStateInPandas``.

It keeps its rows in the checkpointed state store; a restart resumes from the state of the
last committed batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


class JoinChangelog(StatefulProcessor):
    """Per join key, the changelog of a stream-stream equi-join (inner, left, right or
    full). Rows of both sides are kept in state. A batch emits ``+I`` for the pairs that
    its rows take part in, and ``-D`` for padded rows whose first partner has arrived;
    older pairs are not looked at again. Applying the changelog gives the join of
    everything seen so far. A null key never matches.

    Input rows carry ``join_side`` (0 left, 1 right) and both sides' columns."""

    def __init__(self, how: str, left: list[str], right: list[str]):
        self.how, self.left, self.right = how, left, right

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.lrows = handle.getListState("left", ", ".join(f"{c} STRING" for c in self.left))
        self.rrows = handle.getListState("right", ", ".join(f"{c} STRING" for c in self.right))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        def text(v):
            return None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v)

        pdf = pd.concat(list(rows), ignore_index=True)
        new_l = [tuple(text(v) for v in r) for r in pdf.loc[pdf["join_side"] == 0, self.left].itertuples(index=False)]
        new_r = [tuple(text(v) for v in r) for r in pdf.loc[pdf["join_side"] == 1, self.right].itertuples(index=False)]
        pad_l, pad_r = (None,) * len(self.left), (None,) * len(self.right)
        keeps_l, keeps_r = self.how in ("left", "full"), self.how in ("right", "full")
        if key[0] is None:
            out = [("+I", *row, *pad_r) for row in new_l if keeps_l] + [("+I", *pad_l, *row) for row in new_r if keeps_r]
            yield pd.DataFrame(out, columns=["op", *self.left, *self.right])
            return
        had_l, had_r = self.lrows.exists(), self.rrows.exists()
        # The stored rows of a side matter only to new rows of the other.
        old_l = [tuple(r) for r in self.lrows.get()] if new_r and had_l else []
        old_r = [tuple(r) for r in self.rrows.get()] if new_l and had_r else []
        out = []
        if keeps_l and not had_r:
            out += [("-D", *row, *pad_r) for row in old_l] if new_r else [("+I", *row, *pad_r) for row in new_l]
        if keeps_r and not had_l:
            out += [("-D", *pad_l, *row) for row in old_r] if new_l else [("+I", *pad_l, *row) for row in new_r]
        out += [("+I", *a, *b) for a in new_l for b in [*old_r, *new_r]] + [("+I", *a, *b) for a in old_l for b in new_r]
        if new_l:
            self.lrows.appendList(new_l)
        if new_r:
            self.rrows.appendList(new_r)
        yield pd.DataFrame(out, columns=["op", *self.left, *self.right])

    def close(self) -> None:
        pass
