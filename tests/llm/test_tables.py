import re
from pathlib import Path

import numpy as np
import pyarrow as pa

from rivulet.llm.tables import tidy


def held() -> int:
    """Bytes of memory that this process holds apart from mapped files."""
    return int(re.search(r"\nRssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) << 10


def scattered() -> list[np.ndarray]:
    """The few arrays left of many: the memory between them is free, but below the heap's end."""
    arrays = [np.ones(8_000) for _ in range(2_000)]
    return arrays[::100]


def test_workers_give_back_memory_after_a_column():
    before = held()
    kept = tidy(scattered)()
    assert len(kept) == 20 and held() - before < 40 << 20


def test_workers_give_back_memory_after_a_task():
    def run(batches):
        for batch in batches:
            kept.extend(scattered())
            yield batch

    before, kept, batch = held(), [], pa.record_batch({"n": [1]})
    assert list(tidy(run)(iter([batch, batch]))) == [batch, batch]
    assert len(kept) == 40 and held() - before < 40 << 20
