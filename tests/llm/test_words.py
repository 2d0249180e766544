"""Memory of Python workers between tasks."""

from __future__ import annotations

import ctypes
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tidepool.llm import words


@pytest.mark.skipif(not hasattr(ctypes.CDLL(None), "malloc_trim"), reason="needs the GNU library")
def test_a_worker_does_not_keep_the_memory_of_its_last_task():
    held = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6
    last = []

    def operate(batch):
        arrays = [np.ones(256) for _ in range(100_000)]  # 200 MB in small pieces
        last.append(np.ones(256))  # stays behind them, so they can't simply be cut off
        yield batch
        del arrays

    before = held()
    list(words.batched(operate)(iter([pa.RecordBatch.from_pydict({"a": [1]})])))
    assert held() < before + 50
