"""What tasks of the text operators leave behind in their Python worker."""

import re
import sys
from pathlib import Path

import pytest

from hazardcast.llm.work import frugal


def used_mb():
    return int(re.search(r"\nAnonymous:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024


@pytest.mark.skipif(sys.platform != "linux", reason="reads the memory in use from /proc")
def test_a_task_returns_its_memory_when_it_ends():
    last = []

    def task(batches):
        known = [bytes(4000) for _ in range(25_000)]
        last.append(bytes(4000))  # what lives on at the top of the heap keeps all below it
        yield from (used_mb() for _ in batches)
        known.clear()

    list(frugal(iter)([]))  # returns what other tests have left
    before = used_mb()
    (during,) = frugal(task)([None])
    assert during - before > 80
    assert used_mb() - before < 30
