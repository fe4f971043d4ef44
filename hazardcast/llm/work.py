"""What the text operators share: names of rows that have no key of their own, and thrift in tasks."""

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(doc_id: str, text: str) -> Column:
    """16 bytes that name a row by its id and text, nulls included.  Rows that
    repeat one another share the key, and every decision made with it."""
    given = F.concat_ws(":", F.coalesce(F.col(doc_id).cast("string"), F.lit("-")), F.col(text).isNull().cast("string"),
                        F.coalesce(F.col(text), F.lit("")))
    return F.unhex(F.md5(given.cast("binary")))


def frugal(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, which works through the batches of a partition, returning its
    memory to the system at the end.  Python workers live on for later tasks,
    and by themselves would keep the most that any task has needed."""
    @functools.wraps(task)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
            if trim:
                trim(0)
    return run
