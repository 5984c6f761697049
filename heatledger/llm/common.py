"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import functools
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WHITE = re.compile(rb"[\x20\x09-\x0D]")


class Memo:
    """Results of a pure function, computed in bulk once per distinct argument of a task.

    The table is emptied when its keys reach ``limit`` characters (each counts 40 more), so its memory stays
    bounded however many distinct arguments a task meets.
    """

    def __init__(self, func: Callable[[list], list], limit: int = 8_000_000) -> None:
        self.func, self.limit, self.size = func, limit, 0
        self.table: dict[Any, Any] = {}

    def learn(self, keys: Iterable[Any]) -> Callable[[Any], Any]:
        """Makes the results of all ``keys`` known and returns the look-up function."""
        if self.size >= self.limit:
            self.table.clear()
            self.size = 0
        missing = list(set(keys).difference(self.table))
        self.table.update(zip(missing, self.func(missing), strict=True))
        self.size += sum(map(len, missing)) + 40 * len(missing)
        return self.table.__getitem__


def portions(texts: Iterable, characters: int = 500_000) -> Iterator[list[str]]:
    """The texts of a batch in order, null as empty, in lists that end once they hold so many characters."""
    held: list[str] = []
    size = 0
    for text in texts:
        held.append((text.as_py() if isinstance(text, pa.Scalar) else text) or "")
        size += len(held[-1])
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held


def word_lists(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text, cut at ASCII white space, in lists from about ``size`` bytes each.

    So a very long text doesn't need memory for all its words at once.
    """
    start = 0
    while start < len(data):
        gap = _WHITE.search(data, start + size)
        end = gap.start() if gap else len(data)
        yield data[start:end].split()
        start = end


def packed(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """All columns of ``rows`` as one, ``row``, beside others made from them.

    Whatever names are added later, none clashes with a column of ``rows``; selecting ``row.*`` gives them back.
    """
    return rows.select(F.struct(*[F.col(f"`{name}`") for name in rows.columns]).alias("row"), *columns)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Writes ``rows`` to a new folder and returns them as read from there, with a plan of their own."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark deletes the shuffle files of a query when it ends.

    Otherwise they stay until the JVM collects its garbage.  For jobs that write each step to a table and go on from there.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def release() -> None:
    """Gives freed memory of this Python process back to the machine."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc has it
        trim(0)


def releasing(task: Callable[..., Iterator[Any]]) -> Callable[..., Iterator[Any]]:
    """A task function that gives its memory back to the machine when it ends.

    Python workers stay for later tasks.  Without this, an idle one keeps what its largest task needed.
    """

    @functools.wraps(task)
    def run(batches: Iterator[Any]) -> Iterator[Any]:
        yield from task(batches)
        release()

    return run


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder URI (file, hdfs, s3, gs) or of an absolute local path."""
    return pafs.FileSystem.from_uri(uri)


def read_local_file(path: str) -> bytes:
    """Whole content of a vocabulary file on the machine that builds the job; tasks get the bytes, not the path."""
    with open(path, "rb") as file:
        return file.read()
