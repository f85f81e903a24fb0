"""Tables and byte-range files in the shared folder of the session.

Tables cut the lineage of a job: once written, a lost executor costs no more
than the tasks that ran on it.  Files are written and read inside tasks
through pyarrow's file systems.  Every file gets a name of its own, and only
names that reach a committed index are ever read, so a task that is retried
or runs twice leaves at most an unused file behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

from pyarrow import fs
from pyspark.sql import DataFrame

from boxwise.session import fresh_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder shared by all executors and read it back."""
    path = fresh_folder(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions.

    Given outright, it keeps adaptive execution from merging the small rows of
    an index into one task, which would then read all the files.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``uri``; Hadoop's ``file:/x`` counts as ``/x``."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


class RecordFiles:
    """Appends records to new files below ``folder``, each of about ``max_bytes`` at most."""

    def __init__(self, folder: str, suffix: str, max_bytes: int = 1 << 30, header: bytes = b""):
        self.store, self.folder = open_store(folder)
        self.store.create_dir(self.folder, recursive=True)
        self.suffix, self.max_bytes, self.header = suffix, max_bytes, header
        self.out, self.name, self.size = None, "", 0

    def append(self, record: bytes) -> tuple[str, int]:
        """Write one record; return its file name and offset."""
        if self.out is not None and self.size + len(record) > self.max_bytes:
            self.close()
        if self.out is None:
            self.name = uuid.uuid4().hex + self.suffix
            self.out = self.store.open_output_stream(f"{self.folder}/{self.name}", compression=None,
                                                     buffer_size=1 << 20)
            self.out.write(self.header)
            self.size = len(self.header)
        offset = self.size
        self.out.write(record)
        self.size += len(record)
        return self.name, offset

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None


def read_ranges(folder: str, ranges: Iterable[tuple[str, int, int]], max_gap: int = 1 << 16,
                max_read: int = 8 << 20) -> Iterator[memoryview]:
    """Bytes of each (file, offset, length), given in file and offset order.

    Neighbours at most ``max_gap`` bytes apart share one read, up to
    ``max_read`` bytes at a time (a longer record is read alone).
    """
    store, root = open_store(folder)
    name, source = None, None
    group: list[tuple[int, int]] = []

    def fetch() -> Iterator[memoryview]:
        if group:
            first = group[0][0]
            last = max(o + n for o, n in group)
            data = memoryview(source.read_at(last - first, first))
            for offset, length in group:
                yield data[offset - first:offset - first + length]
            group.clear()

    for file, offset, length in ranges:
        end = group[-1][0] + group[-1][1] if group else 0
        if file != name or group and not (0 <= offset - group[0][0] and offset - end <= max_gap
                                          and offset + length - group[0][0] <= max_read):
            yield from fetch()
        if file != name:
            if source is not None:
                source.close()
            name, source = file, store.open_input_file(f"{root}/{file}")
        group.append((offset, length))
    yield from fetch()
    if source is not None:
        source.close()
