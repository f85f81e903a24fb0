"""Tasks that stay small however large the tables are.

A task holds its share of the rows while it sorts or groups them.  With a fixed
number of shuffle partitions that share grows with the tables; here it does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 1_000_000
PARTITIONS = "spark.sql.shuffle.partitions"
# What one task reads at most, from files and from a shuffle whose small partitions are joined.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def partitions_for(*tables: DataFrame) -> int:
    """A partition for every million rows of stored ``tables``, and no fewer than the session asks for."""
    rows = sum(table.count() for table in tables)
    return max(int(tables[0].sparkSession.conf.get(PARTITIONS)), -(-rows // ROWS_PER_PARTITION))


@contextmanager
def small_tasks(*tables: DataFrame) -> Iterator[None]:
    """Jobs that run inside the block give each task a bounded share of ``tables``."""
    conf = tables[0].sparkSession.conf
    settings = {PARTITIONS: str(partitions_for(*tables)), **TASK_BYTES}
    before = {key: conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            conf.set(key, value)
