"""Helpers for intermediate tables: cutting lineage compactly, and joining short lists without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import fresh_folder

#: Ids that are broadcast at most; about 32 MB on every executor.
MOST_BROADCAST = 1_000_000


def broadcast_if_small(ids: DataFrame, most: int = MOST_BROADCAST) -> DataFrame:
    """Mark a checkpointed table of ids for broadcast when it has at most ``most`` rows.

    A longer list is left to the planner, which then shuffles both sides.
    """
    return F.broadcast(ids) if ids.count() <= most else ids


def settle(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table as Parquet below the shared folder and read it back.

    Like ``checkpoint()`` this ends the table's lineage in storage that all
    executors share, but in compressed columns.
    """
    folder = fresh_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
