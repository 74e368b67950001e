"""Shared pieces of the streaming jobs.

Sources are file streams (Parquet) read with a fixed schema, so every micro-
batch is planned like a batch scan.  Progress lives in a checkpoint folder
under the session's shared folder: a restarted query resumes from its offset
and commit logs, replaying at most the batch that was in flight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

_STORE = "spark.sql.streaming.stateStore"
_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def stream_path(path: str) -> str:
    """A path a file stream accepts: a folder, or a single file as a glob."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        head, tail = path.rsplit("/", 1)
        return f"{head}/{re.sub(r'^(.)', r'[\1]', tail)}"
    return path


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a fixed schema, in file arrival order."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started meanwhile keep their state in RocksDB, with bounded memory, instead of on the executors' heaps.

    A query keeps the settings it was started with, also when it is resumed
    from its checkpoint.  A state store that the session names is left alone.
    """
    chosen = {} if spark.conf.get(f"{_STORE}.providerClass") != _IN_MEMORY else {
        f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STORE}.rocksdb.boundedMemoryUsage": "true", f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false"}
    before = {key: spark.conf.get(key, None) for key in chosen}
    try:
        for key, value in chosen.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def publish_changes(agg: DataFrame, table: str, checkpoint: str,
                    processing_time: str | None = None) -> StreamingQuery:
    """Run a stateful aggregate, appending the rows each batch changed to ``table``.

    Rows carry the number of their batch, so ``newest_rows`` reads the current
    result at any time.  A batch replayed after a restart appends the same rows
    under the same number, which changes nothing.  Without ``processing_time``
    the query processes what is available and stops; with it (for example
    ``"1 minute"``) it keeps running.
    """
    def write(batch: DataFrame, number: int) -> None:
        (batch.withColumn("_batch", F.lit(number).cast("bigint"))
         .write.mode("append").format("parquet").saveAsTable(table))

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    with state_on_disk(agg.sparkSession):
        return writer.start()


def newest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of a table written by ``publish_changes``."""
    columns = [c for c in changes.columns if c != "_batch"]
    values = F.struct(*[c for c in columns if c not in keys])
    newest = changes.groupBy(*keys).agg(F.max_by(values, "_batch").alias("_row"))
    return newest.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in columns])
