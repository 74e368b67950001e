"""Loading Parquet files into a table so that a stopped load can go on where it was.

The rows of every file are cut into batches of at most ``batch_rows`` by their
position in it.  The table is partitioned by batch, and a second table,
``<name>_progress``, names the batches that are complete.  A restart skips
these.  A batch that was being written when the load stopped is written again
and replaces what is there, so every input row ends up in the table once.

Files must not change between restarts; new ones are picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans import films as FM
from marquee.sources import tables as TS

BATCH_ROWS = 1_000_000
#: Batches written side by side by one job; a stop loses at most these.
BATCHES_AT_ONCE = 64


def load_resumable(spark: SparkSession, source_path: str, schema: T.StructType, store: TS.TableStore, name: str,
                   batch_rows: int = BATCH_ROWS, batches_at_once: int = BATCHES_AT_ONCE) -> DataFrame:
    """Load all rows below ``source_path`` that the catalog table ``name`` lacks; return the table's rows."""
    TS.prepare(spark, store)
    table, progress = store.qualified(name), f"{name}_progress"
    if not TS.exists(spark, store, name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {table} ({columns}, load_batch string) USING parquet "
                  "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (load_batch)")
    if not TS.exists(spark, store, progress):
        TS.create(spark.createDataFrame([], "load_batch string"), store, progress)

    part = F.floor(F.col("_metadata.row_index") / batch_rows)
    source = spark.read.schema(schema).parquet(source_path).select(
        "*", F.col("_metadata.file_path").alias("_file"),
        F.concat_ws("-", F.md5("_metadata.file_path"), part).alias("load_batch"))
    batches = source.select("_file", "load_batch").distinct().checkpoint()
    while True:
        done = TS.read(spark, store, progress)
        chosen = batches.join(done, "load_batch", "left_anti").orderBy("_file", "load_batch").limit(batches_at_once).collect()
        if not chosen:
            return TS.read(spark, store, name).select(*schema.names)
        files, names = {row["_file"] for row in chosen}, [row["load_batch"] for row in chosen]
        (source.where(F.col("_file").isin(*files) & F.col("load_batch").isin(*names)).drop("_file")
         .write.mode("overwrite").insertInto(table))
        TS.append(spark.createDataFrame([(n,) for n in names], "load_batch string"), store, progress)


def resume_ratings_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the ratings log into table ``ratings``, a batch of at most a million rows at a time."""
    store = TS.run_store(spark, "ratings_load")
    return load_resumable(spark, FM.table_path(tables_dir, FM.RATINGS_TABLE), FM.RATINGS_SCHEMA, store, "ratings")
