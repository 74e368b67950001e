"""Table targets: create, replace, truncate-and-reload and append, with an audit.

A ``TableStore`` is either a catalog database (Parquet tables under a shared
folder) or a JDBC database.  The write modes map onto Spark's writers:

* create   -> ``errorifexists``: fails, writing nothing, when the table exists
* replace  -> ``overwrite``: drops the table with its definition and recreates it
* truncate -> ``TRUNCATE TABLE`` (catalog) or ``overwrite`` + ``truncate`` (JDBC):
  empties the table and keeps its definition; creates it when absent
* append   -> ``append``, in bounded batches: each written file holds at most
  ``batch_rows`` rows (``maxRecordsPerFile``); over JDBC each insert batch
  does (``batchsize``) and every partition commits on its own.

Every load is measured with an ``Observation`` on the written DataFrame, so
the row count comes from the write itself, not a second scan.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import fresh_folder

AUDIT_SCHEMA = "table_name string, rows_loaded bigint, status string, error_class string, seconds double"


@dataclass(frozen=True)
class TableStore:
    """Where loaded tables live."""
    database: str | None = None
    location: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_jdbc(self) -> bool:
        return self.jdbc_url is not None

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`" if self.database else f"`{name}`"


def catalog_store(database: str, location: str | None = None) -> TableStore:
    return TableStore(database=database, location=location)


def jdbc_store(url: str, **properties: str) -> TableStore:
    return TableStore(jdbc_url=url, jdbc_properties=dict(properties))


def run_store(spark: SparkSession, purpose: str) -> TableStore:
    """A new catalog database under the shared folder, for one run of a job."""
    location = fresh_folder(spark, purpose)
    name = "marquee_" + location.rsplit("/", 1)[-1].replace("-", "_")
    store = catalog_store(name, location)
    prepare(spark, store)
    return store


def prepare(spark: SparkSession, store: TableStore) -> None:
    if store.is_jdbc or not store.database:
        return
    loc = f" LOCATION '{store.location}'" if store.location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{store.database}`{loc}")


def exists(spark: SparkSession, store: TableStore, name: str) -> bool:
    if store.is_jdbc:
        try:
            (spark.read.format("jdbc").option("url", store.jdbc_url)
             .option("query", f"SELECT * FROM {name} WHERE 1 = 0")
             .options(**store.jdbc_properties).load().schema)
            return True
        except Exception:
            return False
    return spark.catalog.tableExists(store.qualified(name).replace("`", ""))


def read(spark: SparkSession, store: TableStore, name: str) -> DataFrame:
    if store.is_jdbc:
        return (spark.read.format("jdbc").option("url", store.jdbc_url).option("dbtable", name)
                .options(**store.jdbc_properties).load())
    return spark.table(store.qualified(name))


def jdbc_ready(df: DataFrame) -> DataFrame:
    """List, map and struct columns as JSON text, which every database can store."""
    return df.select(*[F.to_json(F.col(f"`{f.name}`")).alias(f.name)
                       if f.dataType.typeName() in ("array", "map", "struct") else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def _jdbc_writer(df: DataFrame, store: TableStore, name: str, batch_rows: int | None = None):
    w = (jdbc_ready(df).write.format("jdbc").option("url", store.jdbc_url).option("dbtable", name)
         .options(**store.jdbc_properties))
    if batch_rows:
        w = w.option("batchsize", str(min(batch_rows, 10000)))
    return w


def create(df: DataFrame, store: TableStore, name: str) -> None:
    """Create the table from ``df``; fail without writing when it exists."""
    if store.is_jdbc:
        _jdbc_writer(df, store, name).mode("errorifexists").save()
    else:
        df.write.mode("errorifexists").format("parquet").saveAsTable(store.qualified(name))


def replace(df: DataFrame, store: TableStore, name: str) -> None:
    """Drop any table of that name, with its definition, and recreate it from ``df``."""
    if store.is_jdbc:
        _jdbc_writer(df, store, name).mode("overwrite").option("truncate", "false").save()
    else:
        df.write.mode("overwrite").format("parquet").saveAsTable(store.qualified(name))


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as compressed Parquet below the shared folder and read back, for results that are used several times."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def truncate(spark: SparkSession, store: TableStore, name: str, schema: T.StructType) -> None:
    """Empty the table keeping its definition; create it (empty) when absent."""
    empty = spark.createDataFrame([], schema)
    if store.is_jdbc:
        _jdbc_writer(empty, store, name).mode("overwrite").option("truncate", "true").save()
    elif exists(spark, store, name):
        spark.sql(f"TRUNCATE TABLE {store.qualified(name)}")
    else:
        empty.write.format("parquet").saveAsTable(store.qualified(name))


def append(df: DataFrame, store: TableStore, name: str, batch_rows: int = 1_000_000) -> None:
    """Append every row of ``df`` in batches of at most ``batch_rows`` rows."""
    if store.is_jdbc:
        _jdbc_writer(df, store, name, batch_rows).mode("append").save()
        return
    spark = df.sparkSession
    target = store.qualified(name)
    if exists(spark, store, name):
        cols = spark.table(target).columns
        df.select(*cols).write.option("maxRecordsPerFile", batch_rows).insertInto(target)
    else:
        df.write.option("maxRecordsPerFile", batch_rows).format("parquet").saveAsTable(target)


def audited(table_name: str, df: DataFrame, load: Callable[[DataFrame], None]) -> Row:
    """Run ``load`` on ``df`` and return its audit row.

    ``rows_loaded`` is counted by an observation attached to the written
    DataFrame.  A failure is recorded (status 'failed', the error's class)
    and the exception is attached to the row's owner via ``LoadFailed``.
    """
    obs = Observation(f"load_{table_name}_{time.time_ns()}")
    watched = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    start = time.perf_counter()
    try:
        load(watched)
    except Exception as ex:
        return Row(table_name=table_name, rows_loaded=None, status="failed",
                   error_class=type(ex).__name__, seconds=time.perf_counter() - start, _error=ex)
    rows = obs.get.get("rows", 0)
    return Row(table_name=table_name, rows_loaded=int(rows), status="ok", error_class=None,
               seconds=time.perf_counter() - start, _error=None)


class LoadFailed(RuntimeError):
    """A load failed; ``audit`` holds the audit rows recorded so far."""

    def __init__(self, audit: list[Row]):
        failed = [r["table_name"] for r in audit if r["status"] == "failed"]
        super().__init__(f"load failed for {failed}")
        self.audit = audit


def audit_frame(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """The audit rows as a DataFrame (one row per load)."""
    data = [(r["table_name"], r["rows_loaded"], r["status"], r["error_class"], float(r["seconds"]))
            for r in rows]
    return spark.createDataFrame(data, AUDIT_SCHEMA)
