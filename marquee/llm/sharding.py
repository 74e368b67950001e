"""Shuffling a corpus into shards in two passes.

The first pass scatters the rows into buckets small enough for one task's
memory, choosing shard and bucket by seeded hashes.  The second pass shuffles
each bucket (Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it; the
buckets of a shard follow one another, so every row has a place in its shard.

A row's shard depends on its id, the number of shards and the seed alone: each
shard draws a hash for the id and the highest wins.  With one more shard, rows
only move into the new one.

All steps are DataFrame expressions.  The same input, seed and sizes give the
same order.  Null ids share one shard; null texts count as empty.  Rows repeated
with the same id and text fall into one bucket.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.lookup import broadcast_if_small, settle
from marquee.session import fresh_folder

SHARDS = 8
BUCKET_BYTES = 32 << 20


def text_bytes(text_col: str) -> Column:
    """UTF-8 bytes of a text plus one."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1


def shard_of(id_col: str, shards: int, seed: int = 0) -> Column:
    """The shard whose hash for this id is the highest, from 0."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                        lambda shard: F.struct(F.xxhash64(F.lit(seed), F.col(id_col), shard), shard.alias("shard")))
    return F.array_max(draws)["shard"]


def shuffle_into_shards(docs: DataFrame, folder: str, shards: int = SHARDS, seed: int = 0, id_col: str = "doc_id",
                        text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the rows in random order to ``folder``, one subfolder for each shard, and read them back.

    Adds ``shard`` and ``slot``, the row's place in its shard from 0; columns of
    these names are replaced.  A bucket holds about ``bucket_bytes`` of text.
    """
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")])
    total = rows.agg(F.sum(text_bytes(text_col))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col), F.crc32(F.col(text_col).cast("binary"))), F.lit(buckets))
    place = (shard_of(id_col, shards, seed) * buckets + bucket).cast("int")

    counts = rows.groupBy(place.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows"))
    shard = F.floor(F.col("_bucket") / buckets).cast("int")
    before = F.sum("_rows").over(Window.partitionBy(shard).orderBy("_bucket")) - F.col("_rows")
    starts = settle(counts.select("_bucket", before.alias("_start")), "shard-starts")

    scattered = (rows.select(place.alias("_bucket"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"))
                 .repartitionById(shards * buckets, "_bucket").sortWithinPartitions("_bucket", F.col("_row")[id_col]))
    shuffled = (scattered.groupBy("_bucket").agg(F.collect_list("_row").alias("_rows"))
                .join(broadcast_if_small(starts), "_bucket").select("_bucket", "_start", F.posexplode(F.shuffle("_rows", seed)).alias("_at", "_row")))
    (shuffled.select("_row.*", (F.col("_start") + F.col("_at")).alias("slot"), shard.alias("shard"))
     .write.partitionBy("shard").parquet(folder))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, slot long, shard int"
    return docs.sparkSession.read.schema(schema).parquet(folder)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place among eight shards, and its shard if there were nine."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    written = shuffle_into_shards(docs, fresh_folder(spark, "shards"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return written.select("doc_id", text_bytes("text").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
                          "shard", "slot", shard_of("doc_id", SHARDS + 1).alias("grown_shard"))
