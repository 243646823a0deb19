"""Seeded two-pass external shuffle of records into training shards.

Pass one scatters the records with seeded hashes: the record's id picks the shard (the highest of one hash per
shard wins, so growing by one shard moves records only into the new one), and a second hash picks one of the
shard's buckets.  There are as many buckets as keep one within ``bucket_bytes``.  Pass two loads one bucket at
a time, applies a Fisher-Yates shuffle seeded by the bucket's number and writes it.

A null text has no bytes; records without an id share the shard of the null id but spread over its buckets.
Wholly equal records land in one bucket, in any order, as they cannot be told apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.session import job_dir, ship_package


def shard_of(key: str, shards: int, seed: int) -> Column:
    """The shard, from 0, whose seeded hash of the key is highest."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), F.col(key)).alias("draw"), F.lit(s).alias("shard"))
             for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def fisher_yates(n: int, seed: int) -> np.ndarray:
    """A uniformly drawn order of ``n`` items: each position, from the last, swaps with one at or before it."""
    order = np.arange(n)
    swaps = np.random.default_rng(seed).integers(0, np.arange(n, 0, -1))
    for last, pick in zip(range(n - 1, 0, -1), swaps.tolist(), strict=False):
        order[last], order[pick] = order[pick], order[last]
    return order


def shuffle_bucket(bucket: pa.Table, seed: int) -> pa.Table:
    """One bucket in its shuffled order, with each record's place in it."""
    if not len(bucket):
        return bucket
    # Sorting by content first makes the order independent of how the records arrived.
    bucket = bucket.take(np.argsort(bucket["_order"].to_numpy(), kind="stable"))
    number = bucket["_shard"][0].as_py() * 1_000_003 + bucket["_bucket"][0].as_py()
    bucket = bucket.take(fisher_yates(len(bucket), seed * 7_919 + number))
    return bucket.set_column(bucket.schema.get_field_index("_order"), "_order",
                             pa.array(np.arange(len(bucket)), pa.int64()))


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = 32 << 20,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write ``docs`` under ``path`` as shuffled shards; returns where each bucket lies.

    Files are Parquet under ``_shard=<n>``, with the records' own columns in a struct ``record`` (so that no name
    can clash), the bucket and the place in it.  The returned table has ``_shard, _bucket, first_slot, records``.
    """
    ship_package(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(text) + F.lit(64))).first()[0] or 0
    buckets = max(1, -(-total // (bucket_bytes * shards)))
    scattered = docs.select(
        shard_of(key, shards, seed).alias("_shard"),
        F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text)).alias("_order"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"),
    ).withColumn("_bucket", F.pmod(F.xxhash64("_order"), F.lit(buckets)).cast("int"))

    def shuffled_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            yield from shuffle_bucket(pa.Table.from_batches(held), seed).to_batches()

    # A task for each bucket, so that tasks stay as small as buckets, however many there are.
    number = (F.col("_shard") * buckets + F.col("_bucket")).cast("int")
    shuffled = scattered.repartitionById(shards * buckets, number).mapInArrow(shuffled_buckets, scattered.schema)
    (shuffled.sortWithinPartitions("_shard", "_bucket", "_order")
     .write.partitionBy("_shard").parquet(path))
    sizes = docs.sparkSession.read.schema(scattered.schema).parquet(path).groupBy("_shard", "_bucket").count()
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, the table has a known size, by which Spark can tell that the records need no shuffle to meet it.
    return stored(sizes.select("_shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"),
                               F.col("count").alias("records")), "shard-places")


def read_shards(spark: SparkSession, path: str, docs: DataFrame, places: DataFrame) -> DataFrame:
    """The written records with ``shard`` and ``slot``, the gapless place in the shard from 0."""
    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.schema.fields)
    stored = spark.read.schema(f"_shard int, _order long, _bucket int, record struct<{fields}>").parquet(path)
    return stored.join(places, ["_shard", "_bucket"]).select(
        "record", F.col("_shard").alias("shard"), (F.col("first_slot") + F.col("_order")).alias("slot"))


def sharded_documents(spark: SparkSession, docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Shard the documents and report where each went: its size, checksum, shard, slot and shard after growth."""
    path = job_dir(spark, "shards")
    docs = docs.select("doc_id", "text")
    places = write_shards(docs, path, shards, seed)
    text = F.col("record.text")
    return read_shards(spark, path, docs, places).select(
        F.col("record.doc_id").alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot",
        shard_of("record.doc_id", shards + 1, seed).alias("grown_shard"))
