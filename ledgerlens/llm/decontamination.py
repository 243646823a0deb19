"""Passages of benchmarks in training documents, found by winnowing.

A shared passage counts from ``window`` words on; a shorter benchmark item counts as a whole.  From every window of a
text, winnowing keeps the one run of ``GRAM`` words that has the smallest hash.  A window in both texts keeps the same run
in both, so joining the kept hashes misses no shared window.  Each hit is then extended word by word to both sides, up to
where a window around it can end.

The documents are read once.  A bitmap of the benchmark's hashes, whose size is bounded, tells which of their hashes may
occur there; only those go on, with the words around them, to the join, which compares real words.  When a large benchmark
fills the bitmap, more rows reach the join and the result stays the same.

A null text has no words, and an item without words occurs nowhere.  Rows that repeat an item count as one, and items
without an id aren't counted as items, though their words are.  Rows that repeat a document give a row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.session import ship_package

WINDOW = 10
GRAM = 5
#: Words hashed at once in a task.
WORDS_AT_ONCE = 1 << 18
#: Bits of the bitmap for each hash of the benchmark, and at most.
BITS_PER_HASH, MOST_BITS = 64, 1 << 27
#: Letters to lower case, other ASCII characters but digits to blanks.
LOWERED = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
PASSAGE = "length: int, hash: long, at: int, before: array<binary>, words: array<binary>, after: array<binary>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWERED).split()


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, from the words' own hashes."""
    n = len(words) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    total ^= total >> np.uint64(31)
    return total * np.uint64(0xD6E8FEB86659FD93)


def winnowed(hashes: np.ndarray, texts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Where the kept runs begin: for every window of ``length`` words in one text, its smallest hash, the last of equal ones."""
    last = len(texts) - length + 1
    if last <= 0:
        return np.empty(0, np.int64)
    begins = np.flatnonzero(texts[:last] == texts[length - 1:])
    span = length - size + 1
    if span == 1:
        return begins
    sliding = np.lib.stride_tricks.sliding_window_view(hashes, span)[:, ::-1]
    return np.unique(begins + span - 1 - sliding[begins].argmin(1))


def passages(texts: list[list[bytes]], lengths: list[int], known: np.ndarray | None) -> list[list[dict]]:
    """For each text its kept runs with the words around them, for windows of each length; ``known`` has the hashes that matter."""
    found: list[list[dict]] = [[] for _ in texts]
    flat = [word for text in texts for word in text]
    words = np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, len(flat))
    ends = np.cumsum([len(text) for text in texts])
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    for length in lengths:
        size = GRAM if length == WINDOW else length
        hashes = gram_hashes(words, size)
        at = winnowed(hashes, owner, length, size)
        if known is not None:
            bit = hashes[at] % np.uint64(8 * len(known))
            at = at[known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1]
        for place, text in zip(at.tolist(), owner[at].tolist(), strict=True):
            end, first = ends[text], ends[text] - len(texts[text])
            around = length - size
            found[text].append({
                "length": length, "hash": int(hashes[place].view(np.int64)), "at": place - first,
                "before": flat[max(first, place - around):place][::-1], "words": flat[place:place + size],
                "after": flat[place + size:min(end, place + size + around)]})
    return found


def scanned(table: DataFrame, key: str, lengths: list[int], known: np.ndarray | None = None) -> DataFrame:
    """``key, n_words, passages`` for each row's text."""
    spark = table.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(known)  # at most MOST_BITS
    kind = table.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, begin, held = [], 0, 0
            for row, text in enumerate(batch.column(1), 1):
                texts.append(words_of(text.as_py()))
                held += len(texts[-1])
                if held >= WORDS_AT_ONCE or row == len(batch):
                    found = passages(texts, lengths, shared.value)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(begin, len(texts)), pa.array(map(len, texts), pa.int64()),
                        pa.array(found, schema.field("passages").type)], ["key", "n_words", "passages"])
                    texts, begin, held = [], row, 0

    words = pa.list_(pa.binary())
    entry = pa.struct([("length", pa.int32()), ("hash", pa.int64()), ("at", pa.int32()), ("before", words), ("words", words),
                       ("after", words)])
    return table.select(key, "text").mapInArrow(partial(scan, schema=pa.schema([("passages", pa.list_(entry))])),
                                                f"key {kind}, n_words long, passages array<struct<{PASSAGE}>>")


def hash_bitmap(passages_: DataFrame) -> np.ndarray:
    """A bit for each hash, taken modulo the number of bits; a power of two that follows the number of hashes up to a bound."""
    count = passages_.count()
    bits = min(MOST_BITS, max(1 << 15, 1 << (count * BITS_PER_HASH).bit_length()))
    place = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1
    pieces = passages_.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    known = np.zeros(bits // 8, np.uint8)
    for piece, found in pieces:
        known[(piece - 1) * len(found):piece * len(found)] = np.frombuffer(found, np.uint8)
    return known


def agreeing(a: str, b: str) -> Column:
    """How many words two lists have in common from their start."""
    differs = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
    return F.coalesce(F.nullif(F.array_position(differs, True), F.lit(0)) - 1, F.size(a)).cast("int")


def covered(spans: str) -> Column:
    """Words inside any of the spans ``begin, end``."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(F.array_sort(spans), start, lambda state, span: F.struct(
        (state["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["begin"], state["reach"]))).alias("n"),
        F.greatest(state["reach"], span["end"]).alias("reach")), lambda state: state["n"].cast("long"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document's words and those inside a benchmark's window, and the benchmark items that have one there.

    Columns are ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.
    """
    context = ["length", "hash", "before", "words", "after"]
    rows = stored(scanned(benchmark, "item_id", list(range(1, WINDOW + 1)))
                  .select(F.col("key").alias("item_id"), "n_words", F.explode("passages").alias("p"))
                  .where(F.col("p.length") == F.least("n_words", F.lit(WINDOW))).select("item_id", "p.*"), "benchmark-rows")
    known = stored(rows.select(context).distinct().withColumn("passage", F.monotonically_increasing_id()), "benchmark-passages")
    items = rows.join(known, context).where("item_id is not null").select("passage", F.col("item_id").cast("string").alias("item"))

    lengths = sorted(r["length"] for r in known.select("length").distinct().collect())
    scan = stored(scanned(docs, "doc_id", lengths, hash_bitmap(known)).withColumn("row", F.monotonically_increasing_id()),
                  "benchmark-scan")
    near = scan.select("row", F.explode("passages").alias("p")).select(
        "row", F.col("p.at").alias("at"), *[F.col(f"p.{c}").alias(c if c in context[:2] else f"own_{c}") for c in context])
    left, right = agreeing("own_before", "before"), agreeing("own_after", "after")
    hits = (near.join(known, ["length", "hash"]).where("own_words = words").withColumns({"left": left, "right": right})
            .withColumns({"begin": F.col("at") - F.col("left"), "end": F.col("at") + F.size("words") + F.col("right")})
            .where("end - begin >= length"))
    found = stored(hits.groupBy("row").agg(F.array_sort(F.collect_set("passage")).alias("passages"),
                                           covered(F.collect_set(F.struct("begin", "end"))).alias("n_hit")), "benchmark-hits")
    # Documents with the same passages have the same items, so the items are gathered once for them all.
    named = found.select("passages").distinct().select("passages", F.explode("passages").alias("passage")).join(items, "passage") \
        .groupBy("passages").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = found.join(named, "passages", "left").select("row", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return scan.select("row", "key", "n_words").join(found, "row", "left").select(
        F.col("key").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))
