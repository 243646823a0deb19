"""Token ids in binary shards, in the order in which training will read them.

The documents' tokens, each text ended by an end-of-text token, form one long stream that is cut into sequences
of equal length; the last one is filled up with end-of-text tokens.  A keyed Feistel permutation, walked until it
falls within range, gives each sequence its slot in the training order without any table of the order.  Range
partitions by slot write one file per shard with records of a fixed stride, so a reader finds slot ``s`` at record
``s % per_shard`` of shard ``s // per_shard`` and can resume anywhere.

A record is ``length`` little-endian 16-bit ids and a closing zero word.  Null and empty texts add only their
end-of-text token.  An empty table writes no shard.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.session import job_dir, ship_package

#: Bytes of ids that a task holds and compresses together.
BLOCK_BYTES = 4 << 20
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 50_256
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file, from ``folder`` or the one that TOKENIZER_DIR names; it travels with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


class Tokens:
    """A text's byte-pair token ids."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT, special_tokens={},
                                          mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})

    def __call__(self, text: str | None) -> bytes:
        return array("H", self.encoding.encode_ordinary(text or "")).tobytes()


_LOADED: dict[bytes, Tokens] = {}


def loaded(ranks: bytes) -> Tokens:
    """One vocabulary, for all tasks of a Python worker."""
    if ranks not in _LOADED:
        _LOADED[ranks] = Tokens(ranks)
    return _LOADED[ranks]


def permuted(places: np.ndarray, n: int, key: int, rounds: int = 4) -> np.ndarray:
    """Each place of 0 to ``n - 1`` moved by a keyed Feistel network; results of ``n`` or more go round again."""
    half = max(1, (max(1, n - 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    out, todo = places.astype(np.uint64), np.arange(len(places))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & low
        for turn in range(rounds):
            drawn = (right + np.uint64((key * 31 + turn + 1) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
            drawn = (drawn ^ (drawn >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((drawn >> np.uint64(32)) & low)
        out[todo] = left << shift | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def token_blocks(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """The texts' ids in compressed blocks, stored: ``part, begin, tokens, ids``; ``begin`` is the place within the part."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = loaded(ranks), np.uint16(END_OF_TEXT).tobytes()
        part, begin, held, size = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"part": part, "begin": begin, "tokens": size // 2, "ids": packed(b"".join(held))}])

        for batch in batches:
            for value in batch.column(0):
                held += [tokens(value.as_py()), end]
                size += len(held[-2]) + 2
                if size > BLOCK_BYTES:
                    yield block()
                    begin, held, size = begin + size // 2, [], 0
        if size:
            yield block()

    return stored(docs.select(text).mapInArrow(encode, "part long, begin long, tokens long, ids binary"), "token-ids")


def packed(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=5).compress(data)


def unpacked(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def write_token_shards(docs: DataFrame, path: str, ranks: bytes, length: int = 1_024, per_shard: int = 8_192,
                       key: int = 11, text: str = "text") -> int:
    """Write the shards under ``path`` and return the number of sequences.

    Each text is tokenized once.  The ids are stored first, as a sequence's slot depends on how many there are; on their way
    to their shard they travel compressed, those of one block together.
    """
    blocks = token_blocks(docs, ranks, text)
    totals = dict(sorted(map(tuple, blocks.groupBy("part").agg(F.sum("tokens")).collect())))  # a number for each part
    begins = dict(zip(totals, accumulate(totals.values(), initial=0), strict=False))
    stream = sum(totals.values())
    sequences = -(-stream // length)
    if not sequences:
        return 0
    filler = np.full(sequences * length - stream, END_OF_TEXT, np.uint16).tobytes()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut the blocks at the sequences' edges and gather the pieces of each shard."""
        for batch in batches:
            for row in batch.to_pylist():
                at, data = begins[row["part"]] + row["begin"], unpacked(row["ids"])
                if at + row["tokens"] == stream:
                    data += filler
                end = at + len(data) // 2
                edges = np.unique(np.clip(np.arange(at // length, end // length + 2) * length, at, end))
                slots = permuted(edges[:-1] // length, sequences, key)
                order = np.argsort(slots)
                shards, firsts = np.unique(slots[order] // per_shard, return_index=True)
                for shard, pieces in zip(shards.tolist(), np.split(order, firsts[1:]), strict=True):
                    ids = b"".join(data[2 * (edges[k] - at):2 * (edges[k + 1] - at)] for k in pieces)
                    yield pa.RecordBatch.from_pylist([{
                        "shard": shard, "slots": slots[pieces].tolist(), "starts": (edges[pieces] % length).tolist(),
                        "sizes": (edges[pieces + 1] - edges[pieces]).tolist(), "ids": packed(ids)}], dealt)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put a shard's pieces in order; together they are its sequences, one after the other."""
        pieces = []
        for batch in batches:
            for row in batch.to_pylist():
                data, ends = unpacked(row["ids"]), list(accumulate(row["sizes"], initial=0))
                pieces += [(slot, start, data[2 * a:2 * b]) for slot, start, a, b in
                           zip(row["slots"], row["starts"], ends, ends[1:], strict=False)]
        whole, stride = b"".join(ids for *_, ids in sorted(pieces)), 2 * length
        for first in range(0, len(whole), stride << 10):
            some = whole[first:first + (stride << 10)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([some[k:k + stride] for k in range(0, len(some), stride)], pa.binary())], ["record"])

    longs = pa.list_(pa.int64())
    dealt = pa.schema([("shard", pa.int32()), ("slots", longs), ("starts", longs), ("sizes", longs), ("ids", pa.binary())])
    (blocks.mapInArrow(deal, "shard int, slots array<long>, starts array<long>, sizes array<long>, ids binary")
     .repartitionById(-(-sequences // per_shard), "shard").mapInArrow(records, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\0\0").text(path))
    return sequences


def read_token_shards(spark: SparkSession, path: str, length: int = 1_024, per_shard: int = 8_192) -> DataFrame:
    """The written sequences: ``slot``, ``shard``, ``byte_offset`` in its file and ``ids``."""
    stride = 2 * (length + 1)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shard = int(re.search(r"part-(\d+)", name)[1])
                words = np.frombuffer(content, "<u2").reshape(-1, length + 1)
                for start in range(0, len(words), 1_024):
                    some = words[start:start + 1_024, :length]
                    places = np.arange(start, start + len(some))
                    ends = np.arange(0, some.size + 1, length, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard * per_shard + places), pa.array(np.full(len(some), shard, np.int32)),
                         pa.array(places * stride), pa.ListArray.from_arrays(ends, some.ravel().astype(np.int32))],
                        ["slot", "shard", "byte_offset", "ids"])

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
            .mapInArrow(split, "slot long, shard int, byte_offset long, ids array<int>"))


def tokenized_documents(spark: SparkSession, docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all documents as token shards and read every sequence back."""
    path = job_dir(spark, "token-shards")
    if not write_token_shards(docs, path, read_ranks(folder)):
        return spark.createDataFrame([], "slot long, shard int, byte_offset long, ids array<int>")
    return read_token_shards(spark, path)
