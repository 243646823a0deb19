"""SimHash near-duplicates: fingerprints a few bits apart, linked into groups.

A text's fingerprint has a bit set when more than half of its word shingles' hashes have it.  Two texts are
linked when their fingerprints differ in at most ``distance`` bits.  Equal fingerprints are merged first.  The
64 bits are cut into ``distance + 2`` blocks: linked fingerprints agree on at least two of them, so each
fingerprint is sent once per pair of blocks to the cell of those blocks' bits, and every link meets in a cell.
Billions of fingerprints would fill these cells, so there the bits are cut into more blocks, of which linked
fingerprints agree on three or more.

Within a task the fingerprints are sorted by cell and Gray rank, so that neighbours share most bits.  Upper
nodes of the index hold the bits that all fingerprints below them share; comparing two nodes' shared bits gives
a lower bound of the differences below, and whole groups drop out once it exceeds the distance.  A cell with
more fingerprints than ``cell_rows`` is cut into chunks, and each pair of chunks is a cell of its own.  A task
returns only the links that join its groups, never all pairs.

A null or empty text has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected
from ledgerlens.llm.storage import stored
from ledgerlens.session import ship_package

FANOUT = 8
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """The unsigned 64-bit SimHash of the text's lower-cased word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # ASCII letters and white space only
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) \
        if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """The documents' other columns as they are, with ``fingerprint`` (the 64 bits as a signed long) for the text."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text)
    names = ["fingerprint" if c == text else c for c in docs.columns]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(at)], np.uint64).view(np.int64)
            columns = batch.columns
            columns[at] = pa.array(found)
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(f"`{n}` " + ("long" if n == "fingerprint" else f.dataType.simpleString())
                       for n, f in zip(names, docs.schema, strict=True))
    return docs.mapInArrow(hashed, schema)


def blocks_to_agree(rows: int, distance: int, cell_rows: int) -> int:
    """How many blocks must agree so that evenly spread fingerprints leave their cells a quarter full at most."""
    agree = 2
    while agree < 8 and 4 * rows > cell_rows << 64 * agree // (distance + agree):
        agree += 1
    return agree


def block_masks(distance: int, agree: int = 2) -> list[int]:
    """The bits of each ``agree`` blocks; fingerprints within the distance agree on all bits of at least one mask."""
    edges = np.linspace(0, 64, distance + agree + 1).round().astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, agree)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray order, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Levels of nodes over codes sorted by cell and Gray rank; each node keeps the bits shared below it."""

    def __init__(self, cells: np.ndarray, codes: np.ndarray):
        every = np.full(len(codes), ~np.uint64(0))
        self.levels = [(codes, every, cells, cells)]  # value, shared bits, first and last cell
        while len(self.levels[-1][0]) > 1:
            value, mask, first, last = self.levels[-1]
            starts = np.arange(0, len(value), FANOUT)
            lead = np.repeat(value[starts], FANOUT)[:len(value)]
            shared = np.bitwise_and.reduceat(mask & ~(value ^ lead), starts)
            ends = np.minimum(starts + FANOUT, len(value)) - 1
            self.levels.append((value[starts], shared, first[starts], last[ends]))

    def links(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Batches of places (a < b) in one cell whose codes differ in at most ``distance`` bits."""
        zero = np.zeros(1, np.int64)
        todo = [(len(self.levels) - 1, zero, zero)]
        while todo:
            level, a, b = todo.pop()
            if len(a) > PAIRS_AT_ONCE:
                half = len(a) // 2
                todo += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            value, mask, first, last = self.levels[level]
            differ = np.bitwise_count((value[a] ^ value[b]) & mask[a] & mask[b])
            near = (differ <= distance) & (last[a] >= first[b])
            a, b = a[near], b[near]
            if not level:
                yield a[a < b], b[a < b]
            elif len(a):
                below = len(self.levels[level - 1][0])
                step = np.arange(FANOUT)
                low = np.repeat(a * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(step, FANOUT), len(a))
                high = np.repeat(b * FANOUT, FANOUT * FANOUT) + np.tile(step, FANOUT * len(b))
                real = (low <= high) & (high < below)
                todo.append((level - 1, low[real], high[real]))


def joined(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` places the smallest place it is linked to, directly or not."""
    root = np.arange(n)
    for a, b in links:
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(root, b, a)
            while (further := root[root] != root).any():
                root[further] = root[root[further]]
    return root


def link_cells(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links that join the groups within each whole cell of a sorted partition."""
    def found(cells: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((gray_rank(codes), cells))
        cells, codes = cells[order], codes[order]
        root = joined(len(codes), GrayIndex(cells, codes).links(distance))
        other = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(codes[root[other]].view(np.int64)),
                                           pa.array(codes[other].view(np.int64))], ["a", "b"])

    cells, codes = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        cells = np.concatenate([cells, batch.column(0).to_numpy()])
        codes = np.concatenate([codes, batch.column(1).to_numpy().view(np.uint64)])
        whole = np.searchsorted(cells, cells[-1]) if len(cells) else 0  # the last cell may go on in the next batch
        if whole:
            yield found(cells[:whole], codes[:whole])
            cells, codes = cells[whole:], codes[whole:]
    if len(cells):
        yield found(cells, codes)


def near_links(codes: DataFrame, distance: int = 4, cell_rows: int = 4_096, agree: int | None = None) -> DataFrame:
    """Links ``a, b`` that join all of the distinct fingerprints ``code`` within the distance of each other.

    ``agree`` is the number of blocks that make a cell; by default it follows the number of fingerprints.
    """
    spark = codes.sparkSession
    ship_package(spark)
    agree = agree or blocks_to_agree(codes.count(), distance, cell_rows)
    cells = codes.select("code", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("code").bitwiseAND(F.lit(int(np.uint64(mask).view(np.int64)))))
        for k, mask in enumerate(block_masks(distance, agree))])).alias("cell"))
    large = stored(cells.groupBy("cell").count().where(F.col("count") > cell_rows)
                   .select("cell", F.ceil(F.col("count") * 2 / cell_rows).cast("int").alias("chunks")), "simhash-cells")
    if large.isEmpty():
        dealt = cells
    else:
        chunk = F.pmod(F.xxhash64(F.lit("chunk"), "code"), F.col("chunks")).cast("int")
        pairs = F.when(F.col("chunks").isNull(), F.array("cell")).otherwise(F.transform(
            F.sequence(F.lit(0), F.col("chunks") - 1),
            lambda other: F.xxhash64("cell", F.least(chunk, other), F.greatest(chunk, other))))
        dealt = cells.join(large, "cell", "left").select("code", F.explode(pairs).alias("cell"))
    return (dealt.repartition("cell").sortWithinPartitions("cell").select("cell", "code")
            .mapInArrow(partial(link_cells, distance=distance), "a long, b long").distinct())


def near_groups(marked: DataFrame, distance: int = 4) -> DataFrame:
    """``fingerprint, group`` for every fingerprint that has a near one; ``group`` names the group by one of its own."""
    codes = stored(marked.select(F.col("fingerprint").alias("code")).distinct(), "simhash-codes")
    return connected(stored(near_links(codes, distance), "simhash-links")).select(
        F.col("node").alias("fingerprint"), F.col("root").alias("group"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Every document's fingerprint in hexadecimal and ``component_id``, the smallest id in its group."""
    marked = stored(fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle), "simhash-marks")
    named = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")) \
        .join(near_groups(marked, distance), "fingerprint", "left") \
        .withColumn("group", F.coalesce("group", "fingerprint"))
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    return marked.join(named.join(smallest, "group").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id (a null id comes last)."""
    def content(value: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), F.col(value).cast("string")), F.lit("-"))

    row = F.sha2(F.concat(content("doc_id"), F.lit(";"), content("text")), 256)  # rows equal in both are one document
    rows = docs.select(row.alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))
    marked = stored(fingerprints(docs.select("doc_id", row.alias("row"), "text"), shingle), "simhash-marks")
    groups = marked.join(near_groups(marked, distance), "fingerprint", "left") \
        .groupBy(F.coalesce("group", "fingerprint").alias("group")) \
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("kept"))
    return rows.join(groups.select("kept.row"), "row", "left_semi").dropDuplicates(["row"]).select("record.*")
