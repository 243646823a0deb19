"""Audit of how text filters overlap, in every order in which they could run.

A document's failures form a mask of five bits.  A mask decides at which step of each of the 120 orders the document
goes, so it maps to one big integer with a 64-bit field for each of the 600 steps.  Adding these integers, once per
document, counts all steps at the same time, and no field can run into the next one.  Whatever else the report says
follows from the fields: what a filter fails in all is what it removes when it comes first, what fails it alone is what
it still removes when it comes last.

A null text counts as empty, and a null language as the part named by the empty text.  Of equal texts the one with the
smallest id is the original; rows that repeat an id are copies too, and a row without an id comes after all others.  A
document without a label is neither good nor toxic.  An empty table gives no parts and so no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

#: Too short, repetitive, shouting, symbols, copy.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = ["".join(order) for order in permutations(FILTERS)]
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = "#$%&*|"
FIELD_BYTES = 8
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def failures(text: str | None) -> int:
    """The mask of the filters that the text alone fails."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split at ASCII white space only
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text),
              any(symbol in text for symbol in SYMBOLS))
    return sum(1 << k for k, fails in enumerate(failed) if fails)


def marked(docs: DataFrame) -> DataFrame:
    """``doc_id, part, fails, digest`` of every document; equal digests stand for equal texts."""
    ship_package(docs.sparkSession)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(2)]
            digests = [hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(failures, texts), pa.int32()),
                 pa.array(digests, pa.binary())], ["doc_id", "part", "fails", "digest"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text").mapInArrow(
        mark, "doc_id long, part string, fails int, digest binary")


def counted_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, good, toxic, n``: documents by what they fail, copies of a smaller id's text included."""
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    group = ["part", "fails", "good", "toxic"]
    texts = (marked(docs).join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
             .groupBy("digest", *group).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")))
    # Copies were counted together, so a text has few rows here however often it occurs.
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), *group))
    dealt = F.array(F.struct("fails", F.col("originals").alias("n")),
                    F.struct(F.col("fails").bitwiseOR(COPY).alias("fails"), (F.col("n") - F.col("originals")).alias("n")))
    return (texts.withColumn("originals", (place == 1).cast("long")).select("part", "good", "toxic", F.explode(dealt).alias("d"))
            .select("part", "good", "toxic", "d.*").groupBy(*group).agg(F.sum("n").alias("n")).where("n > 0"))


def step_outcomes(fails: int) -> int:
    """One field for each order and step, 1 where the step removes a document with these failures."""
    fields = 0
    for k, order in enumerate(ORDERS):
        step = next((s for s, name in enumerate(order) if fails >> FILTERS.index(name) & 1), None)
        if step is not None:
            fields |= 1 << 8 * FIELD_BYTES * (k * len(FILTERS) + step)
    return fields


def unpacked(total: int) -> np.ndarray:
    """The fields of a sum as a table, a row for each order and a column for each step."""
    shape = len(ORDERS), len(FILTERS)
    return np.frombuffer(total.to_bytes(FIELD_BYTES * shape[0] * shape[1], "little"), "<i8").reshape(shape)


def part_report(part: str, masks: list[tuple[int, int, int, int]]) -> pa.Table:
    """All steps of one part from its ``(fails, good, toxic, n)``."""
    removed = good_lost = toxic_lost = 0
    for fails, good, toxic, n in masks:
        outcomes = n * step_outcomes(fails)
        removed += outcomes
        good_lost += good * outcomes
        toxic_lost += toxic * outcomes
    removed, good_lost, toxic_lost = map(unpacked, (removed, good_lost, toxic_lost))
    names = np.array([list(order) for order in ORDERS])
    failing, alone, ever = (np.zeros(removed.shape, np.int64) for _ in range(3))
    for name in FILTERS:
        here = names == name
        failing[here] = removed[:, 0][here[:, 0]][0]
        alone[here] = removed[:, -1][here[:, -1]][0]
        ever[here] = removed[here].sum()
    kept = sum(n for *_, n in masks) - removed.cumsum(1)
    columns = [pa.array([part] * removed.size), pa.array(np.repeat(ORDERS, len(FILTERS)).tolist()),
               pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)))]
    figures = (kept, removed, failing - removed, alone, good_lost, toxic_lost, ever)
    return pa.table(columns + [pa.array(f.ravel()) for f in figures], [field.split()[0] for field in REPORT.split(", ")])


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part, order and step: what the step keeps and removes, and what other filters would have removed anyway."""
    def report(group: pa.Table) -> pa.Table:
        rows = zip(*(group[name].to_pylist() for name in ("fails", "good", "toxic", "n")), strict=True)
        return part_report(group["part"][0].as_py(), list(rows))

    return counted_masks(docs, labels).groupBy("part").applyInArrow(report, REPORT)
