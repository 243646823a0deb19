"""Quality rules as a short-circuit cascade.

Each rule's cost and the share of documents it rejects are measured on a bounded sample; the rules then run in
the order of rejections per second, and a document that one rejects is not shown to the rest.  A document passes
when no rule rejects it, so the order changes the time, never the verdict.

A null or empty text has no words and is rejected.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


class Text:
    """Facts about one text, each worked out when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def duplicate_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside a five-word window that occurs at least twice."""
        windows = list(zip(*(self.words[k:] for k in range(WINDOW)), strict=False))
        if len(set(windows)) == len(windows):
            return 0
        counts, covered, end = Counter(windows), 0, 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                covered += start + WINDOW - max(start, end)
                end = start + WINDOW
        return covered


#: What each rule rejects.
RULES: dict[str, Callable[[Text], bool]] = {
    "few_words": lambda t: len(t.words) < 10,
    "repeated_passages": lambda t: 100 * t.repeated_words > 20 * len(t.words),
    "symbols": lambda t: 100 * t.symbols > 20 * len(t.words),
    "duplicate_lines": lambda t: 100 * t.duplicate_lines > 30 * len(t.lines),
    "shouting": lambda t: 100 * t.text.count("!!") > 20 * len(t.words),
    "word_length": lambda t: not 2 * len(t.words) <= t.word_chars <= 30 * len(t.words),
}


def measure_rules(docs: DataFrame, sample_rows: int = 2_000, text: str = "text") -> DataFrame:
    """Seconds and rejections of each rule, run alone on about ``sample_rows`` documents picked by hash."""
    ship_package(docs.sparkSession)
    share = min(1.0, sample_rows / max(1, docs.count()))

    def timed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = batch.column(0).to_pylist(), []
            for name, rejects in RULES.items():
                began = time.perf_counter()
                rejected = sum(rejects(Text(t)) for t in texts)
                rows.append({"rule": name, "seconds": time.perf_counter() - began, "rejected": rejected})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("rule", pa.string()), ("seconds", pa.float64()),
                                                              ("rejected", pa.int64())]))

    picked = docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < F.lit(share * 1_000_000)).select(text)
    return (picked.mapInArrow(timed, "rule string, seconds double, rejected long")
            .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")))


def cascade_order(docs: DataFrame, sample_rows: int = 2_000, text: str = "text") -> list[str]:
    """The rules by rejections per second, highest first."""
    gain = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9)
            for r in measure_rules(docs, sample_rows, text).collect()}
    return sorted(RULES, key=lambda name: -gain.get(name, 0.0))


def passes(facts: Text, order: list[str]) -> bool:
    return not any(RULES[name](facts) for name in order)


def keep_good(docs: DataFrame, sample_rows: int = 2_000, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    order, at = cascade_order(docs, sample_rows, text), docs.columns.index(text)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([passes(Text(t.as_py()), order) for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def quality_report(docs: DataFrame, sample_rows: int = 2_000) -> DataFrame:
    """Every document's counts and verdict; ``base_failed`` tells whether one of the first two rules rejects it."""
    order = cascade_order(docs, sample_rows)
    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean")
    names = [field.split()[0] for field in schema.split(", ")]

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                t = Text(text.as_py())
                rows.append((len(t.words), t.word_chars, t.symbols, t.duplicate_lines, t.repeated_words,
                             RULES["few_words"](t) or RULES["repeated_passages"](t), passes(t, order)))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:5]),
                 *(pa.array(c, pa.bool_()) for c in columns[5:])], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(reported, schema)
