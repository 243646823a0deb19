"""Threshold-scaled document sketches for containment between texts of any length.

A sketch keeps the hash of every word shingle that falls below a fixed fraction of the hash range, so two
sketches are comparable and mergeable whatever their texts' sizes.  Short texts would keep too few: a sketch
also keeps its smallest hashes up to ``FLOOR`` of them, and two sketches are compared only up to the hash
below which both are complete.

A null or empty text has an empty sketch; it is like another empty one (1) and unlike any other (0).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

SHINGLE = 5
FRACTION = 1 / 16
FLOOR = 16
TOP = np.uint64(int(FRACTION * 2 ** 64))
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per white-space separated word, from a polynomial over its bytes."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    if not len(starts):
        return np.empty(0, np.uint64)
    # Each byte is weighted by its place in its word.
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    terms = mixed((data.astype(np.uint64) + np.uint64(1)) * MIX + place.astype(np.uint64))
    terms[gap] = 0
    return mixed(np.add.reduceat(terms, starts) + (ends - starts).astype(np.uint64))


def sketch(text: str | None) -> np.ndarray:
    """The kept hashes in ascending order."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    grams = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        grams = mixed(grams * MIX + words[k:len(words) - size + 1 + k] + np.uint64(k + 1))
    kept = np.unique(grams[grams < TOP])
    return kept if len(kept) >= FLOOR else np.unique(grams)[:FLOOR]


def complete_below(hashes: np.ndarray) -> np.uint64:
    """The largest hash up to which a sketch holds all of its text's shingles."""
    if len(hashes) < FLOOR:
        return ~np.uint64(0)
    return max(TOP, hashes[-1])


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of the smaller text's shingles that the other text has too."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    bound = min(complete_below(a), complete_below(b))
    a, b = a[a <= bound], b[b <= bound]
    least = min(len(a), len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / least if least else 0.0


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    both = np.unique(np.concatenate([a, b]))
    kept = both[both < TOP]
    return kept if len(kept) >= FLOOR else both[:FLOOR]


def encoded(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.tobytes()).decode()


def decoded(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), np.uint64)


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """``doc_id, text, next_text``: each document beside the one with the next id, the last beside the first.

    Ids are cut into about ``ranges`` ranges of equal counts.  The first document of a range is also sent to the
    range before it, so each range finds all of its neighbours on its own and no text is moved twice but those.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 100 * ranges).alias("c")
                    ).first()["c"] if ranges > 1 else []
    cuts = sorted(set(cuts or []))
    number = sum((F.when(F.col("doc_id") > c, 1).otherwise(0) for c in cuts), F.lit(0)) if len(cuts) < 32 else \
        F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("doc_id")))
    placed = docs.withColumn("part", number)
    heads = sorted((r["part"], r["first"]) for r in placed.groupBy("part").agg(F.min("doc_id").alias("first")).collect()
                   if r["first"] is not None)
    if not heads:
        return docs.select("doc_id", "text", F.lit(None).cast("string").alias("next_text"))
    # (the id of a range's first document, the range that also needs it, whether it follows the very last one)
    also = [(first, heads[k - 1][0], k == 0) for k, (_, first) in enumerate(heads)]
    guests = docs.sparkSession.createDataFrame(also, "doc_id long, part int, last boolean")
    own = placed.withColumn("last", F.lit(False)).withColumn("own", F.lit(True))
    sent = docs.where(F.col("doc_id").isin([a[0] for a in also])) if len(also) < 1_000 else docs
    sent = sent.join(F.broadcast(guests), "doc_id").withColumn("own", F.lit(False))  # one row per range
    order = Window.partitionBy("part").orderBy("last", "doc_id", F.desc("own"))
    return (own.select("part", "last", "doc_id", "own", "text")
            .unionByName(sent.select("part", "last", "doc_id", "own", "text"))
            .withColumn("next_text", F.lead("text").over(order)).where("own").select("doc_id", "text", "next_text"))


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the following text's start."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_documents(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how like they and the next document's are."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = ranges or max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead: tuple[str | None, np.ndarray] = (None, np.empty(0, np.uint64))  # the next text is mostly the next row's
        for batch in batches:
            rows = []
            for text, following in zip(batch.column(1), batch.column(2), strict=True):
                text, following = text.as_py() or "", following.as_py() or ""
                changed = edited(text, following)
                own, other = ahead[1] if ahead[0] == text else sketch(text), sketch(changed)
                ahead = following, sketch(following)
                rows.append((len(text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(), encoded(own),
                             encoded(other), containment(own, other), containment(own, ahead[1])))
            kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names)

    return with_next(docs, ranges).mapInArrow(
        fingerprinted, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                       "edited_fingerprint string, near_edited double, near_next double")
