"""Language identification with error-correcting output codes.

Each language gets a binary codeword; for each bit a linear classifier over letter n-grams tells the languages
whose codeword has the bit from the others.  A text's predicted bits are compared with every codeword, each bit
weighted by how well its classifier does on the training texts, and the codeword with the least loss wins.
Codewords differ in many bits, so a few wrong bits do no harm.

Training needs only the n-gram counts per language, summed over all labelled documents.  A text that is null or
has no letter is ``und``, with score 0; so is every text when there is nothing to learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

BUCKETS = 1 << 12
LETTER = re.compile(r"[^\W\d_]")
#: ASCII characters other than letters count as one blank.
PLAIN = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """A row per text with its hashed counts of three-byte sequences over lower-cased letters."""
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in enumerate(pc.utf8_lower(texts.fill_null(""))):
        data = PLAIN[np.frombuffer(b"  " + text.as_buffer().to_pybytes() + b"  ", np.uint8)]
        code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2_654_435_761)
        counts[row] = np.bincount(code >> np.uint32(20), minlength=BUCKETS)
    return counts


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language; any two rows differ in about half of the bits.

    The columns are all ways to halve up to five languages, and for more of them, seeded random halvings.
    """
    if languages <= 5:
        bits = [[1 if split >> k & 1 else -1 for k in range(languages)] for split in range(1, 2 ** max(1, languages - 1))]
    else:
        draw, width = np.random.default_rng(5), 15 * int(np.ceil(np.log2(languages)))
        bits = [draw.permutation([1, -1] * languages)[:languages] for _ in range(width)]
        bits = [b if abs(b.sum()) < languages else np.where(np.arange(languages) % 2, 1, -1) for b in bits]
    return np.array(bits).T


@dataclass
class Model:
    """Languages, their codewords, and a weight per n-gram and a trust per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def losses(self, counts: np.ndarray) -> np.ndarray:
        """The weighted logistic loss of each text (row) against each language's codeword."""
        length = np.maximum(counts.sum(1, keepdims=True), 1)
        margins = counts @ self.weights / np.sqrt(length)
        return np.logaddexp(0, -margins[:, None, :] * self.codes[None]) @ self.trust


def language_counts(docs: DataFrame) -> DataFrame:
    """``lang, counts``: the n-gram counts of all labelled documents, summed per language."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for whole in batches:
            for start in range(0, len(whole), 1_000):
                batch = whole.slice(start, 1_000)
                counts, langs = ngram_counts(batch.column(0)), np.array(batch.column(1).to_pylist())
                for lang in np.unique(langs):
                    totals[lang] = totals.get(lang, 0) + counts[langs == lang].sum(0, dtype=np.float64)
        for lang, total in totals.items():
            places = np.arange(BUCKETS)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * BUCKETS), pa.array(places), pa.array(total)],
                                             ["lang", "place", "n"])

    return (docs.where("lang is not null").select("text", "lang").mapInArrow(summed, "lang string, place long, n double")
            .groupBy("lang", "place").agg(F.sum("n").alias("n")).where("n > 0")
            .groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("place", "n"))).alias("counts")))


def train(docs: DataFrame) -> Model | None:
    """Fit the bit classifiers; None if no document is labelled.  Each language counts alike, however many texts it has."""
    ship_package(docs.sparkSession)
    rows = sorted(language_counts(docs).collect(), key=lambda r: r["lang"])  # a fixed number of buckets per language
    if not rows:
        return None
    share = np.zeros((len(rows), BUCKETS))
    for k, row in enumerate(rows):
        share[k, list(row["counts"])] = list(row["counts"].values())
    share = (share + 0.5) / (share + 0.5).sum(1, keepdims=True)
    codes = codewords(len(rows))
    weights = np.stack([np.log(share[bit > 0].mean(0) if (bit > 0).any() else share.mean(0))
                        - np.log(share[bit < 0].mean(0) if (bit < 0).any() else share.mean(0)) for bit in codes.T], 1)
    # How far each language's own n-grams lie on the right side of a bit, for the language where that is least.
    margin = ((share @ weights) * codes).min(0)
    trust = np.maximum(margin, 1e-3)
    return Model([r["lang"] for r in rows], codes, weights.astype(np.float32), trust / trust.sum())


def predict(docs: DataFrame, model: Model | None, ambiguous_below: float = 0.6) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous``; the score is the winner's share against the runner-up, 0.5 for a tie."""
    ship_package(docs.sparkSession)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1_000):
                batch = whole.slice(start, 1_000)
                lettered = np.array([bool(t.is_valid and LETTER.search(t.as_py())) for t in batch.column(1)], bool)
                names, score = np.full(len(batch), "und", object), np.zeros(len(batch))
                if model is not None:
                    loss = model.losses(ngram_counts(batch.column(1)))
                    best = loss.argmin(1)
                    least = np.sort(loss, 1)[:, :2]
                    gap = least[:, 1] - least[:, 0] if loss.shape[1] > 1 else np.full(len(batch), np.inf)
                    names = np.where(lettered, np.array(model.languages, object)[best], "und")
                    score = np.where(lettered, 1 / (1 + np.exp(-8 * gap)), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(score < ambiguous_below)],
                    ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predicted, "doc_id long, lang_pred string, score double, ambiguous boolean")


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language from those outside a held-out quarter (by a checksum of the id)."""
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
