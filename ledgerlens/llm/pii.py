"""Personal data in texts: exact formats, and a semi-Markov conditional random field for what they miss.

E-mail and IP addresses, card and phone numbers of a well-formed kind are found by their formats alone.  The
field looks at the passages around digits, at-signs, key prefixes and settings such as ``password=...``.  It scores whole candidate spans by features
of the entire span (its shape, length, checks and what stands before it), and a dynamic program over spans of at
most ``LONGEST`` word parts picks boundaries and types together.  Its weights are fitted to the corpus itself: on a
bounded sample of passages with each kind and with none, where the exact formats and key-value pairs such as ``token=...`` serve as labels.

The spans found by format always stay; the field adds spans beside them.  It scores spans of seven characters and more, and
from four on if they are the value of a setting and mix letters with digits.  Other short secrets are not found, as
``key: value`` is ordinary text.  A null text counts as empty.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[int, int, int]  # start, end, place in KINDS

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

LONGEST = 12
CUE = re.compile(r"(?:[0-9@]|AKIA)\S*")
SETTING = re.compile(r"(?i)(?:pass\w{0,16}|token|secret|key)[\"' ]*[=:][\"' ]*\S*")
PART = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
MIXED = r"(?=[0-9]*[A-Za-z])(?=[A-Za-z]*[0-9])[A-Za-z0-9]{4,}"
NAMED = re.compile(r"(?i)(?:pass(?:word|wd)?|token|secret|api[_-]?key)[\"' ]*[=:][\"' ]*([A-Za-z0-9]{10,}|" + MIXED
                   + r")|(AKIA[A-Z0-9]{16})")
SHORT_VALUE = re.compile(MIXED + r"(?![A-Za-z0-9])")
KEYWORD = re.compile(r"(?i)(?:pass\w*|token|secret|key)[\"' ]*[=:][\"' ]*$")
SETTERS = ("=", ":", "\"", "'", " ")
LETTERS = str.maketrans("0123456789", "ghijklmnop")
TRAINING_PASSAGES = 1_500
GROUPS = 64


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Every address, from its at-sign: the local part reaches back as far as its characters do."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end, 0
        at = text.find("@", max(end, at + 1))


def exact_spans(text: str) -> list[Span]:
    """The well-formed addresses and numbers, by kind and then by place."""
    found = list(emails(text))
    if DIGIT.search(text):
        found += [(*m.span(), 1) for m in IP.finditer(text) if all(len(p) < 4 or not p.strip("0") or len(p.lstrip("0")) < 4
                  for p in m[0].split(".")) and all(int(p[-4:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), 2))
        found += [(*m.span(), 3) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring words that each hold a digit, an at-sign or a key prefix, or belong to a setting."""
    start = end = -1
    for a, b in sorted(m.span() for cue in (CUE, SETTING) for m in cue.finditer(text)):
        if b <= end:
            continue
        while a > max(end, 0) and not text[a - 1].isspace():
            a -= 1
        if start < 0 or a > end + 1 or (a == end + 1 and text[end] != " "):
            if start >= 0:
                yield start, end
            start = a
        end = b
    if start >= 0:
        yield start, end


def features(text: str, start: int, end: int) -> tuple[float, ...]:
    """What a candidate span looks like as a whole."""
    span = text[start:end]
    digits, letters = sum(map(str.isdigit, span)), sum(map(str.isalpha, span))
    plain = digits + letters == len(span)
    dots = span.count(".")
    before, after = text[start - 1:start], text[end:end + 1]
    whole = not before.isalnum() and not after.isalnum()
    return (1.0, float(whole), float("@" in span and dots > 0), float(dots == 3 and digits + 3 == len(span)),
            float(span[0] == "+"), float(16 <= digits <= 19 and not letters), float(8 <= digits <= 15 and not letters),
            float(plain and digits > 2 and letters > 2 and len(span) >= 16), float(plain and len(span) >= 10),
            float(span.startswith("AKIA")), float(KEYWORD.search(text, max(0, start - 24), start) is not None),
            float(16 <= digits <= 19 and not letters and luhn("".join(filter(str.isdigit, span)))),
            float(" " in span), min(len(span), 40) / 40, float(before in "+.-@(" and before != ""),
            float(after in ".-@" and after != "" and text[end + 1:end + 2].isalnum()))


def candidates(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int]]]:
    """The boundaries of the passage's parts, and the spans between them (as places in that list) worth a score."""
    edges = [start, *(m.end() for m in PART.finditer(text, start, end))]
    spans = []
    for i, a in enumerate(edges[:-1]):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        for j in range(i + 1, min(i + LONGEST, len(edges) - 1) + 1):
            if edges[j] - a >= 7 and text[edges[j] - 1].isalnum():
                spans.append((i, j))
        if 4 <= edges[i + 1] - a < 7 and text[a - 1:a] in SETTERS and SHORT_VALUE.match(text, a) \
                and KEYWORD.search(text, max(0, a - 24), a):
            spans.append((i, i + 1))
    return edges, spans


def best_spans(text: str, weights: np.ndarray, taken: list[Span]) -> list[Span]:
    """The best set of disjoint typed spans beside those already taken; text outside of spans scores 0."""
    found = []
    for start, end in passages(text):
        inside = [s for s in taken if s[0] < end and s[1] > start]
        if inside and sum(b - a for a, b, _ in inside) + 8 > end - start:
            continue
        edges, spans = candidates(text, start, end)
        spans = [(i, j) for i, j in spans if all(edges[j] <= a or edges[i] >= b for a, b, _ in inside)]
        if not spans:
            continue
        scores = np.array([features(text, edges[i], edges[j]) for i, j in spans]) @ weights
        ending: dict[int, list[tuple[float, int, int]]] = {}
        for (i, j), score, kind in zip(spans, scores.max(1).tolist(), scores.argmax(1).tolist(), strict=True):
            if score > 0:
                ending.setdefault(j, []).append((score, i, kind))
        best, last = [0.0] * len(edges), [None] * len(edges)
        for j in range(1, len(edges)):
            best[j] = best[j - 1]
            for score, i, kind in ending.get(j, ()):
                if best[i] + score > best[j]:
                    best[j], last[j] = best[i] + score, (i, kind)
        j = len(edges) - 1
        while j:
            if last[j]:
                i, kind = last[j]
                found.append((edges[i], edges[j], kind))
                j = i
            else:
                j -= 1
    return found


def all_spans(text: str, weights: np.ndarray | None) -> tuple[list[Span], list[Span]]:
    """The spans found by format, and all spans, both by kind and place."""
    exact = exact_spans(text)
    added = best_spans(text, weights, exact) if weights is not None else []
    return exact, sorted({*exact, *added}, key=lambda s: (s[2], s[0], s[1]))


def labelled(text: str) -> list[Span]:
    """The spans that serve as labels: exact formats, and the values of password and key settings."""
    exact = exact_spans(text)
    named = [(*m.span(1 if m[1] else 2), 4) for m in NAMED.finditer(text)]
    exact = [s for s in exact if all(s[1] <= a or s[0] >= b for a, b, _ in named)]
    return [*exact, *named]


def fit(texts: list[str], rounds: int = 60, rate: float = 0.5, decay: float = 1e-3) -> np.ndarray | None:
    """Maximise the likelihood of the labelled segmentation of each passage, by gradient ascent over span marginals.

    Each labelled setting is also shown with a value of letters only and with a short one, as a corpus may have few of those.
    """
    def shortened(found: re.Match) -> str:
        value = found[1]
        return f"{found[0][:-len(value)]}{value.translate(LETTERS)[:3]}{zlib.crc32(value.encode()) % 1_000:03}"

    cases = []
    shown = [*texts, *(NAMED.sub(lambda m: m[0].translate(LETTERS) if m[1] else m[0], text) for text in texts),
             *(NAMED.sub(lambda m: shortened(m) if m[1] else m[0], text) for text in texts)]
    for text in dict.fromkeys(shown):
        truth = set(labelled(text))
        for start, end in passages(text):
            edges, spans = candidates(text, start, end)
            if spans:
                marked = np.zeros((len(spans), len(KINDS)))
                for row, (i, j) in enumerate(spans):
                    for kind in range(len(KINDS)):
                        marked[row, kind] = (edges[i], edges[j], kind) in truth
                cases.append((len(edges), spans, np.array([features(text, edges[i], edges[j]) for i, j in spans]), marked))
    if not any(marked.any() for *_, marked in cases):
        return None
    weights, squares = np.zeros((cases[0][2].shape[1], len(KINDS))), 1e-8
    for _ in range(rounds):
        slope = np.zeros_like(weights)
        for size, spans, seen, marked in cases:
            slope += seen.T @ (marked - marginals(size, spans, seen @ weights))
        slope = slope / len(cases) - decay * weights
        squares = squares + slope ** 2
        weights += rate * slope / np.sqrt(squares)
    return weights


def marginals(size: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Each typed span's probability, by the forward and backward sums over all segmentations."""
    per_span = np.logaddexp.reduce(scores, axis=1).tolist()
    forward, backward = [0.0] * size, [0.0] * size
    into: list[list[tuple[int, float]]] = [[] for _ in range(size)]
    out: list[list[tuple[int, float]]] = [[] for _ in range(size)]
    for (i, j), score in zip(spans, per_span, strict=True):
        into[j].append((i, score))
        out[i].append((j, score))

    def total(values: list[float]) -> float:
        most = max(values)
        return most + math.log(sum(math.exp(v - most) for v in values))

    for j in range(1, size):
        forward[j] = total([forward[j - 1], *(forward[i] + s for i, s in into[j])]) if into[j] else forward[j - 1]
    for i in range(size - 2, -1, -1):
        backward[i] = total([backward[i + 1], *(backward[j] + s for j, s in out[i])]) if out[i] else backward[i + 1]
    around = np.array([forward[i] + backward[j] for i, j in spans]) - forward[-1]
    return np.exp(scores + around[:, None])


def examples(text: str) -> Iterator[tuple[int, str]]:
    """All passages with their surroundings, long ones in parts, once for each kind labelled in them or as ``len(KINDS)``."""
    for start, end in passages(text):
        for at in range(start, end, 200):
            passage = text[max(0, at - 24):min(end, at + 200) + 2]
            for kind in {s[2] for s in labelled(passage)} or {len(KINDS)}:
                yield kind, passage


def sampled(texts: Iterable[str | None], sizes: list[int]) -> list[tuple[int, int, str]]:
    """``kind, rank, passage`` of each kind's first passages by hash, at most as many as ``sizes`` says."""
    kept: list[dict[str, int]] = [{} for _ in sizes]
    bounds = [1 << 32] * len(sizes)

    def first(kind: int) -> list[tuple[int, str]]:
        return heapq.nsmallest(sizes[kind], ((rank, passage) for passage, rank in kept[kind].items()))

    for text in texts:
        for kind, passage in examples(text or ""):
            rank = zlib.crc32(passage.encode())
            if rank <= bounds[kind]:
                kept[kind][passage] = rank
                if len(kept[kind]) > 4 * sizes[kind]:
                    kept[kind] = {passage: rank for rank, passage in first(kind)}
                    bounds[kind] = max(kept[kind].values())
    return [(kind, rank, passage) for kind in range(len(sizes)) for rank, passage in first(kind)]


def train(docs: DataFrame, text: str = "text", most: int = TRAINING_PASSAGES) -> np.ndarray | None:
    """Weights from at most ``most`` passages of all documents: a tenth for each kind, however rare, and half unlabelled.

    None if no document has a labelled span.
    """
    ship_package(docs.sparkSession)
    sizes = [most // 10] * len(KINDS) + [most // 2]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sampled((t.as_py() for batch in batches for t in batch.column(0)), sizes)
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns, [pa.int32(), pa.int64(), pa.string()])],
                                         ["kind", "rank", "passage"])

    def first(rows: DataFrame, *group: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("kind", *group).orderBy("rank", "passage"))
        return rows.withColumn("place", place).where(F.col("place") <= max(sizes)).where(
            F.col("place") <= F.array(*map(F.lit, sizes))[F.col("kind")])

    # Every task sends some passages, so each kind's are narrowed in several groups before they are ranked together.
    rows = (docs.select(text).mapInArrow(cut, "kind int, rank long, passage string").distinct()
            .withColumn("group", F.pmod(F.xxhash64("passage"), F.lit(GROUPS))))
    rows = first(first(rows, "group"))
    return fit(sorted({r["passage"] for r in rows.collect()}))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every document's counts by format, the checksum of those spans, and all spans as ``kind:start:end``."""
    weights = train(docs)
    names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_spans", "spans"]

    def listed(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in names[1:]]
            for text in batch.column(1):
                exact, every = all_spans(text.as_py() or "", weights)
                kinds = [s[2] for s in exact]
                for column, value in zip(columns, [*map(kinds.count, range(4)), listed(exact), listed(every)], strict=True):
                    column.append(value)
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names)

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        found, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string")
        .select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans"))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents, all columns, with each span in the text replaced by its kind in angle brackets."""
    weights, at = train(docs, text), docs.columns.index(text)

    def masked(value: str | None) -> str | None:
        if not value:
            return value
        parts, end = [], 0
        for start, stop, kind in sorted(all_spans(value, weights)[1]):
            if stop > end:
                parts += [value[end:max(start, end)], f"<{KINDS[kind]}>"]
                end = stop
        return "".join([*parts, value[end:]])

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            columns[at] = pa.array([masked(t) for t in columns[at].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(replaced, docs.schema)
