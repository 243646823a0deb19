"""Benchmark passages in documents against a search for every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerlens.llm import decontamination

DOCS = "doc_id long, text string, lang string, words string, hash long"
ITEMS = "item_id long, text string, passage string"


def words(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(docs: list[tuple], items: list[tuple]) -> dict:
    windows: dict[tuple, set] = {}
    for item_id, text, *_ in items:
        found = words(text)
        size = min(10, len(found))
        for k in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[k:k + size]), set()).add(item_id)
    out = {}
    for doc_id, text, *_ in docs:
        found, hit, seen = words(text), set(), set()
        for size in range(1, 11):
            for k in range(len(found) - size + 1):
                if tuple(found[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    seen |= windows[tuple(found[k:k + size])]
        names = ",".join(sorted(str(i) for i in seen if i is not None))
        out[doc_id] = (doc_id, len(found), len(hit), len(seen - {None}), hashlib.sha256(names.encode()).hexdigest(), bool(hit))
    return out


@pytest.fixture(scope="module")
def tables():
    """Made-up documents with whole, cut and altered pieces of made-up benchmark items."""
    draw = random.Random(8)
    vocabulary = [f"w{k}" for k in range(40)] + ["É", "ünï", "7", "a"]
    def prose(n: int, few: int = 44) -> list[str]:
        return [draw.choice(vocabulary[-few:]) for _ in range(n)]

    items = [(k, " ".join(prose(n)), "own") for k, n in enumerate([10, 11, 14, 30, 60, 25, 25, 9, 5, 4, 80, 12])]
    items += [(20, items[3][1], ""), (21, items[3][1] + " more", ""), (22, None, ""), (23, " ;- ", ""), (None, items[5][1], ""),
              (5, items[5][1], ""), (24, " ".join(["w1"] * 30), "")]
    texts = [None, "", "...", "w1", " ".join(["W1"] * 9), " ".join(["w1"] * 400), " ".join(prose(60_000))]
    for _ in range(120):
        parts = []
        for _ in range(draw.randint(1, 4)):
            piece = (draw.choice(items)[1] or "").split()
            begin = draw.randint(0, len(piece))
            piece = piece[begin:begin + draw.choice([3, 9, 10, 11, 20, 90])]
            if piece and draw.random() < 0.3:
                piece[draw.randrange(len(piece))] = "altered"
            parts += prose(draw.randint(0, 20)) + piece
        texts.append(draw.choice([" ", "; ", "\n"]).join(parts).replace("w3", "W3"))
    return [(k * 3, t, "en", "own", k) for k, t in enumerate(texts)], items


@pytest.mark.parametrize("most_bits", [1 << 27, 1 << 15])
def test_hits_match_a_search_for_every_window(spark, tables, monkeypatch, most_bits):
    docs, items = tables
    monkeypatch.setattr(decontamination, "MOST_BITS", most_bits)
    got = decontamination.benchmark_hits(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(items, ITEMS)).collect()
    assert len(got) == len(docs)
    assert {r["doc_id"]: tuple(r) for r in got} == plain(docs, items)


def test_empty_tables_and_repeated_documents(spark, tables):
    docs, items = spark.createDataFrame(tables[0][:9], DOCS), spark.createDataFrame(tables[1], ITEMS)
    assert decontamination.benchmark_hits(docs.limit(0), items).count() == 0
    none = decontamination.benchmark_hits(docs, items.limit(0)).collect()
    assert len(none) == 9 and not any(r["contaminated"] or r["n_items"] for r in none)
    twice = spark.createDataFrame([(1, "W1 " * 12, "", "", 0)] * 2 + [(None, "w1 " * 12, "", "", 0), (1, "else", "", "", 0)], DOCS)
    assert sorted(r["n_hit"] for r in decontamination.benchmark_hits(twice, items).collect()) == [0, 12, 12, 12]
