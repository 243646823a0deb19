"""The dataset manifest against a plain hash tree."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from ledgerlens.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, now string"


def digest(*parts: str | None) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars, *_ = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last hash, and for each node what stands before and after it at every level."""
    paths, held = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for owner in held[k]:
                    paths[owner].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        held = [[owner for k in run for owner in held[k]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def plain(rows: list[tuple]) -> dict:
    sources = defaultdict(list)
    for row in rows:
        sources[row[3]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(r, r[1]) for r in sorted(sources[s], key=lambda r: r[0])]) for s in names}
    root, above = climb([trees[s][0] for s in names])
    out = {}
    for s, upper in zip(names, above, strict=True):
        for row, path in zip(sorted(sources[s], key=lambda r: r[0]), trees[s][1], strict=True):
            now = leaf(row, row[6])
            for before, after in path + upper:
                now = digest(before, now, after)
            proof = digest(*(part for pair in path + upper for part in pair))
            out[row[0]] = (row[0], leaf(row, row[1]), trees[s][0], root, proof, now, now == root)
    return out


def made_up(sizes: dict[str | None, int]) -> list[tuple]:
    """Invented documents; every fifth text was changed later."""
    rows, doc_id = [], 0
    for source, n in sizes.items():
        for k in range(n):
            doc_id += 7
            text = [None, "", f"Text {k} É", "same"][min(k % 5, 3)]
            now = text if k % 5 != 2 else text.lower()
            rows.append((-doc_id if k % 3 else doc_id, text, "en" if k % 4 else None, source, k if k % 6 else None, "own", now))
    return rows


@pytest.mark.parametrize("sizes", [
    {"b": 300, None: 17, "": 16, "a": 1, "é": 33}, {f"s{k}": 2 for k in range(18)}, {"only": 1}, {"only": 16}, {None: 40}])
def test_proofs_match_a_plain_hash_tree(spark, sizes, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK", 4)  # so that small trees have several blocks
    rows = made_up(sizes)
    got = manifest.prove(spark.createDataFrame(rows, SCHEMA).repartition(3), "now").collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: tuple(r) for r in got} == plain(rows)


def test_untouched_and_odd_tables(spark):
    assert manifest.prove(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, "x", None, "s", 1, None, None)] * 3 + [(None, None, None, None, None, None, None), (None, "y", "en", "s", 1, "", "")]
    got = manifest.prove(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 5 and all(r["verified"] for r in got) and len({r["root"] for r in got}) == 1
