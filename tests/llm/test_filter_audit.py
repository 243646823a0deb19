"""The filter audit against running the filters one after the other, in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from ledgerlens.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, n long"
LABELS = "doc_id long, quality int, toxic int, fails int"


def failed(rows: list[tuple]) -> dict[int, set[str]]:
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = {}
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": first[text] < doc_id}
        out[doc_id] = {name for name, fails in checks.items() if fails}
    return out


def plain(rows: list[tuple], labels: list[tuple]) -> dict:
    fails, out = failed(rows), {}
    good, toxic = {i for i, q, _, _ in labels if q == 1}, {i for i, _, t, _ in labels if t == 1}
    for part in {lang or "" for _, _, lang, *_ in rows}:
        ids, shapley = [i for i, _, lang, *_ in rows if (lang or "") == part], Counter()
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                redundant = sum(name in fails[i] for i in ids) - len(gone)
                left -= gone
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), redundant, sum(fails[i] == {name} for i in ids),
                                                   len(gone & good), len(gone & toxic)]
        for (p, order, step), figures in out.items():
            if p == part:
                figures.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_every_order_matches_running_the_filters(spark):
    draw = random.Random(4)
    vocabulary = [f"w{k}é" for k in range(400)]
    texts = [None, "", " \t\n", "a b c", "x" * 5_000] + [
        " ".join(draw.choices(vocabulary[:draw.choice([20, 400])], k=draw.choice([150, 200, 260]))) for _ in range(12)]
    texts += [t + " $5" for t in texts[5:9]] + [t.upper() for t in texts[7:12]]
    rows = [(1_000 - 3 * k, draw.choice(texts), draw.choice([None, "", "en", "en", "en", "de"]), "own", k) for k in range(150)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None]), 9) for i, *_ in rows[::2]] + [(5, 1, 1, 9)]
    got = filter_audit.filter_interactions(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame(labels, LABELS))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == plain(rows, labels)


def test_counters_do_not_run_into_each_other():
    outcomes = filter_audit.step_outcomes(0b10101)
    many = 2 ** 62
    assert (filter_audit.unpacked(many * outcomes) == many * filter_audit.unpacked(outcomes)).all()
    assert filter_audit.unpacked(outcomes).sum(1).tolist() == [1] * 120


def test_repeated_rows_labels_and_missing_ids(spark):
    rows = [(1, "same", "en", "", 0), (1, "same", "en", "", 0), (None, "same", "en", "", 0), (None, "other", "en", "", 0)]
    labels = spark.createDataFrame([(1, 1, 0, 0), (1, 0, 0, 0)], LABELS)
    first = {r["filter_order"][0]: r for r in filter_audit.filter_interactions(spark.createDataFrame(rows, SCHEMA), labels)
             .where("step = 1").collect()}
    assert (first["E"]["removed"], first["E"]["kept"], first["E"]["good_lost"], first["A"]["removed"]) == (2, 2, 1, 4)
    assert filter_audit.filter_interactions(spark.createDataFrame([], SCHEMA), labels).count() == 0
