"""The whole way from raw documents to encoded ones, and each stage's effect."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from ledgerlens.llm import pieces, pii, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "river stone green cloud march light quiet paper field water".split() for b in ("", "s", "ing", "ly")]


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: clean ones, copies, personal data, rejected texts and missing values."""
    clean = [(k, prose(k), "en", "web", 400) for k in range(60)]
    mail = [(100 + k, f"{prose(100 + k)} Write to ann{k}@example.org or +1 555 010 99{k:02d}.", None, None, None) for k in range(8)]
    copies = [(200 + k, prose(k), "en", "web", 400) for k in range(10)] + [clean[3]]
    bad = [(300, None, "en", "web", 0), (301, "", "en", "web", 0), (302, "too short", "en", "web", 9), (303, "spam " * 300, "en", "web", 1500)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(clean + mail + copies + bad, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(k, 1, int(k % 20 == 0)) for k in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_take_effect_and_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns, name
    got = {r["doc_id"]: r for r in docs.collect()}
    assert got.keys() == {*range(60), *range(100, 108)} and len(got) == docs.count()
    assert all(got[k]["text"] == prose(k) for k in range(60))
    assert all("<email>" in got[k]["text"] and "<phone>" in got[k]["text"] and len(got[k]["text"]) == got[k]["n_chars"]
               for k in range(100, 108))


def test_the_result_decodes_to_the_masked_texts(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    decoded = pieces.decode_pieces(got, pieces.read_model()).collect()
    assert {r["doc_id"] for r in decoded} <= {*range(60), *range(100, 108)} and len(decoded) >= 55
    assert not any(re.search(r"@|555", r["text"]) for r in decoded)


def test_one_row_of_each_group_stays_whatever_its_columns_are_called(spark):
    rows = [(2, prose(1), "a", 1), (2, prose(1), "b", 2), (1, prose(1) + " ", "c", 3), (None, prose(1), "d", 4), (5, prose(2), "e", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string, `group` int")
    assert sorted(map(tuple, simhash.keep_one_of_each(docs).collect())) == [rows[2], rows[4]]


def test_personal_data_can_be_masked_without_a_column_of_lengths(spark):
    docs = spark.createDataFrame([(1, "mail a@b.org now"), (2, None)], "doc_id long, text string")
    assert [r["text"] for r in corpus_pipeline.mask_private_data(spark, docs, "").orderBy("doc_id").collect()] == ["mail <email> now", None]


def test_the_best_spans_are_the_best_of_all_segmentations():
    """Against every set of disjoint spans of a short made-up passage."""
    import numpy as np

    def best(spans, scores, first):
        most = 0.0
        for (i, j), score in zip(spans, scores, strict=True):
            if i >= first:
                most = max(most, score + best(spans, scores, j))
        return most

    draw = np.random.default_rng(2)
    for text in ("a1b2c3d.e4f5g6h +12345678", "key=1234567a 99-88-77"):
        weights = draw.normal(size=(len(pii.features(text, 0, 8)), len(pii.KINDS)))
        (start, end), = pii.passages(text)
        edges, spans = pii.candidates(text, start, end)
        scores = [max(np.array(pii.features(text, edges[i], edges[j])) @ weights) for i, j in spans]
        found = pii.best_spans(text, weights, [])
        total = sum((np.array(pii.features(text, a, b)) @ weights)[kind] for a, b, kind in found)
        assert total == pytest.approx(best(spans, scores, 0))
