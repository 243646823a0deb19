"""Each corpus operator against a plain version of it, on small and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ledgerlens.llm import fingerprints, language, licenses, mixing, pieces, pii, quality, sharding, simhash, token_files
from ledgerlens.llm.components import connected

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"
WORDS = "the of and licensed under cc by general public license all rights reserved red green stone river".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + draw.choice([" ", " ", " ", "-", ". ", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with what the operators look for, and odd ones: null, empty, blank, repeated, very long."""
    long = prose(1, 40_000)
    texts = [None, "", " \t\n", "a", "Ünï cöde ÉTÉ £ 漢字 ▁ x", "CC BY", "cc--by cc by_x", "écc by", long, long[:-4] + " end",
             "mail a.b@ex-1.org.uk, ip 1.2.3.4.5 or 300.1.1.1, card 4111 1111 1111 1111, call +1 (555) 010-9999 now",
             "+1234567 x@y +12 345 678 9 0 4111-1111-1111-1112 255.255.255.255 @b.c a@b..c a@b.c@d.e",
             "same line\nsame line\n\n other\nsame line", "  two  blanks   three \n\n", "x" * 3_000]
    texts += [prose(k % 17, 30 + k % 17 * 9) for k in range(60)]
    table = [(k, t, "en" if k % 5 else None, f"s{k % 3}", len(t or ""), "own") for k, t in enumerate(texts)]
    return table


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(table) -> dict:
    found = table.collect()
    out = {r["doc_id"]: r for r in found}
    assert len(out) == len(found)
    return out


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark, docs, rows, empty):
    got = by_id(sharding.sharded_documents(spark, docs))
    assert len(got) == len(rows)
    slots: dict[int, list[int]] = {}
    for doc_id, text, *_ in rows:
        r, data = got[doc_id], (text or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert r["grown_shard"] in (r["shard"], 8)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = by_id(sharding.sharded_documents(spark, docs.repartition(5)))
    assert {k: r["slot"] for k, r in again.items()} == {k: r["slot"] for k, r in got.items()}
    assert sharding.sharded_documents(spark, empty).count() == 0


def test_fisher_yates_draws_every_order_alike():
    counts = Counter(tuple(sharding.fisher_yates(3, seed)) for seed in range(6_000))
    assert len(counts) == 6 and min(counts.values()) > 850


def test_license_phrases_match_a_word_by_word_search(docs, rows, empty):
    got = by_id(licenses.scan_licenses(docs))
    base = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for doc_id, text, *_ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = sorted((k, label) for k in range(len(words)) for phrase, label in base.items()
                        if tuple(words[k:k + len(phrase)]) == phrase)
        r = got[doc_id]
        first, last = (places[0][0], places[-1][0]) if places else (None, None)
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(words), len(places), first, last)
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(r["base_labels"].split(",")) <= {*r["labels"].split(","), ""} and 0 <= r["score"] <= 1
    assert licenses.scan_licenses(empty).count() == 0


def test_contained_license_names_give_way_to_the_grant(spark):
    text = "This is licensed under the Apache License, Version 2.0. See the MIT License"
    spans = spark.createDataFrame([(text,)], "text string").select(licenses.license_spans().alias("s")).first()["s"]
    assert [(s["label"], text[s["start"]:s["end"]]) for s in spans] == [
        ("apache-2.0", "licensed under the Apache License, Version 2.0"), ("mit", "MIT License")]


def test_license_names_count_in_every_form(spark):
    forms = {"AGPL": "agpl-3.0", "AGPLv3": "agpl-3.0", "AGPL 3.0": "agpl-3.0", "GPL2": "gpl-2.0", "GPLv2": "gpl-2.0",
             "GPL v2.0 only": "gpl-2.0", "GPL3": "gpl-3.0", "GPLv3": "gpl-3.0", "GPL-3.0-or-later": "gpl-3.0",
             "LGPLv2.1": "lgpl-2.1", "LGPL2.1": "lgpl-2.1", "LGPL 2.1": "lgpl-2.1", "LGPL3": "lgpl-3.0", "LGPLv3": "lgpl-3.0"}
    texts = [(text, label) for form, label in forms.items() for text in (f"see {form}.", f"It is licensed under the {form}")]
    table = spark.createDataFrame(texts, "text string, label string").select("text", "label", licenses.license_spans().alias("s"))
    assert [r["text"] for r in table.collect() if r["label"] not in {s["label"] for s in r["s"]}] == []


def test_personal_data_formats_match_plain_patterns(docs, rows, empty):
    def plain(text):
        out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                if max(map(int, m[0].split("."))) <= 255]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()][::-1]
            total = sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits))
            if 16 <= len(digits) <= 19 and total % 10 == 0:
                out.append(("card", *m.span()))
        return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                      if 8 <= sum(c.isdigit() for c in m[0]) <= 15]

    got = by_id(pii.find_personal_data(docs))
    for doc_id, text, *_ in rows:
        if doc_id == 8 or doc_id == 9:
            continue  # the plain e-mail pattern takes minutes on these
        spans, r = plain(text or ""), got[doc_id]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), (text, listed, r["spans"])
        assert r["n_email"] == sum(s[0] == "email" for s in spans)
        assert {*listed.split(",")} <= {*r["spans"].split(","), ""}
    assert pii.find_personal_data(empty).count() == 0


def test_the_field_finds_secrets_by_their_shape_and_leaves_versions_alone():
    # All keys and numbers are made up for the test.
    draw = random.Random(3)
    key = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    seen = [f"and token = \"{key(40)}\" then" for _ in range(40)] + [f"has password={key(18)} of" for _ in range(40)]
    seen += [f"in {draw.randint(1000, 2100)} version {k}.{k + 2} of part-{k * 37}" for k in range(80)]
    seen += [f"to u{k}@mail{k % 9}.example.com or +1 (2{k:02}) 555-01{k:02} at 10.0.{k}.7" for k in range(60)]
    weights = pii.fit(seen)
    text = f"new api_key: {key(32)} since 2019, release 12.4.1 and part-2294"
    spans = pii.all_spans(text, weights)[1]
    assert [text[a:b] for a, b, kind in spans if pii.KINDS[kind] == "secret"] == [text[13:45]] and len(spans) == 1


def test_secrets_of_letters_only_are_found_in_settings():
    # All keys and passwords are made up for the test.
    draw = random.Random(4)
    key = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    seen = [f"and {name}{key(24)} then" for name in ("token = ", "password=", "api_key: ", "secret=") for _ in range(20)]
    seen += [f"in {1900 + k} version {k}.{k + 2} of part-{k * 37}, to u{k}@mail{k % 9}.example.com" for k in range(80)]
    weights = pii.fit(seen)
    for before in ("set password=", "db2_password = ", "the token: ", "api_key=\"", "a1 secret= "):
        text = f"{before}correcthorsebattery\" and the longest of ordinary words internationally"
        assert pii.all_spans(text, weights)[1] == [(len(before), len(before) + 19, pii.KINDS.index("secret"))], text


def test_short_values_of_settings_are_found_if_they_mix_letters_and_digits():
    # All keys and passwords are made up for the test.
    draw = random.Random(9)
    seen = [f"and {name}{''.join(draw.choices('0123456789abcdef', k=32))} then v2.{k}.1 of 2024-05-{k + 10}"
            for name in ("token = ", "password=", "api_key: ") for k in range(20)]
    weights = pii.fit(seen)
    for before, value in (("set password=", "abc123"), ("the token: ", "x9y8"), ("password = \"", "Tr0ub")):
        text = f"{before}{value} at once"
        assert pii.all_spans(text, weights)[1] == [(len(before), len(before) + len(value), pii.KINDS.index("secret"))], text
    for text in ("the key: value of it", "a secret: 12 of 24 eggs", "version ab12 came 3rd", "password: none"):
        assert pii.all_spans(text, weights)[1] == [], text


def test_the_field_learns_from_rare_secrets(spark):
    # All keys are made up for the test.
    draw = random.Random(5)
    key = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    texts = [f"in {draw.randint(1000, 2100)} version {k}.{k + 2} of part-{k * 37}" for k in range(5_000)]
    texts[::500] = [f"with token={key(32)} here" for _ in range(10)]
    weights = pii.train(spark.createDataFrame([(t,) for t in texts], "text string"), most=100)
    text = f"new api_key: {key(32)} since 2019, release 12.4.1"
    assert pii.all_spans(text, weights)[1] == [(13, 45, pii.KINDS.index("secret"))]


def test_pieces_equal_the_librarys_and_decode_to_the_text(docs, rows, empty):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = by_id(pieces.round_trip(docs))
    for doc_id, text, *_ in rows:
        r = got[doc_id]
        assert r["piece_ids"] == (None if text is None else library.encode(text)), text
        assert r["same_text"]
    assert pieces.round_trip(empty).count() == 0


@pytest.mark.parametrize("byte_pieces", [True, False])
def test_scored_pieces_are_the_librarys_best_path(spark, byte_pieces):
    draw = random.Random(3)
    model = ModelProto()
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = byte_pieces
    model.normalizer_spec.remove_extra_whitespaces = not byte_pieces
    kinds = ModelProto.SentencePiece
    model.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    for byte in range(256 if byte_pieces else 0):
        model.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=kinds.BYTE)
    marked = ["\u2581" + word for word in WORDS]
    some = {word[a:a + draw.randint(1, 7)] for word in marked * 8 for a in [draw.randrange(len(word))]}
    for piece in sorted(some - {"g", "x"}):  # sums of eighths are exact, so equal paths tie here and in the library
        model.pieces.add(piece=piece, score=-draw.randint(8, 80) / 8)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [None, "", "  ", "x", "xx gxg green", " two  blanks ", *(prose(k, 40) for k in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(pieces.decode_pieces(pieces.encode_pieces(docs, model.SerializeToString()), model.SerializeToString()))
    for k, text in enumerate(texts):
        assert got[k]["piece_ids"] == (None if text is None else library.encode(text)), text
        if byte_pieces:
            assert got[k]["decoded_text"] == text


def test_pieces_of_real_looking_words_equal_the_librarys(spark, data_dir):
    texts = [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [np.frombuffer(ids, np.int32).tolist() for ids in pieces.Pieces(model).encode(texts)] == library.encode(texts)


def test_token_shards_hold_the_stream_in_permuted_order(spark, docs, rows, empty, tmp_path):
    ranks = token_files.read_ranks()
    tokens, length, per_shard = token_files.Tokens(ranks), 64, 100
    n = token_files.write_token_shards(docs, str(tmp_path / "t"), ranks, length, per_shard, key=5)
    got = token_files.read_token_shards(spark, str(tmp_path / "t"), length, per_shard).collect()
    by_slot = {r["slot"]: r for r in got}
    assert sorted(by_slot) == list(range(n)) == list(range(len(got)))
    order = token_files.permuted(np.arange(n), n, 5)
    stream = [t for place in order.tolist() for t in by_slot[place]["ids"]]
    texts, at = Counter(), 0
    for k, token in enumerate(stream):
        if token == token_files.END_OF_TEXT:
            texts[tuple(stream[at:k])] += 1
            at = k + 1
    wanted = Counter(tuple(tokens.encoding.encode_ordinary(text or "")) for _, text, *_ in rows)
    texts[()] = min(texts[()], wanted[()])  # the rest is filler at the stream's end
    assert texts == wanted
    some = got[-1]
    parts = sorted(p for p in os.listdir(tmp_path / "t") if p.startswith("part-"))
    with open(tmp_path / "t" / parts[some["shard"]], "rb") as file:
        file.seek(some["byte_offset"])
        assert np.frombuffer(file.read(2 * length), "<u2").tolist() == some["ids"]
    assert token_files.tokenized_documents(spark, empty).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 1_000, 4_097])
def test_the_permutation_is_one(n):
    assert sorted(token_files.permuted(np.arange(n), n, 9).tolist()) == list(range(n))


def test_fingerprints_estimate_containment(docs, rows, empty):
    got = by_id(fingerprints.fingerprint_documents(docs, ranges=4))
    texts = [text or "" for _, text, *_ in rows]
    seen: dict[str, str] = {}
    for doc_id, text in enumerate(texts):
        following, r = texts[(doc_id + 1) % len(texts)], got[doc_id]
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert seen.setdefault(text, r["fingerprint"]) == r["fingerprint"]

        def shingles(t):
            words = t.encode().split()
            return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

        a, b = shingles(text), shingles(changed)
        true = len(a & b) / min(len(a), len(b)) if a and b else float(len(a) == len(b))
        assert abs(true - r["near_edited"]) < (0.01 if min(len(a), len(b)) <= 15 else 0.5)
    assert got[8]["near_next"] > 0.95
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_sketches_merge():
    a, b = prose(3, 3_000), prose(4, 20)
    both = np.unique(np.concatenate([fingerprints.sketch(a), fingerprints.sketch(b)]))
    merged = fingerprints.merge(fingerprints.sketch(a), fingerprints.sketch(b))
    assert merged.tolist() == both[both < fingerprints.TOP].tolist()


def test_language_on_held_out_documents(spark, data_dir, docs, empty):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = language.identify_languages(table).join(table.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    right = [r["lang_pred"] == r["lang"] for r in got]
    assert len(right) > 150 and sum(right) / len(right) > 0.97
    odd = by_id(language.identify_languages(docs))
    assert {odd[k]["lang_pred"] for k in (0, 1, 2)} == {"und"} and odd[3]["lang_pred"] == "en"
    assert language.identify_languages(empty).count() == 0


@pytest.mark.parametrize("languages", [1, 2, 3, 4, 5, 6, 20, 60])
def test_codewords_differ(languages):
    codes = language.codewords(languages)
    apart = [(codes[a] != codes[b]).sum() for a in range(languages) for b in range(a)]
    assert len(codes) == languages and min(apart, default=1) >= max(1, codes.shape[1] // 5)


def test_simhash_groups_match_brute_force(spark, docs, rows, empty):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[k:k + 4]) for k in range(len(words) - 3)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = by_id(simhash.near_duplicates(docs))
    prints = {doc_id: plain(text) for doc_id, text, *_ in rows}
    assert {k: r["fingerprint"] for k, r in got.items()} == {k: f"{p:016x}" for k, p in prints.items()}
    root = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert {k: r["component_id"] for k, r in got.items()} == root
    kept = simhash.keep_one_of_each(docs.union(docs)).select("doc_id").collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(root.values()))
    assert simhash.near_duplicates(empty).count() == 0 and simhash.keep_one_of_each(empty).count() == 0


def test_more_blocks_make_a_cell_in_larger_tables():
    assert [simhash.blocks_to_agree(rows, 4, 4_096) for rows in (0, 10 ** 9, 10 ** 10, 10 ** 12)] == [2, 2, 3, 4]


@pytest.mark.parametrize("cell_rows, agree", [(64, 2), (4_096, None), (4_096, 3)])
def test_links_join_all_near_codes(spark, cell_rows, agree):
    draw, codes = random.Random(6), set()
    for size in (1, 2, 5, 300):
        for _ in range(600 // size):
            code = draw.getrandbits(64)
            for _ in range(size):
                codes.add(code)
                for bit in draw.sample(range(64), draw.randint(1, 5)):
                    code ^= 1 << bit
    codes = np.array(sorted(codes), np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 4
    root, before = np.arange(len(codes)), None
    while before is None or (root != before).any():
        before, root = root, np.where(near, root[None], len(codes)).min(1)
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    got = {r["node"]: r["root"] for r in connected(simhash.near_links(table, cell_rows=cell_rows, agree=agree)).collect()}
    groups: dict[int, set[int]] = {}
    for place, code in enumerate(codes.view(np.int64).tolist()):
        groups.setdefault(int(root[place]), set()).add(got.get(code, code))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_quality_counts_match_a_plain_version(docs, rows, empty):
    got = by_id(quality.quality_report(docs))
    for doc_id, text, *_ in rows:
        text, r = text or "", got[doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and r["kept"])
    kept = {r["doc_id"] for r in quality.keep_good(docs).collect()}
    assert kept == {k for k, r in got.items() if r["kept"]}
    assert quality.quality_report(empty).count() == 0 and quality.keep_good(empty).columns == docs.columns


def test_rates_reach_the_targets(spark):
    draw = random.Random(8)
    table = []
    for _ in range(400):
        p = draw.random() ** 3
        table.append((draw.randint(1, 900), [1 - p, p * 0.7, p * 0.3]))
    members = spark.createDataFrame(table, "_tokens long, _member array<double>")
    targets = {"good": 0.7, "poor": 0.2, "toxic": 0.1}
    steps = mixing.fit_rates(members, targets)
    rates = [r[0] for r in members.select(mixing.rate(steps)).collect()]
    used = [sum(r * t * m[k] for r, (t, m) in zip(rates, table, strict=True)) for k in range(3)]
    wanted = mixing.EPOCHS * sum(t * m[0] for t, m in table) / targets["good"]
    # Poor and toxic tokens always come 7 to 3, so 2 to 1 is out of reach; this is the least-squares answer.
    others = (0.7 * 0.2 + 0.3 * 0.1) / (0.7 ** 2 + 0.3 ** 2)
    assert min(rates) >= 0 and np.allclose(np.array(used) / wanted, [0.7, 0.7 * others, 0.3 * others], atol=1e-3)


def shares(members, targets):
    """Each domain's share of the tokens after mixing, and all rates."""
    rated = members.select("_tokens", "_member", mixing.rate(mixing.fit_rates(members, targets)).alias("rate")).collect()
    used = np.array([r["rate"] * r["_tokens"] * np.array(r["_member"]) for r in rated]).sum(0)
    return used / used.sum(), [r["rate"] for r in rated]


def test_a_scarce_domain_is_repeated_until_it_has_its_share(spark):
    table = [(100, [1.0, 0.0])] * 99 + [(100, [0.0, 1.0]), (0, [0.0, 1.0])]
    members = spark.createDataFrame(table, "_tokens long, _member array<double>")
    got, rates = shares(members, {"good": 0.9, "poor": 0.1})
    assert np.allclose(got, [0.9, 0.1], atol=1e-3) and max(rates) > 12
    assert rates[-1] == 1  # a text without tokens is no help


def test_soft_domains_reach_their_shares_though_many_rates_are_0(spark):
    draw = np.random.default_rng(0)
    kinds = draw.choice(3, 2_000, p=[0.5, 0.4, 0.1])
    table = [(int(draw.integers(1, 900)), draw.dirichlet(np.eye(3)[k] + 0.3).tolist()) for k in kinds]
    members = spark.createDataFrame(table, "_tokens long, _member array<double>")
    got, rates = shares(members, mixing.TARGETS)
    assert np.allclose(got, [0.9, 0.08, 0.02], atol=1e-3) and rates.count(0) > 500


def test_filtered_text_is_mixed_to_its_own_targets(spark):
    table = [(k, f"{('calm river stone', 'vile awful insult', 'spam spam click')[k % 3]} {k}", k % 3) for k in range(90)]
    docs = spark.createDataFrame([(k, text, "web", kind) for k, text, kind in table if kind < 2 or k < 3],
                                 "doc_id long, text string, source string, kind int")
    labels = docs.selectExpr("doc_id", "int(kind != 2) quality", "int(kind = 1) toxic")
    rated = mixing.mixing_rates(docs, labels, mixing.TARGETS_OF_GOOD_TEXT).collect()
    good, toxic = (sum(r["rate"] * r["tokens"] * r[p] for r in rated) for p in ("p_good", "p_toxic"))
    assert abs(toxic / (good + toxic) - 0.02 / 0.92) < 1e-3


def test_without_text_of_the_first_domain_the_others_are_mixed(spark):
    """Made-up documents labelled only poor or toxic, with columns named like the operator's own."""
    rows = [(k, f"{('vile awful insult', 'spam spam click')[k % 2]} {k}", k, "x") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _tokens long, record string")
    labels = docs.selectExpr("doc_id", "0 quality", "int(doc_id % 2 = 0) toxic")
    got = mixing.mix(docs, labels).collect()
    assert {tuple(r) for r in got} <= set(rows)
    counts = Counter("vile" in r["text"] for r in got)
    assert counts[False] >= 30 and 3 <= counts[True] <= 15  # 8 to 2, each use of a rate's fraction drawn


def test_mixing_handles_odd_rows(spark, docs, rows, empty):
    labels = spark.createDataFrame([(k, k % 2, int(k % 7 == 0)) for k in range(10, 60)] + [(61, None, None)],
                                   "doc_id long, quality int, toxic int")
    got = by_id(mixing.mixing_rates(docs, labels))
    assert len(got) == len(rows) and all(r["rate"] >= 0 and r["uses"] in (int(r["rate"]), int(r["rate"]) + 1) for r in got.values())
    assert mixing.mix(docs, labels).columns == docs.columns
    assert mixing.mixing_rates(docs, labels.limit(0)).count() == len(rows)
    assert mixing.mixing_rates(empty, labels).count() == 0
