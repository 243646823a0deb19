"""Bundles, buyer reach, duplicate customers and level shifts against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import baskets, duplicates, levels, reach
from ledgerlens.plans import reports
from tests.helpers import table


def sale(k: int, customer: int | None, product: int | None, day: str | None = "2024-03-05", **more) -> dict:
    return {"sale_id": k, "customer_id": customer, "product_id": product, "sale_date": day, "unit_price": "1", "shipping_cost": "0",
            "total_amount": "1", **more}


def test_bundles_match_counting_every_set(spark):
    """Made-up baskets of twelve products, one of them with three hundred more."""
    draw = random.Random(1)
    products = table(spark, "products", [{"product_id": p, "name": f"p{p:03d}", "price": "1", "min_reorder_level": 1} for p in range(320)])
    held = [set(draw.sample(range(12), draw.randint(0, 7))) | ({0, 1, 2, 3} if c % 3 == 0 else set()) for c in range(90)]
    held[5] |= set(range(320))
    rows = [sale(c * 1_000 + p, c, p) for c, items in enumerate(held) for p in items] * 2 + [sale(-c - 1, c, 999) for c in range(95)]
    got = baskets.product_bundles(table(spark, "sales_fact", rows), products, baskets.Decimal("0.04")).collect()
    counts = Counter(s for items in held for k in range(1, 12) for s in combinations(sorted(i for i in items if i < 12), k))
    expected = {s: n for s, n in counts.items() if len(s) > 2 and n >= 0.04 * 95}
    assert {tuple(int(i[1:]) for i in r["items"]): r["baskets"] for r in got} == expected and len(got) == len(expected)
    for r in got:
        own = math.prod(counts[int(i[1:]),] / 95 for i in r["items"])
        assert r["support"] == r["baskets"] / 95 and r["lift"] == pytest.approx(r["support"] / own)


def test_reach_is_answered_from_summaries_that_only_grow(spark, data_dir, scratch):
    sales, products = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("sales_fact", "products"))
    reach.add_months(spark, f"{scratch}/whole", sales, products)
    for part in (0, 1):  # the first months in two loads, and late sales of earlier ones
        reach.add_months(spark, f"{scratch}/parts", sales.where(F.pmod(F.xxhash64("sale_id"), F.lit(2)) == part), products)
    got = {tuple(r)[:3]: r["buyers"] for r in reach.buyer_reach(spark, f"{scratch}/whole").collect()}
    assert got == {tuple(r)[:3]: r["buyers"] for r in reach.buyer_reach(spark, f"{scratch}/parts").collect()}
    exact = defaultdict(set)
    category = {r["product_id"]: r["category"] for r in products.collect()}
    for r in sales.where("customer_id is not null and sale_date is not null").collect():
        for period in (f"{r['sale_date']:%Y-%m}", f"{r['sale_date']:%Y}", "all"):
            for item in (("all", "all"), ("region", r["region"]), ("category", category.get(r["product_id"]))):
                exact[period, *item].add(r["customer_id"])
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(v)) <= max(2, 0.05 * len(v)) for k, v in exact.items())


def test_spend_percentiles_come_close_in_rank(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    got = reports.spend_percentiles(spark, folder, scratch).collect()
    sales, customers = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("sales_fact", "customers"))
    spent = sales.groupBy("customer_id").agg(F.sum("total_amount").cast("double").alias("spent")).where("spent is not null")
    groups = defaultdict(list)
    for r in spent.join(customers, "customer_id").collect():
        for scope, region, segment in (("all", None, None), ("region", r["region"], None), ("segment", None, r["segment"]),
                                       ("region and segment", r["region"], r["segment"])):
            groups[scope, region, segment].append(r["spent"])
    assert {tuple(r)[:3] for r in got} == groups.keys() and len(got) == 5 * len(groups)
    for r in got:
        all_ = np.sort(groups[tuple(r)[:3]])
        low, high = np.searchsorted(all_, r["spend"], "left"), np.searchsorted(all_, r["spend"], "right")
        assert r["customers"] == len(all_) and low / len(all_) - 0.015 - 1 / len(all_) <= r["share"] <= high / len(all_) + 0.015 + 1 / len(all_)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_duplicate_names_match_comparing_all_pairs(spark):
    draw = random.Random(6)
    names = ["Ada Holt", "ADA HOLT", "Ada Hold", "Zoë", "Zoe", "Zo", "Guest Buyer", "x", "Y", "aaaa", "aaaaa", "aaaaaa", "aaaaaaa", "ab", "ba"]
    names += ["".join(draw.choice("abCé ") for _ in range(draw.randint(3, 7))).strip() + "q" for _ in range(150)]
    rows = [n for n in names for _ in range(draw.randint(1, 4))]
    got = {r["name"]: (r["group_name"], r["rows"]) for r in duplicates.duplicate_customers(
        spark.createDataFrame([(n,) for n in rows], "customer_name string")).collect()}
    counts, group = Counter(rows), {n: {n} for n in names}
    for a, b in combinations(group, 2):
        if group[a] is not group[b] and one_edit(a.lower(), b.lower()):
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    assert got == {n: (min(g, key=lambda m: (-counts[m], m)), counts[n]) for n, g in group.items() if len(g) > 1}
    assert got["Ada Holt"][0] == got["Ada Hold"][0] == got["ADA HOLT"][0] and "x" in got
    assert duplicates.duplicate_customers(spark.createDataFrame([("one",)], "customer_name string")).count() == 0


def plain_cut(y: list[float]) -> list[int]:
    n = len(y)
    v = sum((a - b) ** 2 for a, b in zip(y, y[1:])) / (n - 1) / 2 if n > 1 else 0
    cuts = []
    for k in range(n):
        for inner in combinations(range(1, n), k):
            begins = [0, *inner]
            parts = [y[a:b] for a, b in zip(begins, [*inner, n])]
            cuts.append((sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + (k + 1) * 3 * v * math.log(n), begins))
    least = min(cost for cost, _ in cuts)
    return min((begins for cost, begins in cuts if cost <= least * (1 + 1e-9)), key=lambda b: (len(b), b))


def test_the_best_cut_is_the_best_of_all():
    draw = random.Random(9)
    series = [[5.0], [5.0, 5.0], [1.0, 9.0], [0.0] * 6, [0, 0, 0, 0, 9, 9, 9, 9, 0, 0, 0, 0], [0.0, 0, 5, 0, 0, 0, 0, 5, 0, 0]]
    series += [[draw.choice([0, 0, 50, 400]) + draw.uniform(0, 30) * (k % 2) for _ in range(draw.randint(3, 12))] for k in range(40)]
    for y in series:
        found = levels.best_cut(np.array(y, float))
        assert found == plain_cut(y) == levels.best_cut(1e6 * np.array(y, float)), y


def test_stretches_cover_every_series(spark):
    months = [dt.date(2020 + k // 12, k % 12 + 1, 1) for k in range(40)]
    rows = [(p, m, float(100 * p + (500 if k >= 20 and p % 2 else 0) + (k * 7 + p) % 5)) for p in range(30) for k, m in enumerate(months)]
    got = levels.level_shifts(spark.createDataFrame(rows, "product_id long, date date, sales double"), ["product_id"]).collect()
    for p in range(30):
        mine = sorted((r for r in got if r["product_id"] == p), key=lambda r: r["start_month"])
        assert mine[0]["start_month"] == months[0] and mine[-1]["end_month"] == months[-1] and mine[0]["change"] is None
        assert [r["start_month"] for r in mine] == ([months[0], months[20]] if p % 2 else [months[0]])
        assert all(r["change"] == pytest.approx(500, abs=2) for r in mine[1:])
