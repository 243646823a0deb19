"""Basket counts, ROC, clustering laws, splits, storage, SQL and streaming, on built rows."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import baskets as bk
from ledgerlens.operators import customers as cu
from ledgerlens.operators import segmentation as seg
from ledgerlens.plans import ingest, profile_jobs, reports
from ledgerlens.sources import files, sql, store
from ledgerlens.streaming import incremental, ledger_streams
from tests.helpers import table, write_profile


def _basket_sales(spark, baskets):
    rows, sale = [], 0
    for customer, day, items in baskets:
        for item in items:
            sale += 1
            rows.append({"sale_id": sale, "customer_id": customer, "sale_date": f"2024-01-{day:02d}",
                         "product_id": item, "unit_price": "1", "shipping_cost": "0", "total_amount": "1"})
    return table(spark, "sales_fact", rows)


def _products(spark, names):
    return table(spark, "products", [{"product_id": i, "name": n, "price": "1", "min_reorder_level": 1}
                                     for i, n in names.items()])


def test_rules_small_example(spark):
    products = _products(spark, {1: "a", 2: "b", 3: "c"})
    sales = _basket_sales(spark, [(1, 1, [1, 2]), (2, 1, [1, 2]), (3, 1, [1]), (4, 1, [3])])
    rules = {(r.antecedent, r.consequent): r for r in bk.association_rules(sales, products, 0.005, 0.01).collect()}
    assert rules[("a", "b")].confidence == 0.6667 and rules[("b", "a")].confidence == 1.0
    assert rules[("a", "b")].lift == rules[("b", "a")].lift == 1.333


def test_pair_counts_match_brute_force(spark):
    names = {i: f"item{i:02d}" for i in range(1, 13)}
    # A large daily basket for one customer, many small ones, an unknown product (99) and repeated lines.
    baskets = [(1001, d, list(range(1, 13)) + [99, 99]) for d in range(1, 4)]
    baskets += [(c, (c % 5) + 1, [(c % 12) + 1, ((c * 7) % 12) + 1, (c % 3) + 1]) for c in range(1, 200)]
    sales = _basket_sales(spark, baskets)
    products = _products(spark, names)
    got = {(r.item_a, r.item_b): r.baskets for r in bk.frequent_pairs(sales, products, 0.005).collect()}
    merged = {}
    for customer, day, items in baskets:
        merged.setdefault((customer, day), set()).update(names[i] for i in items if i in names)
    n = len(merged)
    singles = Counter(i for items in merged.values() for i in items)
    frequent = {i for i, c in singles.items() if c >= 0.005 * n}
    pairs = Counter(p for items in merged.values() for p in itertools.combinations(sorted(items & frequent), 2))
    expected = {p: c for p, c in pairs.items() if c >= 0.005 * n}
    assert got == expected


def test_kmeans_laws_and_elbow(spark):
    rows = [(i, float((i * 13) % 17), float((i * 7) % 11), float(i % 5) + (10 if i % 9 == 0 else 0))
            for i in range(120)]
    raw = spark.createDataFrame(rows, "customer_id long, recency double, frequency double, monetary double")
    z = cu.standardize_rfm(raw)
    clustered = seg.kmeans(z, 4).collect()
    points = {r.customer_id: (r.recency_z, r.frequency_z, r.monetary_z) for r in clustered}
    groups = {}
    for r in clustered:
        groups.setdefault(r.cluster, []).append(points[r.customer_id])
    assert sorted(groups) == [0, 1, 2, 3]
    means = {c: tuple(sum(v[i] for v in vs) / len(vs) for i in range(3)) for c, vs in groups.items()}
    for r in clustered:
        d = {c: sum((points[r.customer_id][i] - m[i]) ** 2 for i in range(3)) for c, m in means.items()}
        assert d[r.cluster] <= min(d.values()) * (1 + 1e-6) + 1e-12
    wcss = {r.k: r.wcss for r in seg.elbow_wcss(z, 4).collect()}
    assert abs(wcss[1] - 3 * len(rows)) < 1e-6 and all(wcss[k] <= wcss[1] for k in wcss)


def test_refinement_takes_few_passes_where_centres_move_slowly():
    points = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    refinement = seg.Refinement(points[:2].copy())
    for passes in range(1, 60):
        sums = np.array(next(seg.cluster_sums([pd.DataFrame(points)], {2: refinement.centers}))["sums"].tolist())
        if refinement.advance(sums[:, 2:] / sums[:, :1], sums[:, 1].sum()):
            break
    assert passes < 40


def test_clustering_deals_points_of_many_partitions_to_few_tasks(spark):
    points = spark.range(0, 400, 1, 100).select("id", *[F.rand(i).alias(f) for i, f in enumerate(seg.FEATURES)])
    spark.sparkContext.setJobGroup("clusters", "clusters")
    seg.kmeans(points.checkpoint(), 2)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("clusters")]
    stages = [tracker.getStageInfo(stage) for job in jobs if job for stage in job.stageIds]
    assert sum(stage.numTasks >= 100 for stage in stages if stage) <= 3


@pytest.mark.parametrize("count", [1, 2])
def test_csv_round_trip_keeps_text(spark, scratch, count):
    # Awkward text made up for the test: commas, quotes, line breaks, tabs and edge blanks.
    rows = [(1, "a, b", ' "quoted" ', "line\nbreak"), (2, "\ttab", "", None)]
    df = spark.createDataFrame(rows, "id int, x string, y string, z string")
    files.export_csv(df, f"{scratch}/out", count)
    parts = [p for p in os.listdir(f"{scratch}/out") if p.endswith(".csv")]
    assert len(parts) == count
    back = sorted(files.read_csv_text(spark, f"{scratch}/out").collect())
    assert [tuple(r) for r in back] == [("1", "a, b", ' "quoted" ', "line\nbreak"), ("2", "\ttab", "", None)]


def test_overwrite_keeps_old_table_on_bad_upload(spark, scratch):
    root = f"{scratch}/profile"
    good = table(spark, "customers", [{"customer_id": 1, "name": "n", "churn_status": 0}])
    profile_jobs.overwrite_table(spark, good, "customers", root)
    with pytest.raises(profile_jobs.SchemaMismatchError):
        profile_jobs.overwrite_table(spark, good.drop("email"), "customers", root)
    assert store.read_committed(spark, root, "customers").count() == 1


def test_profile_status_and_readiness(spark, scratch):
    folder = write_profile(spark, f"{scratch}/p", {"products": [{"product_id": 1, "name": "p", "price": "1",
                                                                 "min_reorder_level": 1}]})
    status = {r.table_name: r for r in profile_jobs.profile_status(spark, folder).collect()}
    assert status["products"].rows == 1 and not status["products"].ready
    assert profile_jobs.dashboard_refresh(spark, folder, f"{scratch}/out").count() == 0


def test_adhoc_sql_is_read_only(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    assert sql.adhoc_sql(spark, folder, "SELECT COUNT(*) AS n FROM sales_fact").first().n > 0
    literals = "SELECT 'a--b' AS a, 'a /* x */ b' AS b, 'a;b' AS c -- a comment"
    assert tuple(sql.adhoc_sql(spark, folder, literals).first()) == ("a--b", "a /* x */ b", "a;b")
    target = f"INSERT OVERWRITE DIRECTORY '{scratch}/out' USING parquet SELECT *"
    for text in ("DROP TABLE sales_fact", "SELECT 1; DROP TABLE x", "INSERT INTO x VALUES (1)",
                 f"WITH q AS (SELECT 1) {target} FROM q", f"FROM products {target}"):
        with pytest.raises(sql.ReadOnlyError):
            sql.adhoc_sql(spark, folder, text)
    assert not os.path.exists(f"{scratch}/out")


def test_jobs_run_on_an_imported_profile(spark, data_dir, scratch):
    ingest.import_profile(spark, spark.read.parquet(f"{data_dir}/sf0.001/sales_ledger.parquet"), scratch)
    status = profile_jobs.profile_status(spark, scratch).where("rows > 0").collect()
    assert {"products", "customers", "sales_fact", "financials"} == {r.table_name for r in status}
    total = sql.adhoc_sql(spark, scratch, "SELECT SUM(total_amount) AS t FROM sales_fact WHERE sale_date IS NOT NULL").first().t
    assert sum(r.monthly_revenue for r in reports.monthly_growth(spark, scratch).collect()) == total
    assert reports.abc_classification(spark, scratch).count() > 0


def _ledger_rows(start, count):
    return [{"order_ref": f"SO-{i}", "order_date": f"2024-01-{(i % 28) + 1:02d}", "product_name": f"p{i % 3}",
             "product_category": "Hardware", "quantity_ordered": str(i % 4), "sales_revenue": f"{i}.50",
             "received_at": f"2024-{1 + (i % 3) * 2:02d}-15T10:00:00"} for i in range(start, start + count)]


def test_streams_survive_restart_and_replay(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    all_rows = []
    for part in range(4):
        rows = _ledger_rows(part * 10, 10)
        all_rows += rows
        table(spark, "sales_ledger", rows).coalesce(1).write.parquet(f"{landing}/{part:04d}")
        if part == 1:
            first = ledger_streams.stream_daily_revenue(spark, f"{landing}/*", out).collect()
            assert sum(r.on_time_rows + r.late_rows for r in first) == 20
    final = ledger_streams.stream_daily_revenue(spark, f"{landing}/*", out)
    batch = ledger_streams.daily_partial(ledger_streams.classify_arrivals(table(spark, "sales_ledger", all_rows)))
    assert sorted(map(tuple, final.collect())) == sorted(
        map(tuple, batch.select("sale_date", F.col("revenue").cast("decimal(18,2)"), "on_time_rows",
                                "late_rows").collect()))
    # Replaying an already committed batch changes nothing.
    root = f"{out}/daily"
    before = sorted(map(tuple, incremental.current_result(spark, root).collect()))
    assert not incremental.fold_batch(table(spark, "sales_ledger", all_rows[:5]), 0, root,
                                      ledger_streams.daily_step)
    assert sorted(map(tuple, incremental.current_result(spark, root).collect())) == before


def test_catalogue_stream_upserts_with_late_rows(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    batches = [
        [{"order_ref": "A1", "order_date": "2024-03-01", "product_name": " Lamp ", "product_category": "Office",
          "quantity_ordered": "2", "sales_revenue": "20", "received_at": "2024-03-02T09:00:00"}],
        [{"order_ref": "A2", "order_date": "2024-01-15", "product_name": "Lamp", "product_category": "Hardware",
          "quantity_ordered": "x", "sales_revenue": "-5", "received_at": "2024-04-01T09:00:00"},
         {"order_ref": "A3", "order_date": "TBD", "product_name": "Lamp", "product_category": "Toys",
          "quantity_ordered": "1", "sales_revenue": "999", "received_at": "2024-04-01T10:00:00"}],
    ]
    for i, rows in enumerate(batches):
        table(spark, "sales_ledger", rows).coalesce(1).write.parquet(f"{landing}/{i:04d}")
        result = ledger_streams.ledger_stream_import(spark, f"{landing}/*", out).collect()
    assert len(result) == 1
    row = result[0]
    # Earliest kept row gives the category; amounts 20 + 0 over quantities 2 + 1.
    assert (row.name, row.category) == ("Lamp", "Hardware")
    assert str(row.price) == "6.67" and str(row.cost) == "4.00"


def test_region_month_stream_resumes_without_double_counting(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    rows = [{"sale_id": i, "sale_date": f"2024-{(i % 3) + 1:02d}-0{(i % 5) + 1}", "region": [None, "N", "north "][i % 3],
             "total_amount": None if i == 7 else f"{i}.25", "unit_price": "1", "shipping_cost": "0"}
            for i in range(1, 41)]
    rows.append({"sale_id": 99, "sale_date": None, "region": "N", "total_amount": "5", "unit_price": "1",
                 "shipping_cost": "0"})
    for part, chunk in enumerate((rows[:15], rows[15:30], rows[30:])):
        table(spark, "sales_fact", chunk).coalesce(1).write.parquet(f"{landing}/{part:04d}")
        got = ledger_streams.stream_region_month_revenue(spark, f"{landing}/*", out)
    batch = ledger_streams.region_month_partial(table(spark, "sales_fact", rows))
    expected = sorted(map(tuple, batch.select("region", "sales_month", F.col("revenue").cast("decimal(18,2)"),
                                              "rows").collect()), key=str)
    assert sorted(map(tuple, got.collect()), key=str) == expected


def test_profile_status_reports_missing_sales_columns(spark, scratch):
    folder = f"{scratch}/p"
    for name in ("products", "customers", "marketing_campaigns", "financials"):
        spark.createDataFrame([(1,)], "x int").write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(1, 2.0)], "sale_id long, total_amount double").write.parquet(
        f"{folder}/sales_fact.parquet")
    status = {r.table_name: r for r in profile_jobs.profile_status(spark, folder).collect()}
    assert status["sales_fact"].missing_columns == "sale_date,product_id"
    assert status["products"].missing_columns == "" and not status["products"].ready
