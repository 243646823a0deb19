"""Physical-plan properties: no row-at-a-time Python, pruned scans, results independent of partitioning."""

from __future__ import annotations

import pytest

from ledgerlens.plans import baskets, dashboard, ingest, reports

SQL_LIKE = {
    "abc_classification": reports.abc_classification,
    "regional_running_total": reports.regional_running_total,
    "clv_ranking": reports.clv_ranking,
    "cap_monetary": reports.cap_monetary,
    "executive_kpis": dashboard.executive_kpis,
    "build_sales_fact": ingest.build_sales_fact,
    "baskets": baskets.baskets,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(SQL_LIKE))
def test_no_python_rows_and_pruned_scans(spark, data_dir, name):
    plan = _plan(SQL_LIKE[name](spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The fact table is never read with all twelve columns.
    for line in plan.splitlines():
        if "sales_fact.parquet" in line and "ReadSchema" in line:
            assert "payment_method" not in line, line


@pytest.mark.parametrize("name", ["abc_classification", "regional_running_total", "build_sales_fact"])
def test_same_rows_under_other_partitioning(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(map(tuple, SQL_LIKE[name](spark, folder).collect()), key=str))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
