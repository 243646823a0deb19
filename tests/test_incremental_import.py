"""Adding arriving ledger files to stored sales: copies, lasting ids, restarts and repeated batches."""

from __future__ import annotations

import duckdb
import pytest

from ledgerlens.operators.ingest import CLEAN_LEDGER_SQL
from ledgerlens.sources import store
from ledgerlens.streaming import ledger_sales
from ledgerlens.streaming.incremental import version_name
from tests.helpers import table


def line(ref: int, hour: int, product: str | None = "Desk", customer: str | None = "Ada Holt", date: str | None = "2024-05-01",
         **more) -> dict:
    """A made-up ledger row."""
    return {"order_ref": f"SO-{ref}", "order_date": date, "product_name": product, "customer_name": customer,
            "quantity_ordered": "2", "sales_revenue": "9.995", "received_at": f"2024-05-01T{hour:02d}:00:00", **more}


FILES = [
    [line(1, 1), line(1, 1), line(2, 1, " Desk\t", "ADA HOLT"), line(3, 1, date="TBD"), line(4, 1, None, None)],
    [line(1, 2), line(5, 2, "Lamp"), line(6, 2, customer="New", geographic_region=" East", quantity_ordered="2.9")],
    [line(3, 3, date="TBD"), line(7, 3, "Chair", "Zoe"), line(8, 3, "desk"), line(5, 3, "Lamp")],
    [line(2, 4, " Desk\t", "ADA HOLT"), line(9, 4, "Anvil", "Ada Holt", date="1 Jun 2023")],
]


def land(spark, folder: str, first: int, last: int) -> None:
    for k in range(first, last):
        table(spark, "sales_ledger", FILES[k]).coalesce(1).write.parquet(f"{folder}/{k:02d}")


def without_ids(sales) -> list[tuple]:
    return sorted(tuple(r) for r in sales.drop("product_id", "customer_id").collect())


def ids(sales) -> dict:
    """Each name's id, after checking that names and ids belong together one to one."""
    found = {}
    for kind in ("product", "customer"):
        pairs = {(r[0], r[1]) for r in sales.select(f"{kind}_name", f"{kind}_id").collect()}
        assert len(pairs) == len({name for name, _ in pairs}) == len({number for _, number in pairs})
        found |= {(kind, name): number for name, number in pairs}
    return found


def test_the_result_depends_on_neither_batches_nor_restarts(spark, scratch):
    land(spark, f"{scratch}/landing", 0, 4)
    results = [ledger_sales.import_arrivals(spark, f"{scratch}/landing/*", f"{scratch}/at-once-{n}", n) for n in (4, 1)]

    given = {}
    for k in range(4):  # a run for every file
        land(spark, f"{scratch}/arriving", k, k + 1)
        results.append(ledger_sales.import_arrivals(spark, f"{scratch}/arriving/*", f"{scratch}/restarted"))
        now = ids(results[-1])
        assert now.items() >= given.items()
        given = now
    expected = without_ids(results[0])
    assert [r[0] for r in expected] == [f"SO-{k}" for k in (1, 2, 4, 5, 6, 7, 8, 9)]
    assert without_ids(results[1]) == without_ids(results[-1]) == expected
    assert ids(results[0]).keys() == ids(results[1]).keys() == given.keys()
    assert {name for kind, name in given if kind == "customer"} == {"Ada Holt", "ADA HOLT", "Guest Buyer", "New", "Zoe"}


def test_a_repeated_batch_changes_nothing(spark, scratch):
    batch = ledger_sales.new_lines(table(spark, "sales_ledger", FILES[0]))
    assert ledger_sales.add_batch(batch, 0, scratch)
    before = sorted(map(tuple, store.read_parts(spark, scratch, "sales").collect()))
    assert not ledger_sales.add_batch(batch, 0, scratch)
    assert sorted(map(tuple, store.read_parts(spark, scratch, "sales").collect())) == before
    assert store.has_version(spark, scratch, version_name(0)) and not store.has_version(spark, scratch, version_name(1))


def test_a_batch_that_failed_half_way_is_done_anew(spark, scratch, monkeypatch):
    land(spark, f"{scratch}/landing", 0, 3)
    commit = store.commit_tables

    def stopping(spark, root, tables, version):
        if version == version_name(1) and not stopped:
            stopped.append(version)
            tables["sales"].write.parquet(f"{root}/{version}/lost/sales")  # files without a commit
            raise RuntimeError("stopped")
        return commit(spark, root, tables, version)

    stopped: list[str] = []
    monkeypatch.setattr(store, "commit_tables", stopping)
    with pytest.raises(Exception, match="stopped"):
        ledger_sales.import_arrivals(spark, f"{scratch}/landing/*", f"{scratch}/out")
    first = ids(ledger_sales.current_sales(spark, f"{scratch}/out"))
    again = ledger_sales.import_arrivals(spark, f"{scratch}/landing/*", f"{scratch}/out")
    assert [r[0] for r in without_ids(again)] == [f"SO-{k}" for k in (1, 2, 4, 5, 6, 7, 8)]
    assert ids(again).items() >= first.items()


def test_the_whole_ledger_matches_its_cleaned_rows(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001/sales_ledger.parquet"
    ledger = spark.read.parquet(source)
    for k, part in enumerate(ledger.orderBy("received_at").randomSplit([1.0] * 3, seed=1)):
        part.coalesce(1).write.parquet(f"{scratch}/landing/{k}")
    got = ledger_sales.import_arrivals(spark, f"{scratch}/landing/*", f"{scratch}/out")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sales_ledger AS SELECT * FROM '{source}'")
    expected = con.execute("SELECT DISTINCT order_ref, sale_date, product_name, customer_name, region, quantity, total_amount "
                           f"FROM ({CLEAN_LEDGER_SQL})").fetchall()
    assert without_ids(got) == sorted(expected)
    ids(got)
