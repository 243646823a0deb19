"""A business's sales, kept current as new ledger files arrive.

New lines are added to what is stored; nothing stored is read again for its own sake or written again.

* **Order lines count once.**  The stream remembers every order reference it has let through, in a state store on disk
  beside its progress, so a line that was loaded twice is dropped however far its copies lie apart.
* **Ids last.**  Product and customer names have a dictionary each, which only grows: a batch looks its names up and
  numbers the ones that are new after those already there.
* **A batch counts once.**  Its lines and its new names are committed together under the batch's number.  A batch that a
  restarted stream repeats is skipped if it was committed, and done anew if it wasn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import global_row_number
from ledgerlens.operators.ingest import FIRST_CUSTOMER_ID, FIRST_PRODUCT_ID, apply_mapping, clean_mapped
from ledgerlens.schema import SALES_LEDGER
from ledgerlens.sources import store
from ledgerlens.streaming.incremental import file_stream, version_name

SALE_COLUMNS = ("order_ref", "sale_date", "product_id", "product_name", "customer_id", "customer_name", "region", "quantity",
                "total_amount")
#: Each dictionary's name column, id column and first id.
DICTIONARIES = {"products": ("product_name", "product_id", FIRST_PRODUCT_ID),
                "customers": ("customer_name", "customer_id", FIRST_CUSTOMER_ID)}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def new_lines(ledger: DataFrame) -> DataFrame:
    """Cleaned order lines of a ledger stream, each reference once; lines without a readable date are left out."""
    return (clean_mapped(apply_mapping(ledger))
            .select([c for c in SALE_COLUMNS if c not in ("product_id", "customer_id")]).dropDuplicates(["order_ref"]))


def add_ids(lines: DataFrame, root: str, dictionary: str) -> tuple[DataFrame, DataFrame]:
    """The lines with the ids of their names, and the dictionary's new entries."""
    name, number, first = DICTIONARIES[dictionary]
    names = lines.select(name).distinct()
    stored = store.read_parts(lines.sparkSession, root, dictionary)
    if stored is None:
        new = global_row_number(names, [F.col(name)], number, start=first)
        return lines.join(new, name), new
    known = stored.join(names, name)
    new = global_row_number(names.join(known, name, "left_anti"), [F.col(name)], number, start=first + stored.count())
    return lines.join(known.unionByName(new), name), new


def add_batch(batch: DataFrame, batch_id: int, root: str) -> bool:
    """Commit a batch's lines and new names under ``root``; returns whether that was still to do."""
    spark = batch.sparkSession
    if store.has_version(spark, root, version_name(batch_id)):
        return False
    lines = batch.checkpoint()  # read for its names, then for its lines
    lines, products = add_ids(lines, root, "products")
    lines, customers = add_ids(lines, root, "customers")
    store.commit_tables(spark, root, {"sales": lines.select(*SALE_COLUMNS), "products": products, "customers": customers},
                        version=version_name(batch_id))
    return True


def import_arrivals(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Add the ledger files that have arrived in ``landing_dir`` since the last run, and return all sales so far."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, batch_id, f"{out_dir}/sales")

    provider = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)  # the references outgrow memory
    try:
        query = (new_lines(file_stream(spark, landing_dir, SALES_LEDGER, files_per_batch)).writeStream
                 .foreachBatch(on_batch).option("checkpointLocation", f"{out_dir}/checkpoint")
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, provider)
    query.awaitTermination()
    return current_sales(spark, out_dir)


def current_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every order line committed so far, with its product's and customer's lasting ids."""
    sales = store.read_parts(spark, f"{out_dir}/sales", "sales")
    if sales is None:
        raise FileNotFoundError(f"no ledger file was imported under {out_dir}")
    return sales
