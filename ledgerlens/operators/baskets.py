"""Market-basket analysis: baskets, frequent items and pairs, association rules, cross-sell.

A basket is one customer's distinct product names on one day.  Pair counting
never expands a basket into its pairs as rows: items below the support
threshold are removed first (a frequent item must sit in at least
``min_support`` of all baskets, so there are at most avg_basket_size /
min_support of them), each basket becomes a short list of frequent-item
indices, and every task counts its baskets' pairs in arrays.  Only the per-task counts are shuffled, so a huge
basket — the guest checkout's daily basket, say — costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import round_double
from ledgerlens.session import job_dir, shared_dir, ship_package

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.01
# Pairs counted together within a task.
PAIR_CHUNK = 2_000_000


def basket_items(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (customer_id, sale_date, item) rows; item is null for an unknown product.

    Repeated lines collapse before the join to the catalogue, which keeps the
    join input at one row per basket and product.
    """
    lines = (sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
             .select("customer_id", "sale_date", "product_id").distinct())
    named = lines.join(products.select("product_id", F.col("name").alias("item")), "product_id", "left")
    return named.select("customer_id", "sale_date", "item").distinct()


def stored_basket_items(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Basket items checkpointed to the shared folder, for jobs that read them several times."""
    shared_dir(sales.sparkSession)
    return basket_items(sales, products).checkpoint()


def baskets(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (customer, day) with the sorted distinct product names bought."""
    return (basket_items(sales, products).groupBy("customer_id", "sale_date")
            .agg(F.array_sort(F.collect_set("item")).alias("items")))


BASKETS_SQL = """
SELECT s.customer_id, s.sale_date,
       COALESCE(list_sort(list_distinct(list(p.name) FILTER (WHERE p.name IS NOT NULL))), []) AS items
FROM sales_fact s LEFT JOIN products p ON s.product_id = p.product_id
WHERE s.customer_id IS NOT NULL AND s.sale_date IS NOT NULL
GROUP BY s.customer_id, s.sale_date
"""


def basket_count(items: DataFrame) -> DataFrame:
    """One row: the number of baskets N (empty ones included)."""
    return items.select("customer_id", "sale_date").distinct().agg(F.count(F.lit(1)).alias("_N"))


def _threshold(min_support: float) -> F.Column:
    return F.col("_N") * F.lit(Decimal(str(min_support)))


def item_counts(items: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent items with their basket count, support and the basket total ``_N``."""
    counts = items.where(F.col("item").isNotNull()).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    with_n = counts.crossJoin(F.broadcast(basket_count(items)))
    kept = with_n.where(F.col("baskets") >= _threshold(min_support))
    return kept.withColumn("support", F.col("baskets") / F.col("_N"))


def frequent_items(sales: DataFrame, products: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Items held by at least ``min_support`` of all baskets."""
    return item_counts(basket_items(sales, products), min_support).select("item", "baskets", "support")


FREQUENT_ITEMS_SQL = """
WITH bi AS (SELECT DISTINCT s.customer_id, s.sale_date, p.name AS item
            FROM sales_fact s LEFT JOIN products p ON s.product_id = p.product_id
            WHERE s.customer_id IS NOT NULL AND s.sale_date IS NOT NULL),
n AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id, sale_date FROM bi))
SELECT item, COUNT(*) AS baskets, COUNT(*) / n.n AS support
FROM bi, n WHERE item IS NOT NULL GROUP BY item, n.n HAVING COUNT(*) >= 0.005 * n.n
"""


def _pair_counts(batches: Iterator[pa.RecordBatch], n_items: int) -> Iterator[pa.RecordBatch]:
    """Counts of the item index pairs (i < j) in one task's baskets; baskets of equal length are counted together."""
    def counted(codes: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(codes), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found // n_items), pa.array(found % n_items), pa.array(n)], ["i", "j", "n"])

    codes, held = [], 0
    for batch in batches:
        lists = batch.column(0)
        items, starts = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        sizes = np.diff(starts)
        for size in np.unique(sizes):
            first, second = np.triu_indices(size, k=1)
            same = starts[:-1][sizes == size]
            for some in np.array_split(same, len(same) * len(first) // PAIR_CHUNK + 1):
                baskets = np.sort(items[some[:, None] + np.arange(size)], axis=1)
                codes.append((baskets[:, first] * n_items + baskets[:, second]).ravel())
                held += len(codes[-1])
                if held > PAIR_CHUNK:
                    yield counted(codes)
                    codes, held = [], 0
    if codes:
        yield counted(codes)


def pair_counts(items: DataFrame, frequent: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Unordered frequent pairs (item_a < item_b) with their basket count and support."""
    ship_package(items.sparkSession)
    shared_dir(items.sparkSession)
    # One row per frequent item, numbered in code point order of the name.  Read back from
    # files its size is known, so Spark itself decides to broadcast it in the joins below.
    path = job_dir(items.sparkSession, "frequent_items")
    numbered = frequent.select("item", "baskets", "_N").withColumn(
        "_idx", (F.row_number().over(Window.orderBy("item")) - 1).cast("long"))
    numbered.write.parquet(path)
    indexed = items.sparkSession.read.parquet(path)
    n_items = indexed.count()
    if n_items < 2:
        schema = "item_a string, item_b string, baskets bigint, support double"
        return items.sparkSession.createDataFrame([], schema)
    per_basket = (items.join(indexed.select("item", "_idx"), "item")
                  .groupBy("customer_id", "sale_date").agg(F.collect_list("_idx").alias("idx"))
                  .where(F.size("idx") >= 2).select("idx"))
    counted = per_basket.mapInArrow(lambda it: _pair_counts(it, n_items), "i long, j long, n long")
    totals = counted.groupBy("i", "j").agg(F.sum("n").alias("baskets"))
    names = indexed.select("_idx", "item", "_N")
    a = names.select(F.col("_idx").alias("i"), F.col("item").alias("item_a"), "_N")
    b = names.select(F.col("_idx").alias("j"), F.col("item").alias("item_b"))
    pairs = totals.join(a, "i").join(b, "j")
    kept = pairs.where(F.col("baskets") >= _threshold(min_support))
    return kept.select("item_a", "item_b", F.col("baskets").cast("long"),
                       (F.col("baskets") / F.col("_N")).alias("support"))


def frequent_pairs(sales: DataFrame, products: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    items = stored_basket_items(sales, products)
    return pair_counts(items, item_counts(items, min_support), min_support)


FREQUENT_PAIRS_SQL = """
WITH bi AS (SELECT DISTINCT s.customer_id, s.sale_date, p.name AS item
            FROM sales_fact s LEFT JOIN products p ON s.product_id = p.product_id
            WHERE s.customer_id IS NOT NULL AND s.sale_date IS NOT NULL),
n AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id, sale_date FROM bi)),
f AS (SELECT item FROM bi, n WHERE item IS NOT NULL GROUP BY item, n.n HAVING COUNT(*) >= 0.005 * n.n),
fi AS (SELECT bi.* FROM bi JOIN f USING (item))
SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS baskets, COUNT(*) / n.n AS support
FROM fi a JOIN fi b ON a.customer_id = b.customer_id AND a.sale_date = b.sale_date AND a.item < b.item, n
GROUP BY a.item, b.item, n.n HAVING COUNT(*) >= 0.005 * n.n
"""


def rules_from_pairs(pairs: DataFrame, frequent: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Both directions of every frequent pair with support, confidence and lift."""
    both = (pairs.select(F.col("item_a").alias("antecedent"), F.col("item_b").alias("consequent"),
                         F.col("support").alias("_sab"))
            .unionByName(pairs.select(F.col("item_b").alias("antecedent"), F.col("item_a").alias("consequent"),
                                      F.col("support").alias("_sab"))))
    sup = frequent.select("item", "support")
    joined = (both.join(sup.select(F.col("item").alias("antecedent"), F.col("support").alias("_sa")), "antecedent")
              .join(sup.select(F.col("item").alias("consequent"), F.col("support").alias("_sb")), "consequent"))
    confidence = F.col("_sab") / F.col("_sa")
    kept = joined.withColumn("_conf", confidence).where(F.col("_conf") >= min_confidence)
    return kept.select("antecedent", "consequent", round_double("_sa", 4).alias("support_a"),
                       round_double("_sb", 4).alias("support_b"), round_double("_sab", 4).alias("support_ab"),
                       round_double("_conf", 4).alias("confidence"),
                       round_double(F.col("_conf") / F.col("_sb"), 3).alias("lift"))


def association_rules(sales: DataFrame, products: DataFrame, min_support: float = MIN_SUPPORT,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Directed rules A → B over frequent pairs, confidence s(AB)/s(A), lift confidence/s(B)."""
    items = stored_basket_items(sales, products)
    frequent = item_counts(items, min_support)
    return rules_from_pairs(pair_counts(items, frequent, min_support), frequent, min_confidence)


ASSOCIATION_RULES_SQL = f"""
WITH p AS ({FREQUENT_PAIRS_SQL}),
bi AS (SELECT DISTINCT s.customer_id, s.sale_date, pr.name AS item
       FROM sales_fact s LEFT JOIN products pr ON s.product_id = pr.product_id
       WHERE s.customer_id IS NOT NULL AND s.sale_date IS NOT NULL),
n AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id, sale_date FROM bi)),
sup AS (SELECT item, COUNT(*) / n.n AS s FROM bi, n WHERE item IS NOT NULL GROUP BY item, n.n),
d AS (SELECT item_a AS antecedent, item_b AS consequent, support AS sab FROM p
      UNION ALL SELECT item_b, item_a, support FROM p)
SELECT antecedent, consequent, ROUND(a.s, 4) AS support_a, ROUND(b.s, 4) AS support_b, ROUND(sab, 4) AS support_ab,
       ROUND(sab / a.s, 4) AS confidence, ROUND(sab / a.s / b.s, 3) AS lift
FROM d JOIN sup a ON a.item = d.antecedent JOIN sup b ON b.item = d.consequent
WHERE sab / a.s >= 0.01
"""


def cross_sell(rules: DataFrame, top_n: int = 3) -> DataFrame:
    """For every antecedent, the ``top_n`` consequents by rounded lift, then confidence, then name."""
    w = Window.partitionBy("antecedent").orderBy(F.desc("lift"), F.desc("confidence"), "consequent")
    ranked = rules.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n)
    return ranked.select("antecedent", F.col("consequent").alias("product"), "rank",
                         F.col("support_ab").alias("support"),
                         round_double(F.col("confidence").cast("decimal(10,4)") * 100, 1).alias("confidence_pct"),
                         F.col("lift").alias("lift_score"))


CROSS_SELL_SQL = f"""
WITH r AS ({ASSOCIATION_RULES_SQL}),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY antecedent ORDER BY lift DESC, confidence DESC, consequent) AS rk
      FROM r)
SELECT antecedent, consequent AS product, CAST(rk AS INTEGER) AS rank, support_ab AS support,
       ROUND(CAST(confidence AS DECIMAL(10,4)) * 100, 1)::DOUBLE AS confidence_pct, lift AS lift_score
FROM k WHERE rk <= 3
"""


#: Share of all baskets that must hold a whole bundle.
BUNDLE_SUPPORT = Decimal("0.001")


def product_bundles(sales: DataFrame, products: DataFrame, min_support: Decimal = BUNDLE_SUPPORT, least: int = 3) -> DataFrame:
    """Sets of ``least`` or more names that at least ``min_support`` of all baskets hold together, with support and lift.

    Prefix trees of the baskets' frequent items are mined in parallel, one task for the sets that end in some of the
    items, so a large basket is one path in each and never expanded into its sets.
    """
    from pyspark.ml.fpm import FPGrowth

    shared_dir(sales.sparkSession)
    held = baskets(sales, products).select("items").checkpoint()
    total = held.count()
    # The miner rounds its threshold as a float, so it gets a lower one and the exact one follows.
    sets = FPGrowth(itemsCol="items", minSupport=float(min_support) * (1 - 1e-9)).fit(held).freqItemsets \
        .where(F.col("freq") >= F.lit(min_support * total)).checkpoint()
    share = F.col("freq") / F.lit(float(total))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), share.alias("own"))
    named = sets.where(F.size("items") >= least).select(F.array_sort("items").alias("items"), "freq")
    return (named.select("*", F.explode("items").alias("item")).join(alone, "item").groupBy("items", "freq")
            .agg(F.product("own").alias("expected")).select(
                "items", F.col("freq").alias("baskets"), share.alias("support"), (share / F.col("expected")).alias("lift")))


def customer_recommendations(rules: DataFrame, sales: DataFrame, products: DataFrame, customers: DataFrame, top_n: int = 3) -> DataFrame:
    """Each customer's best consequents of what they have bought, without those they have bought."""
    bought = (sales.where("customer_id is not null and product_id is not null").select("customer_id", "product_id").distinct()
              .join(customers.select("customer_id"), "customer_id", "left_semi")
              .join(products.select("product_id", F.col("name").alias("antecedent")), "product_id")
              .select("customer_id", "antecedent").distinct())
    had = bought.withColumnRenamed("antecedent", "consequent")
    # The best reason for each product: least of the negated figures, then the first name.
    offers = (bought.join(rules, "antecedent").join(had, ["customer_id", "consequent"], "left_anti")
              .groupBy("customer_id", "consequent")
              .agg(F.min(F.struct((-F.col("lift")).alias("lift"), (-F.col("confidence")).alias("confidence"), "antecedent")).alias("best")))
    order = Window.partitionBy("customer_id").orderBy("best.lift", "best.confidence", "consequent")
    return (offers.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top_n)
            .select("customer_id", "rank", F.col("consequent").alias("product"), F.col("best.antecedent").alias("because_of"),
                    (-F.col("best.lift")).alias("lift_score"),
                    round_double((-F.col("best.confidence")).cast("decimal(10,4)") * 100, 1).alias("confidence_pct")))


CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH r AS ({ASSOCIATION_RULES_SQL}),
b AS (SELECT DISTINCT s.customer_id, p.name FROM sales_fact s JOIN products p USING (product_id) JOIN customers c USING (customer_id)),
o AS (SELECT b.customer_id, r.*, ROW_NUMBER() OVER (PARTITION BY b.customer_id, r.consequent
                                                    ORDER BY r.lift DESC, r.confidence DESC, r.antecedent) AS k
      FROM b JOIN r ON r.antecedent = b.name ANTI JOIN b AS h ON h.customer_id = b.customer_id AND h.name = r.consequent),
t AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY lift DESC, confidence DESC, consequent) AS rk FROM o WHERE k = 1)
SELECT customer_id, CAST(rk AS INTEGER) AS rank, consequent AS product, antecedent AS because_of, lift AS lift_score,
       ROUND(CAST(confidence AS DECIMAL(10,4)) * 100, 1)::DOUBLE AS confidence_pct
FROM t WHERE rk <= 3
"""
