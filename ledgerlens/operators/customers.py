"""Customer value, churn profile and RFM (recency, frequency, monetary) analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import decimal_ratio, money, round_double
from ledgerlens.functions.ordering import log_bucket


def exact_mean(col: Column | str) -> Column:
    """Mean of non-null values as a decimal with 14 places, so that half-up rounding is exact."""
    c = F.col(col) if isinstance(col, str) else col
    return decimal_ratio(F.sum(c), F.count(c))


def clv_ranking(customers: DataFrame, sales: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` customers with the highest lifetime spend, with a dense spend rank."""
    per_customer = (sales.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("total_orders"),
                         F.sum("total_amount").alias("_spent"),
                         F.round(exact_mean("total_amount"), 2).alias("_avg")))
    top = (per_customer.join(customers.select("customer_id", "name", "segment", "region"), "customer_id")
           .orderBy(F.desc_nulls_last("_spent"), "customer_id").limit(limit))
    # The rank runs over at most ``limit`` rows.
    rank = F.dense_rank().over(Window.orderBy(F.desc_nulls_last("_spent")))
    return top.select("customer_id", "name", "segment", "region", "total_orders",
                      money("_spent").alias("total_spent"), money("_avg").alias("avg_order_value"),
                      rank.cast("int").alias("clv_rank"))


CLV_RANKING_SQL = """
WITH a AS (
  SELECT s.customer_id, c.name, c.segment, c.region, COUNT(*) AS total_orders,
         SUM(s.total_amount) AS total_spent, AVG(s.total_amount) AS avg_order_value
  FROM sales_fact s JOIN customers c ON s.customer_id = c.customer_id
  GROUP BY s.customer_id, c.name, c.segment, c.region
  ORDER BY total_spent DESC NULLS LAST, s.customer_id LIMIT 50)
SELECT customer_id, name, segment, region, total_orders, CAST(total_spent AS DECIMAL(18,2)) AS total_spent,
       CAST(ROUND(avg_order_value, 2) AS DECIMAL(18,2)) AS avg_order_value,
       CAST(DENSE_RANK() OVER (ORDER BY total_spent DESC NULLS LAST) AS INTEGER) AS clv_rank
FROM a
"""


def churn_distribution(customers: DataFrame) -> DataFrame:
    """Number and share of customers per churn status."""
    counts = customers.groupBy("churn_status").agg(F.count(F.lit(1)).alias("customer_count"))
    # The window runs over one row per status value.
    total = F.sum("customer_count").over(Window.partitionBy(F.lit(1)))
    share = decimal_ratio(F.col("customer_count") * 100, total)
    return counts.select("churn_status", "customer_count", round_double(share, 1).alias("percentage"))


CHURN_DISTRIBUTION_SQL = """
SELECT churn_status, COUNT(*) AS customer_count,
       ROUND(CAST(COUNT(*) AS DECIMAL(38,6)) * 100 / (SELECT COUNT(*) FROM customers), 1)::DOUBLE AS percentage
FROM customers GROUP BY churn_status
"""


def segment_profile(customers: DataFrame) -> DataFrame:
    """Customer count, mean age and mean satisfaction per segment as stored."""
    return (customers.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("client_count"),
                 round_double(exact_mean("age"), 1).alias("average_age"),
                 round_double(exact_mean("satisfaction_score"), 2).alias("satisfaction")))


SEGMENT_PROFILE_SQL = """
SELECT segment, COUNT(*) AS client_count,
       ROUND(SUM(age)::DECIMAL(38,8) / NULLIF(COUNT(age), 0), 1)::DOUBLE AS average_age,
       ROUND(SUM(satisfaction_score)::DECIMAL(38,8) / NULLIF(COUNT(satisfaction_score), 0), 2)::DOUBLE
         AS satisfaction
FROM customers GROUP BY segment
"""


def churn_by_satisfaction(customers: DataFrame) -> DataFrame:
    """Churn rate in percent for each satisfaction score (null score is its own group)."""
    return (customers.groupBy("satisfaction_score")
            .agg((F.avg(F.col("churn_status").cast("double")) * 100).alias("churn_rate_pct")))


CHURN_BY_SATISFACTION_SQL = """
SELECT satisfaction_score, 100.0 * AVG(churn_status::DOUBLE) AS churn_rate_pct
FROM customers GROUP BY satisfaction_score
"""


def age_histogram(customers: DataFrame, width: int = 5) -> DataFrame:
    """Customer counts per segment and age bin of ``width`` years."""
    bin_start = (F.floor(F.col("age") / width) * width).cast("int")
    return (customers.where(F.col("age").isNotNull())
            .groupBy("segment", bin_start.alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("customers")))


AGE_HISTOGRAM_SQL = """
SELECT segment, CAST(5 * FLOOR(age / 5) AS INTEGER) AS bin_start, COUNT(*) AS customers
FROM customers WHERE age IS NOT NULL GROUP BY 1, 2
"""


def rfm(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per known customer with a dated sale.

    Recency is measured to the latest sale date of all usable rows, known
    customers or not.  That date is a one-row aggregate read straight from
    the date column (combined per task, no shuffle).
    """
    usable = sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    per_customer = (usable.groupBy("customer_id")
                    .agg(F.max("sale_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                         F.sum("total_amount").alias("_monetary")))
    latest = usable.agg(F.max("sale_date").alias("_latest"))
    known = per_customer.join(customers.select("customer_id", "name", "segment", "region"), "customer_id")
    return known.crossJoin(F.broadcast(latest)).select(
        "customer_id", "name", "segment", "region",
        F.datediff("_latest", "_last").cast("int").alias("recency"),
        "frequency", money(F.coalesce("_monetary", F.lit(0))).alias("monetary"))


RFM_SQL = """
WITH s AS (SELECT * FROM sales_fact WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
d AS (SELECT MAX(sale_date) AS latest FROM s)
SELECT c.customer_id, c.name, c.segment, c.region,
       CAST(date_diff('day', MAX(s.sale_date), (SELECT latest FROM d)) AS INTEGER) AS recency,
       COUNT(*) AS frequency, CAST(COALESCE(SUM(s.total_amount), 0) AS DECIMAL(18,2)) AS monetary
FROM s JOIN customers c ON s.customer_id = c.customer_id
GROUP BY c.customer_id, c.name, c.segment, c.region
"""


def standardize_rfm(rfm_rows: DataFrame) -> DataFrame:
    """Population z-scores of recency, frequency and monetary (0 for a constant measure)."""
    measures = ("recency", "frequency", "monetary")
    stats = rfm_rows.agg(*[F.avg(F.col(m).cast("double")).alias(f"_mean_{m}") for m in measures],
                         *[F.stddev_pop(F.col(m).cast("double")).alias(f"_sd_{m}") for m in measures])
    joined = rfm_rows.crossJoin(F.broadcast(stats))
    zs = []
    for m in measures:
        z = F.try_divide(F.col(m).cast("double") - F.col(f"_mean_{m}"), F.col(f"_sd_{m}"))
        zs.append(F.when(F.col(f"_sd_{m}") == 0, F.lit(0.0)).otherwise(z).alias(f"{m}_z"))
    return joined.select("customer_id", *zs)


STANDARDIZE_RFM_SQL = f"""
WITH r AS ({RFM_SQL}),
st AS (SELECT AVG(recency) mr, STDDEV_POP(recency) sr, AVG(frequency) mf, STDDEV_POP(frequency) sf,
              AVG(monetary::DOUBLE) mm, STDDEV_POP(monetary::DOUBLE) sm FROM r)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0 ELSE (recency - mr) / sr END AS recency_z,
       CASE WHEN sf = 0 THEN 0 ELSE (frequency - mf) / sf END AS frequency_z,
       CASE WHEN sm = 0 THEN 0 ELSE (monetary::DOUBLE - mm) / sm END AS monetary_z
FROM r, st
"""


def exact_quantile(df: DataFrame, col: str, q: float, resolution: int = 1024) -> DataFrame:
    """One-row DataFrame ``_cap``: the linearly interpolated ``q`` quantile of ``col``.

    With the n values sorted, position p = q × (n − 1) and the result is
    v[floor p] + frac(p) × (v[floor p + 1] − v[floor p]).  The two order
    statistics are found without sorting the column in one task: values are
    counted per monotone bucket, the buckets holding the two ranks are
    located from the (small) bucket table, and inside those buckets rows are
    first counted per distinct value, so repeated values never pile up in a
    window partition.
    """
    values = df.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    values = values.withColumn("_b", log_bucket(F.col("_v"), resolution))
    counts = values.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_n").over(Window.partitionBy(F.lit(1)))
    offsets = counts.select("_b", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                            total.alias("_total"))
    pos = F.lit(q) * (F.col("_total") - 1)
    offsets = offsets.withColumn("_lo", F.floor(pos).cast("long")).withColumn("_frac", pos - F.floor(pos))
    offsets = offsets.withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_total") - 1))
    wanted = offsets.where(_bucket_holds(F.col("_lo")) | _bucket_holds(F.col("_hi")))
    per_value = (values.join(F.broadcast(wanted.select("_b")), "_b")
                 .groupBy("_b", "_v").agg(F.count(F.lit(1)).alias("_c")))
    earlier = Window.partitionBy("_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    spans = (per_value.withColumn("_first", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
             .join(F.broadcast(wanted), "_b")
             .withColumn("_from", F.col("_off") + F.col("_first"))
             .withColumn("_to", F.col("_from") + F.col("_c")))
    low = F.first(F.when(_run_covers(F.col("_lo")), F.col("_v")), ignorenulls=True)
    high = F.first(F.when(_run_covers(F.col("_hi")), F.col("_v")), ignorenulls=True)
    picked = spans.where(_run_covers(F.col("_lo")) | _run_covers(F.col("_hi")))
    return picked.agg((low + F.first("_frac") * (high - low)).alias("_cap"))


def _run_covers(rank: Column) -> Column:
    """Whether a 0-based rank falls within this distinct value's run of equal values."""
    return (F.col("_from") <= rank) & (rank < F.col("_to"))


def _bucket_holds(rank: Column) -> Column:
    return (F.col("_off") <= rank) & (rank < F.col("_off") + F.col("_n"))


def cap_monetary(rfm_rows: DataFrame, q: float = 0.98) -> DataFrame:
    """Cap lifetime spend at its exact, linearly interpolated ``q`` percentile."""
    cap = exact_quantile(rfm_rows, "monetary", q)
    return rfm_rows.crossJoin(F.broadcast(cap)).select(
        "customer_id", "monetary", F.least(F.col("monetary").cast("double"), F.col("_cap")).alias("monetary_trimmed"))


CAP_MONETARY_SQL = f"""
WITH r AS ({RFM_SQL}),
c AS (SELECT quantile_cont(monetary::DOUBLE, 0.98) AS cap FROM r)
SELECT customer_id, monetary, LEAST(monetary::DOUBLE, cap) AS monetary_trimmed FROM r, c
"""


def cap_monetary_approx(rfm_rows: DataFrame, q: float = 0.98, accuracy: int = 10000) -> DataFrame:
    """Cap lifetime spend at an approximate ``q`` percentile (rank error about n / accuracy)."""
    cap = rfm_rows.agg(F.percentile_approx(F.col("monetary").cast("double"), q, accuracy).alias("_cap"))
    return rfm_rows.crossJoin(F.broadcast(cap)).select(
        "customer_id", "monetary", F.least(F.col("monetary").cast("double"), F.col("_cap")).alias("monetary_trimmed"))


def cohort_retention(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Share of each signup-month cohort that buys in each later month, also when nobody does.

    Sales shrink to one row per customer and month before they meet the customers.
    """
    joined = customers.where("signup_date is not null").select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month"))
    dated = sales.where("sale_date is not null").select("customer_id", F.trunc("sale_date", "month").alias("month"))
    active = dated.distinct().join(joined, "customer_id").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"))
    span = dated.agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    months = F.sequence(F.greatest("cohort_month", "_first"), F.greatest("cohort_month", "_last"),
                        F.expr("INTERVAL 1 MONTH"))
    every = (joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")).crossJoin(F.broadcast(span))
             .where("cohort_month <= _last").select("cohort_month", "cohort_size", F.explode(months).alias("month")))
    bought = F.coalesce("active_customers", F.lit(0))
    return every.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        bought.alias("active_customers"), (100 * bought / F.col("cohort_size")).alias("retention_pct"))


COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort FROM customers
           WHERE signup_date IS NOT NULL),
s AS (SELECT DISTINCT customer_id, date_trunc('month', sale_date)::DATE AS month FROM sales_fact
      WHERE sale_date IS NOT NULL),
m AS (SELECT unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH))::DATE AS month FROM s),
n AS (SELECT cohort, COUNT(*) AS size FROM c GROUP BY 1),
a AS (SELECT cohort, month, COUNT(*) AS active FROM s JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT n.cohort AS cohort_month, date_diff('month', n.cohort, m.month)::INTEGER AS months_since, size AS cohort_size,
       COALESCE(active, 0) AS active_customers, 100.0 * COALESCE(active, 0) / size AS retention_pct
FROM n JOIN m ON m.month >= n.cohort LEFT JOIN a ON a.cohort = n.cohort AND a.month = m.month
"""


def repurchase_curve(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Per segment, the chance that a customer is still away a number of days after a purchase.

    Every purchase day starts a wait until the next one.  The last wait of a customer is still open: it counts among those
    at risk up to the latest sale's day, so customers who have not returned yet lower no chance.
    """
    latest = sales.agg(F.max("sale_date").alias("_D"))
    days = sales.where("customer_id is not null and sale_date is not null").select("customer_id", "sale_date").distinct()
    following = F.lead("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date"))
    waits = (days.withColumn("_next", following).join(customers.select("customer_id", "segment"), "customer_id").crossJoin(latest)
             .groupBy("segment", F.datediff(F.coalesce("_next", "_D"), "sale_date").alias("days"))
             .agg(F.count(F.lit(1)).alias("_waits"), F.count("_next").alias("returned")))
    # One row per segment and length in days.
    at_risk = F.sum("_waits").over(Window.partitionBy("segment").orderBy(F.desc("days")))
    so_far = Window.partitionBy("segment").orderBy("days")
    return waits.withColumn("at_risk", at_risk).where("returned > 0").select(
        "segment", "days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far).alias("still_away"))


REPURCHASE_CURVE_SQL = """
WITH p AS (SELECT DISTINCT customer_id, sale_date FROM sales_fact WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
n AS (SELECT customer_id, sale_date, LEAD(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS next FROM p),
w AS (SELECT c.segment, n.next IS NOT NULL AS back,
             CAST(COALESCE(n.next, (SELECT MAX(sale_date) FROM sales_fact)) - n.sale_date AS INTEGER) AS days
      FROM n JOIN customers c USING (customer_id)),
l AS (SELECT segment, days, COUNT(*) AS returned FROM w WHERE back GROUP BY ALL),
r AS (SELECT l.segment, l.days, COUNT(*) AS at_risk, l.returned
      FROM l JOIN w ON l.segment IS NOT DISTINCT FROM w.segment AND w.days >= l.days GROUP BY ALL)
SELECT segment, days, at_risk, returned,
       PRODUCT(1 - returned / at_risk) OVER (PARTITION BY segment ORDER BY days) AS still_away
FROM r
"""
