"""Import of an uploaded flat sales ledger into a five-table profile.

The steps: map arbitrary file headers onto import roles, clean and type the
rows, derive a product catalogue and a customer list from them, swap names
for ids to build the sales fact, and derive a monthly cost ledger.  Missing
facts are not invented: campaigns stay empty and unknown columns stay null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import ledger_text as lt
from ledgerlens.functions.numeric import decimal_ratio, money, round_money
from ledgerlens.functions.ordering import global_row_number
from ledgerlens.schema import MARKETING_CAMPAIGNS, RATE

# Import roles and the header keywords that claim them, in role order; the
# first four roles are required.
ROLE_KEYWORDS = {
    "sale_date": ("date", "time", "day", "created"),
    "product_name": ("product", "item", "article", "sku"),
    "total_amount": ("revenue", "amount", "total", "sales", "price", "billing"),
    "customer_name": ("customer", "client", "buyer", "user", "name"),
    "quantity": ("quantity", "qty", "volume", "unit_count"),
    "category": ("category", "dept", "group", "class"),
    "region": ("region", "country", "state", "city", "location"),
    "segment": ("segment", "tier", "size", "profile"),
}
REQUIRED_ROLES = ("sale_date", "product_name", "total_amount", "customer_name")

# Category families and their name keywords, in priority order.
CATEGORY_KEYWORDS = {
    "Electronics": ("laptop", "computer", "monitor", "headphone", "audio", "tv", "vr", "device"),
    "Software": ("software", "cloud", "saas", "premium", "licence", "license", "api", "sub"),
    "Office Supplies": ("desk", "chair", "paper", "marker", "pen", "notebook", "office", "supplies"),
    "Hardware": ("server", "hub", "cable", "router", "switch", "camera", "hardware"),
}
UNMATCHED_CATEGORY = "General Goods"

# Catalogue and id rules of the import.
FIRST_PRODUCT_ID = 2001
FIRST_CUSTOMER_ID = 6001
FIRST_SALE_ID = 80001
FALLBACK_PRICE = Decimal("49.99")
COST_RATIO = Decimal("0.6")
MAX_DISCOUNT = Decimal("0.35")

# Dormancy thresholds in days and the churn risk they give.
DORMANT_HIGH_DAYS, DORMANT_HIGH_RISK = 180, 0.70
DORMANT_MID_DAYS, DORMANT_MID_RISK = 90, 0.40
ACTIVE_RISK = 0.05

# Monthly ledger ratios: share of the month's revenue R plus share of the mean monthly revenue A.
OPEX_RATIOS = (Decimal("0.15"), Decimal("0.02"))
PAYROLL_RATIOS = (Decimal("0.25"), Decimal("0.03"))
RENT_RATIO = Decimal("0.08")
DEPRECIATION_RATIO = Decimal("0.02")
MARKETING_FALLBACK_RATIO = Decimal("0.05")
CAMPAIGN_DIVISOR = 2
TAX_RATE = Decimal("0.22")


class MappingError(ValueError):
    """A required import role matched no header of the uploaded file."""


class EmptyLedgerError(ValueError):
    """No ledger row has a readable date."""


def guess_roles(headers: list[str]) -> dict[str, str | None]:
    """Each role takes the first header, in file order, whose lower-cased name holds one of its keywords."""
    mapping: dict[str, str | None] = {}
    for role, keywords in ROLE_KEYWORDS.items():
        mapping[role] = next((h for h in headers if any(k in h.lower() for k in keywords)), None)
    missing = [r for r in REQUIRED_ROLES if mapping[r] is None]
    if missing:
        raise MappingError(f"no header found for required role(s): {', '.join(missing)}")
    return mapping


def map_columns(raw: DataFrame, mapping: dict[str, str | None] | None = None) -> DataFrame:
    """The role → header mapping as a table (the guess, or an explicit mapping checked for roles)."""
    chosen = dict(mapping) if mapping is not None else guess_roles(raw.columns)
    missing = [r for r in REQUIRED_ROLES if not chosen.get(r)]
    if missing:
        raise MappingError(f"no header found for required role(s): {', '.join(missing)}")
    rows = [(role, chosen.get(role)) for role in ROLE_KEYWORDS]
    return raw.sparkSession.createDataFrame(rows, "role string, header string")


def apply_mapping(raw: DataFrame, mapping: dict[str, str | None] | None = None,
                  keep: tuple[str, ...] = ("order_ref", "received_at")) -> DataFrame:
    """Project the file's headers onto role columns (text), keeping ``keep`` columns when present."""
    chosen = dict(mapping) if mapping is not None else guess_roles(raw.columns)
    cols = [F.col(c) for c in keep if c in raw.columns]
    for role in ROLE_KEYWORDS:
        header = chosen.get(role)
        cols.append((F.col(f"`{header}`").cast("string") if header else F.lit(None).cast("string")).alias(role))
    return raw.select(*cols)


def clean_mapped(mapped: DataFrame) -> DataFrame:
    """Type and repair mapped rows; rows without a readable date are dropped."""
    typed = mapped.select(
        *[c for c in ("order_ref", "received_at") if c in mapped.columns],
        lt.parse_ledger_date("sale_date").alias("sale_date"),
        lt.text_or_default("product_name", lt.DEFAULT_PRODUCT).alias("product_name"),
        lt.text_or_default("category", lt.DEFAULT_CATEGORY).alias("category"),
        lt.text_or_default("customer_name", lt.DEFAULT_CUSTOMER).alias("customer_name"),
        lt.text_or_default("region", lt.DEFAULT_REGION).alias("region"),
        lt.text_or_default("segment", lt.DEFAULT_SEGMENT).alias("segment"),
        lt.parse_quantity("quantity").alias("quantity"),
        lt.parse_amount("total_amount").alias("total_amount"),
        lt.read_amount("total_amount").isNull().alias("amount_filled"))
    return typed.where(F.col("sale_date").isNotNull())


def rejected_rows(mapped: DataFrame) -> DataFrame:
    """Rows set aside because their date cannot be read."""
    return mapped.where(lt.parse_ledger_date("sale_date").isNull())


def require_rows(clean: DataFrame) -> DataFrame:
    """Fail when the cleaned ledger has no row; reads at most one row to find out."""
    if not clean.take(1):
        raise EmptyLedgerError("no ledger row has a readable date")
    return clean


def clean_ledger(raw: DataFrame, mapping: dict[str, str | None] | None = None) -> DataFrame:
    """Map, type and clean an uploaded ledger; fails when no row has a readable date."""
    clean = clean_mapped(apply_mapping(raw, mapping))
    require_rows(clean)
    cols = ["order_ref"] if "order_ref" in clean.columns else []
    return clean.select(*cols, "sale_date", "product_name", "category", "customer_name", "region", "segment",
                        "quantity", "total_amount", "amount_filled")


def category_from_name(name: Column) -> Column:
    """The first category family with a keyword inside the lower-cased name."""
    lowered = F.lower(name)
    rule = None
    for category, keywords in CATEGORY_KEYWORDS.items():
        hit = None
        for k in keywords:
            hit = lowered.contains(k) if hit is None else hit | lowered.contains(k)
        rule = F.when(hit, F.lit(category)) if rule is None else rule.when(hit, F.lit(category))
    return rule.otherwise(F.lit(UNMATCHED_CATEGORY))


def infer_category(clean: DataFrame) -> DataFrame:
    """One row per cleaned product name with the category its keywords give."""
    names = clean.select("product_name").distinct()
    return names.select("product_name", category_from_name(F.col("product_name")).alias("category"))


def _first_by_date(value: str) -> Column:
    """The value of the earliest-dated row, ties to the smallest value."""
    return F.min(F.struct(F.col("sale_date"), F.col(value)))[value]


def extract_products(clean: DataFrame) -> DataFrame:
    """One product per cleaned name: first category, price from Σamount/Σquantity, cost 60%."""
    grouped = clean.groupBy(F.col("product_name").alias("name")).agg(
        _first_by_date("category").alias("category"),
        F.sum("total_amount").alias("_amount"), F.sum("quantity").alias("_qty"))
    price = F.round(decimal_ratio("_amount", "_qty"), 2)
    priced = grouped.withColumn("price", F.when(F.coalesce(price, F.lit(0)) <= 0, F.lit(FALLBACK_PRICE))
                                .otherwise(price).cast("decimal(18,2)"))
    priced = priced.withColumn("cost", round_money(F.col("price") * F.lit(COST_RATIO)))
    numbered = global_row_number(priced, [F.col("name")], "product_id", start=FIRST_PRODUCT_ID)
    return numbered.select("product_id", "name", "category", "price", "cost")


def customer_handle(name: Column) -> Column:
    """E-mail stem: ASCII letters, digits and blanks kept, lower-cased, first two words joined by '.'."""
    kept = F.lower(F.regexp_replace(name, r"[^A-Za-z0-9\s]", ""))
    words = F.filter(F.split(kept, r"\s+"), lambda w: w != "")
    return F.when(F.size(words) == 0, F.lit("buyer")).otherwise(F.array_join(F.slice(words, 1, 2), "."))


def extract_customers(clean: DataFrame) -> DataFrame:
    """One customer per cleaned name with first segment and region, purchase span and handle."""
    grouped = clean.groupBy(F.col("customer_name").alias("name")).agg(
        _first_by_date("segment").alias("segment"), _first_by_date("region").alias("region"),
        F.min("sale_date").alias("first_purchase"), F.max("sale_date").alias("last_purchase"))
    numbered = global_row_number(grouped, [F.col("name")], "customer_id", start=FIRST_CUSTOMER_ID)
    return numbered.select("customer_id", "name", "segment", "region", "first_purchase", "last_purchase",
                           customer_handle(F.col("name")).alias("handle"))


def dormancy_risk(clean: DataFrame) -> DataFrame:
    """Days since each customer's last purchase, against the latest date, and the churn risk it implies."""
    last = clean.groupBy(F.col("customer_name").alias("name")).agg(F.max("sale_date").alias("_last"))
    latest = last.agg(F.max("_last").alias("_latest"))
    days = F.datediff("_latest", "_last")
    risk = (F.when(days > DORMANT_HIGH_DAYS, F.lit(DORMANT_HIGH_RISK))
            .when(days > DORMANT_MID_DAYS, F.lit(DORMANT_MID_RISK))
            .otherwise(F.lit(ACTIVE_RISK)))
    return last.crossJoin(F.broadcast(latest)).select("name", days.cast("int").alias("days_dormant"),
                                                      risk.alias("churn_prob"))


def implied_discount(quantity: Column, price: Column, amount: Column) -> Column:
    """Discount implied by an amount below quantity × price, capped at 35%."""
    expected = quantity.cast("decimal(12,0)") * price
    share = F.round(decimal_ratio(expected - amount, expected), 2)
    return F.when(expected > amount, F.least(F.lit(MAX_DISCOUNT), share)).otherwise(F.lit(0)).cast(RATE)


def build_sales_fact(clean: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines with customer and product ids, catalogue price, implied discount and dated ids."""
    catalogue = products.select(F.col("name").alias("product_name"), "product_id", "price")
    people = customers.select(F.col("name").alias("customer_name"), "customer_id")
    joined = clean.join(catalogue, "product_name").join(people, "customer_name")
    priced = joined.withColumn("discount", implied_discount(F.col("quantity"), F.col("price"), F.col("total_amount")))
    order = [F.col("sale_date"), F.col("order_ref")] if "order_ref" in clean.columns else [F.col("sale_date")]
    numbered = global_row_number(priced, order, "sale_id", start=FIRST_SALE_ID)
    return numbered.select("sale_id", "customer_id", "product_id", "sale_date", "quantity",
                           F.col("price").alias("unit_price"), "discount", "total_amount", "region")


def month_spine(sales: DataFrame) -> DataFrame:
    """Month starts from the first to the last month with a dated sale (one row per month)."""
    bounds = sales.where(F.col("sale_date").isNotNull()).agg(
        F.trunc(F.min("sale_date"), "month").alias("_lo"), F.trunc(F.max("sale_date"), "month").alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("date"))


def campaign_months(campaigns: DataFrame, divisor: int = CAMPAIGN_DIVISOR) -> DataFrame:
    """Σ budget / divisor of the campaigns live on each month's first day (an interval join by explode)."""
    first = F.when(F.dayofmonth("start_date") == 1, F.col("start_date")).otherwise(
        F.add_months(F.trunc("start_date", "month"), 1))
    last = F.trunc("end_date", "month")
    live = campaigns.where(F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    spans = live.select("budget", first.alias("_first"), last.alias("_last")).where(F.col("_first") <= F.col("_last"))
    months = spans.select("budget", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("date"))
    return months.groupBy("date").agg((F.sum("budget") / divisor).alias("_spend"))


def amortize_campaigns(months: DataFrame, campaigns: DataFrame, mean_revenue: DataFrame,
                       divisor: int = CAMPAIGN_DIVISOR, fallback_ratio: Decimal = MARKETING_FALLBACK_RATIO) -> DataFrame:
    """Monthly marketing spend from live campaign budgets, with a fallback share of mean revenue.

    ``mean_revenue`` is a one-row DataFrame with column ``_A``.
    """
    spend = months.join(campaign_months(campaigns, divisor), "date", "left").crossJoin(F.broadcast(mean_revenue))
    amount = F.round(F.coalesce(F.col("_spend"), F.lit(0)), 2)
    fallback = F.round(F.col("_A") * F.lit(fallback_ratio), 2)
    return spend.select("date", money(F.when(amount == 0, fallback).otherwise(amount)).alias("marketing_spend"))


def amortize_campaigns_for_sales(sales: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Marketing spend over the sales history; the fallback mean is that of the monthly ledger, without undated sales."""
    months = month_spine(sales)
    n_months = months.agg(F.count(F.lit(1)).alias("_m"))
    total = sales.where("sale_date is not null").agg(F.sum("total_amount").alias("_t"))
    mean = total.crossJoin(n_months).select(
        decimal_ratio(F.coalesce("_t", F.lit(0)), "_m").alias("_A"))
    return amortize_campaigns(months, campaigns, mean)


def monthly_ledger(sales: DataFrame, products: DataFrame, campaigns: DataFrame) -> DataFrame:
    """A monthly profit-and-loss ledger from sales, product costs and campaigns with fixed ratios."""
    months = month_spine(sales)
    costs = products.select("product_id", "cost")
    per_product_month = (sales.where(F.col("sale_date").isNotNull())
                         .groupBy(F.trunc("sale_date", "month").alias("date"), "product_id")
                         .agg(F.sum("total_amount").alias("_r"), F.sum("quantity").alias("_q")))
    per_month = (per_product_month.join(costs, "product_id", "left")
                 .groupBy("date").agg(F.sum("_r").alias("_r"), F.sum(F.col("_q") * F.col("cost")).alias("_c")))
    filled = months.join(per_month, "date", "left").select(
        "date", F.coalesce("_r", F.lit(0)).alias("R"), F.round(F.coalesce("_c", F.lit(0)), 2).alias("COGS"))
    mean = filled.agg(decimal_ratio(F.sum("R"), F.count(F.lit(1))).alias("_A"))
    marketing = amortize_campaigns(months, campaigns, mean)
    rows = filled.join(marketing, "date").crossJoin(F.broadcast(mean))
    r, a = F.col("R"), F.col("_A")
    rows = rows.select(
        "date", "R", "COGS", "marketing_spend",
        round_money(r * F.lit(OPEX_RATIOS[0]) + a * F.lit(OPEX_RATIOS[1])).alias("operating_expenses"),
        round_money(r * F.lit(PAYROLL_RATIOS[0]) + a * F.lit(PAYROLL_RATIOS[1])).alias("payroll"),
        round_money(a * F.lit(RENT_RATIO)).alias("rent"),
        round_money(a * F.lit(DEPRECIATION_RATIO)).alias("depreciation"))
    profit = (F.col("R") - F.col("COGS") - F.col("payroll") - F.col("rent") - F.col("operating_expenses")
              - F.col("marketing_spend"))
    rows = rows.withColumn("taxes", round_money(F.greatest(F.lit(0), profit * F.lit(TAX_RATE))))
    # One row per month, so the numbering window is small.
    numbered = rows.withColumn("financial_id", F.row_number().over(Window.orderBy("date")).cast("long"))
    return numbered.select("financial_id", "date", "operating_expenses", "taxes", "depreciation", "payroll", "rent",
                           "marketing_spend", F.lit(0).cast("decimal(18,2)").alias("other_costs"))


def empty_campaigns(spark) -> DataFrame:
    """The import invents no campaigns."""
    return spark.createDataFrame([], MARKETING_CAMPAIGNS)


QUALITY_RULES = ("unreadable_date", "quantity_defaulted", "amount_defaulted", "amount_negative",
                 "product_defaulted", "customer_defaulted", "category_defaulted", "region_defaulted",
                 "segment_defaulted")


def sales_by_dimension(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and rows by month, region, category, segment, product and customer, as ``dimension, item``.

    Sales are summed per product and per customer before they meet the names.
    """
    figures = [F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("rows")]

    def items(table: DataFrame, **dimensions: Column) -> DataFrame:
        named = F.array(*[F.struct(F.lit(name).alias("dimension"), item.alias("item")) for name, item in dimensions.items()])
        return table.select(F.explode(named).alias("_d"), "revenue", "rows").select("_d.*", "revenue", "rows")

    by_day = sales.groupBy("sale_date", "region").agg(*figures)
    by_product = sales.groupBy("product_id").agg(*figures).join(products, "product_id")
    by_customer = sales.groupBy("customer_id").agg(*figures).join(customers, "customer_id")
    return (items(by_day, month=F.date_format("sale_date", "yyyy-MM"), region=F.col("region"))
            .unionByName(items(by_product, product=F.col("name"), category=F.col("category")))
            .unionByName(items(by_customer, customer=F.col("name"), segment=F.col("segment")))
            .groupBy("dimension", "item").agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
                                              F.sum("rows").alias("rows")))


def ledger_quality_report(mapped: DataFrame) -> DataFrame:
    """How many rows each cleaning rule drops or repairs, all nine rules, in one pass."""
    readable = lt.parse_ledger_date("sale_date").isNotNull()
    amount = lt.read_amount("total_amount")
    hits = {
        "unreadable_date": ~readable,
        "quantity_defaulted": readable & lt.quantity_is_defaulted("quantity"),
        "amount_defaulted": readable & amount.isNull(),
        "amount_negative": readable & lt.amount_is_negative("total_amount"),
        "product_defaulted": readable & lt.is_blank("product_name"),
        "customer_defaulted": readable & lt.is_blank("customer_name"),
        "category_defaulted": readable & lt.is_blank("category"),
        "region_defaulted": readable & lt.is_blank("region"),
        "segment_defaulted": readable & lt.is_blank("segment"),
    }
    counts = mapped.agg(*[F.count_if(F.coalesce(hit, F.lit(False))).alias(rule) for rule, hit in hits.items()])
    stacked = ", ".join(f"'{rule}', {rule}" for rule in QUALITY_RULES)
    return counts.selectExpr(f"stack({len(QUALITY_RULES)}, {stacked}) AS (rule, rows)")


# Reference SQL of the import steps over the raw ``sales_ledger`` table.
_TRIM = "regexp_replace({0}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')"
_DATE = ("COALESCE(try_strptime({t}, '%Y-%m-%d'), try_strptime({t}, '%Y-%m-%d %H:%M:%S'), "
         "try_strptime({t}, '%m/%d/%Y'), try_strptime({t}, '%d %b %Y'))::DATE").format(t=_TRIM.format("order_date"))


def _or_default(col: str, default: str) -> str:
    t = _TRIM.format(col)
    return f"CASE WHEN {t} IS NULL OR {t} = '' THEN '{default}' ELSE {t} END"


_QTY = ("CASE WHEN isnan(try_cast({t} AS DOUBLE)) THEN NULL "
        "ELSE try_cast(trunc(try_cast({t} AS DOUBLE)) AS INTEGER) END").format(t=_TRIM.format("quantity_ordered"))
_AMT = "try_cast(ROUND(try_cast({t} AS DECIMAL(38,18)), 2) AS DECIMAL(18,2))".format(t=_TRIM.format("sales_revenue"))

def clean_ledger_sql(extra_columns: tuple[str, ...] = ()) -> str:
    """Reference SQL of the cleaned ledger, optionally carrying more raw columns through."""
    extra = "".join(f", {c}" for c in extra_columns)
    return f"""
SELECT order_ref, sale_date, product_name, category, customer_name, region, segment,
       CASE WHEN q IS NULL OR q <= 0 THEN 1 ELSE q END AS quantity,
       CASE WHEN a IS NULL THEN 100.00::DECIMAL(18,2) WHEN a < 0 THEN 0.00::DECIMAL(18,2) ELSE a END AS total_amount,
       a IS NULL AS amount_filled{extra}
FROM (SELECT order_ref, {_DATE} AS sale_date,
             {_or_default('product_name', 'General Product')} AS product_name,
             {_or_default('product_category', 'General')} AS category,
             {_or_default('customer_name', 'Guest Buyer')} AS customer_name,
             {_or_default('geographic_region', 'Global')} AS region,
             {_or_default('customer_segment', 'SMB')} AS segment,
             {_QTY} AS q, {_AMT} AS a{extra}
      FROM sales_ledger)
WHERE sale_date IS NOT NULL
"""


CLEAN_LEDGER_SQL = clean_ledger_sql()

INFER_CATEGORY_SQL = f"""
SELECT product_name,
       CASE WHEN regexp_matches(lower(product_name), 'laptop|computer|monitor|headphone|audio|tv|vr|device')
              THEN 'Electronics'
            WHEN regexp_matches(lower(product_name), 'software|cloud|saas|premium|licence|license|api|sub')
              THEN 'Software'
            WHEN regexp_matches(lower(product_name), 'desk|chair|paper|marker|pen|notebook|office|supplies')
              THEN 'Office Supplies'
            WHEN regexp_matches(lower(product_name), 'server|hub|cable|router|switch|camera|hardware')
              THEN 'Hardware'
            ELSE 'General Goods' END AS category
FROM (SELECT DISTINCT product_name FROM ({CLEAN_LEDGER_SQL}))
"""

EXTRACT_PRODUCTS_SQL = f"""
WITH c AS ({CLEAN_LEDGER_SQL}),
g AS (SELECT product_name AS name, min({{'d': sale_date, 'c': category}}).c AS category,
             ROUND(SUM(total_amount)::DECIMAL(38,10) / SUM(quantity), 2) AS p
      FROM c GROUP BY product_name),
pr AS (SELECT name, category, CAST(CASE WHEN COALESCE(p, 0) <= 0 THEN 49.99 ELSE p END AS DECIMAL(18,2)) AS price
       FROM g)
SELECT CAST(2000 + ROW_NUMBER() OVER (ORDER BY name) AS BIGINT) AS product_id, name, category, price,
       CAST(ROUND(price * 0.6, 2) AS DECIMAL(18,2)) AS cost
FROM pr
"""

EXTRACT_CUSTOMERS_SQL = f"""
WITH c AS ({CLEAN_LEDGER_SQL}),
g AS (SELECT customer_name AS name, min({{'d': sale_date, 's': segment}}).s AS segment,
             min({{'d': sale_date, 'r': region}}).r AS region,
             MIN(sale_date) AS first_purchase, MAX(sale_date) AS last_purchase
      FROM c GROUP BY customer_name),
h AS (SELECT *, list_filter(string_split_regex(lower(regexp_replace(name, '[^A-Za-z0-9\\s]', '', 'g')), '\\s+'),
                            lambda w: w <> '') AS words FROM g)
SELECT CAST(6000 + ROW_NUMBER() OVER (ORDER BY name) AS BIGINT) AS customer_id, name, segment, region,
       first_purchase, last_purchase,
       CASE WHEN len(words) = 0 THEN 'buyer' ELSE array_to_string(words[1:2], '.') END AS handle
FROM h
"""

DORMANCY_RISK_SQL = f"""
WITH c AS ({CLEAN_LEDGER_SQL}),
l AS (SELECT customer_name AS name, MAX(sale_date) AS last FROM c GROUP BY customer_name),
d AS (SELECT CAST(date_diff('day', last, (SELECT MAX(sale_date) FROM c)) AS INTEGER) AS days, name FROM l)
SELECT name, days AS days_dormant, CASE WHEN days > 180 THEN 0.70 WHEN days > 90 THEN 0.40 ELSE 0.05 END::DOUBLE
  AS churn_prob
FROM d
"""

LEDGER_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT {_DATE} IS NOT NULL AS ok, {_QTY} AS q, {_AMT} AS a,
                  {_TRIM.format('product_name')} AS p, {_TRIM.format('customer_name')} AS cu,
                  {_TRIM.format('product_category')} AS ca, {_TRIM.format('geographic_region')} AS re,
                  {_TRIM.format('customer_segment')} AS se
           FROM sales_ledger)
SELECT * FROM (
  SELECT 'unreadable_date' AS rule, COUNT(*) FILTER (WHERE NOT ok) AS rows FROM r
  UNION ALL SELECT 'quantity_defaulted', COUNT(*) FILTER (WHERE ok AND (q IS NULL OR q <= 0)) FROM r
  UNION ALL SELECT 'amount_defaulted', COUNT(*) FILTER (WHERE ok AND a IS NULL) FROM r
  UNION ALL SELECT 'amount_negative', COUNT(*) FILTER (WHERE ok AND a < 0) FROM r
  UNION ALL SELECT 'product_defaulted', COUNT(*) FILTER (WHERE ok AND (p IS NULL OR p = '')) FROM r
  UNION ALL SELECT 'customer_defaulted', COUNT(*) FILTER (WHERE ok AND (cu IS NULL OR cu = '')) FROM r
  UNION ALL SELECT 'category_defaulted', COUNT(*) FILTER (WHERE ok AND (ca IS NULL OR ca = '')) FROM r
  UNION ALL SELECT 'region_defaulted', COUNT(*) FILTER (WHERE ok AND (re IS NULL OR re = '')) FROM r
  UNION ALL SELECT 'segment_defaulted', COUNT(*) FILTER (WHERE ok AND (se IS NULL OR se = '')) FROM r)
"""

BUILD_SALES_FACT_SQL = f"""
WITH c AS ({CLEAN_LEDGER_SQL}),
p AS ({EXTRACT_PRODUCTS_SQL}),
cu AS ({EXTRACT_CUSTOMERS_SQL}),
j AS (SELECT c.*, p.product_id, p.price, cu.customer_id, c.quantity * p.price AS expected
      FROM c JOIN p ON c.product_name = p.name JOIN cu ON c.customer_name = cu.name)
SELECT CAST(80000 + ROW_NUMBER() OVER (ORDER BY sale_date, order_ref) AS BIGINT) AS sale_id, customer_id, product_id,
       sale_date, quantity, price AS unit_price,
       CAST(CASE WHEN expected > total_amount
                 THEN LEAST(0.35, ROUND((expected - total_amount)::DECIMAL(38,10) / expected, 2)) ELSE 0 END
            AS DECIMAL(4,2)) AS discount,
       total_amount, region
FROM j
"""

AMORTIZE_CAMPAIGNS_SQL = """
WITH b AS (SELECT date_trunc('month', MIN(sale_date))::DATE lo, date_trunc('month', MAX(sale_date))::DATE hi
           FROM sales_fact),
m AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS date FROM b),
a AS (SELECT COALESCE((SELECT SUM(total_amount) FROM sales_fact WHERE sale_date IS NOT NULL), 0)::DECIMAL(38,10) / (SELECT COUNT(*) FROM m) AS a),
s AS (SELECT m.date, ROUND(COALESCE(SUM(c.budget), 0) / 2, 2) AS spend
      FROM m LEFT JOIN marketing_campaigns c
        ON c.end_date IS NOT NULL AND c.end_date >= c.start_date AND c.start_date <= m.date AND m.date <= c.end_date
      GROUP BY m.date)
SELECT date, CAST(CASE WHEN spend = 0 THEN ROUND(a.a * 0.05, 2) ELSE spend END AS DECIMAL(18,2)) AS marketing_spend
FROM s, a
"""

MONTHLY_LEDGER_SQL = """
WITH b AS (SELECT date_trunc('month', MIN(sale_date))::DATE lo, date_trunc('month', MAX(sale_date))::DATE hi
           FROM sales_fact),
m AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS date FROM b),
r AS (SELECT date_trunc('month', s.sale_date)::DATE AS date, SUM(s.total_amount) AS r, SUM(s.quantity * p.cost) AS c
      FROM sales_fact s LEFT JOIN products p ON s.product_id = p.product_id
      WHERE s.sale_date IS NOT NULL GROUP BY 1),
f AS (SELECT m.date, COALESCE(r.r, 0) AS rv, ROUND(COALESCE(r.c, 0), 2) AS cogs FROM m LEFT JOIN r USING (date)),
a AS (SELECT SUM(rv)::DECIMAL(38,10) / COUNT(*) AS a FROM f),
sp AS (SELECT m.date, ROUND(COALESCE(SUM(c.budget), 0) / 2, 2) AS spend
       FROM m LEFT JOIN marketing_campaigns c
         ON c.end_date IS NOT NULL AND c.end_date >= c.start_date AND c.start_date <= m.date AND m.date <= c.end_date
       GROUP BY m.date),
x AS (SELECT f.date, rv, cogs, CASE WHEN spend = 0 THEN ROUND(a.a * 0.05, 2) ELSE spend END AS mk,
             ROUND(rv * 0.15 + a.a * 0.02, 2) AS opex, ROUND(rv * 0.25 + a.a * 0.03, 2) AS payroll,
             ROUND(a.a * 0.08, 2) AS rent, ROUND(a.a * 0.02, 2) AS dep
      FROM f JOIN sp USING (date), a)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date) AS BIGINT) AS financial_id, date,
       opex::DECIMAL(18,2) AS operating_expenses,
       ROUND(GREATEST(0, 0.22 * (rv - cogs - payroll - rent - opex - mk)), 2)::DECIMAL(18,2) AS taxes,
       dep::DECIMAL(18,2) AS depreciation, payroll::DECIMAL(18,2) AS payroll, rent::DECIMAL(18,2) AS rent,
       mk::DECIMAL(18,2) AS marketing_spend, 0::DECIMAL(18,2) AS other_costs
FROM x
"""

IMPORT_LEDGER_SQL = f"""
WITH c AS ({CLEAN_LEDGER_SQL})
SELECT 'products' AS table_name, COUNT(DISTINCT product_name) AS rows FROM c
UNION ALL SELECT 'customers', COUNT(DISTINCT customer_name) FROM c
UNION ALL SELECT 'sales_fact', COUNT(*) FROM c
UNION ALL SELECT 'marketing_campaigns', 0
UNION ALL SELECT 'financials', date_diff('month', date_trunc('month', MIN(sale_date)),
                                         date_trunc('month', MAX(sale_date))) + 1 FROM c
"""

LEDGER_ABC_CLASSIFICATION_SQL = f"""
WITH r AS (SELECT product_name AS name, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_revenue
           FROM ({CLEAN_LEDGER_SQL}) GROUP BY product_name),
c AS (SELECT *, SUM(total_revenue) OVER (ORDER BY total_revenue DESC
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(total_revenue) OVER () AS total FROM r)
SELECT name, total_revenue,
       ROUND(CAST(cum AS DECIMAL(38,6)) * 100 / NULLIF(total, 0), 2)::DOUBLE AS cumulative_percentage,
       CASE WHEN ROUND(CAST(cum AS DECIMAL(38,6)) * 100 / NULLIF(total, 0), 2) <= 80 THEN 'A (High Revenue)'
            WHEN ROUND(CAST(cum AS DECIMAL(38,6)) * 100 / NULLIF(total, 0), 2) <= 95 THEN 'B (Medium Revenue)'
            ELSE 'C (Low Revenue)' END AS abc_category
FROM c
"""

LEDGER_SALES_REPORT_SQL = f"""
WITH l AS ({CLEAN_LEDGER_SQL}), p AS ({EXTRACT_PRODUCTS_SQL}), c AS ({EXTRACT_CUSTOMERS_SQL}),
d AS (SELECT l.*, p.category AS product_category, c.segment AS customer_segment
      FROM l JOIN p ON l.product_name = p.name JOIN c ON l.customer_name = c.name),
i AS (SELECT 'month' AS dimension, strftime(sale_date, '%Y-%m') AS item, total_amount FROM d
      UNION ALL SELECT 'region', region, total_amount FROM d
      UNION ALL SELECT 'category', product_category, total_amount FROM d
      UNION ALL SELECT 'segment', customer_segment, total_amount FROM d
      UNION ALL SELECT 'product', product_name, total_amount FROM d
      UNION ALL SELECT 'customer', customer_name, total_amount FROM d)
SELECT dimension, item, SUM(total_amount)::DECIMAL(18,2) AS revenue, COUNT(*) AS rows FROM i GROUP BY 1, 2
"""
