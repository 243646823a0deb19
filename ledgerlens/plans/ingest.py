"""Ledger import jobs: from an uploaded flat sales file to a stored five-table profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import ingest as ing
from ledgerlens.operators import duplicates
from ledgerlens.operators.products import classify_by_share, product_revenue
from ledgerlens.session import job_dir, shared_dir
from ledgerlens.sources.profile import Profile, read_table
from ledgerlens.sources.store import Draft


def _ledger(spark: SparkSession, profile_dir: str) -> DataFrame:
    return Profile(spark, profile_dir).ledger


def _clean(spark: SparkSession, profile_dir: str) -> DataFrame:
    return ing.require_rows(ing.clean_mapped(ing.apply_mapping(_ledger(spark, profile_dir))))


def map_columns(spark: SparkSession, profile_dir: str) -> DataFrame:
    return ing.map_columns(_ledger(spark, profile_dir))


def clean_ledger(spark: SparkSession, profile_dir: str) -> DataFrame:
    return ing.clean_ledger(_ledger(spark, profile_dir))


def infer_category(spark: SparkSession, profile_dir: str) -> DataFrame:
    return ing.infer_category(_clean(spark, profile_dir))


def extract_products(spark: SparkSession, profile_dir: str) -> DataFrame:
    return ing.extract_products(_clean(spark, profile_dir))


def extract_customers(spark: SparkSession, profile_dir: str) -> DataFrame:
    return ing.extract_customers(_clean(spark, profile_dir))


def dormancy_risk(spark: SparkSession, profile_dir: str) -> DataFrame:
    return ing.dormancy_risk(_clean(spark, profile_dir))


def build_sales_fact(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Sales fact of the uploaded ledger; the parsed ledger is checkpointed since three steps read it."""
    shared_dir(spark)
    clean = _clean(spark, profile_dir).checkpoint()
    return ing.build_sales_fact(clean, ing.extract_products(clean), ing.extract_customers(clean))


def amortize_campaigns(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return ing.amortize_campaigns_for_sales(p.sales, p.campaigns)


def monthly_ledger(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return ing.monthly_ledger(p.sales, p.products, p.campaigns)


def ledger_quality_report(spark: SparkSession, profile_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rule hit counts; the rows with unreadable dates are written apart for review."""
    mapped = ing.apply_mapping(_ledger(spark, profile_dir))
    out = out_dir or job_dir(spark, "ledger_quality_report")
    ing.rejected_rows(mapped).write.parquet(f"{out}/rejected")
    return ing.ledger_quality_report(mapped)


def import_profile(spark: SparkSession, raw: DataFrame, profile_root: str,
                   mapping: dict[str, str | None] | None = None, work_dir: str | None = None) -> DataFrame:
    """Import an uploaded ledger into the profile store at ``profile_root``.

    Steps: map headers to roles, set aside rows with unreadable dates (fail
    if none remain), write the cleaned ledger once so that every derived
    table reads it instead of re-parsing the upload, write products,
    customers, sales and the monthly ledger, each from the stored ones before
    it, then commit all five tables as one version.  Returns the rows written
    per table.
    """
    work = work_dir or job_dir(spark, "import_ledger")
    mapping = dict(mapping) if mapping is not None else ing.guess_roles(raw.columns)
    mapped = ing.apply_mapping(raw, mapping)
    ing.rejected_rows(mapped).write.parquet(f"{work}/rejected")
    ing.clean_mapped(mapped).write.parquet(f"{work}/clean")
    clean = ing.require_rows(spark.read.parquet(f"{work}/clean"))
    if not mapping.get("category"):
        clean = clean.drop("category").join(ing.infer_category(clean), "product_name")
    profile = Draft(spark, profile_root)
    products = profile.write("products", ing.extract_products(clean).select(
        "product_id", "name", "category", "cost", "price", F.lit(None).cast("int").alias("inventory_stock"),
        F.lit(None).cast("int").alias("min_reorder_level")))
    customers = profile.write("customers", ing.extract_customers(clean).select(
        "customer_id", "name", F.concat("handle", F.lit("@example.com")).alias("email"), "segment",
        F.col("first_purchase").alias("signup_date"), "region", F.lit(None).cast("int").alias("age"),
        F.lit(None).cast("string").alias("gender"), F.lit(None).cast("int").alias("satisfaction_score"),
        F.lit(None).cast("int").alias("churn_status")))
    sales = profile.write("sales_fact", ing.build_sales_fact(clean, products, customers).select(
        "sale_id", "customer_id", "product_id", "sale_date", "quantity", "unit_price", "discount", "total_amount",
        F.lit(None).cast("string").alias("sales_channel"), F.lit(None).cast("string").alias("payment_method"),
        F.lit(None).cast("decimal(18,2)").alias("shipping_cost"), "region"))
    campaigns = profile.write("marketing_campaigns", ing.empty_campaigns(spark))
    profile.write("financials", ing.monthly_ledger(sales, products, campaigns))
    return profile.commit()


def imported_profile_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/ledgerlens/profiles/imported"


def import_ledger(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Import the profile folder's uploaded ledger and report rows per written table."""
    counts = import_profile(spark, read_table(spark, profile_dir, "sales_ledger"), imported_profile_root(spark))
    return counts.select("table_name", F.col("row_count").alias("rows"))


def ledger_abc_classification(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Import the ledger into a profile, then classify its products by revenue share from the stored tables."""
    root = job_dir(spark, "ledger_abc_classification")
    import_profile(spark, read_table(spark, profile_dir, "sales_ledger"), root)
    imported = Profile(spark, root)
    classified = classify_by_share(product_revenue(imported.sales, imported.products))
    return classified.select("name", "total_revenue", "cumulative_percentage", "abc_category")


def ledger_sales_report(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Import the ledger into a profile, then report its sales by several dimensions from the stored tables."""
    root = job_dir(spark, "ledger_sales_report")
    import_profile(spark, read_table(spark, profile_dir, "sales_ledger"), root)
    p = Profile(spark, root)
    return ing.sales_by_dimension(p.sales, p.products, p.customers)


def duplicate_customers(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Candidates for merging among the uploaded ledger's customers."""
    return duplicates.duplicate_customers(_clean(spark, profile_dir))
