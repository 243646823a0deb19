"""Customer segmentation jobs: RFM z-scores, k-means clusters and personas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import customers as cust
from ledgerlens.operators import segmentation as seg
from ledgerlens.session import job_dir, shared_dir
from ledgerlens.sources.profile import Profile


def _rfm(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return cust.rfm(p.customers, p.sales)


def _stored_rfm(spark: SparkSession, profile_dir: str) -> DataFrame:
    """The RFM measures, computed once: clustering reads them many times."""
    shared_dir(spark)
    return _rfm(spark, profile_dir).select("customer_id", "recency", "frequency", "monetary").checkpoint()


def kmeans_segments(spark: SparkSession, profile_dir: str) -> DataFrame:
    return seg.kmeans_segments(cust.standardize_rfm(_stored_rfm(spark, profile_dir)))


def elbow_wcss(spark: SparkSession, profile_dir: str) -> DataFrame:
    return seg.elbow_wcss(cust.standardize_rfm(_stored_rfm(spark, profile_dir)))


def _segmented(spark: SparkSession, rfm_rows: DataFrame) -> DataFrame:
    clusters = seg.kmeans_segments(cust.standardize_rfm(rfm_rows))
    return rfm_rows.join(clusters, "customer_id")


def cluster_personas(spark: SparkSession, profile_dir: str) -> DataFrame:
    return seg.cluster_personas(_segmented(spark, _stored_rfm(spark, profile_dir)))


def customer_segmentation(spark: SparkSession, profile_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole segmentation job: RFM, four clusters named by spend, stored with a cluster summary.

    The RFM table is written first, so clustering iterates over a stored
    table rather than re-aggregating the sales fact on every k-means pass.
    """
    out = out_dir or job_dir(spark, "customer_segmentation")
    _rfm(spark, profile_dir).write.parquet(f"{out}/rfm")
    rfm_rows = spark.read.parquet(f"{out}/rfm")
    clustered = _segmented(spark, rfm_rows)
    clustered.write.parquet(f"{out}/clustered")
    clustered = spark.read.parquet(f"{out}/clustered")
    summary = seg.cluster_personas(clustered)
    summary.write.parquet(f"{out}/cluster_summary")
    names = spark.read.parquet(f"{out}/cluster_summary").select("cluster", "segment_profile")
    segmented = clustered.join(F.broadcast(names), "cluster").select(
        "customer_id", "recency", "frequency", "monetary", "cluster", "segment_profile")
    segmented.write.parquet(f"{out}/segmented_customers")
    return spark.read.parquet(f"{out}/segmented_customers")
