"""The corpus jobs over a folder of tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import (
    decontamination, filter_audit, fingerprints, language, licenses, manifest, mixing, pieces, pii, quality, sharding, simhash,
    token_files)
from ledgerlens.sources.profile import read_table


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sharding.sharded_documents(spark, read_table(spark, tables_dir, "documents"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mixing.mixing_rates(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pii.find_personal_data(read_table(spark, tables_dir, "documents"))


def encode_and_decode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pieces.round_trip(read_table(spark, tables_dir, "documents"))


def write_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_files.tokenized_documents(spark, read_table(spark, tables_dir, "documents"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprints.fingerprint_documents(read_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language.identify_languages(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(read_table(spark, tables_dir, "documents"))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_audit.filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.prove(read_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decontamination.benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
