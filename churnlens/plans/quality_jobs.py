"""Data-quality and validation jobs over the source folder (rows as stored)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import quality as q
from churnlens.sources.schemas import STORE_TABLES
from churnlens.sources.tables import read_table, requests_distinct


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.data_quality_report(read_table(spark, source_dir, "customers"),
                                 read_table(spark, source_dir, "account_transactions"),
                                 read_table(spark, source_dir, "support_tickets"))


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_constraints({t: read_table(spark, source_dir, t) for t in STORE_TABLES})


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.orphan_rows(*[read_table(spark, source_dir, t) for t in STORE_TABLES])


def negative_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.negative_values(read_table(spark, source_dir, "customers"),
                             read_table(spark, source_dir, "account_transactions"))


def validate_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.validate_features(requests_distinct(spark, source_dir))


def validate_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.validate_requests(requests_distinct(spark, source_dir))
