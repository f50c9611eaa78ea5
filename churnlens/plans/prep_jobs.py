"""Preparation jobs over scoring requests and labels.

Each fits its state (medians, vocabulary, mean and deviation) on the
distinct requests and applies it to every request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import prep
from churnlens.operators.quality import REQUEST_DOUBLES
from churnlens.sources.tables import labels_distinct, requests_distinct

CATEGORIES = ["subscription_type", "province", "payment_method"]


def impute_median(spark: SparkSession, source_dir: str) -> DataFrame:
    req = requests_distinct(spark, source_dir).select("request_id", *REQUEST_DOUBLES)
    return prep.impute(req, prep.fit_medians(req, REQUEST_DOUBLES))


def one_hot_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    req = requests_distinct(spark, source_dir).select("request_id", *CATEGORIES)
    return prep.one_hot_long(req, prep.fit_vocabulary(req, CATEGORIES))


def label_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    req = requests_distinct(spark, source_dir).select("request_id", *CATEGORIES)
    return prep.label_codes(req, prep.fit_vocabulary(req, CATEGORIES))


def standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    req = requests_distinct(spark, source_dir).select("request_id", *REQUEST_DOUBLES)
    return prep.scale(req, prep.fit_scaler(req, REQUEST_DOUBLES))


def stratified_split(spark: SparkSession, source_dir: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    lab = labels_distinct(spark, source_dir).select("customer_id", "is_churned")
    return prep.stratified_split(lab, test_fraction=test_fraction, seed=seed).select(
        "customer_id", "is_churned", F.col("split"))
