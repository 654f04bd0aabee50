"""Loading the tables of a data folder by name.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``referrals``, ``registry_lines``, ``taxonomy``, ``rank_state`` and
``node_labels``.  Readers select columns explicitly so that Parquet column
pruning applies from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def referrals(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "referrals")


def registry_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "registry_lines")


def taxonomy(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "taxonomy")


def rank_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "rank_state")


def node_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "node_labels")
