"""Readers for the tables a data folder holds, one Parquet dataset per table.

Readers only declare the scan; Catalyst prunes columns and pushes the
time-window predicates of each report down into the Parquet reader, where
row-group statistics skip whole blocks of history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SNAPSHOTS = "station_snapshots"
MESSAGES = "station_messages"
PAGES = "station_pages"
OFFSETS = "consumer_offsets"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOTS)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MESSAGES)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAGES)


def read_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OFFSETS)
