"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationflow.session import new_run_folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet under ``spark.checkpoint.dir`` and read them back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation,
    and gives Spark the true size of the table for its join choice.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
