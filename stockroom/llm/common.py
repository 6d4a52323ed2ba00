"""What the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores behind it until no column of `df` is called so."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name
