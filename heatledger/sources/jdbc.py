"""Publishing result tables to a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_sink(df: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Replace ``table`` with ``df``: Spark's JDBC writer in overwrite mode, one connection per task.

    ``properties`` carries the driver class, user and password; nothing is
    hard-coded.  ``truncate`` keeps the table definition when the database
    allows it.
    """
    props = {"truncate": "true", **dict(properties)}
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def jdbc_read(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> DataFrame:
    """Read ``table`` back."""
    return spark.read.jdbc(url, table, properties=dict(properties))
