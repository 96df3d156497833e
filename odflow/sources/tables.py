"""Parquet layers: reading and replacing the tables that connect the stages."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from odflow.session import move_into_place, path_exists


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_layer(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a Parquet table, optionally only some columns.

    A missing path raises at once, which stops the stage before anything downstream runs.
    Selecting columns here is only a convenience: Spark prunes unread columns from the scan
    in any case.
    """
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return read_layer(spark, table_path(folder, name), columns)


def write_layer(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Replace (by default) a Parquet table with ``df``; list columns are supported as they are.

    The write runs on the executors; each task writes its own files and the commit protocol
    makes the table appear only when all tasks have finished, so a lost executor is retried
    without leaving partial output behind.
    """
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_layer(df: DataFrame, path: str) -> bool:
    """Write a Parquet table that must not exist yet; False, writing nothing, when it does.

    The table is written under a name of its own and renamed, so ``path`` never holds part of one.
    """
    if path_exists(df.sparkSession, path):
        return False
    staged = f"{path}.{uuid.uuid4().hex}.tmp"
    write_layer(df, staged, mode="errorifexists")
    return move_into_place(df.sparkSession, staged, path)
