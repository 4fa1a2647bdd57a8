"""Reading and writing columnar tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All committed rows of a table, unfiltered.

    A folder written by the streaming file sink is read through its commit log,
    so files of an unfinished micro-batch are never seen.
    """
    return spark.read.format(fmt).load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write a table; by default refuse to write into an existing location."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stream_path(path: str) -> str:
    """A path the streaming file source accepts for a folder or a single file.

    The file source lists folders; a single file is addressed by a glob that
    matches exactly that file.
    """
    path = path.rstrip("/")
    if path.startswith("file:"):
        local = path[len("file:"):]
    else:
        local = path
    if os.path.isfile(local):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def compact_table(spark: SparkSession, src: str, dst: str, n_files: int, fmt: str = "parquet") -> DataFrame:
    """Rewrite a table into at most `n_files` files in a new location.

    The rows are shuffled evenly into n_files tasks, each writing one file;
    the source is only read, so its readers are not disturbed.  Pick n_files
    from the table size and the target file size.
    """
    spark.read.format(fmt).load(src).repartition(n_files).write.format(fmt).mode("errorifexists").save(dst)
    return spark.read.format(fmt).load(dst)
