"""Stored Parquet tables, one file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``.

    Only the columns and rows a job uses are read: Catalyst prunes columns and
    pushes filters into the Parquet scan.
    """
    return spark.read.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    **options: str,
) -> DataFrame:
    """Read table ``name`` as a stream of its Parquet files.

    The table may be one file or a folder of files; files added to the folder
    later arrive as new micro-batches.  Stream sources refuse the path of a
    single file but take a pattern, so the path is given as one that matches
    only this table.
    """
    reader = spark.readStream.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.parquet(table_path(folder, name)[:-1] + "[t]")
