"""Helpers shared by the jobs: table access and stored intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.sources.sinks import write_parquet
from postpulse.sources.tables import load_table, table_path
from postpulse.storage import path_exists, run_folder


class Tables:
    """The named tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        return load_table(self.spark, self.tables_dir, name)

    def has(self, name: str) -> bool:
        """Whether the folder holds table ``name``."""
        return path_exists(self.spark, table_path(self.tables_dir, name))


def store(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh run folder and return the stored
    table. Reading the stored copy cuts the lineage, so later steps never
    recompute the chain that produced it."""
    path = run_folder(spark, name)
    write_parquet(df, path, partition_by)
    return read_stored(spark, path, df)


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a stored table with the schema and column order of ``like``, so an
    empty table (a folder without data files) still reads as zero rows."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
