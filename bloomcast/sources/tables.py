"""Read source tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``base_dir`` (one Parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema; filters and projections push down."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_site(spark: SparkSession, base_dir: str, name: str, site: str) -> DataFrame:
    """Read one site's rows; the equality filter reaches the Parquet scan."""
    return read_table(spark, base_dir, name).where(F.col("site") == F.lit(site))
