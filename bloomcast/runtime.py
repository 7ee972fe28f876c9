"""Session-level helpers: the shared scratch folder and lineage cuts."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is only read. In local mode,
    where every task runs on this machine, an unset setting gets a fresh folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="bloomcast-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint root and read it back.

    Used between long stages: a lost executor recomputes from the written table rather
    than from the raw sources, later plans stay small, and the file sizes give the
    optimiser real statistics (a checkpointed RDD has none). One job writes the data;
    nothing is computed twice.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that run grouped Pandas tasks.

    Where the package is installed on every executor this is a no-op; otherwise a zip of
    the package is added to the session once, and Spark distributes it with the tasks.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="bloomcast-pkg-"), "bloomcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def lasting_table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where table ``name`` of the source folder ``base_dir`` stays between runs.

    The root is the setting ``spark.bloomcast.tables``, else ``tables`` under the checkpoint
    root. Each source folder has tables of its own.
    """
    root = spark.conf.get("spark.bloomcast.tables", None) or os.path.join(checkpoint_root(spark), "tables")
    return os.path.join(root, hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:16], name)


#: A key that holds much of a table is spread over so many join keys.
SALTS = 32


def join_spread(rows: DataFrame, values: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left-join ``values``, which has one row per ``key``, onto ``rows`` without gathering a key in one task.

    The few rows of ``values`` are repeated once per salt, and ``rows`` are dealt over the
    salts by ``spread_by``.
    """
    salted = values.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(SALTS)))
    return dealt.join(salted, [key, "_salt"], "left").drop("_salt")


def spread_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into one partition per core before a grouped fit.

    The rows of a fit are few but its task is slow, so adaptive execution must not merge
    these partitions by byte size; an explicit partition count keeps them apart, and the
    grouped operator reuses the partitioning without another shuffle.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)
