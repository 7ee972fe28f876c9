"""Report pages that are numbered once and then read on their own.

The rows are stored in page order, and a sparse index keeps the first and last position of every file, one
row per file. A page lies in one file, or in two where it runs over the end of one, so reading it costs
neither the curation nor a sort.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.operators.reports import paginate
from bloomcast.runtime import cut_lineage

#: Rows of a page file.
FILE_ROWS = 1_000_000


def write_pages(rows: DataFrame, order: list[Column], path: str, page_size: int = C.PAGE_SIZE, file_rows: int = FILE_ROWS) -> None:
    """Store ``rows`` with ``position``, ``page`` and ``page_count`` in ``order`` under ``path``, a folder that does not exist yet."""
    numbered = cut_lineage(paginate(rows, order, page_size))
    files = max(1, -(-numbered.count() // file_rows))
    file_no = F.floor((F.col("position") - 1) / file_rows)
    stored = os.path.join(path, "rows")
    numbered.repartitionByRange(files, file_no).sortWithinPartitions("position").write.parquet(stored)
    index = rows.sparkSession.read.parquet(stored).groupBy(F.input_file_name().alias("file")).agg(
        F.min("page").alias("first_page"), F.max("page").alias("last_page"))
    index.coalesce(1).write.parquet(os.path.join(path, "index"))


def read_page(spark: SparkSession, path: str, page: int) -> DataFrame:
    """The rows of one page, in order; none for a page beyond the last."""
    files = spark.read.parquet(os.path.join(path, "index")).where((F.col("first_page") <= page) & (F.col("last_page") >= page)).collect()
    stored = spark.read.parquet(*[f["file"] for f in files]) if files else spark.read.parquet(os.path.join(path, "rows")).limit(0)
    return stored.where(F.col("page") == page).orderBy("position")
