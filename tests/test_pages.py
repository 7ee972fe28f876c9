"""A page read on its own equals its part of the full numbering, from one or two files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bloomcast.operators.pages import read_page, write_pages


@pytest.mark.parametrize("n", [0, 1, 500])
def test_pages_equal_the_full_order(spark, n):
    path = os.path.join(tempfile.mkdtemp(prefix="pages-"), "report")
    rows = spark.range(n).select("id", (F.col("id") * 7919 % 101).alias("value")).repartition(5)
    write_pages(rows, [F.col("value"), F.col("id")], path, page_size=18, file_rows=100)
    expected = sorted(((i * 7919 % 101, i) for i in range(n)))
    for page in (1, 6, 28, 29):
        found = read_page(spark, path, page)
        assert [(r["value"], r["id"]) for r in found.collect()] == expected[18 * (page - 1):18 * page]
        assert all(r["page_count"] == -(-n // 18) for r in found.collect())
        assert n < 500 or page == 29 or 1 <= len(found.inputFiles()) <= 2
