"""Approximate statistics for very large groups: mergeable sketches aggregated map-side,
so a network holding a third of all readings still spreads over every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Percentile sketch accuracy: rank error about 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10_000
# Base-2 logarithm of the ids a distinct-count sketch keeps. Below that many ids the count is
# exact; above, the relative standard error is under 1%.
DISTINCT_LOG_SIZE = 14


def parameter_quantiles(clean: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles and the exact count per network and
    parameter, over non-NULL values."""
    rows = clean.where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    return rows.groupBy("network_id", "parameter").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")) \
        .select("network_id", "parameter", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p95"))


def distinct_records(clean: DataFrame) -> DataFrame:
    """Estimated distinct records per network and parameter with the exact row count, in one pass."""
    sketch = F.theta_sketch_agg("record_id", DISTINCT_LOG_SIZE)
    return clean.where(F.col("value").isNotNull()).groupBy("network_id", "parameter").agg(
        F.theta_sketch_estimate(sketch).alias("n_records"), F.count(F.lit(1)).alias("n_rows"))


def approx_median_baseline(rows: DataFrame, variables: list[str], group_keys: list[str]) -> DataFrame:
    """Median baseline with a sketch median: per group and variable with at least five
    complete rows (flag ``<variable>_complete``), an approximate median (a value of the group)
    and the exact mean absolute error around it."""
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.when(F.col(f"{v}_complete"), F.col(v)).alias("value"))
                      for v in variables])
    long = rows.select(*group_keys, F.inline(cells)).where(F.col("value").isNotNull())
    keys = group_keys + ["variable"]
    med = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_complete"),
                                  F.percentile_approx("value", 0.5, PERCENTILE_ACCURACY).alias("median")) \
        .where(F.col("n_complete") >= 5)
    mae = long.join(med.select(*keys, "median"), keys).groupBy(*keys).agg(
        F.avg(F.abs(F.col("value") - F.col("median"))).alias("mae"))
    return med.join(mae, keys)
