"""Differences between two versions of the curated table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomcast.functions.calendar import month_start
from bloomcast.sources.schemas import CURATED

TOLERANCE = 1e-9


def _differs(name: str) -> Column:
    """NULL differs from any value; numbers within a relative ``TOLERANCE`` are equal."""
    before, after = F.col(f"before.{name}"), F.col(f"after.{name}")
    if CURATED[name].dataType.typeName() != "double":
        return ~before.eqNullSafe(after)
    close = F.abs(before - after) <= TOLERANCE * F.greatest(F.abs(before), F.abs(after))
    return ~(before.eqNullSafe(after) | F.coalesce(close, F.lit(False)))


def curated_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months of a site that were added, removed or changed, with the names of the columns that differ."""
    month = month_start(F.col("sample_date"))
    before, after = before.withColumn("_month", month).alias("before"), after.withColumn("_month", month).alias("after")
    same = [F.col(f"before.{key}").eqNullSafe(F.col(f"after.{key}")) for key in ("network_id", "site", "_month")]
    pairs = before.join(after, same[0] & same[1] & same[2], "full")
    absent_before, absent_after = F.col("before.record_id").isNull(), F.col("after.record_id").isNull()
    change = F.when(absent_before, "added").when(absent_after, "removed").otherwise("changed")
    names = F.array_compact(F.array(*[F.when(_differs(name), F.lit(name)) for name in sorted(CURATED.fieldNames())]))
    either = lambda key: F.coalesce(F.col(f"before.{key}"), F.col(f"after.{key}"))
    result = pairs.select(
        either("network_id").alias("network_id"), either("site").alias("site"), either("_month").alias("month_start"), change.alias("change"),
        F.col("before.record_id").alias("record_before"), F.col("after.record_id").alias("record_after"),
        F.when(change == "changed", names).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return result.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
