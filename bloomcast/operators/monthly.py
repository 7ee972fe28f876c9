"""From records to one representative record per site and month.

Records before the curation cutoff are dropped, the reservoir level is filled from the
same day and then the network mean, and each (network, site, month) keeps the record of
the fullest sampling campaign with the fewest gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.functions.calendar import month_start
from bloomcast.runtime import join_spread

MISSING_SHARE_COLUMNS = C.MEASUREMENT_COLUMNS + ["cyano_total"]


def from_cutoff(records: DataFrame) -> DataFrame:
    """Records dated on or after the curation cutoff (NULL dates never pass)."""
    return records.where(F.col("sample_date") >= F.lit(C.CURATION_CUTOFF).cast("date"))


def fill_level(records: DataFrame) -> DataFrame:
    """Fill ``level_m`` from the nearest earlier, else later, record of the same day, then
    from the network mean of the partly filled column; ``level_source`` says which.

    The same-day window is partitioned by (network, day), a few records each. The network
    mean is a grouped aggregate joined back over salted keys, so a very large network never
    lands in one task.
    """
    day = Window.partitionBy("network_id", "sample_date").orderBy("record_id")
    before = F.last("level_m", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("level_m", ignorenulls=True).over(day.rowsBetween(1, Window.unboundedFollowing))
    same_day = records.withColumn("_level", F.coalesce(F.col("level_m"), before, after))
    means = same_day.groupBy("network_id").agg(F.avg("_level").alias("_network_level"))
    filled = join_spread(same_day, means, "network_id", "record_id")
    source = (F.when(F.col("level_m").isNotNull(), F.lit("observed"))
              .when(F.col("_level").isNotNull(), F.lit("same_day"))
              .when(F.col("_network_level").isNotNull(), F.lit("network_mean")))
    return filled.withColumn("level_source", source) \
        .withColumn("level_m", F.coalesce(F.col("_level"), F.col("_network_level"))) \
        .drop("_level", "_network_level")


def sites_per_day(records: DataFrame) -> DataFrame:
    """Distinct sites and records sampled by each network on each day."""
    return records.groupBy("network_id", "sample_date").agg(
        F.count_distinct("site").alias("n_sites"), F.count(F.lit(1)).alias("n_records"))


def missing_share(records: DataFrame) -> DataFrame:
    """Add ``n_missing`` and ``missing_share`` over the 15 measurement values of a record."""
    n_missing = sum(F.col(c).isNull().cast("int") for c in MISSING_SHARE_COLUMNS)
    return records.withColumn("n_missing", n_missing.cast("int")) \
        .withColumn("missing_share", F.col("n_missing") / F.lit(float(len(MISSING_SHARE_COLUMNS))))


def monthly_representative(records: DataFrame) -> DataFrame:
    """One record per network, site (NULL is a group) and calendar month.

    Preference: most sites sampled that day, then the smallest missing share, then the
    latest date, then the smallest record id. Computed as a min over an ordering struct,
    which aggregates partially before the shuffle instead of sorting whole groups.
    """
    per_day = sites_per_day(records).select("network_id", "sample_date", "n_sites")
    scored = missing_share(records).join(per_day, ["network_id", "sample_date"], "left")
    rank_key = F.struct(
        (-F.col("n_sites")).alias("neg_sites"), F.col("missing_share").alias("share"),
        (-F.unix_date("sample_date")).alias("neg_day"), F.col("record_id").alias("rid"))
    best = scored.groupBy("network_id", "site", month_start(F.col("sample_date")).alias("month_start")) \
        .agg(F.min(rank_key).alias("_best"), F.count(F.lit(1)).alias("n_candidates"))
    return best.select(
        "network_id", "site", "month_start",
        F.col("_best.rid").alias("record_id"),
        F.date_from_unix_date(-F.col("_best.neg_day")).alias("sample_date"),
        (-F.col("_best.neg_sites")).alias("n_sites"),
        F.col("_best.share").alias("missing_share"),
        "n_candidates")
