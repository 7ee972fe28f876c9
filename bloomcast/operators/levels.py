"""Observed alert levels of monthly records, and levels that later corrections of lab values would change."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.functions import alerts
from bloomcast.functions.calendar import month_start
from bloomcast.operators.fills import dominance_pct

_CHLOROPHYLL, _ALGAE = [next(p for p, c in C.PARAMETER_COLUMNS.items() if c == column) for column in ("chlorophyll", "algae_total")]


def level_values(chlorophyll: Column, cyano_total: Column, algae_total: Column) -> dict[str, Column]:
    """The value that each target's alert class is read from."""
    return {"Clorofila": chlorophyll, "Cianobacterias": cyano_total / F.lit(1000.0),
            "Dominancia": dominance_pct(cyano_total, algae_total)}


def alert_class(target: Column, value: Column) -> Column:
    """The alert class of ``value`` by the thresholds of the row's target."""
    return F.coalesce(*[F.when(target == t, alerts.target_class(t, value)) for t in C.TARGETS]).cast("int")


def observed_levels(monthly_rows: DataFrame) -> DataFrame:
    """Alert class and label per monthly record and target, from measured values only."""
    values = level_values(F.col("chlorophyll"), F.col("cyano_total"), F.col("algae_total"))
    per_target = F.inline(F.array(*[F.struct(F.lit(t).alias("target"), v.alias("value")) for t, v in values.items()]))
    long = monthly_rows.select("network_id", "site", month_start(F.col("sample_date")).alias("month_start"), "record_id", per_target)
    return long.withColumn("alert_class", alert_class(F.col("target"), F.col("value"))) \
        .withColumn("label", alerts.alert_label(F.col("target"), F.col("alert_class")))


def last_values(clean: DataFrame) -> DataFrame:
    """Per record, the last loaded value (then the largest reading id) of chlorophyll, of all algae and
    of each genus, the genera added up.

    Rows are first placed by record, so that both aggregates share one shuffle. Both keep plain
    numbers only, which lets Spark hash them.
    """
    needed = clean.where(F.col("value").isNotNull() & F.col("parameter").isin(_CHLOROPHYLL, _ALGAE, *C.GENERA))
    per_load = needed.select("record_id", "parameter", "loaded_at", "reading_id", "value").repartition("record_id") \
        .groupBy("record_id", "parameter", "loaded_at").agg(F.max_by("value", "reading_id").alias("value"))

    def last(parameter: str) -> Column:
        return F.max_by("value", F.when(F.col("parameter") == parameter, F.col("loaded_at")))

    latest = per_load.groupBy("record_id").agg(last(_CHLOROPHYLL).alias("last_chlorophyll"), last(_ALGAE).alias("last_algae"),
                                               *[last(genus).alias(genus) for genus in C.GENERA])
    genera = reduce(add, [F.coalesce(F.col(genus), F.lit(0.0)) for genus in C.GENERA])
    return latest.select("record_id", "last_chlorophyll", "last_algae", genera.alias("last_genera"))


def corrected_levels(monthly_rows: DataFrame, clean: DataFrame) -> DataFrame:
    """Records and targets whose alert class would be another one with the last value of each parameter.

    A correction replaces a value and never adds or removes one. So the same record represents its
    month either way, and a cyanobacteria count that was complete stays complete.
    """
    rows = monthly_rows.join(last_values(clean), "record_id")
    first = level_values(F.col("chlorophyll"), F.col("cyano_total"), F.col("algae_total"))
    last = level_values(F.col("last_chlorophyll"), F.when(F.col("cyano_total").isNotNull(), F.col("last_genera")), F.col("last_algae"))
    per_target = F.inline(F.array(*[F.struct(F.lit(t).alias("target"), first[t].alias("value_first"), last[t].alias("value_last"))
                                    for t in C.TARGETS]))
    long = rows.select("record_id", "network_id", "site", month_start(F.col("sample_date")).alias("month_start"), per_target)
    for when in ("first", "last"):
        long = long.withColumn(f"class_{when}", alert_class(F.col("target"), F.col(f"value_{when}")))
    return long.where(~F.col("class_first").eqNullSafe(F.col("class_last"))).select(
        "record_id", "target", "network_id", "site", "month_start", "value_first", "class_first", "value_last", "class_last")
