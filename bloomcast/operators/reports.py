"""Report views of the curated table and the stored forecasts: filters, pages in a total
order, facet values and display text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.functions import text
from bloomcast.runtime import cut_lineage

REPORT_COLUMNS = ["record_id", "sample_date", "site", "season", "chlorophyll", "cyano_total",
                  "dominance_pct", "inorganic_n", "water_temp", "thermal_state", "level_m", "total_p",
                  "reactive_p", "air_temp_min", "air_temp_max", "rain_600", "rain_700", "rain_1100"]


def _and_all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def filter_observations(curated: DataFrame, site: str | None = None, year: int | None = None,
                        month: int | None = None, season: str | None = None) -> DataFrame:
    """Curated rows matching every given parameter (an unset one matches all rows); the
    network id and the eighteen report columns."""
    conds = []
    if site is not None:
        conds.append(F.col("site") == F.lit(site))
    if year is not None:
        conds.append(F.year("sample_date") == F.lit(year))
    if month is not None:
        conds.append(F.month("sample_date") == F.lit(month))
    if season is not None:
        conds.append(F.col("season") == F.lit(season))
    return curated.where(_and_all(conds)).select("network_id", *REPORT_COLUMNS)


def filter_predictions(history: DataFrame, site: str | None = None, target: str | None = None,
                       label: str | None = None, year: int | None = None,
                       month: str | None = None) -> DataFrame:
    """Stored forecasts matching every given parameter; the month is a Spanish month name
    compared case-insensitively. Adds ``month_text`` such as 'Marzo 2026'."""
    conds = []
    for name, value in (("site", site), ("target", target), ("label", label)):
        if value is not None:
            conds.append(F.col(name) == F.lit(value))
    if year is not None:
        conds.append(F.year("forecast_date") == F.lit(year))
    if month is not None:
        conds.append(text.spanish_month(F.month("forecast_date")) == F.lit(month.lower()))
    return history.where(_and_all(conds)).select(
        "prediction_id", "network_id", "site", "forecast_date", "target", "alert_class", "label",
        "run_at", text.month_year_text(F.col("forecast_date")).alias("month_text"))


def global_position(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position`` (1..n) and ``_total`` in a total order without sending all rows to
    one task.

    The rows are range-partitioned and sorted, then materialised so the ids stay fixed;
    each partition's row count (one small row per partition) gives its offset, which is
    broadcast back.
    """
    ordered = cut_lineage(df.orderBy(*order).withColumn("_part", F.spark_partition_id())
                          .withColumn("_id", F.monotonically_increasing_id()))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    every = Window.orderBy("_part")
    offsets = counts.withColumn("_offset", F.coalesce(
        F.sum("_n").over(every.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .withColumn("_total", F.sum("_n").over(every.rowsBetween(Window.unboundedPreceding,
                                                                  Window.unboundedFollowing)))
    return ordered.join(F.broadcast(offsets.select("_part", "_offset", "_first", "_total")), "_part") \
        .withColumn("position", F.col("_offset") + (F.col("_id") - F.col("_first")) + 1) \
        .drop("_part", "_id", "_offset", "_first")


def paginate(rows: DataFrame, order: list[Column], page_size: int = C.PAGE_SIZE) -> DataFrame:
    """Number rows in ``order`` and split them into pages; every row carries the page count."""
    return global_position(rows, order) \
        .withColumn("page", (F.floor((F.col("position") - 1) / page_size) + 1).cast("int")) \
        .withColumn("page_count", F.ceil(F.col("_total") / F.lit(float(page_size))).cast("int")).drop("_total")


def facet_values(observations: DataFrame, predictions: DataFrame) -> DataFrame:
    """Distinct non-empty values per report filter, as text, with their display position:
    text ascending by code point, years and months descending."""
    def facets(df: DataFrame, source: str, cols: dict[str, Column], numeric: set[str]) -> DataFrame:
        items = F.array(*[F.struct(F.lit(name).alias("facet"), c.cast("string").alias("value"),
                                   (c.cast("long") if name in numeric else F.lit(None).cast("long")).alias("num"))
                          for name, c in cols.items()])
        return df.select(F.explode(items).alias("f")).select(F.lit(source).alias("source"), "f.*") \
            .where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    obs = facets(observations, "observations",
                 {"site": F.col("site"), "season": F.col("season"), "year": F.year("sample_date"),
                  "month": F.month("sample_date")}, {"year", "month"})
    pred = facets(predictions, "predictions",
                  {"site": F.col("site"), "target": F.col("target"), "label": F.col("label"),
                   "year": F.year("forecast_date")}, {"year"})
    both = obs.unionByName(pred)
    w = Window.partitionBy("source", "facet").orderBy(F.col("num").desc_nulls_last(), F.col("value"))
    return both.withColumn("position", F.row_number().over(w).cast("int")).drop("num")


def format_report_rows(rows: DataFrame) -> DataFrame:
    """Display text of each report row: dd/MM/yyyy and fixed decimals per column."""
    zero = ["chlorophyll", "total_p", "reactive_p"]
    other = ["cyano_total", "dominance_pct", "water_temp", "level_m", "air_temp_min", "air_temp_max",
             "rain_600", "rain_700", "rain_1100"]
    cols = {f"{c}_text": text.fixed_decimals(F.col(c), 0) for c in zero}
    cols["inorganic_n_text"] = text.fixed_decimals(F.col("inorganic_n"), 1)
    cols.update({f"{c}_text": text.whole_or_two_decimals(F.col(c)) for c in other})
    order = ["chlorophyll_text", "total_p_text", "reactive_p_text", "inorganic_n_text"] + [f"{c}_text" for c in other]
    return rows.select("record_id", text.day_month_year(F.col("sample_date")).alias("date_text"),
                       *[cols[c].alias(c) for c in order])
