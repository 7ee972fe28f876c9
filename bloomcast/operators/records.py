"""Record-level operators over clean long lab results.

A sampling visit (record) arrives as many long rows, one per parameter. These operators
collapse them to one row per record in a single aggregation keyed by ``record_id``:
the header comes from the earliest-loaded row, each parameter takes its earliest
non-NULL reading (later corrections do not replace it) and the cyanobacteria genera are
summed over the panel of genera the network reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.runtime import cut_lineage, join_spread


def _hit(parameter: str):
    return (F.col("parameter") == F.lit(parameter)) & F.col("value").isNotNull()


def _header_variants(clean: DataFrame, parameters: dict[str, str], *by: str) -> DataFrame:
    """Partial per-record aggregation, one row per record, distinct header combination and values of ``by``.

    Grouping by the header columns keeps text out of the aggregation buffers, so Spark
    runs it as a hash aggregate with a map-side combine. Each parameter carries the
    reading id and value of its earliest non-NULL reading within the variant.
    """
    aggs = [F.min("reading_id").alias("_first_rid"),
            F.min(F.when(F.col("thermal_state").isNotNull(), F.col("reading_id"))).alias("_thermal_rid"),
            F.min_by("network_id", "reading_id").alias("_network_id")]
    for parameter, column in parameters.items():
        rid = F.when(_hit(parameter), F.col("reading_id"))
        aggs += [F.min(rid).alias(f"_rid_{column}"), F.min_by("value", rid).alias(f"_v_{column}")]
    return clean.groupBy("record_id", "site", "sample_date", "thermal_state",
                         "stratification_note", *by).agg(*aggs)


def _records(clean: DataFrame, parameters: dict[str, str]) -> DataFrame:
    """One row per record: header by load order, variant count and first values."""
    return _merge_variants(_header_variants(clean, parameters), parameters)


def _merge_variants(variants: DataFrame, parameters: dict[str, str]) -> DataFrame:
    values = [F.min_by(f"_v_{c}", f"_rid_{c}").alias(c) for c in parameters.values()]
    return variants.groupBy("record_id").agg(
        F.min_by("_network_id", "_first_rid").alias("network_id"),
        F.min_by("site", "_first_rid").alias("site"),
        F.min_by("sample_date", "_first_rid").alias("sample_date"),
        F.min_by("thermal_state", "_thermal_rid").alias("thermal_state"),
        F.min_by("stratification_note", "_first_rid").alias("stratification_note"),
        F.count(F.lit(1)).cast("int").alias("n_header_variants"),
        *values)


def record_headers(clean: DataFrame) -> DataFrame:
    """One header per record, resolving conflicts by load order and counting them."""
    return _records(clean, {}).select("record_id", *C.HEADER_COLUMNS, "n_header_variants")


_GENUS_COLUMNS = {g: f"genus_{g}" for g in C.GENERA}


def panels_from_records(records: DataFrame) -> DataFrame:
    """The genus panel of each network from record rows carrying ``genus_<name>`` columns:
    a record's genus value is non-NULL exactly when it has a non-NULL reading of it, so the
    panel comes from the record table rather than another pass over the long rows. Each
    task sends at most one row per network to the shuffle, however large the network."""
    flags = [F.max(F.col(f"genus_{g}").isNotNull().cast("int")).alias(f"panel_{g}") for g in C.GENERA]
    return records.groupBy("network_id").agg(*flags)


def _with_cyano_total(records: DataFrame, panels: DataFrame | None = None) -> DataFrame:
    """Add ``n_genera`` and ``cyano_total`` from the genus columns and the network panel."""
    if panels is None:
        panels = panels_from_records(records)
    joined = join_spread(records, panels, "network_id", "record_id")
    in_panel = {g: F.coalesce(F.col(f"panel_{g}"), F.lit(0)) == 1 for g in C.GENERA}
    has = {g: in_panel[g] & F.col(f"genus_{g}").isNotNull() for g in C.GENERA}
    panel_size = sum(in_panel[g].cast("int") for g in C.GENERA)
    n_genera = sum(has[g].cast("int") for g in C.GENERA)
    total = sum(F.when(has[g], F.col(f"genus_{g}")).otherwise(F.lit(0.0)) for g in C.GENERA)
    cyano = F.when((panel_size > 0) & (n_genera == panel_size), total)
    return joined.withColumn("n_genera", n_genera.cast("int")) \
        .withColumn("cyano_total", cyano) \
        .drop(*[f"panel_{g}" for g in C.GENERA], *_GENUS_COLUMNS.values())


def cyano_totals(clean: DataFrame) -> DataFrame:
    """Per record: genera of the network panel it reports and their sum when complete."""
    records = cut_lineage(_records(clean, _GENUS_COLUMNS))
    return _with_cyano_total(records) \
        .select("record_id", "network_id", "n_genera", "cyano_total")


_RECORD_PARAMETERS = {**C.PARAMETER_COLUMNS, **_GENUS_COLUMNS}


def record_variants(clean: DataFrame, *by: str) -> DataFrame:
    """What ``rows_of_variants`` merges to record rows, kept apart by the columns ``by``.

    The variants with some values of ``by`` give the record rows of the readings with these values, so
    the long rows are aggregated once for several such subsets."""
    return _header_variants(clean, _RECORD_PARAMETERS, *by)


def record_rows(clean: DataFrame) -> DataFrame:
    """One wide row per record: header, the 14 measurement columns and ``cyano_total``."""
    return rows_of_variants(record_variants(clean))


def rows_of_variants(variants: DataFrame) -> DataFrame:
    """The record rows of all readings that ``variants`` hold."""
    # Materialised once: the panel and the join both read the record table, so the long
    # lab rows are scanned and shuffled a single time.
    records = cut_lineage(_merge_variants(variants, _RECORD_PARAMETERS))
    wide = _with_cyano_total(records)
    return wide.select("record_id", *C.HEADER_COLUMNS, *C.MEASUREMENT_COLUMNS, "cyano_total")


def distinct_sites(raw: DataFrame) -> DataFrame:
    """Site codes each network has ever reported, exactly as written, with record counts."""
    return raw.where(F.col("site").isNotNull()).groupBy("network_id", "site").agg(
        F.count_distinct("record_id").alias("n_records"))
