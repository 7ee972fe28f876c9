"""Lab-result ingestion: validate raw long rows, quarantine bad ones, write the clean table.

Raw rows may be re-delivered (same ``reading_id``), carry padded parameter names, text
dates in other layouts or impossible dates, and NaN values. The clean table has one row
per valid ``reading_id`` with a real ``date`` column; every other distinct reading goes
to quarantine with the reason it was refused.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomcast.functions.calendar import strict_iso_date

CLEAN_COLUMNS = ["reading_id", "record_id", "network_id", "site", "sample_date",
                 "thermal_state", "stratification_note", "parameter", "value", "loaded_at"]

# White-space characters removed from both ends of parameter names: space, tab, line
# feed, carriage return, form feed, vertical tab and no-break space.
_EDGE_SPACE = " \t\n\r\f\u000b\u00a0"


def trim_parameter(parameter):
    return F.btrim(parameter, F.lit(_EDGE_SPACE))


def classify_lab_rows(raw: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Rows with parsed fields and a ``reject_reason`` (NULL for valid rows); one row per
    distinct ``reading_id`` when ``deduplicate``.

    Copies of one reading are identical, so an exact ``distinct`` removes re-deliveries;
    it runs as a hash aggregate with a map-side combine. Validity depends only on the row,
    so copies are all valid or all refused.
    """
    rows = raw.distinct() if deduplicate else raw
    parsed_date = strict_iso_date(F.col("sample_date"))
    parameter = trim_parameter(F.col("parameter"))
    reason = (F.when(F.col("sample_date").isNull(), F.lit("missing_date"))
              .when(parsed_date.isNull(), F.lit("invalid_date"))
              .when(F.coalesce(parameter, F.lit("")) == "", F.lit("empty_parameter")))
    return rows.select(
        "reading_id", "record_id", "network_id", "site",
        F.col("sample_date").alias("raw_sample_date"),
        parsed_date.alias("sample_date"),
        "thermal_state", "stratification_note",
        F.col("parameter").alias("raw_parameter"),
        parameter.alias("parameter"),
        F.nanvl(F.col("value"), F.lit(None).cast("double")).alias("value"),
        "loaded_at",
        reason.alias("reject_reason"),
    )


def clean_lab_results(raw: DataFrame) -> DataFrame:
    """The valid readings, one per reading id: trimmed parameter, ``date`` sample_date, NaN
    values as NULL."""
    return classify_lab_rows(raw).where(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)


def valid_lab_rows(raw: DataFrame) -> DataFrame:
    """The valid readings with re-delivered copies kept.

    For record-level aggregates (earliest reading per parameter, header by load order,
    genus panels) identical copies change nothing, so this skips the de-duplication
    shuffle of the long table.
    """
    return classify_lab_rows(raw, deduplicate=False).where(F.col("reject_reason").isNull()) \
        .select(*CLEAN_COLUMNS)


def quarantined_lab_results(raw: DataFrame) -> DataFrame:
    """The refused readings, with their raw date and parameter text and the reason."""
    return quarantine_rows(classify_lab_rows(raw))


def write_ingested(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean table and the quarantine from one classification pass (kept in
    memory and disk between the two writes); rerunning on the same input rewrites the same
    rows, so the job is idempotent."""
    classified = classify_lab_rows(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified.where(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS) \
            .write.mode("overwrite").parquet(clean_path)
        quarantine_rows(classified).write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Refused rows of a classified frame, with raw date and parameter text and the reason."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "reading_id", "record_id", "network_id", "site",
        F.col("raw_sample_date").alias("sample_date"), "thermal_state",
        "stratification_note", F.col("raw_parameter").alias("parameter"), "value",
        "loaded_at", "reject_reason")
