"""Continuous lab-result ingestion with the batch job's validation and quarantine.

New files in a landing folder are read with the declared raw schema, one micro-batch at a
time. A batch keeps only readings whose id is not yet in the clean table or the
quarantine, so re-deliveries in later batches and replayed batches add nothing; late rows
are kept whatever their sample date.

Both outputs are partitioned by ``id_block`` (the reading id divided by a block size).
Reading ids are load sequence numbers, so a batch touches few blocks: new readings fall in
the newest blocks and re-deliveries in the blocks of their first delivery. The duplicate
check reads only the blocks the batch touches, not the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast.runtime import cut_lineage
from bloomcast.sources import ingest
from bloomcast.sources.schemas import LAB_RESULTS
from bloomcast.sources.sinks import path_exists


ID_BLOCK = 1_000_000


def id_block(reading_id):
    return F.floor(reading_id / F.lit(ID_BLOCK)).cast("long")


def _known_ids(spark: SparkSession, paths: list[str], blocks: DataFrame) -> DataFrame | None:
    """Reading ids already stored in the given blocks; the join prunes the other partitions."""
    frames = [spark.read.schema("reading_id long, id_block long").parquet(p) for p in paths if path_exists(spark, p)]
    if not frames:
        return None
    return reduce(DataFrame.unionByName, frames).join(blocks, "id_block", "left_semi").select("reading_id")


def apply_lab_batch(batch: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Validate one micro-batch and append its new readings to the clean table or the
    quarantine."""
    spark = batch.sparkSession
    classified = ingest.classify_lab_rows(batch).withColumn("id_block", id_block(F.col("reading_id")))
    known = _known_ids(spark, [clean_path, quarantine_path], classified.select("id_block").distinct())
    # Written once before both outputs, so the second does not see what the first has just stored.
    fresh = cut_lineage(classified if known is None else classified.join(known, "reading_id", "left_anti"))
    fresh.where(F.col("reject_reason").isNull()).select(*ingest.CLEAN_COLUMNS, "id_block") \
        .write.mode("append").partitionBy("id_block").parquet(clean_path)
    ingest.quarantine_rows(fresh).withColumn("id_block", id_block(F.col("reading_id"))) \
        .write.mode("append").partitionBy("id_block").parquet(quarantine_path)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean table written by the stream, in the batch job's columns."""
    return spark.read.parquet(clean_path).select(*ingest.CLEAN_COLUMNS)


def start_lab_ingest(spark: SparkSession, landing_dir: str, clean_path: str, quarantine_path: str,
                     checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
    """Start the ingestion stream; returns the running query."""
    stream = spark.readStream.schema(LAB_RESULTS).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(landing_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, _id: apply_lab_batch(df, clean_path, quarantine_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
