"""Depth profiles: temperature steps, stratification state and the back-fill of monthly
records' missing thermal state.

A profile is the readings of one network, date and site group (C1..C5 share group C,
and so on). Readings go down the water column; the first adjacent pair that shows a
sharp temperature change decides the state unless a state was recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.functions.sites import site_group

PROFILE_KEYS = ["network_id", "sample_date", "site_group"]

# Verdict codes of a matching step, in the order they are written.
_VERDICTS = {1: C.STRATIFIED, 2: C.UNDETERMINED}


def profile_readings(depth: DataFrame) -> DataFrame:
    """Distinct depth readings with their site group."""
    return depth.distinct().withColumn("site_group", site_group(F.col("site")))


def _steps(readings: DataFrame) -> DataFrame:
    w = Window.partitionBy(*PROFILE_KEYS).orderBy(
        F.col("depth_m").asc_nulls_last(), F.col("record_id").asc(), F.col("value").asc_nulls_last())
    prev_depth = F.lag("depth_m").over(w)
    prev_value = F.lag("value").over(w)
    return readings.select(
        *PROFILE_KEYS, "record_id", "thermal_state", "value", "depth_m",
        F.row_number().over(w).cast("int").alias("position"),
        F.abs(F.col("depth_m") - prev_depth).alias("dz"),
        F.rint(F.abs(F.col("value") - prev_value) * 10).cast("int").alias("dt_tenths"))


def depth_gradients(depth: DataFrame) -> DataFrame:
    """Depth and temperature step (in whole tenths, half to even) to each reading from the
    one above it, for every reading but the first of its profile."""
    return _steps(profile_readings(depth)).where(F.col("position") > 1) \
        .select(*PROFILE_KEYS, "position", "record_id", "dz", "dt_tenths")


def profile_thermal_state(depth: DataFrame) -> DataFrame:
    """State of each profile: a recorded state wins, else the first decisive step."""
    steps = _steps(profile_readings(depth))
    dz, dt = F.col("dz"), F.col("dt_tenths")
    verdict = (F.when(dz.isNull() | dt.isNull(), F.lit(None))
               .when((dz <= 1) & (dt >= 10), F.lit(1))
               .when((dz <= 1) & (dt == 9), F.lit(2))
               .when((dz > 1) & (dt > 10), F.lit(2)))
    agg = steps.withColumn("_verdict", verdict).groupBy(*PROFILE_KEYS).agg(
        F.min(F.when(F.col("thermal_state").isNotNull(),
                     F.struct("record_id", "thermal_state"))).alias("_recorded"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count("value").alias("_n_values"),
        F.count("depth_m").alias("_n_depths"),
        F.min_by("_verdict", F.when(F.col("_verdict").isNotNull(), F.col("position"))).alias("_first"),
    )
    codes = F.create_map(*[x for k, v in _VERDICTS.items() for x in (F.lit(k), F.lit(v))])
    derived = F.when((F.col("_n_values") < 2) | (F.col("_n_depths") < 2), F.lit(None).cast("string")) \
        .otherwise(F.coalesce(F.try_element_at(codes, F.col("_first")), F.lit(C.MIXED)))
    recorded = F.col("_recorded.thermal_state")
    return agg.select(
        *PROFILE_KEYS, "n_readings",
        F.when(recorded.isNotNull(), F.lit("recorded")).otherwise(F.lit("derived")).alias("state_source"),
        F.coalesce(recorded, derived).alias("thermal_state"))


def profile_state_by_record(depth: DataFrame) -> DataFrame:
    """For each record id found in a profile with a state: the state of its latest profile
    (by date, then greatest site group). Record ids are global across networks."""
    states = profile_thermal_state(depth).where(F.col("thermal_state").isNotNull())
    members = profile_readings(depth).select("record_id", *PROFILE_KEYS).distinct()
    return members.join(states.select(*PROFILE_KEYS, "thermal_state"), PROFILE_KEYS) \
        .groupBy("record_id").agg(
            F.max(F.struct("sample_date", "site_group", "thermal_state")).alias("_p")) \
        .select("record_id", F.col("_p.thermal_state").alias("profile_state"))


def backfill_thermal_state(records: DataFrame, depth: DataFrame) -> DataFrame:
    """Keep a record's own state; fill a missing one from its profile; add ``state_origin``."""
    joined = records.join(profile_state_by_record(depth), "record_id", "left")
    own = F.col("thermal_state")
    origin = F.when(own.isNotNull(), F.lit("own")).when(F.col("profile_state").isNotNull(), F.lit("profile"))
    return joined.withColumn("state_origin", origin) \
        .withColumn("thermal_state", F.coalesce(own, F.col("profile_state"))).drop("profile_state")


def default_thermal_state(curated: DataFrame) -> DataFrame:
    """Optional rule: a missing state at the deep sites becomes 'SD' (no data)."""
    missing = F.col("thermal_state").isNull() & F.col("site").isin(C.DEEP_SITES)
    return curated.withColumn("thermal_state",
                              F.when(missing, F.lit(C.NO_DATA_STATE)).otherwise(F.col("thermal_state")))
