"""Declared schemas of the source tables, so reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

from bloomcast import config as C

_L, _S, _D, _DT, _TS, _I = (T.LongType(), T.StringType(), T.DoubleType(), T.DateType(),
                            T.TimestampType(), T.IntegerType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LAB_RESULTS = _schema(
    ("reading_id", _L), ("record_id", _L), ("network_id", _L), ("site", _S),
    ("sample_date", _S), ("thermal_state", _S), ("stratification_note", _S),
    ("parameter", _S), ("value", _D), ("loaded_at", _TS),
)
DEPTH_READINGS = _schema(
    ("record_id", _L), ("network_id", _L), ("site", _S), ("sample_date", _DT),
    ("parameter", _S), ("value", _D), ("depth_m", _D), ("thermal_state", _S),
)
AIR_READINGS = _schema(
    ("station_id", _L), ("network_id", _L), ("observed_at", _TS), ("air_temp_c", _D),
)
RAIN_READINGS = _schema(
    ("sensor_id", _L), ("network_id", _L), ("observed_at", _TS), ("rain_mm", _D),
)
SOURCE_CHANGES = _schema(
    ("event_id", _L), ("network_id", _L), ("source", _S), ("op", _S), ("record_id", _L),
    ("changed_at", _TS), ("received_at", _TS),
)
_ALERT_TAIL = (("run_at", _TS), ("network_id", _L), ("site", _S), ("forecast_date", _DT),
               ("target", _S), ("alert_class", _I), ("label", _S))
ALERT_HISTORY = _schema(("prediction_id", _L), *_ALERT_TAIL)
ALERT_WRITES = _schema(("write_id", _L), *_ALERT_TAIL)
MODEL_TRIALS = _schema(
    ("trial_id", _L), ("run_id", _L), ("trained_at", _TS), ("network_id", _L), ("site", _S),
    ("target", _S), ("model", _S), ("macro_f1", _D), ("roc_auc", _D),
    ("weighted_precision", _D), ("params", _S), ("n_folds", _I),
)
MODEL_STORE = _schema(
    ("bundle_id", _L), ("run_id", _L), ("trained_at", _TS), ("network_id", _L), ("site", _S),
    ("target", _S), ("family", _S), ("classes", T.ArrayType(_I)),
    ("features", T.ArrayType(_S)), ("center", T.ArrayType(_D)), ("scale", T.ArrayType(_D)),
    ("coef", T.ArrayType(_D)), ("intercept", T.ArrayType(_D)), ("status", _S),
)

# The curated table: identity, calendar and text columns first, then measurements.
_CURATED_TYPES = {"record_id": _L, "network_id": _L, "site": _S, "sample_date": _DT, "thermal_state": _S,
                  "stratification_note": _S, "month": _I, "season": _S}
CURATED = _schema(*[(column, _CURATED_TYPES.get(column, _D)) for column in C.CURATED_COLUMNS])

SCHEMAS = {
    "lab_results": LAB_RESULTS,
    "depth_readings": DEPTH_READINGS,
    "air_readings": AIR_READINGS,
    "rain_readings": RAIN_READINGS,
    "source_changes": SOURCE_CHANGES,
    "alert_history": ALERT_HISTORY,
    "alert_writes": ALERT_WRITES,
    "model_trials": MODEL_TRIALS,
    "model_store": MODEL_STORE,
}

# Clean long lab results, as written by ingestion.
CLEAN_LAB_RESULTS = _schema(
    ("reading_id", _L), ("record_id", _L), ("network_id", _L), ("site", _S),
    ("sample_date", _DT), ("thermal_state", _S), ("stratification_note", _S),
    ("parameter", _S), ("value", _D), ("loaded_at", _TS),
)
