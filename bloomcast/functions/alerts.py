"""Alert classes and labels for the three forecast targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bloomcast import config as C


def chlorophyll_class(v: Column) -> Column:
    """0 below 10 µg/l, 1 from 10 to 24 inclusive, 2 above; NULL stays NULL."""
    return (F.when(v.isNull(), F.lit(None).cast("int"))
            .when(v < C.CHLOROPHYLL_ALERT_1, 0)
            .when(v <= C.CHLOROPHYLL_ALERT_2, 1)
            .otherwise(2))


def cyano_class(per_ml: Column) -> Column:
    """On cells per ml: 0 below 5000, 1 up to 60000 inclusive, 2 above; NULL stays NULL."""
    return (F.when(per_ml.isNull(), F.lit(None).cast("int"))
            .when(per_ml < C.CYANO_ALERT_1, 0)
            .when(per_ml <= C.CYANO_ALERT_2, 1)
            .otherwise(2))


def dominance_class(pct: Column) -> Column:
    """0 below 50 %, otherwise 1; NULL stays NULL."""
    return F.when(pct.isNull(), F.lit(None).cast("int")).when(pct < C.DOMINANCE_THRESHOLD, 0) \
        .otherwise(1)


def target_class(target: str, value: Column) -> Column:
    return {"Clorofila": chlorophyll_class, "Cianobacterias": cyano_class,
            "Dominancia": dominance_class}[target](value)


def alert_label(target: Column, alert_class: Column, unknown: str | None = C.UNKNOWN_LABEL) -> Column:
    """Label of a class: alert levels, or dominance labels for 'Dominancia'."""
    levels = F.create_map(*[x for k, v in C.ALERT_LABELS.items() for x in (F.lit(k), F.lit(v))])
    dominance = F.create_map(*[x for k, v in C.DOMINANCE_LABELS.items()
                               for x in (F.lit(k), F.lit(v))])
    label = F.when(target == F.lit("Dominancia"), F.try_element_at(dominance, alert_class)) \
        .otherwise(F.try_element_at(levels, alert_class))
    if unknown is None:
        return label
    return F.when(alert_class.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.coalesce(label, F.lit(unknown)))
