"""Imputation of chemistry per network, site and season.

Each variable is filled in a fixed order, each step seeing earlier fills: chlorophyll,
total phosphorus, soluble reactive phosphorus, then the three nitrogen species (nitrate
in µg/l), which never predict each other. A group needs five complete rows (the variable
and all its predictors present); only rows whose predictors are all present are filled.

The median arm is pure window arithmetic over the group: every step shares one
partitioning, so the chain costs one shuffle. The model arm (a regression forest chosen
when its cross-validated error beats the median's) runs as a grouped Pandas function,
one group per task; groups are bounded by the calendar after monthly selection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomcast import config as C

GROUP_KEYS = ["network_id", "site", "season"]
IMPUTED_VARIABLES = ["chlorophyll", "total_p", "reactive_p"] + C.NITROGEN_VARIABLES

# Fixed predictor lists; chlorophyll's depends on the group (see ``use_phosphorus``).
PREDICTORS = {
    "total_p": C.TOTAL_P_PREDICTORS,
    "reactive_p": C.REACTIVE_P_PREDICTORS,
    "nh4": C.NITROGEN_PREDICTORS,
    "no2": C.NITROGEN_PREDICTORS,
    "no3_ug": C.NITROGEN_PREDICTORS,
}


def _all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def with_predictor_choice(rows: DataFrame) -> DataFrame:
    """Add ``use_phosphorus``: both phosphorus columns present on every row of the group."""
    w = Window.partitionBy(*GROUP_KEYS)
    both = (F.col("total_p").isNotNull() & F.col("reactive_p").isNotNull()).cast("int")
    return rows.withColumn("use_phosphorus",
                           F.when(F.col("site").isNotNull(), F.min(both).over(w) == 1))


def predictors_present(variable: str) -> Column:
    if variable == "chlorophyll":
        return F.when(F.col("use_phosphorus"), _all_present(C.PHOSPHORUS_PREDICTORS)) \
            .otherwise(_all_present(C.TEMPERATURE_PREDICTORS))
    return _all_present(PREDICTORS[variable])


def choose_predictors(rows: DataFrame) -> DataFrame:
    """One row per group: size, whether phosphorus is complete, and the predictor list."""
    both = (F.col("total_p").isNotNull() & F.col("reactive_p").isNotNull()).cast("int")
    return rows.where(F.col("site").isNotNull()).groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"), (F.min(both) == 1).alias("use_phosphorus")) \
        .withColumn("predictors", F.when(F.col("use_phosphorus"), F.lit(",".join(C.PHOSPHORUS_PREDICTORS)))
                    .otherwise(F.lit(",".join(C.TEMPERATURE_PREDICTORS))))


def with_nitrate_ug(rows: DataFrame) -> DataFrame:
    return rows.withColumn("no3_ug", F.col("no3_mg") * F.lit(1000.0))


def _with_complete(rows: DataFrame, variable: str) -> DataFrame:
    """Add the row's ``<variable>_complete`` flag and the group's number of such rows, ``<variable>_n``."""
    complete = F.col("site").isNotNull() & F.col(variable).isNotNull() & predictors_present(variable)
    return rows.withColumn(f"{variable}_complete", complete).withColumn(
        f"{variable}_n", F.count(F.when(F.col(f"{variable}_complete"), 1)).over(Window.partitionBy(*GROUP_KEYS)))


def _fillable(variable: str) -> Column:
    """True where ``variable`` is missing, its predictors are present and the group has enough complete rows."""
    return F.col("site").isNotNull() & F.col(variable).isNull() & predictors_present(variable) \
        & (F.col(f"{variable}_n") >= C.MIN_COMPLETE_ROWS)


def _median_step(rows: DataFrame, variable: str) -> DataFrame:
    """Fill ``variable`` with its group median; add ``<variable>_method``, the row's
    ``<variable>_complete`` flag and the group's ``<variable>_n``, ``_median`` and ``_mae``
    over complete rows."""
    w = Window.partitionBy(*GROUP_KEYS)
    target = F.col(variable)
    done = _with_complete(rows, variable)
    value = F.when(F.col(f"{variable}_complete"), target)
    done = done.withColumn(f"{variable}_median", F.median(value).over(w))
    err = F.when(F.col(f"{variable}_complete"), F.abs(target - F.col(f"{variable}_median")))
    done = done.withColumn(f"{variable}_mae", F.avg(err).over(w))
    fill = _fillable(variable)
    return done.withColumn(f"{variable}_method",
                           F.when(target.isNotNull(), F.lit("observed")).when(fill, F.lit("mediana"))) \
        .withColumn(variable, F.when(fill, F.col(f"{variable}_median")).otherwise(target))


def mark_complete_rows(rows: DataFrame) -> DataFrame:
    """The chain's ``<variable>_complete`` flags and ``<variable>_n`` counts without any median.

    Later steps only ask whether an earlier variable is present, so a filled cell holds 0
    here. Complete rows keep their observed values."""
    out = with_nitrate_ug(with_predictor_choice(rows))
    for variable in IMPUTED_VARIABLES:
        out = _with_complete(out, variable)
        out = out.withColumn(variable, F.when(_fillable(variable), F.lit(0.0)).otherwise(F.col(variable)))
    return out


def impute_median_chain(rows: DataFrame) -> DataFrame:
    """Run the whole chain with the median arm; adds per-variable method and group stats."""
    out = with_nitrate_ug(with_predictor_choice(rows))
    for variable in IMPUTED_VARIABLES:
        out = _median_step(out, variable)
    return out


def median_baseline(chain: DataFrame) -> DataFrame:
    """Per group and variable with at least five complete rows: median and in-sample MAE."""
    stats = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(f"{v}_n").alias("n_complete"),
                               F.col(f"{v}_median").alias("median"), F.col(f"{v}_mae").alias("mae"))
                      for v in IMPUTED_VARIABLES])
    # The statistics are the same on every row of a group.
    groups = chain.where(F.col("site").isNotNull()).groupBy(*GROUP_KEYS).agg(F.first(stats).alias("stats"))
    return groups.select(*GROUP_KEYS, F.inline("stats")).where(F.col("n_complete") >= C.MIN_COMPLETE_ROWS)


def imputation_audit(chain: DataFrame) -> DataFrame:
    """One row per filled cell: variable, value (nitrate in µg/l), site, season, method."""
    stack = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value"),
                                         F.col(f"{v}_method").alias("method"))
                                for v in IMPUTED_VARIABLES])).alias("cell")
    return chain.select("record_id", "site", "season", stack) \
        .select("record_id", "cell.variable", "cell.value", "site", "season", "cell.method") \
        .where(F.col("method").isin("mediana", "modelo"))
