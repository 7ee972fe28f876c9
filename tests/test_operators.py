"""Operator cases on small inputs built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from bloomcast.functions import alerts, calendar, text
from bloomcast.operators import alert_history, fills, imputation, monthly, selection, thermal, validation, weather
from bloomcast.operators import changes, episodes, records
from bloomcast.operators import features as FE
from bloomcast.runtime import join_spread
from bloomcast.sources.schemas import CURATED

D = dt.date


def test_every_month_has_its_season(spark):
    df = spark.range(1, 13).select(F.col("id").alias("month"), calendar.season(F.col("id")).alias("season"))
    months = {r.season: r.months for r in df.groupBy("season").agg(F.array_sort(F.collect_list("month")).alias("months")).collect()}
    assert months == {"Verano": [1, 2, 12], "Otoño": [3, 4, 5], "Invierno": [6, 7, 8], "Primavera": [9, 10, 11]}


@pytest.mark.parametrize("classify,edges", [
    # The lowest value of class 1 and the highest; None where there is no class 2.
    (alerts.chlorophyll_class, (10.0, 24.0)), (alerts.cyano_class, (5000.0, 60000.0)), (alerts.dominance_class, (50.0, None)),
])
def test_classes_change_exactly_at_their_limits(spark, classify, edges):
    low, high = edges
    step = low * 1e-9
    cases = [(0.0, 0), (low - step, 0), (low, 1), (low + step, 1)]
    cases += [(high, 1), (high + step, 2), (high * 50, 2)] if high else [(low * 50, 1)]
    df = spark.createDataFrame([(v, c) for v, c in cases] + [(None, None)], "v double, expected int")
    assert df.where(~classify(F.col("v")).eqNullSafe(F.col("expected"))).count() == 0


def test_forecast_date_clamps_to_month_end(spark):
    df = spark.createDataFrame([(D(2023, 1, 31),), (D(2023, 2, 28),)], "d date")
    got = [r[0] for r in df.select(calendar.forecast_date(F.col("d"))).collect()]
    assert got == [D(2023, 2, 28), D(2023, 3, 28)]


def test_strict_dates(spark):
    df = spark.createDataFrame([("2019-13-02",), (" 2000-08-23",), ("08/03/2005",), ("2021-02-28",), (None,)],
                               "s string")
    got = [r[0] for r in df.select(calendar.strict_iso_date(F.col("s"))).collect()]
    assert got == [None, None, None, D(2021, 2, 28), None]


def test_dates_are_cast_instead_of_parsed_by_a_pattern(spark):
    df = spark.createDataFrame([("2021-02-28",), ("2021-02-28\n",), ("2021-02-8 ",), ("2021-02-8T",)], "s string")
    dates = df.select(calendar.strict_iso_date(F.col("s")).alias("d"))
    assert [r.d for r in dates.collect()] == [D(2021, 2, 28), None, None, None]
    assert "gettimestamp" not in dates._jdf.queryExecution().toString()


def test_level_fill_takes_the_nearest_record_of_the_day(spark):
    # Network 7: one day with gaps on both sides of its readings, and a day without any.
    levels = {11: None, 12: 41.5, 13: None, 14: 38.0, 15: None}
    rows = [(rid, 7, D(2011, 3, 9), level) for rid, level in levels.items()]
    rows += [(20, 7, D(2011, 5, 2), None), (30, 8, D(2011, 3, 9), None)]
    df = spark.createDataFrame(rows, "record_id long, network_id long, sample_date date, level_m double")
    got = {r.record_id: (r.level_m, r.level_source) for r in monthly.fill_level(df).collect()}
    mean = (41.5 * 3 + 38.0 * 2) / 5
    assert got.pop(20) == (pytest.approx(mean), "network_mean")
    assert got == {11: (41.5, "same_day"), 12: (41.5, "observed"), 13: (41.5, "same_day"), 14: (38.0, "observed"),
                   15: (38.0, "same_day"), 30: (None, None)}


def test_one_large_network_spreads_over_tasks(spark):
    records = spark.range(4000).select(F.col("id").alias("record_id"), F.lit(1).cast("long").alias("network_id"))
    means = spark.createDataFrame([(1, 2.5)], "network_id long, mean double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # such small partitions would be merged
    try:
        joined = join_spread(records, means.hint("merge"), "network_id", "record_id")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 4000 and len(sizes) > 3 and max(sizes) < 2500
    assert joined.where("mean = 2.5").count() == 4000


def _records_with_gaps(spark, rows):
    """Records from (id, site, date, number of missing measurements)."""
    columns = monthly.MISSING_SHARE_COLUMNS
    data = [(rid, 4, site, day, *([None] * gaps + [1.0] * (len(columns) - gaps))) for rid, site, day, gaps in rows]
    return spark.createDataFrame(data, "record_id long, network_id long, site string, sample_date date, " +
                                 ", ".join(f"{c} double" for c in columns))


def test_monthly_choice_order(spark):
    rows = [
        # A day with two sites wins over a fuller record of a day with one.
        (1, "A", D(2015, 8, 3), 6), (2, "B", D(2015, 8, 3), 0), (3, "A", D(2015, 8, 19), 1),
        # Fewest gaps, then the latest date, then the smallest record id.
        (4, "A", D(2015, 9, 1), 2), (5, "A", D(2015, 9, 2), 2), (6, "A", D(2015, 9, 2), 2), (7, "A", D(2015, 9, 28), 3),
        # Records without a site are a group of their own.
        (8, None, D(2015, 10, 5), 14),
    ]
    got = monthly.monthly_representative(_records_with_gaps(spark, rows)).collect()
    assert {(r.site, r.month_start.month): (r.record_id, r.n_candidates) for r in got} == {
        ("A", 8): (1, 2), ("B", 8): (2, 1), ("A", 9): (5, 4), (None, 10): (8, 1)}


def test_water_temperature_fill_stays_within_its_group(spark):
    rows = [(1, 1, "N", "Otoño", 11.5), (2, 1, "N", "Otoño", None), (3, 1, "N", "Otoño", 14.0), (4, 1, "S", "Otoño", None),
            (5, 2, "N", "Otoño", 30.0), (6, 1, None, "Otoño", None), (7, 1, None, "Otoño", 9.0)]
    df = spark.createDataFrame(rows, "record_id long, network_id long, site string, season string, water_temp double")
    got = {r.record_id: (r.water_temp, r.water_temp_filled) for r in fills.fill_water_temperature(df).collect()}
    assert got[2] == (12.75, True)
    assert all(got[i][0] is None and not got[i][1] for i in (4, 6))
    assert got[5] == (30.0, False)


def test_air_temperature_fill_falls_back_to_the_network(spark):
    rows = [(1, 3, "Primavera", 9, 18.0, 6.0), (2, 3, "Primavera", 9, None, 4.0), (3, 3, "Primavera", 10, None, None),
            (4, 3, "Otoño", 4, 24.0, None)]
    df = spark.createDataFrame(rows, "record_id long, network_id long, season string, month int, "
                                     "air_temp_max double, air_temp_min double")
    got = {r.record_id: (r.air_temp_max, r.air_temp_min) for r in fills.fill_air_temperature(df).collect()}
    assert got == {1: (18.0, 6.0), 2: (18.0, 4.0), 3: (20.0, 5.0), 4: (24.0, 5.0)}


def test_dominance_is_null_when_algae_is_zero(spark):
    df = spark.createDataFrame([(1, 50.0, 0.0), (2, 150.0, 100.0)], "record_id long, cyano double, algae double")
    got = [r[0] for r in df.select(fills.dominance_pct(F.col("cyano"), F.col("algae"))).collect()]
    assert got == [None, 150.0]


def _group(spark, **measured):
    """One site's season: a row per value of the measured columns, everything else present."""
    n = len(next(iter(measured.values())))
    columns = {"algae_total": [900.0] * n, "cyano_total": [90.0] * n, "water_temp": [13.0] * n, "chlorophyll": [2.0] * n,
               "total_p": [31.0] * n, "reactive_p": [7.0] * n, "nh4": [12.0] * n, "no2": [3.0] * n, "no3_mg": [0.2] * n} | measured
    rows = [(i, 9, "Z", "Invierno", *values) for i, values in enumerate(zip(*columns.values()))]
    return spark.createDataFrame(rows, "record_id long, network_id long, site string, season string, " +
                                 ", ".join(f"{name} double" for name in columns))


def test_median_fill_keeps_observed_values(spark):
    observed = [3.5, 0.5, 6.0, 4.0, 1.0, 5.5, 8.0]
    rows = imputation.impute_median_chain(_group(spark, chlorophyll=[*observed, None, None])).orderBy("record_id").collect()
    middle = statistics.median(observed)
    assert [r.chlorophyll for r in rows] == [*observed, middle, middle]
    assert [r.chlorophyll_method for r in rows[-3:]] == ["observed", "mediana", "mediana"]
    assert rows[-1].chlorophyll_mae == pytest.approx(sum(abs(v - middle) for v in observed) / 7)


def test_nitrogen_is_filled_in_micrograms(spark):
    rows = imputation.impute_median_chain(_group(spark, no3_mg=[0.1, 0.9, 0.3, 0.4, 0.2, None])).orderBy("record_id").collect()
    assert rows[5].no3_ug == pytest.approx(300.0) and rows[1].no3_ug == pytest.approx(900.0)


@pytest.mark.parametrize("n_complete,filled", [(4, False), (5, True)])
def test_small_groups_stay_unfilled(spark, n_complete, filled):
    rows = imputation.impute_median_chain(_group(spark, total_p=[17.0] * n_complete + [None])).orderBy("record_id").collect()
    assert rows[-1].total_p == (17.0 if filled else None)


def _profile(spark, readings):
    rows = [(700 + i, 6, "P", D(2018, 11, 20), "Water temperature (°C)", v, d, None) for i, (d, v) in enumerate(readings)]
    return spark.createDataFrame(rows, "record_id long, network_id long, site string, sample_date date, "
                                       "parameter string, value double, depth_m double, thermal_state string")


@pytest.mark.parametrize("readings,expected", [
    ([(0.5, 19.0), (1.5, 18.9), (2.5, 16.2), (3.5, 16.1)], "ESTRATIFICADA"),  # a sharp step below an even layer
    ([(0.5, 12.3), (4.5, 12.2), (8.5, 12.2)], "MEZCLA"),
    ([(3.0, 17.4)], None),
])
def test_profile_states(spark, readings, expected):
    got = thermal.profile_thermal_state(_profile(spark, readings)).collect()
    assert [r.thermal_state for r in got] == [expected]


def test_half_even_tenths(spark):
    got = thermal.depth_gradients(_profile(spark, [(0.0, 0.0), (1.0, 0.85), (2.0, 1.8)])).orderBy("position").collect()
    assert [r.dt_tenths for r in got] == [8, 10]


def test_labels_take_next_row_class_after_zero_fill(spark):
    # Chlorophyll 30, missing, 30 -> classes 2, 0, 2 -> labels 0, 2, none.
    rows = [(i, 1, "C1", D(2023, i, 1), v) for i, v in ((1, 30.0), (2, 0.0), (3, 30.0))]
    df = spark.createDataFrame(rows, "record_id long, network_id long, site string, sample_date date, chlorophyll double")
    df = df.withColumn("cyano_per_ml", F.lit(0.0)).withColumn("dominance_pct", F.lit(0.0))
    got = FE.next_step_labels(df).where("target = 'Clorofila'").orderBy("record_id").collect()
    assert [r.label for r in got] == [0, 2, None]


def test_fold_positions(spark):
    rows = [(1, "C1", "Clorofila", i, D(2020, 1, 1) + dt.timedelta(days=31 * i), i % 2) for i in range(10)]
    df = spark.createDataFrame(rows, "network_id long, site string, target string, record_id long, "
                                     "sample_date date, label int")
    elig = spark.createDataFrame([(1, "C1", "Clorofila", True)], "network_id long, site string, target string, "
                                                                 "eligible_classic boolean")
    folds = validation.time_series_folds(validation.eligible_rows(df, elig), (3,))
    tests = sorted((r.fold, r.position) for r in folds.where("role = 'test'").collect())
    assert tests == [(0, 4), (0, 5), (1, 6), (1, 7), (2, 8), (2, 9)]


def test_champion_tiers(spark):
    rows = [(1, 1, "logistic", 0.60, 0.4), (2, 1, "forest", 0.59, 0.9), (3, 1, "network", None, 1.0)]
    df = spark.createDataFrame(rows, "trial_id long, run_id long, model string, roc_auc double, macro_f1 double") \
        .withColumn("network_id", F.lit(1).cast("long")).withColumn("site", F.lit("C1")) \
        .withColumn("target", F.lit("Clorofila")).withColumn("weighted_precision", F.lit(0.5))
    assert [r.trial_id for r in selection.select_champion(df).collect()] == [1]


def test_upsert_same_key_twice(spark):
    history = spark.createDataFrame([], "prediction_id long, run_at timestamp, network_id long, site string, "
                                        "forecast_date date, target string, alert_class int, label string")
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    writes = spark.createDataFrame([(10, t1, 1, "C1", D(2026, 2, 1), "Clorofila", 0, "Vigilancia"),
                                    (11, t2, 1, "C1", D(2026, 2, 1), "Clorofila", 2, "Alerta 2")],
                                   "write_id long, run_at timestamp, network_id long, site string, "
                                   "forecast_date date, target string, alert_class int, label string")
    once = alert_history.upsert_alert_history(history, writes)
    twice = alert_history.upsert_alert_history(once, writes)
    for table in (once, twice):
        rows = table.collect()
        assert [(r.prediction_id, r.alert_class, r.run_at) for r in rows] == [(10, 2, t2)]


@pytest.mark.parametrize("value,decimals,expected", [
    (0.125, 2, "0.13"), (1.005, 2, "1.00"), (2.5, 0, "3"), (-2.5, 0, "-3"), (1234567.891, 1, "1234567.9"),
    (0.05, 1, "0.1"), (None, 2, ""),
])
def test_fixed_decimals(spark, value, decimals, expected):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(text.fixed_decimals(F.col("v"), decimals)).collect()[0][0] == expected


def test_whole_numbers_have_no_point(spark):
    df = spark.createDataFrame([(25.0,), (25.25,)], "v double")
    assert [r[0] for r in df.select(text.whole_or_two_decimals(F.col("v"))).collect()] == ["25", "25.25"]


def test_change_bursts_match_brute_force(spark):
    import numpy as np

    from bloomcast.streaming import bursts
    # Made-up notifications: two networks, random gaps around the ten-second threshold.
    rng = np.random.default_rng(7)
    rows, eid = [], 0
    for network in (1, 2):
        t = dt.datetime(2024, 1, 1)
        for _ in range(300):
            t += dt.timedelta(seconds=float(rng.choice([0, 1, 5, 9.999, 10, 11, 60, 4000])))
            eid += 1
            rows.append((eid, network, str(rng.choice(["lab_results", "air_readings"])), "INSERT",
                         int(rng.integers(1, 20)) if rng.random() < 0.8 else None, t, t))
    df = spark.createDataFrame(rows, "event_id long, network_id long, source string, op string, record_id long, "
                                     "changed_at timestamp, received_at timestamp")
    expected = []
    for network in (1, 2):
        evs = sorted((r for r in rows if r[1] == network), key=lambda r: (r[5], r[0]))
        current = [evs[0]]
        for prev, e in zip(evs, evs[1:]):
            if (e[5] - prev[5]).total_seconds() < 10:
                current.append(e)
            else:
                expected.append((network, current))
                current = [e]
        expected.append((network, current))
    want = {(n, b[0][5]): (b[-1][5], len(b), len({e[4] for e in b if e[4] is not None}),
                           sorted({e[2] for e in b})) for n, b in expected}
    for bucket in (3600, 7):
        got = {(r.network_id, r.burst_start): (r.burst_end, r.n_events, r.n_records, list(r.sources))
               for r in bursts.change_bursts(df, bucket_seconds=bucket).collect()}
        assert got == want


def test_every_gauge_with_readings_gets_a_column(spark):
    rows = [(1, 600, dt.datetime(2021, 3, 4, 12), 2.5), (1, 42, dt.datetime(2021, 3, 5, 12), 4.0), (1, None, dt.datetime(2021, 3, 5, 12), 9.0)]
    rain = spark.createDataFrame(rows, "network_id long, sensor_id long, observed_at timestamp, rain_mm double")
    gauges = weather.gauge_ids(rain)
    assert gauges == [42, 600, 700, 1100, 1300, 1550, 1820]
    wide = {r.day: (r.rain_42, r.rain_600, r.rain_700) for r in weather.rain_by_gauge(weather.rainfall_3d(rain), gauges).collect()}
    assert wide == {D(2021, 3, 4): (None, 2.5, None), D(2021, 3, 5): (4.0, None, None)}


def test_bloom_episodes_end_with_a_quiet_month(spark):
    classes = {D(2019, 11, 1): 1, D(2019, 12, 1): 2, D(2020, 1, 1): 2, D(2020, 2, 1): 0, D(2020, 3, 1): 1, D(2020, 5, 1): 1, D(2020, 6, 1): None}
    rows = [(1, "Q", "Clorofila", day, level, None if level is None else 10.0 * level) for day, level in classes.items()]
    levels = spark.createDataFrame([*rows, (1, None, "Clorofila", D(2020, 4, 1), 2, 99.0)], "network_id long, site string, target string, "
                                   "month_start date, alert_class int, value double")
    got = episodes.bloom_episodes(levels).orderBy("first_month").collect()
    assert [(r.first_month, r.last_month, r.n_months, r.peak_class, r.peak_month) for r in got] == [
        (D(2019, 11, 1), D(2020, 1, 1), 3, 2, D(2019, 12, 1)), (D(2020, 3, 1), D(2020, 3, 1), 1, 1, D(2020, 3, 1)),
        (D(2020, 5, 1), D(2020, 5, 1), 1, 1, D(2020, 5, 1))]


def test_curated_changes_name_the_columns(spark):
    def table(*rows):
        return spark.createDataFrame([{"network_id": 1, "sample_date": D(2020, month, 9), "record_id": rid, "site": site, **more}
                                      for month, rid, site, more in rows], CURATED)

    before = table((1, 10, "K", {"ph": 7.0}), (2, 11, None, {"ph": 7.0}), (3, 12, "K", {"ph": 7.0}), (4, 13, "K", {"season": "Otoño"}))
    after = table((1, 10, "K", {"ph": 7.0 + 1e-12}), (2, 20, None, {"ph": None}), (4, 13, "K", {"season": "otoño"}), (5, 14, "K", {}))
    got = {r.month_start.month: (r.change, r.record_before, r.record_after, r.changed_columns) for r in changes.curated_changes(before, after).collect()}
    assert got == {2: ("changed", 11, 20, ["ph", "record_id"]), 3: ("removed", 12, None, []), 4: ("changed", 13, 13, ["season"]),
                   5: ("added", None, 14, [])}


def test_shared_variants_give_the_records_of_a_part_of_the_readings(spark):
    day, other = D(2020, 5, 4), D(2020, 5, 5)
    # Two records; the second has only late readings, and the first gets a late header and a late correction.
    rows = [(1, 10, 1, "K", day, None, None, "pH", None, True), (2, 10, 1, "K", day, "M", None, "pH", 7.5, True),
            (3, 10, 1, "L", other, "E", "x", "pH", 8.0, False), (4, 10, 1, "L", other, "E", "x", "Microcystis", 90.0, False),
            (5, 11, 1, "K", day, None, None, "pH", 6.0, False)]
    clean = spark.createDataFrame(rows, "reading_id long, record_id long, network_id long, site string, sample_date date, thermal_state string, "
                                        "stratification_note string, parameter string, value double, early boolean")
    variants = records.record_variants(clean, "early")
    for part in ("early", "true"):
        expected = records.record_rows(clean.where(part)).orderBy("record_id").collect()
        assert records.rows_of_variants(variants.where(part)).orderBy("record_id").collect() == expected
        assert len(expected) == (1 if part == "early" else 2)
