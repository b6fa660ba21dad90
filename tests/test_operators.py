"""Operators on small hand-built tables, including repeated keys and NULLs."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from sillon.operators import cleaning, enrich, profiling, reports, validation
from sillon.operators.ranking import number_rows
from sillon.operators.range_join import attach_weather_summary
from sillon.sources import payloads as pl
from sillon.sources.schemas import CROP_CYCLES, PLOTS, WEATHER_DAILY, WEATHER_PAYLOADS

D = dt.date
TS = dt.datetime


def _weather(spark, rows):
    full = [(s, d, tmax, tmin, tmean, rain, 1.0, et, 7.0, 10.0, ts) for s, d, tmax, tmin, tmean, rain, et, ts in rows]
    return spark.createDataFrame(full, WEATHER_DAILY)


def test_clamp_and_median_fill(spark):
    w = _weather(spark, [
        (1, D(2024, 1, 1), 60.0, -3.0, 1.0, -1.0, 1.0, TS(2024, 1, 2)),
        (1, D(2024, 1, 2), None, 20.0, 2.0, 2.0, 2.0, TS(2024, 1, 3)),
        (1, D(2024, 1, 3), 30.0, 21.0, 3.0, None, 3.0, TS(2024, 1, 4)),
        (1, D(2024, 1, 4), 31.0, 22.0, 4.0, 4.0, 4.0, TS(2024, 1, 5)),
        (1, D(2024, 1, 5), 32.0, 23.0, None, 5.0, 5.0, TS(2024, 1, 6)),
    ])
    clamped = {r.date: r for r in cleaning.clamp_outliers(w).collect()}
    assert clamped[D(2024, 1, 1)].temp_max == 50.0 and clamped[D(2024, 1, 1)].temp_min == 0.0
    assert clamped[D(2024, 1, 1)].rain_mm == 0.0 and clamped[D(2024, 1, 2)].temp_max is None
    filled = {r.date: r for r in cleaning.impute_median(cleaning.clamp_outliers(w), exact=True).collect()}
    # temp_mean observed 1, 2, 3, 4: the lower median is 2.
    assert filled[D(2024, 1, 5)].temp_mean == 2.0
    assert filled[D(2024, 1, 2)].temp_max == 31.0


def test_all_null_measure_stays_null(spark):
    w = _weather(spark, [(1, D(2024, 1, 1), 30.0, 20.0, 25.0, 1.0, None, TS(2024, 1, 2)),
                         (1, D(2024, 1, 2), 30.0, 20.0, 25.0, 1.0, None, TS(2024, 1, 3))])
    assert all(r.et_mm is None for r in cleaning.impute_median(w, exact=True).collect())
    assert all(r.et_mm is None for r in cleaning.impute_median(w, exact=False).collect())


def test_dedup_keeps_latest_delivery(spark):
    w = _weather(spark, [
        (1, D(2024, 1, 1), 30.0, 20.0, 25.0, 1.0, 3.0, TS(2024, 1, 2)),
        (1, D(2024, 1, 1), 31.0, 20.0, 25.0, 1.0, 3.0, TS(2024, 3, 1)),
        (1, D(2024, 1, 1), 30.0, 20.0, 25.0, 1.0, 3.0, TS(2024, 1, 2)),
        (2, D(2024, 1, 1), 29.0, 20.0, 25.0, 1.0, 3.0, TS(2024, 1, 2)),
    ])
    out = {(r.station_id, r.date): r.temp_max for r in cleaning.dedup_weather(w).collect()}
    assert out == {(1, D(2024, 1, 1)): 31.0, (2, D(2024, 1, 1)): 29.0}


def _cycle(plot, year, season, sow, harvest, y=2.0, rec=TS(2024, 1, 1), crop="Maïs"):
    return (plot, crop, year, season, sow, harvest, y, 100.0, 300.0, 3.0, rec)


def test_latest_cycle_and_dates(spark):
    c = spark.createDataFrame([
        _cycle("P1", 2023, "Grande Saison Pluies", "2023-05-01", "2023-08-15", 2.0, TS(2023, 9, 1)),
        _cycle("P1", 2023, "Grande Saison Pluies", "2023-05-01", "2023-08-15", 3.0, TS(2023, 10, 1)),
        _cycle("P1", 2023, None, "15/08/2023", "2023-02-30"),
        _cycle("P1", 2023, None, "", "2023-02-28", 5.0, TS(2022, 1, 1)),
        _cycle("P2", 2023, "Petite Saison Pluies", "2023-09-10", "2023-09-01"),
    ], CROP_CYCLES)
    out = {(r.plot_id, r.season): r for r in cleaning.latest_cycles(c).collect()}
    assert len(out) == 3
    assert out[("P1", "Grande Saison Pluies")].yield_t_ha == 3.0
    assert out[("P1", "Grande Saison Pluies")].duration_days == 106
    assert out[("P1", None)].sow_date is None and out[("P1", None)].duration_days is None
    assert out[("P2", "Petite Saison Pluies")].duration_days == -9


def _plot(pid, station):
    return (pid, station, 2.0, "Maïs", "Sableux", 6.5, 30.0, 20.0, 100.0, 3.0, 0.3, 2022, TS(2022, 1, 1))


def test_range_join_includes_both_ends(spark):
    plots = spark.createDataFrame([_plot("P1", 1), _plot("P2", 1), _plot("P3", None)], PLOTS)
    cycles = cleaning.latest_cycles(spark.createDataFrame([
        _cycle("P1", 2023, "S", "2023-05-01", "2023-05-31"),
        _cycle("P2", 2023, "S", "2023-06-10", "2023-06-01"),
        _cycle("P3", 2023, "S", "2023-05-01", "2023-05-31"),
        _cycle("P4", 2023, "S", None, "2023-05-31"),
    ], CROP_CYCLES))
    days = [(1, D(2023, 4, 30)), (1, D(2023, 5, 1)), (1, D(2023, 5, 31)), (1, D(2023, 6, 1)), (2, D(2023, 5, 15))]
    w = cleaning.with_daily_stress(_weather(spark, [(s, d, 36.0, 20.0, 25.0, 2.0, 1.0, TS(2023, 7, 1))
                                                    for s, d in days]))
    joined = attach_weather_summary(enrich.cycles_with_plots(cycles, cleaning.latest_plots(plots)), w)
    out = {r.plot_id: r for r in joined.collect()}
    assert out["P1"].stress_days == 2 and out["P1"].rain_total_mm == 4.0
    for p in ("P2", "P3", "P4"):
        assert out[p].stress_days is None and out[p].rain_total_mm is None


def test_running_totals_equal_day_by_day_summary(spark, odd_dir):
    from sillon.operators.range_join import (cycle_windows, summary_from_totals,
                                             window_summary_by_days)
    from sillon.operators.prefix_windows import window_totals
    from sillon.plans.farm import Farm
    farm = Farm(spark, odd_dir)
    windows = cycle_windows(enrich.cycles_with_plots(farm.latest_cycles, farm.latest_plots))
    fast = summary_from_totals(window_totals(windows, farm.weather_clean))
    direct = window_summary_by_days(windows, farm.weather_clean)
    assert fast.count() == direct.count() > 0
    assert fast.exceptAll(direct).count() == 0 and direct.exceptAll(fast).count() == 0


def test_summary_equals_plain_range_join(spark, small_dir):
    from sillon.plans.farm import Farm
    farm = Farm(spark, small_dir)
    cyc = enrich.cycles_with_plots(farm.latest_cycles, farm.latest_plots)
    w = farm.weather_clean
    fast = attach_weather_summary(cyc, w).select("plot_id", "year", "season", "stress_days", "rain_total_mm")
    naive = (cyc.alias("c").join(w.alias("w"), (F.col("c.station_id") == F.col("w.station_id"))
                                 & F.col("w.date").between(F.col("c.sow_date"), F.col("c.harvest_date")), "left")
             .groupBy("c.plot_id", "c.year", "c.season")
             .agg(F.sum(F.col("w.heat_stress").cast("long")).alias("stress_days"),
                  F.round(F.sum(F.col("w.rain_mm").cast("decimal(28,10)")).cast("double"), 1).alias("rain_total_mm")))
    assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, naive.collect()), key=str)


def test_enriched_plan_has_no_nested_loop_or_python(spark, small_dir):
    from sillon.plans.farm import Farm
    plan = Farm(spark, small_dir).enriched._jdf.queryExecution().executedPlan().toString()
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_enrichment_reads_the_cycles_once(spark, small_dir):
    from sillon.plans.farm import Farm
    farm = Farm(spark, small_dir, reuse=False)
    plan = farm.enriched._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "recorded_at" in line for line in plan.splitlines()) == 1


def test_enrichment_is_short_enough_to_be_compiled(spark, small_dir, capsys):
    from sillon.plans.farm import Farm
    farm = Farm(spark, small_dir, reuse=False)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        farm.enriched.explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Java only interprets methods of 8,000 bytes and more.
    assert sizes and max(sizes) < 8_000


def test_calendars_collect_the_days_of_a_station_once(spark, small_dir):
    from sillon.operators.prefix_windows import calendars
    from sillon.plans.farm import Farm
    plan = calendars(Farm(spark, small_dir).weather_clean)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list(") == 1


def test_windows_beside_and_across_gaps_of_the_weather(spark):
    from sillon.operators.prefix_windows import window_totals
    days = [(1, D(2024, 1, d), t) for d, t in ((3, 30.0), (4, None), (8, 33.0), (9, 31.0))]
    w = cleaning.with_daily_stress(_weather(spark, [(s, d, t, 20.0, 25.0, 2.0, 1.0, TS(2024, 2, 1)) for s, d, t in days]))
    spans = {(1, 2): None, (1, 3): (1, 2.0, 30.0), (4, 8): (2, 4.0, 33.0), (5, 7): (0, 0.0, None), (9, 20): (1, 2.0, 31.0),
             (1, 31): (4, 8.0, 33.0), (10, 12): None, (9, 3): None}
    windows = spark.createDataFrame([(1, D(2024, 1, a), D(2024, 1, b)) for a, b in spans] + [(2, D(2024, 1, 1), D(2024, 1, 9))],
                                    "station_id long, sow_date date, harvest_date date")
    got = {(r.sow_date.day, r.harvest_date.day): (r.cnt_rain_mm, r.sum_rain_mm / 1e9, r.max_temp_max)
           for r in window_totals(windows, w).collect()}
    assert got == {k: v for k, v in spans.items() if v is not None}


def test_enriched_survives_repartition(spark, small_dir):
    from sillon.plans.farm import Farm
    a = Farm(spark, small_dir).enriched
    b = enrich.enrich_cycles(cleaning.latest_cycles(Farm(spark, small_dir).tables.crop_cycles.repartition(7)),
                             cleaning.latest_plots(Farm(spark, small_dir).tables.plots.repartition(3)),
                             Farm(spark, small_dir).weather_clean.repartition(5),
                             Farm(spark, small_dir).crop_prices)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_mean_of_means_and_row_mean(spark):
    e = spark.createDataFrame([("P1", "A", 2023, 1.0, 10.0, 0.5, 0, 0, 1.0), ("P1", "A", 2023, 3.0, 10.0, 0.5, 1, 0, 1.0),
                               ("P2", "A", 2023, 8.0, 10.0, 0.5, 0, 1, 1.0)],
                              "plot_id string, crop string, year int, yield_t_ha double, margin_per_ha double, "
                              "fertility_index double, deficit_alert int, heat_alert int, production_t double")
    assert reports.farm_kpis(reports.plot_performance(e)).first().yield_mean == 5.0
    assert reports.overview_kpis(e).first().yield_mean == 4.0
    assert reports.farm_kpis(reports.plot_performance(e)).first().total_alerts == 2


def test_correlations_of_columns_with_gaps_match_numpy(spark):
    rng = np.random.default_rng(4)
    a = rng.normal(1e6, 1.0, 500)
    b, c = a + rng.normal(0, 0.5, 500), np.where(np.arange(500) % 3, 7.3, rng.normal(size=500))
    gaps = [(float(x) if n % 5 else None, float(y) if n % 3 else None, float(z)) for n, (x, y, z) in enumerate(zip(a, b, c))]
    got = {(r.x, r.y): (r["corr"], r.n_pairs) for r in profiling.correlation_matrix(
        spark.createDataFrame(gaps, "a double, b double, c double").repartition(4), ["a", "b", "c"]).collect()}
    both = [n for n in range(500) if n % 5 and n % 3]
    assert got["a", "b"] == got["b", "a"] and got["a", "b"][1] == len(both)
    assert abs(got["a", "b"][0] - np.corrcoef(a[both], b[both])[0, 1]) < 1e-9
    assert got["b", "c"][0] is None  # c is constant wherever b has a value


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r.x, r.y): r.corr for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None and abs(got[("a", "a")] - 1.0) < 1e-12


def test_histogram_edges_and_constant(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3, 4, 10)], "v double")
    h = profiling.histogram(df, "v", 5).collect()
    assert [r["count"] for r in h] == [2, 2, 1, 0, 1] and len(h) == 5
    const = profiling.histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 20).collect()
    assert [(r["bin"], r["count"]) for r in const] == [(1, 2)]


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("A", v) for v in vals], "crop string, yield_t_ha double")
    r = profiling.box_stats(df, "yield_t_ha", "crop").first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n_outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_number_rows_matches_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    order = [F.col("v").desc(), F.col("id").asc()]
    got = number_rows(df.repartition(9), order).select("id", "rank")
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))
    assert got.exceptAll(want).count() == 0 and got.count() == 5000


def test_scenario_validation_reasons(spark):
    sc = spark.createDataFrame([
        (1, TS(2024, 1, 1), "Maïs") + (None,) * 13,
        (2, TS(2024, 1, 1), "Maïs", 3.9) + (None,) * 9 + (29, None, None),
        (3, TS(2024, 1, 1), "Banane bleue") + (None,) * 13,
        (3, TS(2024, 1, 1), "Banane bleue") + (None,) * 13,
        (4, TS(2024, 1, 1), None) + (None,) * 13,
    ], "scenario_id long, requested_at timestamp, crop string, ph double, nitrogen_ppm double, "
       "phosphorus_ppm double, potassium_ppm double, organic_pct double, cycle_temp_mean double, "
       "rain_total_mm double, balance_total_mm double, stress_days int, sunshine_mean_h double, "
       "duration_days int, fertilizer_kg_ha double, irrigation_m3_ha double")
    known = spark.createDataFrame([("Maïs",)], "crop string")
    out = {r.scenario_id: r for r in validation.validate_scenarios(sc, known).collect()}
    assert len(out) == 4
    assert out[1].accepted and out[1].reasons == [] and out[1].ph == 6.5 and out[1].duration_days == 120
    assert not out[2].accepted and out[2].reasons == ["duration_days", "ph"]
    assert out[3].reasons == ["crop"] and out[4].reasons == ["crop"]


def test_payload_validation(spark):
    # Payload bodies below are made up for the test, including a truncated one.
    good = ('{"daily":{"time":["2024-08-01","2024-08-32","2024-08-02"],'
            '"temperature_2m_max":[30,31,null],"temperature_2m_min":[20,21,22],"temperature_2m_mean":[25,26,27],'
            '"precipitation_sum":[0,1,2],"precipitation_hours":[0,1,2],"et0_fao_evapotranspiration":[4,4,4],'
            '"sunshine_duration":[36000,3600,7200],"windspeed_10m_max":[10,11,12]}}')
    newer = good.replace("[30,31,null]", "[33,31,34]")
    truncated = good[:80]
    missing = good.replace('"windspeed_10m_max":[10,11,12]', '"other":[1]')
    unequal = good.replace("[0,1,2],\"precipitation_hours\"", "[0,1],\"precipitation_hours\"")
    rows = [(1, 7, TS(2024, 9, 1), "2024-08-01", "2024-08-31", good),
            (1, 7, TS(2024, 9, 1), "2024-08-01", "2024-08-31", good),
            (2, 7, TS(2024, 10, 15), "2024-08-01", "2024-08-31", newer),
            (3, 7, TS(2024, 9, 1), "2024-08-01", "2024-08-31", truncated),
            (4, 7, TS(2024, 9, 1), "2024-08-01", "2024-08-31", missing),
            (5, 7, TS(2024, 9, 1), "2024-08-01", "2024-08-31", unequal)]
    days, bad = pl.ingest(spark.createDataFrame(rows, WEATHER_PAYLOADS))
    reasons = {r.payload_id: r.reason for r in bad.collect()}
    assert reasons == {3: "unparsable_json", 4: "missing_array", 5: "unequal_lengths"}
    out = {r.date: r for r in days.collect()}
    assert set(out) == {D(2024, 8, 1), D(2024, 8, 2)}
    assert out[D(2024, 8, 1)].payload_id == 2 and out[D(2024, 8, 1)].temp_max == 33.0
    assert out[D(2024, 8, 1)].sunshine_h == 10.0 and out[D(2024, 8, 1)].season == "Petite Saison Sèche"


def test_merge_newest_wins_and_is_idempotent(spark):
    from sillon.operators.cleaning import merged_weather
    hist = _weather(spark, [(1, D(2024, 1, 1), 30.0, 20.0, 25.0, 1.0, 3.0, TS(2024, 1, 2)),
                            (1, D(2024, 1, 2), 30.0, 20.0, 25.0, 1.0, 3.0, TS(2024, 5, 1))])
    upd = spark.createDataFrame([(1, D(2024, 1, 1), 35.0, 20.0, 25.0, 1.0, 1.0, 3.0, 7.0, 10.0, TS(2024, 2, 1), 9),
                                 (1, D(2024, 1, 2), 35.0, 20.0, 25.0, 1.0, 1.0, 3.0, 7.0, 10.0, TS(2024, 2, 1), 9),
                                 (1, D(2024, 1, 3), 35.0, 20.0, 25.0, 1.0, 1.0, 3.0, 7.0, 10.0, TS(2024, 2, 1), 9)],
                                ", ".join(f"{c} {t}" for c, t in zip(pl.DAY_COLUMNS, [
                                    "long", "date"] + ["double"] * 8 + ["timestamp", "long"])))
    once = merged_weather(hist, upd)
    got = {r.date: r.origin for r in once.collect()}
    assert got == {D(2024, 1, 1): "payload", D(2024, 1, 2): "daily", D(2024, 1, 3): "payload"}
    again = merged_weather(once.withColumnRenamed("updated_at", "loaded_at").drop("origin"), upd)
    assert {r.date for r in again.collect()} == set(got)


def test_box_stats_keep_the_group_without_a_name(spark):
    from sillon.operators.profiling import box_stats

    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0)], "crop string, y double")
    assert {r.crop: (r.n, r.whisker_low, r.whisker_high) for r in box_stats(df, "y", "crop").collect()} == {
        None: (2, 1.0, 3.0), "a": (1, 2.0, 2.0)}


def test_first_crossings_match_a_walk_over_the_days(spark):
    """Made-up amounts with missing days and gaps; windows of one day to far more than the highest block."""
    from sillon.operators.first_crossing import first_crossings

    rng, start = np.random.default_rng(12), D(2020, 1, 1)
    limits, days = {"a": -20.0, "b": -3.0}, {}
    for station in (1, 2):
        for kind in limits:
            for n in range(900):
                if rng.random() > 0.1:
                    value = round(float(rng.normal(0.02, 1.0)), 2) if rng.random() > 0.1 else None
                    days[station, kind, start + dt.timedelta(days=n)] = value
    windows = {(int(rng.integers(1, 4)), start + dt.timedelta(days=int(a)), start + dt.timedelta(days=int(a + length)))
               for a, length in zip(rng.integers(-50, 950, 150), rng.integers(0, 800, 150))}
    want = {}
    for station, lo, hi in windows:
        for kind, limit in limits.items():
            cents, onset, below = 0, None, False
            for n in range((hi - lo).days + 1):
                cents += round(100 * (days.get((station, kind, lo + dt.timedelta(days=n))) or 0))
                # Half up away from zero, to tenths.
                tenths = (abs(cents) + 5) // 10 * (1 if cents > 0 else -1)
                below = tenths < 10 * limit
                onset = onset or (below and (lo + dt.timedelta(days=n), tenths / 10)) or None
            if onset:
                want[station, lo, hi, kind] = (*onset, below)
    amounts = spark.createDataFrame([(s, k, limits[k], d, v) for (s, k, d), v in days.items()],
                                    "station_id long, kind string, limit double, date date, amount double")
    got = first_crossings(spark.createDataFrame(sorted(windows), "station_id long, sow_date date, harvest_date date"), amounts)
    assert len(want) > 50 and {tuple(r[:4]): tuple(r[4:]) for r in got.collect()} == want
