"""Reference SQL (DuckDB dialect) stating what the relational queries return.

Each constant is a standalone query over the raw tables registered as views
under their own names. The test suite runs them in DuckDB and compares the
results with the Spark jobs. Rounding goes through the decimal text of a
double (``R(x, d)`` below, expanded inline) so that it rounds half up exactly
as Spark does; division by zero is guarded with ``NULLIF``.
"""

from __future__ import annotations


def _r(expr: str, digits: int) -> str:
    """Half-up rounding of a double on its shortest decimal form."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {digits}) AS DOUBLE)"


def _dsum(expr: str) -> str:
    """Order-independent sum of a double column, as a decimal, back to double."""
    return f"CAST(sum(CAST(({expr}) AS DECIMAL(28,10))) AS DOUBLE)"


def _dmean(expr: str) -> str:
    return f"({_dsum(expr)} / NULLIF(count({expr}), 0))"


def _iso_date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


CTE_LATEST_CYCLES = f"""
lc_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY plot_id, year, season
    ORDER BY recorded_at DESC NULLS LAST, yield_t_ha DESC NULLS LAST, fertilizer_kg_ha DESC NULLS LAST,
             irrigation_m3_ha DESC NULLS LAST, pesticide_l_ha DESC NULLS LAST, crop DESC NULLS LAST,
             sow_date DESC NULLS LAST, harvest_date DESC NULLS LAST) AS rn
  FROM crop_cycles),
lc_typed AS (
  SELECT plot_id, crop, year, season, {_iso_date('sow_date')} AS sow_date,
         {_iso_date('harvest_date')} AS harvest_date,
         yield_t_ha, fertilizer_kg_ha, irrigation_m3_ha, pesticide_l_ha, recorded_at
  FROM lc_ranked WHERE rn = 1),
latest_cycles AS (
  SELECT plot_id, crop, year, season, sow_date, harvest_date,
         CAST(harvest_date - sow_date AS INTEGER) AS duration_days,
         yield_t_ha, fertilizer_kg_ha, irrigation_m3_ha, pesticide_l_ha, recorded_at
  FROM lc_typed)"""

CTE_LATEST_PLOTS = """
lp_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY plot_id ORDER BY created_at DESC) AS rn FROM plots),
latest_plots AS (SELECT * EXCLUDE (rn) FROM lp_ranked WHERE rn = 1)"""

CTE_LATEST_QUOTES = """
lq_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY market_id, crop, week_end
    ORDER BY reported_at DESC, price_per_kg DESC NULLS LAST, demand_index DESC NULLS LAST) AS rn
  FROM market_quotes),
latest_quotes AS (SELECT * EXCLUDE (rn) FROM lq_ranked WHERE rn = 1)"""

CTE_DEDUP_WEATHER = """
wd_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY loaded_at DESC) AS rn
  FROM weather_daily),
dedup_weather AS (
  SELECT station_id, date, temp_max, temp_min, temp_mean, rain_mm, rain_hours, et_mm,
         sunshine_h, wind_max_kmh, loaded_at
  FROM wd_ranked WHERE rn = 1)"""

CTE_CLAMPED = """
clamped AS (
  SELECT station_id, date,
         CASE WHEN temp_max > 50 THEN 50.0 ELSE temp_max END AS temp_max,
         CASE WHEN temp_min < 0 THEN 0.0 ELSE temp_min END AS temp_min,
         temp_mean,
         CASE WHEN rain_mm < 0 THEN 0.0 ELSE rain_mm END AS rain_mm,
         rain_hours, et_mm, sunshine_h, wind_max_kmh,
         CASE WHEN temp_max > 35 OR temp_min < 15 THEN 1 ELSE 0 END AS heat_stress,
         rain_mm - et_mm AS balance_mm,
         loaded_at
  FROM dedup_weather)"""

CTE_CLEAN_WEATHER = """
medians AS (
  SELECT quantile_disc(temp_max, 0.5) AS m_tmax, quantile_disc(temp_min, 0.5) AS m_tmin,
         quantile_disc(temp_mean, 0.5) AS m_tmean, quantile_disc(rain_mm, 0.5) AS m_rain,
         quantile_disc(et_mm, 0.5) AS m_et
  FROM clamped),
clean_weather AS (
  SELECT station_id, date, coalesce(temp_max, m_tmax) AS temp_max, coalesce(temp_min, m_tmin) AS temp_min,
         coalesce(temp_mean, m_tmean) AS temp_mean, coalesce(rain_mm, m_rain) AS rain_mm, rain_hours,
         coalesce(et_mm, m_et) AS et_mm, sunshine_h, wind_max_kmh, heat_stress, balance_mm, loaded_at
  FROM clamped, medians)"""

CTE_CYCLE_SUMMARY = f"""
cyc AS (
  SELECT row_number() OVER () AS cid, c.*, p.station_id, p.area_ha, p.crop AS plot_crop, p.soil_type,
         p.ph, p.nitrogen_ppm, p.phosphorus_ppm, p.potassium_ppm, p.organic_pct, p.water_retention,
         p.analysis_year
  FROM latest_cycles c LEFT JOIN latest_plots p ON c.plot_id = p.plot_id),
summary AS (
  SELECT cyc.cid,
         {_r(_dmean('w.temp_mean'), 2)} AS cycle_temp_mean,
         {_r('max(w.temp_max)', 2)} AS cycle_temp_max,
         CAST(sum(w.heat_stress) AS BIGINT) AS stress_days,
         {_r(_dsum('w.rain_mm'), 1)} AS rain_total_mm,
         {_r(_dmean('w.rain_mm'), 2)} AS rain_mean_mm,
         {_r(_dsum('w.balance_mm'), 1)} AS balance_total_mm,
         {_r(_dsum('w.et_mm'), 1)} AS et_total_mm,
         {_r(_dmean('w.sunshine_h'), 2)} AS sunshine_mean_h
  FROM cyc JOIN clean_weather w
    ON w.station_id = cyc.station_id AND w.date BETWEEN cyc.sow_date AND cyc.harvest_date
  GROUP BY cyc.cid),
cyc_weather AS (
  SELECT cyc.*, s.* EXCLUDE (cid) FROM cyc LEFT JOIN summary s ON s.cid = cyc.cid)"""

CTE_CROP_PRICE = """
crop_price AS (
  SELECT crop, CAST(year(week_end) AS INTEGER) AS year,
         CAST(round(avg(price_per_kg)) AS DOUBLE) AS mean_price, count(price_per_kg) AS n_quotes
  FROM latest_quotes WHERE price_per_kg > 0 GROUP BY crop, year(week_end))"""

_FERTILITY = ("0.25::DOUBLE * ph / 7.0::DOUBLE"
              " + 0.30::DOUBLE * least(coalesce(nitrogen_ppm / 50.0::DOUBLE, 1.0), 1.0)"
              " + 0.20::DOUBLE * least(coalesce(phosphorus_ppm / 40.0::DOUBLE, 1.0), 1.0)"
              " + 0.15::DOUBLE * least(coalesce(potassium_ppm / 180.0::DOUBLE, 1.0), 1.0)"
              " + 0.10::DOUBLE * organic_pct / 4.5::DOUBLE")
_RISK = ("0.5::DOUBLE * CAST(stress_days AS DOUBLE) / NULLIF(CAST(duration_days AS DOUBLE), 0.0)"
         " + 0.5::DOUBLE * least(coalesce(abs(balance_total_mm) / 300.0::DOUBLE, 1.0), 1.0)")

CTE_ENRICHED = f"""
priced AS (
  SELECT cw.*, cp.mean_price FROM cyc_weather cw
  LEFT JOIN crop_price cp ON cp.crop = cw.crop AND cp.year = cw.year),
enriched AS (
  SELECT plot_id, crop, year, season, sow_date, harvest_date, duration_days, yield_t_ha,
         fertilizer_kg_ha, irrigation_m3_ha, pesticide_l_ha, recorded_at, station_id, area_ha,
         plot_crop, soil_type, ph, nitrogen_ppm, phosphorus_ppm, potassium_ppm, organic_pct,
         water_retention, analysis_year, cycle_temp_mean, cycle_temp_max, stress_days, rain_total_mm,
         rain_mean_mm, balance_total_mm, et_total_mm, sunshine_mean_h, mean_price,
         {_r('yield_t_ha * area_ha', 2)} AS production_t,
         {_r(_FERTILITY, 4)} AS fertility_index,
         {_r(_RISK, 4)} AS climate_risk,
         {_r('CASE WHEN rain_total_mm > 0 THEN yield_t_ha / (rain_total_mm / 100.0::DOUBLE) END', 4)}
           AS water_efficiency,
         {_r('yield_t_ha / NULLIF(fertilizer_kg_ha / 100.0::DOUBLE, 0.0)', 4)} AS fertilizer_efficiency,
         {_r('yield_t_ha * 1000.0::DOUBLE * mean_price', 0)} AS revenue_per_ha,
         {_r('350.0::DOUBLE * fertilizer_kg_ha + 50.0::DOUBLE * irrigation_m3_ha + 2500.0::DOUBLE * pesticide_l_ha', 0)}
           AS cost_per_ha,
         CAST(CASE WHEN balance_total_mm < -100 THEN 1 ELSE 0 END AS INTEGER) AS deficit_alert,
         CAST(CASE WHEN stress_days > 10 THEN 1 ELSE 0 END AS INTEGER) AS heat_alert
  FROM priced),
enriched_full AS (
  SELECT * EXCLUDE (deficit_alert, heat_alert), revenue_per_ha - cost_per_ha AS margin_per_ha,
         deficit_alert, heat_alert
  FROM enriched)"""

_ENRICH_CTES = ",".join([CTE_LATEST_CYCLES, CTE_LATEST_PLOTS, CTE_LATEST_QUOTES, CTE_DEDUP_WEATHER,
                         CTE_CLAMPED, CTE_CLEAN_WEATHER, CTE_CYCLE_SUMMARY, CTE_CROP_PRICE,
                         CTE_ENRICHED])

LATEST_PLOTS_SQL = f"WITH {CTE_LATEST_PLOTS} SELECT * FROM latest_plots"

LATEST_CYCLES_SQL = f"WITH {CTE_LATEST_CYCLES} SELECT * FROM latest_cycles"

LATEST_MARKET_QUOTES_SQL = f"WITH {CTE_LATEST_QUOTES} SELECT * FROM latest_quotes"

DEDUP_WEATHER_SQL = f"WITH {CTE_DEDUP_WEATHER} SELECT * FROM dedup_weather"

CLAMP_WEATHER_OUTLIERS_SQL = (
    f"WITH {CTE_DEDUP_WEATHER},{CTE_CLAMPED} SELECT * EXCLUDE (heat_stress, balance_mm) FROM clamped")

CLEAN_WEATHER_SQL = f"WITH {CTE_DEDUP_WEATHER},{CTE_CLAMPED},{CTE_CLEAN_WEATHER} SELECT * FROM clean_weather"

DAILY_WEATHER_INDICATORS_SQL = f"""WITH {CTE_DEDUP_WEATHER}
SELECT station_id, date,
       CAST(CASE WHEN temp_max > 35 OR temp_min < 15 THEN 1 ELSE 0 END AS INTEGER) AS heat_stress,
       rain_mm - et_mm AS balance_mm,
       CAST(month(date) AS INTEGER) AS month,
       CAST(weekofyear(date) AS INTEGER) AS iso_week,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'Harmattan'
            WHEN month(date) IN (3, 4) THEN 'Grande Saison Sèche'
            WHEN month(date) IN (5, 6, 7) THEN 'Grande Saison Pluies'
            WHEN month(date) = 8 THEN 'Petite Saison Sèche'
            ELSE 'Petite Saison Pluies' END AS season
FROM dedup_weather"""

YEARLY_CROP_PRICE_SQL = f"WITH {CTE_LATEST_QUOTES},{CTE_CROP_PRICE} SELECT * FROM crop_price"

ENRICH_CYCLES_SQL = f"WITH {_ENRICH_CTES} SELECT * FROM enriched_full"

CYCLE_WEATHER_SUMMARY_SQL = f"""WITH {_ENRICH_CTES}
SELECT plot_id, year, season, cycle_temp_mean, cycle_temp_max, stress_days, rain_total_mm,
       rain_mean_mm, balance_total_mm, et_total_mm, sunshine_mean_h
FROM enriched_full"""

CYCLE_INDICATORS_SQL = f"""WITH {_ENRICH_CTES}
SELECT plot_id, year, season, production_t, fertility_index, climate_risk, water_efficiency,
       fertilizer_efficiency, revenue_per_ha, cost_per_ha, margin_per_ha, deficit_alert, heat_alert
FROM enriched_full"""

WEEKLY_WEATHER_SQL = f"""WITH {CTE_DEDUP_WEATHER},{CTE_CLAMPED},{CTE_CLEAN_WEATHER}
SELECT station_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
       {_r(_dmean('temp_mean'), 2)} AS temp_mean,
       {_r('max(temp_max)', 2)} AS temp_max,
       {_r('min(temp_min)', 2)} AS temp_min,
       {_r(_dsum('rain_mm'), 2)} AS rain_total_mm,
       CAST(sum(heat_stress) AS BIGINT) AS stress_days,
       {_r(_dsum('balance_mm'), 2)} AS balance_mm
FROM clean_weather GROUP BY station_id, date_trunc('week', date)"""

_ENRICHED_SQL_PREFIX = f"WITH {_ENRICH_CTES}"

AGRONOMIC_SCORES_SQL = f"""WITH {_ENRICH_CTES},
scores AS (
  SELECT cyc.cid, {_dmean('w.rain_mm')} AS rain_mean,
         {_dmean('CAST(w.heat_stress AS DOUBLE)')} AS stress_mean
  FROM cyc JOIN clean_weather w
    ON w.station_id = cyc.station_id AND w.date BETWEEN cyc.sow_date AND cyc.harvest_date
  WHERE cyc.station_id IS NOT NULL
  GROUP BY cyc.cid),
parts AS (
  SELECT c.plot_id, c.year, c.season, c.yield_t_ha, c.area_ha,
         CASE WHEN s.rain_mean / 5.0 < 0.5 THEN 0.5 WHEN s.rain_mean / 5.0 > 1.3 THEN 1.3
              ELSE s.rain_mean / 5.0 END AS rain_s,
         1.0::DOUBLE - 0.4::DOUBLE * s.stress_mean AS stress_s,
         (c.ph / 7.0::DOUBLE) * (c.organic_pct / 3.0::DOUBLE) AS soil_s
  FROM cyc c JOIN scores s ON s.cid = c.cid
  WHERE c.plot_id IN (SELECT plot_id FROM latest_plots))
SELECT plot_id, year, season, {_r('rain_s', 3)} AS rain_score, {_r('stress_s', 3)} AS stress_score,
       {_r('soil_s', 3)} AS soil_score,
       CASE WHEN rain_s * stress_s * soil_s < 0.5 THEN 0.5 WHEN rain_s * stress_s * soil_s > 1.4 THEN 1.4
            ELSE rain_s * stress_s * soil_s END AS yield_factor,
       {_r('yield_t_ha * area_ha', 2)} AS production_t
FROM parts"""

WEATHER_KPIS_SQL = f"""WITH {CTE_DEDUP_WEATHER},{CTE_CLAMPED},{CTE_CLEAN_WEATHER}
SELECT {_dmean('temp_mean')} AS temp_mean, {_dsum('rain_mm')} AS rain_total_mm,
       CAST(sum(heat_stress) AS BIGINT) AS stress_days, {_dmean('balance_mm')} AS balance_mean_mm,
       count(*) AS n_days
FROM clean_weather"""

CYCLE_CALENDAR_SQL = """
SELECT p.plot_id, CAST(y.year AS INTEGER) AS year, s.season,
       make_date(CAST(y.year AS BIGINT), s.m0, s.d0) AS window_start,
       make_date(CAST(y.year AS BIGINT), s.m1, s.d1) AS window_end,
       CAST(make_date(CAST(y.year AS BIGINT), s.m1, s.d1) - make_date(CAST(y.year AS BIGINT), s.m0, s.d0) + 1
            AS INTEGER) AS window_days
FROM (SELECT DISTINCT plot_id FROM plots) p
CROSS JOIN range(2019, 2026) y(year)
CROSS JOIN (VALUES ('Grande Saison Pluies', 5, 1, 8, 15), ('Petite Saison Pluies', 9, 1, 11, 30))
           s(season, m0, d0, m1, d1)"""

FLAGGED_CYCLES_SQL = f"""{_ENRICHED_SQL_PREFIX}
SELECT plot_id, crop, year, season, yield_t_ha, balance_total_mm, stress_days, rain_total_mm,
       deficit_alert, heat_alert
FROM enriched_full WHERE deficit_alert = 1 OR heat_alert = 1"""

CTE_PLOT_PERFORMANCE = """
plot_performance AS (
  SELECT plot_id, crop, year, avg(yield_t_ha) AS yield_mean, avg(margin_per_ha) AS margin_mean,
         avg(fertility_index) AS fertility_mean, CAST(sum(deficit_alert) AS BIGINT) AS deficit_alerts,
         CAST(sum(heat_alert) AS BIGINT) AS heat_alerts, count(*) AS n_cycles
  FROM enriched_full GROUP BY plot_id, crop, year)"""

PLOT_PERFORMANCE_SQL = f"{_ENRICHED_SQL_PREFIX},{CTE_PLOT_PERFORMANCE} SELECT * FROM plot_performance"

FARM_KPIS_SQL = f"""{_ENRICHED_SQL_PREFIX},{CTE_PLOT_PERFORMANCE}
SELECT {_r('avg(yield_mean)', 3)} AS yield_mean, {_r('avg(margin_mean)', 0)} AS margin_mean,
       count(DISTINCT plot_id) AS n_plots, CAST(sum(deficit_alerts + heat_alerts) AS BIGINT) AS total_alerts
FROM plot_performance"""

OVERVIEW_KPIS_SQL = f"""{_ENRICHED_SQL_PREFIX}
SELECT avg(yield_t_ha) AS yield_mean, avg(margin_per_ha) / 1000.0 AS margin_mean_k,
       CAST(sum(deficit_alert) AS BIGINT) AS deficit_alerts, CAST(sum(heat_alert) AS BIGINT) AS heat_alerts,
       {_dsum('production_t')} AS production_total_t
FROM enriched_full"""

YIELD_BY_CROP_SQL = f"""{_ENRICHED_SQL_PREFIX}
SELECT crop, avg(yield_t_ha) AS yield_mean FROM enriched_full GROUP BY crop ORDER BY yield_mean, crop"""

YIELD_BY_SEASON_SQL = f"""{_ENRICHED_SQL_PREFIX}
SELECT year, season, concat_ws(' — ', CAST(year AS VARCHAR), season) AS period, avg(yield_t_ha) AS yield_mean
FROM enriched_full GROUP BY year, season"""

FERTILITY_BY_PLOT_SQL = f"""{_ENRICHED_SQL_PREFIX}
SELECT plot_id, avg(fertility_index) AS fertility_mean FROM enriched_full GROUP BY plot_id"""

CROP_ECONOMICS_SQL = f"""{_ENRICHED_SQL_PREFIX}
SELECT crop, avg(margin_per_ha) / 1000.0 AS margin_k, avg(revenue_per_ha) / 1000.0 AS revenue_k,
       avg(cost_per_ha) / 1000.0 AS cost_k
FROM enriched_full GROUP BY crop"""

PROFITABILITY_SQL = f"""{_ENRICHED_SQL_PREFIX}
SELECT crop, year, season, {_r('avg(yield_t_ha)', 0)} AS yield_mean, {_r(_dsum('production_t'), 0)} AS production_t,
       {_r('avg(revenue_per_ha)', 0)} AS revenue_mean, {_r('avg(cost_per_ha)', 0)} AS cost_mean,
       {_r('avg(margin_per_ha)', 0)} AS margin_mean
FROM enriched_full GROUP BY crop, year, season"""

MARGIN_BY_SEASON_SQL = f"""{_ENRICHED_SQL_PREFIX}
SELECT season, year, avg(margin_per_ha) AS margin_mean FROM enriched_full GROUP BY season, year"""

ALERTS_BY_PLOT_SQL = f"""{_ENRICHED_SQL_PREFIX}
SELECT plot_id, CAST(sum(deficit_alert) AS BIGINT) AS deficit_alerts, CAST(sum(heat_alert) AS BIGINT) AS heat_alerts
FROM enriched_full GROUP BY plot_id"""

ALERT_BREAKDOWN_SQL = f"""{_ENRICHED_SQL_PREFIX},
counts AS (
  SELECT count(*) FILTER (WHERE deficit_alert = 1) AS deficit, count(*) FILTER (WHERE heat_alert = 1) AS heat,
         count(*) FILTER (WHERE deficit_alert = 1 AND heat_alert = 1) AS both_,
         count(*) FILTER (WHERE deficit_alert = 0 AND heat_alert = 0) AS none_, count(*) AS total
  FROM enriched_full)
SELECT category, n_cycles, 100.0 * n_cycles / NULLIF(total, 0) AS share_pct FROM (
  SELECT 'deficit' AS category, deficit AS n_cycles, total FROM counts UNION ALL
  SELECT 'heat', heat, total FROM counts UNION ALL
  SELECT 'both', both_, total FROM counts UNION ALL
  SELECT 'none', none_, total FROM counts)"""

ALERTED_PLOTS_SQL = f"""{_ENRICHED_SQL_PREFIX},
fired AS (
  SELECT plot_id, 'DEFICIT_HYDRIQUE' AS alert_type FROM enriched_full WHERE deficit_alert = 1
  UNION ALL SELECT plot_id, 'STRESS_THERMIQUE' FROM enriched_full WHERE heat_alert = 1),
firsts AS (
  SELECT alert_type, string_agg(plot_id, ', ' ORDER BY plot_id) AS plot_ids FROM (
    SELECT alert_type, plot_id, row_number() OVER (PARTITION BY alert_type ORDER BY plot_id) AS rn
    FROM (SELECT DISTINCT alert_type, plot_id FROM fired)) WHERE rn <= 50 GROUP BY alert_type),
types AS (SELECT * FROM (VALUES ('DEFICIT_HYDRIQUE'), ('STRESS_THERMIQUE')) t(alert_type))
SELECT t.alert_type,
       (SELECT count(*) FROM fired f WHERE f.alert_type = t.alert_type) AS n_cycles,
       (SELECT count(DISTINCT plot_id) FROM fired f WHERE f.alert_type = t.alert_type) AS n_plots,
       coalesce(fi.plot_ids, '') AS plot_ids
FROM types t LEFT JOIN firsts fi ON fi.alert_type = t.alert_type"""

RANK_PLOT_PERFORMANCE_SQL = f"""{_ENRICHED_SQL_PREFIX},{CTE_PLOT_PERFORMANCE},
rounded AS (
  SELECT plot_id, crop, year, {_r('yield_mean', 2)} AS yield_mean, {_r('margin_mean', 2)} AS margin_mean,
         {_r('fertility_mean', 2)} AS fertility_mean, deficit_alerts, heat_alerts FROM plot_performance)
SELECT CAST(row_number() OVER (ORDER BY yield_mean DESC NULLS LAST, plot_id NULLS LAST, crop NULLS LAST,
                               year NULLS LAST) AS INTEGER) AS rank, *
FROM rounded"""

LIST_PLOTS_SQL = f"WITH {CTE_LATEST_PLOTS} SELECT * FROM latest_plots"

QUERY_PRODUCTION_SQL = f"""WITH {CTE_LATEST_CYCLES}
SELECT *, count(*) OVER () AS total FROM latest_cycles
ORDER BY plot_id, year, season NULLS LAST LIMIT 100"""

QUERY_WEATHER_SQL = f"""WITH {CTE_DEDUP_WEATHER},{CTE_CLAMPED},{CTE_CLEAN_WEATHER}
SELECT station_id, date, temp_max, temp_min, temp_mean, rain_mm, et_mm, sunshine_h,
       CAST(heat_stress AS INTEGER) AS heat_stress, balance_mm
FROM clean_weather ORDER BY date DESC, station_id LIMIT 90"""

PRICE_SERIES_SQL = f"""WITH {CTE_LATEST_QUOTES}
SELECT market_id, week_end, price_per_kg FROM latest_quotes
WHERE crop = 'Maïs' AND price_per_kg IS NOT NULL ORDER BY week_end, market_id"""

DISTINCT_CROPS_SQL = f"""WITH {CTE_LATEST_CYCLES}
SELECT crop, count(*) AS n_cycles, count(*) OVER () AS n_crops
FROM latest_cycles WHERE crop IS NOT NULL GROUP BY crop"""

FORECAST_CALENDAR_SQL = f"""WITH {CTE_LATEST_QUOTES},
last AS (SELECT crop, max(week_end) AS last FROM latest_quotes WHERE price_per_kg > 0 GROUP BY crop)
SELECT crop, CAST(h AS INTEGER) AS horizon,
       CAST(last + INTERVAL 1 DAY * ((CASE WHEN isodow(last) = 7 THEN 7 ELSE 7 - isodow(last) END)
                                     + 7 * (h - 1)) AS DATE) AS date
FROM last CROSS JOIN range(1, 27) r(h)"""

DESCRIBE_ENRICHED_SQL_COLUMNS = (
    "duration_days", "yield_t_ha", "fertilizer_kg_ha", "irrigation_m3_ha", "pesticide_l_ha", "station_id",
    "area_ha", "ph", "nitrogen_ppm", "phosphorus_ppm", "potassium_ppm", "organic_pct", "water_retention",
    "analysis_year", "year", "cycle_temp_mean", "cycle_temp_max", "stress_days", "rain_total_mm",
    "rain_mean_mm", "balance_total_mm", "et_total_mm", "sunshine_mean_h", "mean_price", "production_t",
    "fertility_index", "climate_risk", "water_efficiency", "fertilizer_efficiency", "revenue_per_ha",
    "cost_per_ha", "margin_per_ha", "deficit_alert", "heat_alert",
)

DESCRIBE_ENRICHED_SQL = f"""{_ENRICHED_SQL_PREFIX}
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, {_r(f'avg({c})', 3)} AS mean, "
    f"{_r(f'stddev_samp({c})', 3)} AS std, {_r(f'min({c})', 3)} AS min, "
    f"{_r(f'quantile_cont({c}, 0.25)', 3)} AS q25, {_r(f'quantile_cont({c}, 0.5)', 3)} AS q50, "
    f"{_r(f'quantile_cont({c}, 0.75)', 3)} AS q75, {_r(f'max({c})', 3)} AS max FROM enriched_full"
    for c in DESCRIBE_ENRICHED_SQL_COLUMNS)

YIELD_BOX_STATS_SQL = f"""{_ENRICHED_SQL_PREFIX},
q AS (
  SELECT crop, count(yield_t_ha) AS n, quantile_cont(yield_t_ha, 0.25) AS q1,
         quantile_cont(yield_t_ha, 0.5) AS median, quantile_cont(yield_t_ha, 0.75) AS q3
  FROM enriched_full WHERE yield_t_ha IS NOT NULL GROUP BY crop)
SELECT q.crop, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(e.yield_t_ha) FILTER (WHERE e.yield_t_ha >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(e.yield_t_ha) FILTER (WHERE e.yield_t_ha <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE e.yield_t_ha < q.q1 - 1.5 * (q.q3 - q.q1)
                          OR e.yield_t_ha > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN enriched_full e ON e.crop IS NOT DISTINCT FROM q.crop AND e.yield_t_ha IS NOT NULL
GROUP BY q.crop, q.n, q.q1, q.median, q.q3"""

RUN_COUNTS_SQL = f"""{_ENRICHED_SQL_PREFIX}
SELECT 'weather_raw' AS stage, (SELECT count(*) FROM weather_daily) AS n_rows, 11 AS n_columns
UNION ALL SELECT 'weather_clean', (SELECT count(*) FROM clean_weather), 13
UNION ALL SELECT 'cycles_raw', (SELECT count(*) FROM crop_cycles), 11
UNION ALL SELECT 'cycles_latest', (SELECT count(*) FROM latest_cycles), 12
UNION ALL SELECT 'plots_latest', (SELECT count(*) FROM latest_plots), 13
UNION ALL SELECT 'market_latest', (SELECT count(*) FROM latest_quotes), 6
UNION ALL SELECT 'enriched', (SELECT count(*) FROM enriched_full), 42
UNION ALL SELECT 'deficit_alerts', (SELECT count(*) FROM enriched_full WHERE deficit_alert = 1), 42
UNION ALL SELECT 'heat_alerts', (SELECT count(*) FROM enriched_full WHERE heat_alert = 1), 42"""

CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT 'plot_id_repeated' AS kind,
       (SELECT count(*) FROM (SELECT plot_id FROM plots GROUP BY plot_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'weather_key_repeated',
       (SELECT count(*) FROM (SELECT 1 FROM weather_daily GROUP BY station_id, date HAVING count(*) > 1))
UNION ALL SELECT 'cycle_key_repeated',
       (SELECT count(*) FROM (SELECT 1 FROM crop_cycles GROUP BY plot_id, year, season HAVING count(*) > 1))
UNION ALL SELECT 'cycle_unknown_plot',
       (SELECT count(*) FROM crop_cycles c WHERE NOT EXISTS (SELECT 1 FROM plots p WHERE p.plot_id = c.plot_id))
UNION ALL SELECT 'plot_unknown_station',
       (SELECT count(*) FROM plots p WHERE p.station_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = p.station_id))
UNION ALL SELECT 'cycle_bad_date',
       (SELECT count(*) FROM crop_cycles WHERE (sow_date IS NOT NULL AND {_iso_date('sow_date')} IS NULL)
          OR (harvest_date IS NOT NULL AND {_iso_date('harvest_date')} IS NULL))
UNION ALL SELECT 'yield_out_of_precision', (SELECT count(*) FROM crop_cycles WHERE abs(yield_t_ha) >= 100000)"""

VALIDATE_SCENARIOS_SQL = f"""WITH {CTE_LATEST_CYCLES},
s AS (SELECT DISTINCT * FROM scenarios),
known AS (SELECT DISTINCT crop FROM latest_cycles WHERE crop IS NOT NULL),
f AS (
  SELECT s.scenario_id, s.crop,
         coalesce(ph, 6.5) AS ph, coalesce(nitrogen_ppm, 35.0) AS nitrogen_ppm,
         coalesce(phosphorus_ppm, 25.0) AS phosphorus_ppm, coalesce(potassium_ppm, 140.0) AS potassium_ppm,
         coalesce(organic_pct, 3.0) AS organic_pct, coalesce(cycle_temp_mean, 28.0) AS cycle_temp_mean,
         coalesce(rain_total_mm, 280.0) AS rain_total_mm, coalesce(balance_total_mm, 0.0) AS balance_total_mm,
         CAST(coalesce(stress_days, 5) AS INTEGER) AS stress_days,
         coalesce(sunshine_mean_h, 7.0) AS sunshine_mean_h,
         CAST(coalesce(duration_days, 120) AS INTEGER) AS duration_days,
         coalesce(fertilizer_kg_ha, 130.0) AS fertilizer_kg_ha, coalesce(irrigation_m3_ha, 380.0) AS irrigation_m3_ha,
         k.crop IS NULL AS bad_crop
  FROM s LEFT JOIN known k ON k.crop = s.crop),
r AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN ph < 4 OR ph > 9 THEN 'ph' END,
      CASE WHEN nitrogen_ppm < 0 THEN 'nitrogen_ppm' END,
      CASE WHEN phosphorus_ppm < 0 THEN 'phosphorus_ppm' END,
      CASE WHEN potassium_ppm < 0 THEN 'potassium_ppm' END,
      CASE WHEN organic_pct < 0 OR organic_pct > 10 THEN 'organic_pct' END,
      CASE WHEN rain_total_mm < 0 THEN 'rain_total_mm' END,
      CASE WHEN stress_days < 0 THEN 'stress_days' END,
      CASE WHEN sunshine_mean_h < 0 THEN 'sunshine_mean_h' END,
      CASE WHEN duration_days < 30 THEN 'duration_days' END,
      CASE WHEN fertilizer_kg_ha < 0 THEN 'fertilizer_kg_ha' END,
      CASE WHEN irrigation_m3_ha < 0 THEN 'irrigation_m3_ha' END,
      CASE WHEN bad_crop THEN 'crop' END], lambda x: x IS NOT NULL)) AS reasons
  FROM f)
SELECT scenario_id, crop, ph, nitrogen_ppm, phosphorus_ppm, potassium_ppm, organic_pct, cycle_temp_mean,
       rain_total_mm, balance_total_mm, stress_days, sunshine_mean_h, duration_days, fertilizer_kg_ha,
       irrigation_m3_ha, len(reasons) = 0 AS accepted, reasons
FROM r"""

CTE_CORR_INPUT = f"{_ENRICHED_SQL_PREFIX}"

_PAYLOAD_ARRAYS = (
    ("temperature_2m_max", "temp_max"), ("temperature_2m_min", "temp_min"),
    ("temperature_2m_mean", "temp_mean"), ("precipitation_sum", "rain_mm"),
    ("precipitation_hours", "rain_hours"), ("et0_fao_evapotranspiration", "et_mm"),
    ("sunshine_duration", "sunshine_s"), ("windspeed_10m_max", "wind_max_kmh"),
)

CTE_PAYLOAD_DAYS = f"""
p_once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_id ORDER BY fetched_at) AS rn
                 FROM weather_payloads) WHERE rn = 1),
p_json AS (
  SELECT payload_id, station_id, fetched_at, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS b
  FROM p_once),
p_arrays AS (
  SELECT payload_id, station_id, fetched_at,
         json_transform(json_extract(b, '$.daily.time'), '["VARCHAR"]') AS a_time,
         {", ".join(f"json_transform(json_extract(b, '$.daily.{src}'), '[\"DOUBLE\"]') AS a_{dst}"
                    for src, dst in _PAYLOAD_ARRAYS)}
  FROM p_json WHERE b IS NOT NULL),
p_valid AS (
  SELECT * FROM p_arrays
  WHERE a_time IS NOT NULL AND {" AND ".join(f"a_{dst} IS NOT NULL AND len(a_{dst}) = len(a_time)"
                                             for _, dst in _PAYLOAD_ARRAYS)}),
p_days AS (
  SELECT station_id, fetched_at, payload_id, unnest(a_time) AS time,
         {", ".join(f"unnest(a_{dst}) AS {dst}" for _, dst in _PAYLOAD_ARRAYS)}
  FROM p_valid),
p_typed AS (
  SELECT station_id, {_iso_date('time')} AS date, temp_max, temp_min, temp_mean, rain_mm, rain_hours,
         et_mm, sunshine_s / 3600.0 AS sunshine_h, wind_max_kmh, fetched_at, payload_id
  FROM p_days),
payload_days AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM p_typed WHERE date IS NOT NULL) WHERE rn = 1)"""

INGEST_WEATHER_PAYLOADS_SQL = f"""WITH {CTE_PAYLOAD_DAYS}
SELECT *, CAST(CASE WHEN temp_max > 35 OR temp_min < 15 THEN 1 ELSE 0 END AS INTEGER) AS heat_stress,
       rain_mm - et_mm AS balance_mm, CAST(month(date) AS INTEGER) AS month,
       CAST(weekofyear(date) AS INTEGER) AS iso_week,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'Harmattan'
            WHEN month(date) IN (3, 4) THEN 'Grande Saison Sèche'
            WHEN month(date) IN (5, 6, 7) THEN 'Grande Saison Pluies'
            WHEN month(date) = 8 THEN 'Petite Saison Sèche'
            ELSE 'Petite Saison Pluies' END AS season
FROM payload_days"""

MERGE_WEATHER_UPDATES_SQL = f"""WITH {CTE_DEDUP_WEATHER},{CTE_PAYLOAD_DAYS},
both_sides AS (
  SELECT station_id, date, temp_max, temp_min, temp_mean, rain_mm, rain_hours, et_mm, sunshine_h,
         wind_max_kmh, loaded_at AS updated_at, 'daily' AS origin, 0 AS origin_rank FROM dedup_weather
  UNION ALL
  SELECT station_id, date, temp_max, temp_min, temp_mean, rain_mm, rain_hours, et_mm, sunshine_h,
         wind_max_kmh, fetched_at, 'payload', 1 FROM payload_days)
SELECT * EXCLUDE (rn, origin_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY updated_at DESC, origin_rank DESC) AS rn
  FROM both_sides) WHERE rn = 1"""

CTE_MERGED_WEATHER = f"""merged AS ({MERGE_WEATHER_UPDATES_SQL})"""

WEATHER_BACKFILL_PLAN_SQL = f"""WITH {CTE_MERGED_WEATHER},
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM merged),
expected AS (
  SELECT station_id, latitude, longitude,
         CAST(unnest(generate_series(greatest(installed_on, lo), hi, INTERVAL 1 DAY)) AS DATE) AS date
  FROM stations, bounds),
missing AS (
  SELECT e.*, e.date - CAST(row_number() OVER (PARTITION BY e.station_id ORDER BY e.date) AS INTEGER) AS run
  FROM expected e LEFT JOIN merged m ON m.station_id = e.station_id AND m.date = e.date
  WHERE coalesce(m.temp_max, m.temp_min, m.temp_mean, m.rain_mm, m.rain_hours, m.et_mm, m.sunshine_h,
                 m.wind_max_kmh) IS NULL)
SELECT station_id, latitude, longitude, min(date) AS start_date, max(date) AS end_date,
       CAST(count(*) AS INTEGER) AS n_days
FROM missing GROUP BY station_id, latitude, longitude, run"""

HARVEST_SALE_MARGIN_SQL = f"""{_ENRICHED_SQL_PREFIX},
weekly AS (
  SELECT crop, week_end, {_r(_dmean('price_per_kg'), 0)} AS price
  FROM latest_quotes WHERE price_per_kg > 0 GROUP BY crop, week_end),
sold AS (
  SELECT e.*, w.week_end AS price_week, w.price AS harvest_price,
         {_r('e.yield_t_ha * 1000.0::DOUBLE * w.price', 0)} - e.cost_per_ha AS margin_at_harvest
  FROM enriched_full e LEFT JOIN weekly w ON w.crop = e.crop AND w.week_end =
    (SELECT max(x.week_end) FROM weekly x WHERE x.crop = e.crop AND x.week_end <= e.harvest_date)
  WHERE e.harvest_date IS NOT NULL)
SELECT plot_id, year, season, crop, harvest_date, price_week, harvest_price, margin_at_harvest,
       margin_at_harvest - margin_per_ha AS margin_gap
FROM sold"""

ALERT_ONSET_SQL = f"""{_ENRICHED_SQL_PREFIX},
running AS (
  SELECT c.cid, c.plot_id, c.year, c.season, c.harvest_date, w.date,
         {_r("CAST(sum(CAST(w.balance_mm AS DECIMAL(28,10))) OVER so_far AS DOUBLE)", 1)} AS balance,
         CAST(sum(w.heat_stress) OVER so_far AS DOUBLE) AS stress
  FROM cyc c JOIN clean_weather w ON w.station_id = c.station_id AND w.date BETWEEN c.sow_date AND c.harvest_date
  WINDOW so_far AS (PARTITION BY c.cid ORDER BY w.date)),
kinds AS (
  SELECT *, 'DEFICIT_HYDRIQUE' AS alert_type, balance AS total, coalesce(balance < -100, false) AS holds FROM running
  UNION ALL
  SELECT *, 'STRESS_THERMIQUE', stress, coalesce(stress > 10, false) FROM running)
SELECT plot_id, year, season, alert_type, min(date) FILTER (WHERE holds) AS onset_date,
       CAST(any_value(harvest_date) - min(date) FILTER (WHERE holds) AS INTEGER) AS days_to_harvest,
       arg_min(total, date) FILTER (WHERE holds) AS onset_value, arg_max(holds, date) AS active_at_harvest
FROM kinds GROUP BY cid, plot_id, year, season, alert_type HAVING bool_or(holds)"""

PLOT_YIELD_SPREAD_SQL = f"""{_ENRICHED_SQL_PREFIX},
q AS (
  SELECT plot_id, crop, count(yield_t_ha) AS n, quantile_cont(yield_t_ha, 0.25) AS q1,
         quantile_cont(yield_t_ha, 0.5) AS median, quantile_cont(yield_t_ha, 0.75) AS q3
  FROM enriched_full WHERE yield_t_ha IS NOT NULL GROUP BY plot_id, crop),
f AS (SELECT plot_id, avg(fertility_index) AS fertility_mean FROM enriched_full GROUP BY plot_id)
SELECT q.plot_id, q.crop, q.n, q.q1, q.median, q.q3,
       min(e.yield_t_ha) FILTER (WHERE e.yield_t_ha >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(e.yield_t_ha) FILTER (WHERE e.yield_t_ha <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE e.yield_t_ha < q.q1 - 1.5 * (q.q3 - q.q1)
                          OR e.yield_t_ha > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers,
       any_value(f.fertility_mean) AS fertility_mean
FROM q JOIN enriched_full e ON e.plot_id = q.plot_id AND e.crop IS NOT DISTINCT FROM q.crop
  AND e.yield_t_ha IS NOT NULL JOIN f ON f.plot_id = q.plot_id
GROUP BY q.plot_id, q.crop, q.n, q.q1, q.median, q.q3"""
