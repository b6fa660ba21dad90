"""Declared schemas of the raw farm tables.

Raw files are bound to these schemas by column name, never by position, so a
producer that reorders columns cannot shift values into the wrong field.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS, _DATE = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STATIONS = _schema(
    ("station_id", _L), ("station_code", _S), ("name", _S), ("latitude", _D), ("longitude", _D),
    ("elevation_m", _D), ("timezone", _S), ("installed_on", _DATE),
)

PLOTS = _schema(
    ("plot_id", _S), ("station_id", _L), ("area_ha", _D), ("crop", _S), ("soil_type", _S),
    ("ph", _D), ("nitrogen_ppm", _D), ("phosphorus_ppm", _D), ("potassium_ppm", _D),
    ("organic_pct", _D), ("water_retention", _D), ("analysis_year", _I), ("created_at", _TS),
)

WEATHER_MEASURES = (
    "temp_max", "temp_min", "temp_mean", "rain_mm", "rain_hours", "et_mm", "sunshine_h", "wind_max_kmh",
)

WEATHER_DAILY = _schema(
    ("station_id", _L), ("date", _DATE), *[(m, _D) for m in WEATHER_MEASURES], ("loaded_at", _TS),
)

WEATHER_PAYLOADS = _schema(
    ("payload_id", _L), ("station_id", _L), ("fetched_at", _TS), ("start_date", _S),
    ("end_date", _S), ("body", _S),
)

CROP_CYCLES = _schema(
    ("plot_id", _S), ("crop", _S), ("year", _I), ("season", _S), ("sow_date", _S),
    ("harvest_date", _S), ("yield_t_ha", _D), ("fertilizer_kg_ha", _D), ("irrigation_m3_ha", _D),
    ("pesticide_l_ha", _D), ("recorded_at", _TS),
)

MARKET_QUOTES = _schema(
    ("market_id", _L), ("week_end", _DATE), ("crop", _S), ("price_per_kg", _D),
    ("demand_index", _D), ("reported_at", _TS),
)

SCENARIOS = _schema(
    ("scenario_id", _L), ("requested_at", _TS), ("crop", _S), ("ph", _D), ("nitrogen_ppm", _D),
    ("phosphorus_ppm", _D), ("potassium_ppm", _D), ("organic_pct", _D), ("cycle_temp_mean", _D),
    ("rain_total_mm", _D), ("balance_total_mm", _D), ("stress_days", _I), ("sunshine_mean_h", _D),
    ("duration_days", _I), ("fertilizer_kg_ha", _D), ("irrigation_m3_ha", _D),
)

RAW_TABLES: dict[str, T.StructType] = {
    "stations": STATIONS,
    "plots": PLOTS,
    "weather_daily": WEATHER_DAILY,
    "weather_payloads": WEATHER_PAYLOADS,
    "crop_cycles": CROP_CYCLES,
    "market_quotes": MARKET_QUOTES,
    "scenarios": SCENARIOS,
}
