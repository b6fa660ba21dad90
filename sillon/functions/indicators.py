"""Agronomic, climate and financial formulas as Column expressions.

The same expressions serve cycle enrichment (which rounds them) and what-if
scoring (which feeds the unrounded values to the model), so the two can never
drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sillon.config import AGRONOMY, Agronomy, BAND_LABELS
from sillon.functions.numeric import capped_ratio, half_up


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def heat_stress(tmax: Column | str, tmin: Column | str, cfg: Agronomy = AGRONOMY) -> Column:
    """1 when tmax > 35 or tmin < 15; a NULL comparison counts as false."""
    hot = F.coalesce(_c(tmax) > F.lit(cfg.heat_tmax_c), F.lit(False))
    cold = F.coalesce(_c(tmin) < F.lit(cfg.heat_tmin_c), F.lit(False))
    return F.when(hot | cold, F.lit(1)).otherwise(F.lit(0)).cast("int")


def water_balance(rain: Column | str, et: Column | str) -> Column:
    """Rain minus reference evapotranspiration, NULL if either is NULL."""
    return _c(rain) - _c(et)


def fertility_index(ph, n, p, k, om, cfg: Agronomy = AGRONOMY) -> Column:
    """Weighted soil fertility: pH and organic matter uncapped, N, P and K saturating at 1.

    A missing N, P or K earns its full share; a missing pH or organic matter
    makes the index NULL.
    """
    return (
        F.lit(cfg.fert_w_ph) * _c(ph) / F.lit(cfg.fert_ph_ref)
        + F.lit(cfg.fert_w_n) * capped_ratio(_c(n), cfg.fert_n_ref)
        + F.lit(cfg.fert_w_p) * capped_ratio(_c(p), cfg.fert_p_ref)
        + F.lit(cfg.fert_w_k) * capped_ratio(_c(k), cfg.fert_k_ref)
        + F.lit(cfg.fert_w_om) * _c(om) / F.lit(cfg.fert_om_ref)
    )


def climate_risk(stress_days, duration_days, balance, cfg: Agronomy = AGRONOMY) -> Column:
    """Half the share of stress days plus half of min(|balance| / 300, 1).

    A missing balance counts as the full water risk; a missing stress count or
    duration, or a zero duration, gives NULL.
    """
    stress_share = F.try_divide(F.lit(0.5) * _c(stress_days).cast("double"),
                                _c(duration_days).cast("double"))
    water = capped_ratio(F.abs(_c(balance)), cfg.risk_balance_ref_mm)
    return stress_share + F.lit(0.5) * water


def water_efficiency(yield_t_ha, rain_total_mm) -> Column:
    """Tonnes per hectare per 100 mm of rain; NULL unless rain is positive."""
    return F.when(_c(rain_total_mm) > 0, _c(yield_t_ha) / (_c(rain_total_mm) / F.lit(100.0)))


def fertilizer_efficiency(yield_t_ha, fertilizer_kg_ha) -> Column:
    """Tonnes per hectare per 100 kg of fertiliser; NULL for zero or missing fertiliser."""
    return F.try_divide(_c(yield_t_ha), _c(fertilizer_kg_ha) / F.lit(100.0))


def gross_revenue(yield_t_ha, price_per_kg) -> Column:
    """FCFA per hectare: yield in kg times the mean price per kg."""
    return _c(yield_t_ha) * F.lit(1000.0) * _c(price_per_kg)


def input_cost(fertilizer_kg_ha, irrigation_m3_ha, pesticide_l_ha, cfg: Agronomy = AGRONOMY) -> Column:
    """FCFA per hectare spent on fertiliser, irrigation water and pesticide."""
    return (
        F.lit(cfg.cost_fertilizer_kg) * _c(fertilizer_kg_ha)
        + F.lit(cfg.cost_irrigation_m3) * _c(irrigation_m3_ha)
        + F.lit(cfg.cost_pesticide_l) * _c(pesticide_l_ha)
    )


def deficit_flag(balance_total_mm, cfg: Agronomy = AGRONOMY) -> Column:
    """1 when the cycle's water balance is strictly below -100 mm; NULL gives 0."""
    return F.when(_c(balance_total_mm) < F.lit(cfg.deficit_threshold_mm), 1).otherwise(0).cast("int")


def heat_flag(stress_days, cfg: Agronomy = AGRONOMY) -> Column:
    """1 when the cycle saw strictly more than 10 heat-stress days; NULL gives 0."""
    return F.when(_c(stress_days) > F.lit(cfg.heat_days_threshold), 1).otherwise(0).cast("int")


def performance_band(yield_col, cfg: Agronomy = AGRONOMY) -> Column:
    """Low below 5 t/ha, medium below 20, high otherwise."""
    y = _c(yield_col)
    low, mid, high = BAND_LABELS
    return (F.when(y < F.lit(cfg.band_low_below), low)
            .when(y < F.lit(cfg.band_mid_below), mid)
            .when(y.isNotNull(), high))


def period_label(year, season) -> Column:
    """'<year> — <season>', or the bare year when the season is missing."""
    return F.concat_ws(" — ", _c(year).cast("string"), _c(season))


def cycle_indicator_columns(cfg: Agronomy = AGRONOMY) -> dict[str, Column]:
    """Rounded indicators of an enriched cycle, in output order.

    Reads the cycle's own inputs, its plot's soil, its (already rounded)
    weather summary and the year's mean crop price.
    """
    revenue = half_up(gross_revenue("yield_t_ha", "mean_price"), 0)
    cost = half_up(input_cost("fertilizer_kg_ha", "irrigation_m3_ha", "pesticide_l_ha", cfg), 0)
    return {
        "production_t": half_up(F.col("yield_t_ha") * F.col("area_ha"), 2),
        "fertility_index": half_up(fertility_index(
            "ph", "nitrogen_ppm", "phosphorus_ppm", "potassium_ppm", "organic_pct", cfg), 4),
        "climate_risk": half_up(climate_risk("stress_days", "duration_days", "balance_total_mm", cfg), 4),
        "water_efficiency": half_up(water_efficiency("yield_t_ha", "rain_total_mm"), 4),
        "fertilizer_efficiency": half_up(fertilizer_efficiency("yield_t_ha", "fertilizer_kg_ha"), 4),
        "revenue_per_ha": revenue,
        "cost_per_ha": cost,
        "margin_per_ha": revenue - cost,
        "deficit_alert": deficit_flag("balance_total_mm", cfg),
        "heat_alert": heat_flag("stress_days", cfg),
    }
