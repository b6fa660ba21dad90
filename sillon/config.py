"""Thresholds, weights, unit costs and labels used across the pipeline.

Every number that decides a result lives here, so a team can change a
threshold in one place and both enrichment and scenario scoring follow.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Agronomy:
    # Daily heat stress: a day is stressful when tmax > 35 °C or tmin < 15 °C.
    heat_tmax_c: float = 35.0
    heat_tmin_c: float = 15.0
    # One-sided caps for impossible sensor values.
    cap_temp_max_c: float = 50.0
    floor_temp_min_c: float = 0.0
    floor_rain_mm: float = 0.0
    # Cycle alerts: water deficit below -100 mm, more than 10 heat-stress days.
    deficit_threshold_mm: float = -100.0
    heat_days_threshold: int = 10
    # Soil fertility index weights and saturation points (pH, N, P, K, organic matter).
    fert_w_ph: float = 0.25
    fert_w_n: float = 0.30
    fert_w_p: float = 0.20
    fert_w_k: float = 0.15
    fert_w_om: float = 0.10
    fert_ph_ref: float = 7.0
    fert_n_ref: float = 50.0
    fert_p_ref: float = 40.0
    fert_k_ref: float = 180.0
    fert_om_ref: float = 4.5
    # Climate risk: half from the share of stress days, half from |balance| / 300 mm.
    risk_balance_ref_mm: float = 300.0
    # Input unit costs in FCFA: per kg of fertiliser, per m3 of water, per litre of pesticide.
    cost_fertilizer_kg: float = 350.0
    cost_irrigation_m3: float = 50.0
    cost_pesticide_l: float = 2500.0
    # Yield bands of a predicted yield (t/ha): below 5 low, below 20 medium, else high.
    band_low_below: float = 5.0
    band_mid_below: float = 20.0


AGRONOMY = Agronomy()

# Climatic season of each calendar month, January first.
SEASON_BY_MONTH = (
    "Harmattan",              # January
    "Harmattan",              # February
    "Grande Saison Sèche",    # March
    "Grande Saison Sèche",    # April
    "Grande Saison Pluies",   # May
    "Grande Saison Pluies",   # June
    "Grande Saison Pluies",   # July
    "Petite Saison Sèche",    # August
    "Petite Saison Pluies",   # September
    "Petite Saison Pluies",   # October
    "Petite Saison Pluies",   # November
    "Harmattan",              # December
)

# Growing seasons of a crop cycle and their planned windows (month, day) inclusive.
LONG_RAINS = "Grande Saison Pluies"
SHORT_RAINS = "Petite Saison Pluies"
SEASON_WINDOWS = (
    (LONG_RAINS, (5, 1), (8, 15)),
    (SHORT_RAINS, (9, 1), (11, 30)),
)

# Alert kinds raised on flagged cycles: type, severity, threshold.
ALERT_DEFICIT = ("DEFICIT_HYDRIQUE", "CRITIQUE")
ALERT_HEAT = ("STRESS_THERMIQUE", "AVERTISSEMENT")

# Yield bands reported for scored scenarios, low to high.
BAND_LABELS = ("Faible", "Moyen", "Élevé")

# Plot segment labels, best segment first.
SEGMENT_LABELS = ("Haute Performance", "Performance Moyenne", "Sous-Performance")

# Anomaly status labels.
STATUS_ANOMALY = "Anomalie"
STATUS_NORMAL = "Normal"


@dataclass(frozen=True)
class ScenarioField:
    name: str
    default: float
    low: float | None = None
    high: float | None = None


# What-if request fields: default used for a missing value, inclusive bounds.
SCENARIO_FIELDS = (
    ScenarioField("ph", 6.5, 4.0, 9.0),
    ScenarioField("nitrogen_ppm", 35.0, 0.0),
    ScenarioField("phosphorus_ppm", 25.0, 0.0),
    ScenarioField("potassium_ppm", 140.0, 0.0),
    ScenarioField("organic_pct", 3.0, 0.0, 10.0),
    ScenarioField("cycle_temp_mean", 28.0),
    ScenarioField("rain_total_mm", 280.0, 0.0),
    ScenarioField("balance_total_mm", 0.0),
    ScenarioField("stress_days", 5, 0),
    ScenarioField("sunshine_mean_h", 7.0, 0.0),
    ScenarioField("duration_days", 120, 30),
    ScenarioField("fertilizer_kg_ha", 130.0, 0.0),
    ScenarioField("irrigation_m3_ha", 380.0, 0.0),
)


@dataclass(frozen=True)
class ModelSettings:
    seed: int = 42
    # Yield forest.
    num_trees: int = 200
    max_depth: int = 8
    min_rows_per_leaf: int = 2
    test_percent: int = 25
    folds: int = 5
    # Plot segmentation.
    segments: int = 3
    kmeans_starts: int = 10
    kmeans_max_iter: int = 300
    kmeans_tol: float = 1e-9
    # Price forecast.
    horizon_weeks: int = 26
    changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.1
    yearly_order: int = 10
    seasonality_prior_scale: float = 10.0
    band_coverage: float = 0.80
    # Isolation forest.
    iso_trees: int = 100
    iso_sample: int = 256
    anomaly_share: float = 0.05
    features_anomaly: tuple = field(default=(
        "yield_t_ha", "fertilizer_kg_ha", "irrigation_m3_ha", "rain_total_mm", "stress_days"))


MODELS = ModelSettings()

# Yield model inputs, in model order; the crop code is the sixteenth feature.
YIELD_NUMERIC_FEATURES = (
    "fertility_index", "climate_risk", "cycle_temp_mean", "rain_total_mm",
    "balance_total_mm", "stress_days", "sunshine_mean_h", "duration_days",
    "fertilizer_kg_ha", "irrigation_m3_ha", "ph", "nitrogen_ppm",
    "phosphorus_ppm", "potassium_ppm", "organic_pct",
)
YIELD_FEATURES = YIELD_NUMERIC_FEATURES + ("crop_code",)

# Plot profile features used for segmentation.
PROFILE_FEATURES = (
    "yield_mean", "yield_std", "margin_mean", "fertility_mean", "risk_mean", "deficit_alerts",
)

# Cycle measures correlated against each other.
CORRELATION_COLUMNS = (
    "yield_t_ha", "fertility_index", "climate_risk", "rain_total_mm", "balance_total_mm",
    "stress_days", "fertilizer_kg_ha", "ph", "nitrogen_ppm", "organic_pct", "margin_per_ha",
)
