"""Domain constants: parameter names, genera, sites, targets, thresholds and labels.

Values that must match the monitoring programme's vocabulary are stated here once, as
plain text, so every job shares one definition.
"""

from __future__ import annotations

# Earliest sample date that curation keeps (older samples used another lab protocol).
CURATION_CUTOFF = "1999-07-24"

# Lab parameter name (as delivered, after trimming) -> wide column name.
PARAMETER_COLUMNS = {
    "Chlorophyll a (µg/L)": "chlorophyll",
    "Total phosphorus (µg/L)": "total_p",
    "Soluble reactive phosphorus (µg/L)": "reactive_p",
    "N-NH4 (µg/L)": "nh4",
    "N-NO2 (µg/L)": "no2",
    "N-NO3 (mg/L)": "no3_mg",
    "Water temperature (°C)": "water_temp",
    "Reservoir level (m)": "level_m",
    "Total algae (cells/L)": "algae_total",
    "pH": "ph",
    "Conductivity (µS/cm)": "conductivity",
    "Dissolved oxygen (mg/L)": "oxygen",
    "Secchi depth (m)": "secchi",
    "Turbidity (NTU)": "turbidity",
}
MEASUREMENT_COLUMNS = list(PARAMETER_COLUMNS.values())

# The twenty cyanobacteria genera counted in cells per litre.
GENERA = [
    "Anabaena", "Anabaenopsis", "Aphanizomenon", "Aphanocapsa", "Aphanothece",
    "Chroococcus", "Dolichospermum", "Geitlerinema", "Leptolyngbya", "Merismopedia",
    "Microcystis", "Nostoc", "Oscillatoria", "Phormidium", "Planktothrix",
    "Pseudoanabaena", "Raphydiopsis", "Romeria", "Spirulina", "Synechococcus",
]

HEADER_COLUMNS = ["network_id", "site", "sample_date", "thermal_state", "stratification_note"]

# Rain gauge ids whose three-day rainfall becomes a rain_<id> column.
RAIN_GAUGES = [600, 700, 1100, 1300, 1550, 1820]
RAIN_COLUMNS = [f"rain_{g}" for g in RAIN_GAUGES]

# Sites that carry forecasting models, and the forecast targets.
MODELLED_SITES = ["C1", "TAC1", "TAC4", "DSA1", "DCQ1"]
TARGETS = ["Clorofila", "Cianobacterias", "Dominancia"]

# Sampling-site groups: members 1 to 5 of each prefix share depth profiles.
SITE_GROUP_PREFIXES = ["C", "TAC", "DSA", "DCQ"]
SITE_GROUP_MEMBERS = 5

# Southern-hemisphere seasons by calendar month.
SEASON_SUMMER = "Verano"     # December to February
SEASON_AUTUMN = "Otoño"      # March to May
SEASON_WINTER = "Invierno"   # June to August
SEASON_SPRING = "Primavera"  # September to November

# Recorded water-column states, and the one-hot label for a missing state.
THERMAL_STATES = ["ESTRATIFICADA", "MEZCLA", "INDETERMINACION"]
THERMAL_UNKNOWN = "DESCONOCIDO"
STRATIFIED, MIXED, UNDETERMINED = "ESTRATIFICADA", "MEZCLA", "INDETERMINACION"

# Deep sites whose unknown thermal state may be marked 'SD' (an optional rule).
DEEP_SITES = ["C1", "TAC1", "TAC4"]
NO_DATA_STATE = "SD"

# Alert labels per class; dominance is binary.
ALERT_LABELS = {0: "Vigilancia", 1: "Alerta 1", 2: "Alerta 2"}
DOMINANCE_LABELS = {0: "No Dominante", 1: "Dominante"}
UNKNOWN_LABEL = "Desconocido"

# Alert thresholds: chlorophyll in µg/l, cyanobacteria in cells per ml, dominance in %.
CHLOROPHYLL_ALERT_1 = 10.0
CHLOROPHYLL_ALERT_2 = 24.0
CYANO_ALERT_1 = 5000.0
CYANO_ALERT_2 = 60000.0
DOMINANCE_THRESHOLD = 50.0

# Trend columns that get lag and rolling features.
TREND_COLUMNS = [
    "chlorophyll", "cyano_per_ml", "algae_per_ml", "dominance_pct", "water_temp",
    "total_p", "reactive_p", "inorganic_n", "level_m", "air_temp_max", "air_temp_min",
    "rain_600", "rain_700", "rain_1100",
]
LAGS = [1, 2, 3]
ROLLING_FRAMES = [3, 6]

# Curated monthly table columns, in order.
CURATED_COLUMNS = [
    "record_id", "network_id", "site", "sample_date", "thermal_state", "stratification_note",
    "month", "season", "chlorophyll", "cyano_total", "algae_total", "dominance_pct",
    "inorganic_n", "water_temp", "level_m", "total_p", "reactive_p", "ph", "conductivity",
    "oxygen", "secchi", "turbidity", "air_temp_max", "air_temp_min",
] + RAIN_COLUMNS

# Imputation: minimum complete rows per group, and the chain order.
MIN_COMPLETE_ROWS = 5
FOREST_TREES = 100
FOREST_FOLDS = 3
PHOSPHORUS_PREDICTORS = ["algae_total", "cyano_total", "total_p", "reactive_p"]
TEMPERATURE_PREDICTORS = ["algae_total", "cyano_total", "water_temp"]
TOTAL_P_PREDICTORS = ["chlorophyll", "algae_total", "cyano_total", "water_temp"]
REACTIVE_P_PREDICTORS = ["total_p"] + TOTAL_P_PREDICTORS
NITROGEN_PREDICTORS = ["total_p", "reactive_p", "chlorophyll", "algae_total", "cyano_total",
                       "water_temp"]
NITROGEN_VARIABLES = ["nh4", "no2", "no3_ug"]

# Model training settings.
MAX_FEATURES = 25
MIN_ROWS_CLASSIC = 20
MIN_ROWS_NETWORK = 30
TUNING_SPLITS = 2
EVALUATION_SPLITS = 3
LOGISTIC_GRID = [0.1, 1.0, 10.0]
FOREST_GRID = [(100, 5), (200, 5), (100, 10), (200, 10)]  # (trees, depth), tie order
FAMILY_ORDER = ["logistic", "forest", "network"]
AUC_TIERS = [0.60, 0.50]
MLP_UNITS = list(range(32, 257, 32))
MLP_DROPOUTS = [0.2, 0.3, 0.4, 0.5]
MLP_RATES = [0.001, 0.0005]
MLP_TRIALS = 5
MLP_TUNE_EPOCHS = 25
MLP_FIT_EPOCHS = 50
MLP_PATIENCE = 5
MLP_BATCH = 16

# Forecast statuses.
STATUS_OK = "ok"
STATUS_NO_HISTORY = "No hay datos históricos"
STATUS_NO_MODEL = "Modelo no disponible"

# Report settings.
PAGE_SIZE = 18
SPANISH_MONTHS = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
                  "septiembre", "octubre", "noviembre", "diciembre"]

# Gap that closes a burst of change notifications.
BURST_GAP_SECONDS = 10
