"""Policy constants for the screening service."""

# Random seed for the data split, hyperparameter search, holdout sampling and bootstrap.
SEED = 42

# Models are selected by the highest recall at this precision; metrics are reported at both floors.
PRECISION_FLOOR = 0.40
REPORTED_FLOORS = (0.30, 0.40)
SELECTION_METRIC = "recall_at_precision_40"

# Serving threshold. It was chosen once and is never recomputed at scoring time.
FROZEN_THRESHOLD = 0.380669721

# Default (untuned) classification threshold: scores strictly above it are positive.
DEFAULT_CLASS_THRESHOLD = 0.5

# Risk bands from low to high; the middle band starts at the threshold and is SCREENING_MARGIN wide.
RISK_BANDS = ("BELOW THRESHOLD", "SCREENING RANGE", "ABOVE THRESHOLD")
SCREENING_MARGIN = 0.05

# User-facing explanation of each risk band.
BAND_EXPLANATIONS = (
    "Not flagged: the score is under the threshold. Screening misses some cases, so symptoms still need a doctor.",
    "Flagged, but only narrowly: slightly different answers could change that. Worth raising at a routine check.",
    "Flagged with room to spare. That is a reason to book an examination, and only that can tell what is wrong.",
)

# Smoothing weight of the global rate in a country's risk index, as a pseudo-count of patients.
COUNTRY_SMOOTHING = 20.0
