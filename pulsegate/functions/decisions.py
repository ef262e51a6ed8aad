"""SQL expressions that convert log odds to scores and scores to screening decisions."""

from pulsegate.functions.sql import double, string
from pulsegate.policy import DEFAULT_CLASS_THRESHOLD, RISK_BANDS, SCREENING_MARGIN


def sigmoid(log_odds: str) -> str:
    """Convert log odds to a probability with the logistic function."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def is_flagged(score: str, threshold: str | float) -> str:
    """Check whether the score is at or above the screening threshold."""
    return f"({score} >= {_threshold_to_sql(threshold)})"


def is_default_positive(score: str) -> str:
    """Apply the classifier's default threshold. A score of exactly 0.5 is negative."""
    return f"({score} > {double(DEFAULT_CLASS_THRESHOLD)})"


def risk_band(score: str, threshold: str | float) -> str:
    """Return the risk band for a score, or null if the score is null."""
    low_band, screening_band, high_band = map(string, RISK_BANDS)
    lower_bound = _threshold_to_sql(threshold)
    upper_bound = f"{lower_bound} + {double(SCREENING_MARGIN)}"
    return f"""CASE WHEN {score} < {lower_bound} THEN {low_band}
        WHEN {score} < {upper_bound} THEN {screening_band}
        WHEN {score} >= {upper_bound} THEN {high_band} END"""


def risk_percent(score: str) -> str:
    """Convert the score to a percentage with one decimal place, as displayed on the form."""
    return f"round(100D * {score}, 1)"


def confusion_category(flagged: str, label: str) -> str:
    """Return the confusion matrix category, such as `false_negative`."""
    return f"concat(IF({flagged} = ({label} = 1), 'true_', 'false_'), IF({flagged}, 'positive', 'negative'))"


def _threshold_to_sql(threshold: str | float) -> str:
    return threshold if isinstance(threshold, str) else double(threshold)
