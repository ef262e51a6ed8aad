"""Country risk index: each country's positive rate, smoothed toward the global rate for small samples."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pulsegate.fields import COUNTRY, LABEL
from pulsegate.functions.sql import array, double
from pulsegate.operators.lookup import Lookup
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.operators.target_encoding import TargetEncoder, smoothed_rate
from pulsegate.policy import COUNTRY_SMOOTHING
from pulsegate.sources.storage import materialize

RISK_INDEX_COLUMN = "country_risk_index"
COUNTRY_RISK_ENCODER = TargetEncoder(COUNTRY, LABEL, RISK_INDEX_COLUMN)

_COUNT_AGGREGATES = {"patient_count": "count(*)", "positives": f"count_if({LABEL} = 1)"}
_TOTAL_AGGREGATES = {
    "patient_count": "sum(patient_count)",
    "positives": "sum(positives)",
}


@dataclass(frozen=True)
class OutOfFoldRisk:
    """Out-of-fold target encoding of country, which keeps a row's label from leaking into its own risk index.

    `cells` has one row per fold and country; `rates` maps each fold to the positive rate of the other folds.
    """

    cells: DataFrame
    rates: dict[int, float | None]

    @classmethod
    def fit(cls, df: DataFrame) -> "OutOfFoldRisk":
        """Fit all folds in one scan by subtracting each fold's counts from the totals."""
        counts = materialize(aggregate_by(df, ["fold", COUNTRY], **_COUNT_AGGREGATES))
        fold_totals = aggregate_by(counts, ["fold"], **_TOTAL_AGGREGATES).collect()
        n_patients = sum(row.patient_count for row in fold_totals)
        n_positives = sum(row.positives for row in fold_totals)
        rates = {
            row.fold: (
                (n_positives - row.positives) / (n_patients - row.patient_count)
                if len(fold_totals) > 1
                else None
            )
            for row in fold_totals
        }
        out_of_fold_exprs = {
            alias: f"IF({COUNTRY} IS NULL, 0, sum({column}) OVER (PARTITION BY {COUNTRY}) - {column})"
            for alias, column in (
                ("peer_count", "patient_count"),
                ("peer_positives", "positives"),
            )
        }
        return cls(with_expressions(counts, out_of_fold_exprs), rates)

    def apply(self, df: DataFrame, smoothing: float = COUNTRY_SMOOTHING) -> DataFrame:
        """Add `peer_count` and the out-of-fold risk index to the rows used for fitting."""
        lookup = Lookup(
            self.cells.select("fold", COUNTRY, "peer_count", "peer_positives"),
            ["fold", COUNTRY],
        )
        with_counts = with_expressions(
            lookup.attach(df), peer_count="coalesce(peer_count, 0)"
        )
        return with_expressions(
            with_counts, {RISK_INDEX_COLUMN: self._index(double(smoothing))}
        ).drop("peer_positives")

    def as_scores(self, smoothing_values: Sequence[int], decimals: int) -> DataFrame:
        """Return the rounded risk index for each `smoothing` value as pre-aggregated scores for a threshold curve."""
        return with_expressions(
            self.cells, smoothing=f"explode({array(map(str, smoothing_values))})"
        ).selectExpr(
            "smoothing",
            f"round({self._index('smoothing')}, {decimals}) AS score",
            "patient_count AS tied_rows",
            "positives AS tied_positives",
        )

    def _index(self, smoothing_expr: str) -> str:
        rates_expr = array(
            double(self.rates.get(fold))
            for fold in range(max(self.rates, default=0) + 1)
        )
        return smoothed_rate(
            "peer_positives", "peer_count", f"{rates_expr}[fold]", smoothing_expr
        )
