"""Target encoding for a binary label, with rare categories smoothed toward the global positive rate.

A column's cardinality can be as high as its row count, so fitted encodings stay in a DataFrame and are
joined, never collected.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from pulsegate.functions.sql import double, quoted
from pulsegate.operators.lookup import Lookup
from pulsegate.operators.shaping import with_expressions, aggregate_by
from pulsegate.policy import COUNTRY_SMOOTHING
from pulsegate.sources.storage import materialize
from pulsegate.sources.tables import require_columns


def smoothed_rate(
    positives: str, row_count: str, global_rate: str, smoothing: str
) -> str:
    """Build the SQL expression for the smoothed positive rate, falling back to the global rate for zero rows."""
    smoothed_expr = (
        f"({positives} + {smoothing} * {global_rate}) / ({row_count} + {smoothing})"
    )
    return f"IF({row_count} = 0, {global_rate}, {smoothed_expr})"


@dataclass(frozen=True)
class TargetEncoder:
    """Target-encodes `column` against `label` into `output`. `smoothing` is the global rate's weight, in rows."""

    column: str
    label: str
    output: str
    smoothing: float = COUNTRY_SMOOTHING

    def fit(self, df: DataFrame) -> "TargetEncoding":
        """Fit on rows labeled 0 or 1. Rows with a null category contribute only to the global rate."""
        require_columns(df, [self.column, self.label])
        pairs_df = df.selectExpr(
            f"{quoted(self.column)} AS value", f"{quoted(self.label)} AS label"
        )
        agg_exprs = {"row_count": "count(*)", "positives": "count_if(label = 1)"}
        counts_df = materialize(
            aggregate_by(pairs_df.filter("label IN (0, 1)"), ["value"], **agg_exprs)
        )
        global_rate = counts_df.selectExpr(
            "try_divide(sum(positives), sum(row_count))"
        ).first()[0]
        encoded_expr = smoothed_rate(
            "positives", "row_count", double(global_rate), double(self.smoothing)
        )
        return TargetEncoding(
            self,
            with_expressions(
                counts_df.filter("value IS NOT NULL"), encoded=encoded_expr
            ),
            global_rate,
        )


@dataclass(frozen=True)
class TargetEncoding:
    """A fitted target encoding.

    `table` holds each `value` with its `row_count`, `positives` and `encoded` rate. All other values
    fall back to `global_rate`.
    """

    encoder: TargetEncoder
    table: DataFrame
    global_rate: float | None

    def apply(self, df: DataFrame, fallback_flag: str | None = None) -> DataFrame:
        """Add the encoded column and, optionally, a flag for null or unseen values that fell back to the global rate."""
        output_exprs = {
            self.encoder.output: f"coalesce(_encoded, {double(self.global_rate)})"
        }
        if fallback_flag:
            output_exprs[fallback_flag] = "_encoded IS NULL"
        joined_df = self._lookup.attach(
            with_expressions(df, _value=quoted(self.encoder.column))
        )
        return with_expressions(joined_df, output_exprs).drop("_value", "_encoded")

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(
            self.table.selectExpr("value AS _value", "encoded AS _encoded"), ["_value"]
        )
