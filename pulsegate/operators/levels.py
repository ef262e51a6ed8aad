"""Fit the levels of categorical columns and map values to level indices.

Categorical columns are free text, so their cardinality grows with the data. Levels are stored in a table and
joined. When there are few, they are inlined in the query plan as a literal, which avoids the joins and gives
the same indices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from pulsegate.functions.sql import array, array_constant, quoted, string
from pulsegate.operators.lookup import Lookup
from pulsegate.operators.shaping import with_expressions
from pulsegate.operators.statistics import level_counts, index_levels
from pulsegate.sources.storage import materialize
from pulsegate.sources.tables import create_small_table

MAX_LISTED_LEVELS = 512
LEVELS_SCHEMA = "field_name STRING, level_no INT, level_value STRING"


@dataclass(frozen=True)
class Levels:
    """A `table` of each field's levels, indexed from 0 in code point order with null last, plus their cardinalities."""

    table: DataFrame
    sizes: dict[str, int]
    listed: dict[str, list[str | None]] | None = None

    @classmethod
    def fit(cls, train_df: DataFrame, names: Sequence[str]) -> "Levels":
        """Fit the levels from the distinct values of each named column."""
        collected = cls._if_few(
            level_counts(train_df, names) if names else train_df, names
        )
        return collected or cls._counted(
            materialize(index_levels(train_df, names).drop("patient_count")), names
        )

    @classmethod
    def from_table(cls, table: DataFrame, names: Sequence[str]) -> "Levels":
        """Load the levels from a saved `table`."""
        return cls._if_few(table, names) or cls._counted(table, names)

    def with_places(
        self, records: DataFrame, names: Sequence[str], skipped_levels: int = 0
    ) -> DataFrame:
        """Add `level_places`: each field's 1-based level index after `skipped_levels`, or 0 if skipped or unseen."""
        if self.listed is None:
            for i, name in enumerate(names):
                with_join_keys = with_expressions(
                    records,
                    _is_null=f"{quoted(name)} IS NULL",
                    _level=f"nvl(string({quoted(name)}), '')",
                )
                records = (
                    self._lookups[name]
                    .attach(with_join_keys)
                    .withColumnRenamed("level_no", f"_level_{i}")
                )
            index_exprs = [f"nvl(_level_{i} + 1, 0)" for i in range(len(names))]
        else:
            records = records.withColumn(
                "_level", array_constant(map(self.listed.get, names), "array<string>")
            )
            index_exprs = [
                f"""IF({quoted(name)} IS NULL, {self.sizes[name] if None in self.listed[name] else 0},
                int(array_position(_level[{i}], string({quoted(name)}))))"""
                for i, name in enumerate(names)
            ]
        shifted_indices = array(
            f"greatest({expr} - {skipped_levels}, 0)" for expr in index_exprs
        )
        temp_columns = (
            "_is_null",
            "_level",
            *(f"_level_{i}" for i in range(len(names))),
        )
        return with_expressions(
            records, level_places=f"CAST({shifted_indices} AS ARRAY<INT>)"
        ).drop(*temp_columns)

    @classmethod
    def _if_few(cls, levels_df: DataFrame, names: Sequence[str]) -> "Levels | None":
        collected = (
            levels_df.select("field_name", "level_value").take(MAX_LISTED_LEVELS + 1)
            if names
            else []
        )
        if len(collected) > MAX_LISTED_LEVELS:
            return None
        collected.sort(key=lambda row: (row.level_value is None, row.level_value or ""))
        levels_by_field = {
            name: [value for field, value in collected if field == name]
            for name in names
        }
        rows = [
            (name, i, value)
            for name, levels in levels_by_field.items()
            for i, value in enumerate(levels)
        ]
        sizes = {name: len(levels) for name, levels in levels_by_field.items()}
        return cls(
            create_small_table(levels_df.sparkSession, rows, LEVELS_SCHEMA).coalesce(1),
            sizes,
            levels_by_field,
        )

    @classmethod
    def _counted(cls, table: DataFrame, names: Sequence[str]) -> "Levels":
        counts = dict(table.groupBy("field_name").count().collect())
        return cls(table, {name: counts.get(name, 0) for name in names})

    @cached_property
    def _lookups(self) -> dict[str, Lookup]:
        lookup_exprs = (
            "level_value IS NULL AS _is_null",
            "nvl(level_value, '') AS _level",
            "level_no",
        )
        return {
            name: Lookup(
                self.table.filter(f"field_name = {string(name)}").selectExpr(
                    *lookup_exprs
                ),
                ["_is_null", "_level"],
            )
            for name in self.sizes
        }


def one_hot_arrays(
    sizes: Mapping[str, int], zero: str = "0D", one: str = "1D"
) -> list[str]:
    """Return a one-hot SQL array expression for each field in `level_places`. An index of 0 gives all zeros."""
    return [
        f"""IF(level_places[{field_idx}] = 0, array_repeat({zero}, {size}),
        array_insert(array_repeat({zero}, {size - 1}), level_places[{field_idx}], {one}))"""
        for field_idx, size in enumerate(sizes.values())
    ]
