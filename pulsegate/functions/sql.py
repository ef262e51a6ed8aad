"""Names and constants for use inside SQL expressions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column name as an identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """A finite number or null as a DOUBLE literal; a bare `0.4` would be a decimal."""
    return "double(NULL)" if value is None else f"({float(value)!r}D)"


def string(value: str) -> str:
    """A text as a STRING literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literals(values: Iterable[str]) -> str:
    """Texts as a comma-separated list of literals."""
    return ", ".join(map(string, values))


def array(items: Iterable[str]) -> str:
    """An array of the given expressions."""
    return f"array({', '.join(items)})"


def total(terms: Iterable[str]) -> str:
    """The sum of the given expressions, 0 if there are none. It is nested by halves to stay shallow."""
    terms = list(terms)
    if len(terms) <= 1:
        return f"({terms[0]})" if terms else "0D"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def array_constant(values: Sequence, element_type: str) -> Column:
    """A constant array of numbers, texts or dicts, sent in one piece and folded by the optimizer."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
