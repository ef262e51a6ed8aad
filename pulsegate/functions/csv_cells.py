"""SQL expressions for parsing a CSV line into cells.

Spark's CSV reader applies one header to all files and silently repairs bad quoting. Each clinic export
has its own header and must be rejected if malformed, so lines are parsed here instead.
"""

from pulsegate.functions.numbers import (
    WHITESPACE_PATTERN,
    is_full_match,
    number_from_text,
)
from pulsegate.functions.sql import string_literals

# Cell values treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
CELL_TYPES = ("null", "integer", "decimal", "text")

_CELL_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'


def csv_cells(line: str) -> str:
    """Split a line into unquoted cells, returning an empty array if its quoting is malformed."""
    quoted_cells = f"regexp_extract_all(concat({line}, ','), r'({_CELL_PATTERN}),', 1)"
    unquoted = """IF(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {is_full_match(line, f"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+")} THEN transform({quoted_cells}, cell -> {unquoted})
        ELSE array() END"""


def header_names(line: str) -> str:
    """Parse and normalize header names: strip the BOM, trim, lowercase and replace spaces with `_`."""
    cells = csv_cells(rf"regexp_replace({line}, r'\A\x{{FEFF}}', '')")
    return (
        rf"transform({cells}, name -> replace(lower(btrim(name, ' \t\r\n')), ' ', '_'))"
    )


def text_cell(cell: str) -> str:
    """Return the cell as a string, or null if it is in `NULL_TOKENS`."""
    return f"IF({cell} IN ({string_literals(NULL_TOKENS)}), NULL, {cell})"


def infer_cell_type(cell: str) -> str:
    """Classify a cell as one of `CELL_TYPES`. Integers are limited to 18 digits so they always fit in 64 bits."""
    return f"""CASE
        WHEN {cell} IN ({string_literals(NULL_TOKENS)}) THEN 'null'
        WHEN {is_full_match(cell, WHITESPACE_PATTERN + "[+-]?[0-9]{1,18}+" + WHITESPACE_PATTERN)} THEN 'integer'
        WHEN {number_from_text(cell)} IS NOT NULL THEN 'decimal'
        ELSE 'text' END"""
