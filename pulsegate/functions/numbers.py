"""SQL expressions for missing values, numeric parsing and safe division."""

# Regex patterns for optional whitespace and for a decimal number with optional surrounding whitespace.
WHITESPACE_PATTERN = r"[ \t\r\n]*+"
NUMBER_PATTERN = (
    WHITESPACE_PATTERN
    + r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
    + WHITESPACE_PATTERN
)


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def is_finite(number: str) -> str:
    """Check that a number is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return f"(abs(CAST({number} AS DOUBLE)) < double('inf'))"


def finite_or_null(number: str) -> str:
    """Cast a number to double, replacing NaN and infinite values with null."""
    return f"IF({is_finite(number)}, CAST({number} AS DOUBLE), NULL)"


def number_from_text(text: str) -> str:
    """Parse a decimal string as a finite double, returning null if it is invalid.

    A plain cast is too lenient: it also accepts `120d`, `0x1p3`, `NaN` and `Infinity`.
    """
    return f"IF({is_full_match(text, NUMBER_PATTERN)}, {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def grid_index(score: str, steps: int) -> str:
    """Return the largest k in [0, `steps`] such that k / steps <= score, or -1 for negative scores.

    Flooring the product can fail at grid points due to floating-point error (0.29 * 100 < 29), so the
    nearest grid point is compared with the score instead.
    """
    nearest_index = f"CAST(rint(least(greatest({score}, 0D), 1D) * {steps}) AS INT)"
    return f"({nearest_index} - CAST({nearest_index} / {steps}D > {score} AS INT))"
