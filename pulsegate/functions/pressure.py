"""SQL expressions for parsing and validating blood pressure strings such as `124/82`."""

from pulsegate.functions.numbers import (
    NUMBER_PATTERN,
    WHITESPACE_PATTERN,
    is_finite,
    is_full_match,
)

_INTEGER_PATTERN = f"{WHITESPACE_PATTERN}[+-]?[0-9]++{WHITESPACE_PATTERN}"


def remove_spaces(pressure: str) -> str:
    """Remove all spaces to normalize the string for scoring."""
    return f"replace({pressure}, ' ', '')"


def parse_pressure_pair(pressure: str) -> str:
    """Return the first two `/`-separated fields if both are numeric, otherwise null. Extra fields are ignored."""
    pair = f"substring_index({pressure}, '/', 2)"
    return (
        f"IF({is_full_match(pair, f'{NUMBER_PATTERN}/{NUMBER_PATTERN}')}, {pair}, NULL)"
    )


def unpack_pressure_pair(pair: str) -> tuple[str, str]:
    """Split the result of `parse_pressure_pair` into systolic and diastolic values."""
    return tuple(
        f"try_cast(substring_index({pair}, '/', {side}) AS DOUBLE)" for side in (1, -1)
    )


def is_parseable(pressure: str) -> str:
    """Check whether the string parses to two finite numbers. Null input yields false."""
    return f"coalesce({' AND '.join(map(is_finite, unpack_pressure_pair(parse_pressure_pair(pressure))))}, false)"


def is_well_formed(pressure: str) -> str:
    """Check for exactly two integers, the format the form accepts without a warning. Null input yields false."""
    return f"coalesce({is_full_match(pressure, f'{_INTEGER_PATTERN}/{_INTEGER_PATTERN}')}, false)"
