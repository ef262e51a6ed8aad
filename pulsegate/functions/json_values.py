"""SQL expressions that coerce loosely typed JSON values to model inputs."""

from dataclasses import dataclass

from pulsegate.functions.numbers import (
    WHITESPACE_PATTERN,
    is_full_match,
    number_from_text,
)

# Accepted boolean tokens (case-insensitive).
TRUE_TOKENS = ("1", "true", "t", "yes", "y")
FALSE_TOKENS = ("0", "false", "f", "no", "n")

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Matches booleans, numbers, arrays and objects as the parser serializes them. Numbers that overflow are quoted.
_SERIALIZED_VALUE_PATTERN = r'true|false|[-0-9.E]++|[\[{"](?s:.*+)'


def parse_with_sentinel(document: str) -> str:
    """Parse the document with a sentinel appended; see `extract_validated_members`.

    Spark stops after the first JSON value and ignores trailing content. The sentinel, a checksum of the
    document, is only reached if the document is a single value with nothing after it.
    """
    wrapped_json = f"""concat('[', {document}, ',{{"seal":', CAST(xxhash64({document}) AS STRING), '}}]')"""
    return f"from_json({wrapped_json}, 'array<map<string, string>>', {_STRICT_JSON_OPTIONS})"


def extract_validated_members(parsed: str, document: str) -> str:
    """Return top-level members as a string map, or null unless the document is exactly one strict JSON object."""
    return f"IF(get({parsed}, 1)['seal'] = CAST(xxhash64({document}) AS STRING), get({parsed}, 0), NULL)"


@dataclass(frozen=True)
class JsonValue:
    """The value of a top-level `key` in a JSON `document`. All three attributes are SQL expressions.

    `text` is the unquoted content for strings, null for JSON null, and serialized JSON otherwise. This is
    enough for most coercions. The document is only reparsed when the type is ambiguous, as in `2` vs. `"2"`.
    """

    document: str
    key: str
    text: str

    @property
    def is_string(self) -> str:
        """Check whether the value is a JSON string, i.e. its serialized form has quotes that `text` lacks.

        The document is duplicated because `get_json_object` only preserves quotes for paths with multiple matches.
        """
        document_pair, text_pair = (
            f"concat('[', {expr}, ',', {expr}, ']')"
            for expr in (self.document, self.text)
        )
        json_pair = f"get_json_object({document_pair}, concat('$[*].', {self.key}))"
        return f"""nvl(startswith(nullif({json_pair}, {text_pair}), '["'), false)"""

    def type_name(self) -> str:
        """Return the JSON type name. The value must be present and non-null."""
        non_string_type = f"""CASE left({self.text}, 1) WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
        return f"IF({self.is_string}, 'string', {non_string_type})"

    def as_string(self) -> str:
        """Return the content of a JSON string, or null for any other type."""
        return f"IF(NOT coalesce({is_full_match(self.text, _SERIALIZED_VALUE_PATTERN)}, false) OR {self.is_string}, {self.text}, NULL)"

    def as_strict_number(self) -> str:
        """Coerce a number or numeric string to a finite double; otherwise return null."""
        return number_from_text(self.text)

    def as_number(self) -> str:
        """Coerce a number, numeric string or boolean to a finite double; otherwise return null."""
        from_boolean = f"IF({self.is_string}, NULL, IF({self.text} = 'true', 1D, 0D))"
        return f"IF({self.text} IN ('true', 'false'), {from_boolean}, {self.as_strict_number()})"

    def as_flag(self) -> str:
        """Coerce a boolean or boolean token to 0 or 1, or truncate a number toward zero; otherwise return null."""
        number = f"try_cast({self.text} AS DOUBLE)"
        return f"""CASE
            WHEN {self.text} = '0' THEN 0D
            WHEN {self.text} = '1' OR {self._is_one_of(TRUE_TOKENS)} THEN 1D
            WHEN {self._is_one_of(FALSE_TOKENS)} THEN 0D
            WHEN {self.text} IS NOT NULL AND NOT {self.is_string} THEN {number} - {number} % 1D END"""

    def _is_one_of(self, tokens: tuple[str, ...]) -> str:
        return is_full_match(
            self.text,
            f"{WHITESPACE_PATTERN}(?i:{'|'.join(tokens)}){WHITESPACE_PATTERN}",
        )
