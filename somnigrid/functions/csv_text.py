"""Expressions for parsing CSV in a string column, where headers vary by file and ``from_csv`` has no fixed schema."""

from __future__ import annotations

from somnigrid.functions.expressions import string_literal

# A non-blank line, excluding its LF or CRLF terminator.
_LINE_PATTERN = r"(?<![^\n])[^\S\n]*+\S(?:[^\r\n]++|\r(?!\n|\z))*+"
# A field and its trailing comma. A quoted field may contain commas and doubled quotes, and may be unterminated.
_FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+"?)?[^,]*+)(?:,|\z)'
_QUOTED_PATTERN = r'^"((?:[^"]++|"")*+)"?'
# Zero or more complete fields followed by an unterminated quoted field.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def lines(text: str) -> str:
    """Split text into an array of non-blank lines, preserving order."""
    return f"regexp_extract_all({text}, r'{_LINE_PATTERN}', 0)"


def split_fields(line: str) -> str:
    """Split a line into an array of fields, preserving their quotes."""
    quote_aware_split = f"regexp_extract_all({line}, r'(?<=^|,){_FIELD_PATTERN}', 1)"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def count_fields(line: str) -> str:
    """Count the fields in a line."""
    comma_count = f"octet_length({line}) - octet_length(replace({line}, ',', ''))"
    return (
        f"""IF(contains({line}, '"'), size({split_fields(line)}), {comma_count} + 1)"""
    )


def ends_in_quotes(line: str, begins_in_quotes: bool) -> str:
    """Check whether a line ends inside a quoted field. A field is quoted only if its first character is a quote."""
    text = f"""concat('"', {line})""" if begins_in_quotes else line
    return f"""IF(contains({line}, '"'), {text} RLIKE r'{_UNCLOSED_QUOTE_PATTERN}', {begins_in_quotes})"""


def quote_field(text: str) -> str:
    """Format text as a CSV field, quoting it if it contains a comma, quote or line break. Null becomes empty."""
    return rf"""IF({text} RLIKE '[,"\r\n]', concat('"', replace({text}, '"', '""'), '"'), coalesce({text}, ''))"""


def unquote_field(raw_field: str) -> str:
    """Remove CSV quoting from a field."""
    unquoted = f"""replace(regexp_replace({raw_field}, r'{_QUOTED_PATTERN}', '$1'), '""', '"')"""
    return f"""IF(startswith({raw_field}, '"'), {unquoted}, {raw_field})"""


def names(header_line: str) -> str:
    """Parse a header line into an array of field names."""
    return f"transform({split_fields(header_line)}, cell -> {unquote_field('cell')})"


def header_index(header: str, name: str) -> str:
    """Return the 0-based index of the first occurrence of a name in a header, or -1 if it is absent."""
    return f"(int(array_position({header}, {string_literal(name)})) - 1)"


def field(fields: str, index: str) -> str:
    """Return the unquoted field at an index, or null if it is not in the header or the line is too short."""
    return unquote_field(f"get({fields}, {index})")


def number(text: str) -> str:
    """Parse a decimal string as a double. Anything else, including ``NaN`` and Java's ``1f`` or ``0x1p3``, is null."""
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS DOUBLE), NULL)"
