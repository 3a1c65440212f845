"""Strict parsing and type validation for CSV fields.

Spark's built-in conversions are too lenient for monetary data: they trim padding and accept
exponents and partial dates. They also recognise only one missing-value token.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from tablelens.functions.values import INTEGER_PATTERN, matches

# Tokens treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")

_DECIMAL = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted format for each type, narrowest type first. Range checks are left to the cast.
TYPE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": _DECIMAL,
    "timestamp_ntz": _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Schema inference also allows exponents, since no column is known to be monetary.
INFERRED_PATTERNS = TYPE_PATTERNS | {"double": f"{_DECIMAL}(?:[eE]{INTEGER_PATTERN})?"}

# An explicit schema also supports these types, as well as decimals.
_DECLARED_PATTERNS = TYPE_PATTERNS | {
    **dict.fromkeys(("tinyint", "smallint", "int"), INTEGER_PATTERN),
    "float": _DECIMAL,
    "date": _DATE,
    "boolean": "(?i:true|false)",
}

# Matches a single field. Group 1 captures the contents of a quoted field, group 2 any other field.
_FIELD_PATTERN = r'(?>"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quoted commas and stripping enclosing quotes.

    Most lines contain no quotes and use a plain split. For the rest, delimiters are first replaced
    with newlines, which cannot occur within a line.
    """
    delimited = regexp_replace(concat(lit(","), line), f",{_FIELD_PATTERN}", "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ","))


def cast_field(field: Column, type_name: str) -> Column:
    """Cast ``field`` to a type in ``TYPE_PATTERNS``, returning null for invalid values."""
    return when(matches(field, TYPE_PATTERNS[type_name]), field.try_cast(type_name))


def build_line_pattern(
    type_names: Sequence[str], missing_tokens: Sequence[str] = MISSING_TOKENS
) -> str:
    """Build a regex for a CSV line with the given field types, allowing quoted or missing values."""

    def build_field_pattern(type_name: str) -> str:
        if type_name == "string":
            return _FIELD_PATTERN
        value_pattern = "|".join(
            [_get_type_pattern(type_name), *map(re.escape, missing_tokens)]
        )
        return f'(?:{value_pattern}|"(?:{value_pattern})")'

    return ",".join(map(build_field_pattern, type_names))


def _get_type_pattern(type_name: str) -> str:
    if decimal_match := re.fullmatch(r"decimal\([0-9]+,([0-9]+)\)", type_name):
        # Digits beyond the scale must be zeros, or the cast would round the value.
        return rf"{INTEGER_PATTERN}(?:\.(?=[0-9])[0-9]{{0,{decimal_match[1]}}}+0*+)?"
    if type_name not in _DECLARED_PATTERNS:
        supported_types = ", ".join(["string", "decimal", *_DECLARED_PATTERNS])
        raise ValueError(f"CSV columns are {supported_types}: {type_name}")
    return _DECLARED_PATTERNS[type_name]
