"""Parse and format comma-separated and JSON lists of file names and script ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat,
    from_json,
    lit,
    raise_error,
    regexp_extract_all,
    transform,
)

from tablelens.functions.values import as_column, to_integer

_SPACE = r"\p{IsWhite_Space}"
_ENTRY_PATTERN = f"[^,{_SPACE}](?:[^,]*[^,{_SPACE}])?"


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only Unicode whitespace."""
    return ~coalesce(as_column(text), lit("")).rlike(f"[^{_SPACE}]")


def split_names(text: Column | str) -> Column:
    """Split a comma-separated list into an array, preserving order and duplicates.

    Trims Unicode whitespace from each entry and drops blank entries. Null input returns an empty
    array.
    """
    return regexp_extract_all(
        coalesce(as_column(text), lit("")), lit(_ENTRY_PATTERN), 0
    )


def parse_id(entry: Column | str, strict: bool = False) -> Column:
    """Parse a list entry as an id. Invalid entries become null, or fail the query if ``strict``."""
    if not strict:
        return to_integer(entry)
    error_message = concat(lit("List entry is not a 64-bit integer: "), entry)
    return coalesce(to_integer(entry), raise_error(error_message))


def split_ids(text: Column | str, strict: bool = False) -> Column:
    """Parse a comma-separated list of ids, preserving order and duplicates.

    Invalid entries are dropped, or fail the query if ``strict``.
    """
    return array_compact(
        transform(split_names(text), lambda entry: parse_id(entry, strict))
    )


def join_list(items: Column | str) -> Column:
    """Join an array of names or ids into a comma-separated string."""
    return array_join(as_column(items).cast("array<string>"), ",")


def from_json_list(text: Column | str, element_type: str) -> Column:
    """Parse a JSON array. Malformed input fails the query to avoid silent data loss."""
    return from_json(text, f"array<{element_type}>", {"mode": "FAILFAST"})
