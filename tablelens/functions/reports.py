"""Parse the JSON run reports produced by a job runner."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    transform,
    when,
)

# States reported by the runner and the statuses recorded for them.
TERMINATED = "TERMINATED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Leaf fields are variants so their JSON types can be validated: a string column would coerce 5 to
# "5", and a bigint column would reject the whole report because of "5".
REPORT_SCHEMA = """struct<
    state: struct<life_cycle_state: variant, result_state: variant, state_message: variant>,
    execution_duration: variant>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The sentinel is random so a malformed report cannot close the wrapper array and pass as valid.
_END_SENTINEL = secrets.token_hex(16)


def parse_report(text: Column) -> Column:
    """Parse a report into a flat struct, or return null unless ``text`` is exactly one JSON object.

    Fields with an unexpected JSON type are set to null.
    """
    # from_json stops after the first value. Wrapping the text in an array forces a full parse.
    wrapped = concat(
        lit("["), text, lit(f',{{"execution_duration": "{_END_SENTINEL}"}}]')
    )
    pair = from_json(wrapped, f"array<{REPORT_SCHEMA}>", _STRICT_JSON_OPTIONS)
    return transform(array(pair), _extract_typed_fields)[0]


def _extract_typed_fields(pair: Column) -> Column:
    def cast_if_type_matches(value: Column, type_name: str) -> Column:
        return when(schema_of_variant(value) == type_name, value.try_cast(type_name))

    state_fields = ("life_cycle_state", "result_state", "state_message")
    fields = struct(
        *(
            cast_if_type_matches(pair[0]["state"][name], "STRING").alias(name)
            for name in state_fields
        ),
        cast_if_type_matches(pair[0]["execution_duration"], "BIGINT").alias(
            "execution_duration"
        ),
    )
    return when(
        get(pair, 1)["execution_duration"].try_cast("string") == _END_SENTINEL, fields
    )


def report_outcome(report: Column) -> dict[str, Column]:
    """Return the outcome columns of a parsed report, for use with ``withColumns``.

    A report is usable if it has a life-cycle state. It counts as a success only if the run
    terminated with a successful result, so an in-progress run is marked as failed; use
    ``is_terminated`` to distinguish the two. For an unusable report, all columns except
    ``is_usable`` are null.
    """
    usable = report["life_cycle_state"].isNotNull()
    terminated = report["life_cycle_state"] == TERMINATED
    succeeded = terminated & (report["result_state"] == SUCCESS)
    return {
        "is_usable": usable,
        "is_terminated": terminated,
        "status": when(succeeded, SUCCESS).when(usable, FAILED),
        "execution_duration": when(
            usable, coalesce(report["execution_duration"], lit(0))
        ),
        "error_message": when(usable, coalesce(report["state_message"], lit(""))),
    }
