"""Strict JSON object parsing that never fails a job on malformed input.

Spark's JSON parser stops after the first value and can coerce any value to a string, so it would
accept `{"a": 1} junk` and treat the number 12 as a string. This module parses each payload as the
first element of an array that must end with a sentinel, and checks the type of ambiguous values.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
)

from matinee.functions.evaluation import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The sentinel name is randomized per run, so a payload cannot forge it and close the array early.
_END_MARKER = f"end_{secrets.token_hex(8)}"
_AMBIGUOUS_VALUE_PATTERN = r"""(["\[{]|(true|false|-?[0-9][0-9.eE+-]*)\z)"""


class JsonType(NamedTuple):
    """A field's Spark type and a regex for ambiguous values that are valid only as JSON strings."""

    spark_type: str
    doubtful: str | None = None


STRING = JsonType("string", rf"\A{_AMBIGUOUS_VALUE_PATTERN}")
STRING_OR_INTEGER = JsonType("string", rf"\A(?!-?[0-9]+\z){_AMBIGUOUS_VALUE_PATTERN}")
NUMBER = JsonType("double")
STRING_ARRAY = JsonType("array<string>")


def with_json_members(
    df: DataFrame, column: str, field_types: Mapping[str, JsonType]
) -> DataFrame:
    """Add `is_object` and one column per JSON field, null if the field is missing or has the wrong type.

    All fields are null unless `column` contains exactly one complete JSON object.
    """
    parsed = col("_parsed")
    is_object = get(parsed, 0).isNotNull() & get(parsed, 1)[_END_MARKER].isNotNull()

    def extract_field(name: str, json_type: JsonType) -> Column:
        value = get(parsed, 0)[name]
        if json_type.doubtful is None:
            return when(is_object, value)
        # A variant preserves the JSON type. Only ambiguous values, which are rare, are parsed twice.
        is_string = (
            schema_of_variant(get(_parse_json(column, {name: "variant"}), 0)[name])
            == "STRING"
        )
        return when(
            is_object
            & when(value.rlike(json_type.doubtful), is_string).otherwise(True),
            value,
        )

    spark_types = {
        name: json_type.spark_type for name, json_type in field_types.items()
    }
    return df.withColumn(
        "_parsed", evaluate_once(_parse_json(column, spark_types))
    ).select(
        *df.columns,
        is_object.alias("is_object"),
        *[
            extract_field(name, json_type).alias(name)
            for name, json_type in field_types.items()
        ],
    )


def _parse_json(column: str, spark_types: dict[str, str]) -> Column:
    fields = ", ".join(
        f"{name}: {spark_type}" for name, spark_type in spark_types.items()
    )
    wrapped_json = concat(lit("["), column, lit(f',{{"{_END_MARKER}":0}}]'))
    return from_json(
        wrapped_json,
        f"array<struct<{fields}, {_END_MARKER}: int>>",
        _STRICT_JSON_OPTIONS,
    )
