"""Column expressions for delimited lines with unquoted fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    instr,
    lit,
    replace,
    split,
    substr,
    substring_index,
    when,
)

# Field and list-element delimiters used in the raw files.
FIELD_SEPARATOR = "_!_"
LIST_SEPARATOR = "|"


def is_blank(line: Column) -> Column:
    """Return true if the line is null, empty or contains only spaces and tabs."""
    return line.isNull() | (btrim(line, lit(" \t")) == "")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving empty fields, including trailing ones."""
    return split(line, re.escape(FIELD_SEPARATOR), -1)


def has_multiple_fields(line: Column) -> Column:
    """Return true if the line has at least two fields."""
    return line.contains(FIELD_SEPARATOR)


def first_field(line: Column) -> Column:
    """Extract the first field. About twice as fast as splitting when few fields are needed."""
    return substring_index(line, FIELD_SEPARATOR, 1)


def remaining_fields(line: Column) -> Column:
    """Return the text after the first separator. The line must contain a separator."""
    return substr(line, instr(line, FIELD_SEPARATOR) + len(FIELD_SEPARATOR))


def split_list(field: Column) -> Column:
    """Split a list field, preserving empty elements. Return [] if the field is empty or null."""
    elements = split(field, re.escape(LIST_SEPARATOR), -1)
    return when(field != "", elements).otherwise(array().cast("array<string>"))


def escape_element(text: Column) -> Column:
    """Escape text so that it does not contain the list separator."""
    return replace(replace(text, lit("%"), lit("%0")), lit(LIST_SEPARATOR), lit("%1"))


def unescape_element(element: Column) -> Column:
    """Restore the original text from the output of `escape_element`."""
    return replace(
        replace(element, lit("%1"), lit(LIST_SEPARATOR)), lit("%0"), lit("%")
    )


def join_elements(elements: Column) -> Column:
    """Join one or more escaped elements into a string, which is half the size of an array for short elements."""
    return array_join(elements, LIST_SEPARATOR)


def split_elements(joined: Column) -> Column:
    """Split the output of `join_elements` without unescaping the elements."""
    return split(joined, re.escape(LIST_SEPARATOR), -1)
