"""Helpers that control how Spark evaluates expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that it is evaluated once per row, however often it is referenced.

    Spark inlines column expressions into the filters that use them, but does not inline generator output.
    """
    return explode_outer(array(expr))


def deterministic_sum(fraction: Column) -> Column:
    """Sum values in [0, 1] to seven decimal places. Unlike a sum of doubles, the result does not
    depend on row order, so rankings based on it break ties the same way on every run.
    """
    return F.sum(fraction.cast("decimal(8, 7)")).cast("double")
