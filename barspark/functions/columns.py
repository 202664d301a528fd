"""Helpers for building named columns from SQL expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def text_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def explode_matching_labels(conditions: Mapping[str, str], output_column: str) -> str:
    """Return a SQL generator expression that emits one row per true condition, with its label in ``output_column``."""
    labels = ", ".join(
        f"IF({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return (
        f"explode(split(nullif(concat_ws(',', {labels}), ''), ',')) AS {output_column}"
    )
