"""Helpers for identifiers, literals and aliases in Spark SQL expression strings."""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | date) -> str:
    """Convert a Python value to a SQL literal. Floats become doubles and datetimes become ``TIMESTAMP_NTZ``."""
    if isinstance(value, str):
        # Escape ``${name}``, since Spark applies variable substitution even inside string literals.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def typed_literal(value: list | dict, data_type: str) -> str:
    """Convert a small list or dictionary to a single literal of the given Spark type."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"


def aliased_exprs(**expressions: str) -> list[str]:
    """Alias each expression with its keyword name, for use in ``selectExpr``."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert each expression to a Column aliased with its keyword name, for use in ``agg`` and ``groupBy``."""
    return [expr(expression) for expression in aliased_exprs(**expressions)]


def named_struct(**fields: str) -> str:
    """Build a struct with one field per keyword argument."""
    return f"struct({', '.join(aliased_exprs(**fields))})"


def let_expr(body: str, **bindings: str) -> str:
    """Bind named values for use in ``body``, evaluating each once. Later bindings may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def has_multiple_values(value: str) -> str:
    """Build an aggregate that is true if a group has more than one distinct value, counting null as a value."""
    return f"(min({value}) < max({value}) OR count({value}) NOT IN (0, count(*)))"


def concat_matching_labels(conditions: dict[str, str], separator: str = ",") -> str:
    """Concatenate, in order, the labels whose condition is true. Yields an empty string if none match."""
    labels = ", ".join(
        f"if({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"concat_ws({literal(separator)}, {labels})"
