"""Scalar column expressions. Null, NaN and infinite values are all treated as missing."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for data-derived names such as `education_1. Primary`."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name, without parsing dots as struct field access."""
    return F.col(quoted(name))


def double_literal_sql(value: float) -> str:
    """Format a double as a SQL literal without loss of precision."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, such as a lookup array or map. Catalyst constant-folds the expression."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def present_sql(field: StructField) -> str:
    """Return a SQL predicate for non-missing values of any type. It is never null, so it is safe to negate."""
    col_sql = quoted(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return f"({col_sql} IS NOT NULL AND abs({col_sql}) < double('inf'))"
    return f"({col_sql} IS NOT NULL)"


def finite_sql(name: str) -> str:
    """Return the SQL expression for `finite`."""
    # Modulo infinity preserves finite values and turns infinities into NaN. Unlike a conditional, it references
    # the column only once, which keeps generated code small when Catalyst inlines nested expressions.
    return f"nanvl({quoted(name)} % double('inf'), NULL)"


def finite(name: str) -> Column:
    """Convert a numeric column to double, replacing NaN and infinite values with null."""
    return F.expr(finite_sql(name))


def log10_of_positive(name: str) -> Column:
    """Return the base-10 logarithm, or null for zero, negative codes and missing values."""
    return F.log10(finite(name))


def map_codes_to_labels(name: str, labels: Sequence[str]) -> Column:
    """Map the codes 1, 2, ... to their labels. Any other code becomes null."""
    code = column(name)
    return F.when(
        code.between(1, len(labels)),
        F.element_at(nested_literal(list(labels), "array<string>"), code),
    )


def recode(condition: Column, if_true, if_false) -> Column:
    """Map a condition to `if_true` or `if_false`, returning null where the condition is null."""
    return F.when(condition, if_true).when(~condition, if_false)


def linear_combination(
    weights: Mapping[str, float],
    offset: float = 0.0,
    centers: Mapping[str, float] | None = None,
) -> Column:
    """Compute `offset + sum(weight * (column - center))`, or null if a value is missing or a parameter is NaN."""
    terms = [
        f"{double_literal_sql(weight)} * ({finite_sql(name)} - {double_literal_sql(centers[name] if centers else 0)})"
        for name, weight in weights.items()
    ]
    return F.expr(f"nanvl({' + '.join([double_literal_sql(offset), *terms])}, NULL)")
