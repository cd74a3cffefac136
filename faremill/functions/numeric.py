"""Numeric helpers with well-defined handling of nulls, NaN, constants and ranks."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_sql_literal(value: float | int) -> str:
    """Format a Python number as an exact Spark SQL double or bigint literal."""
    return f"{value}L" if isinstance(value, int) else f"double('{float(value)!r}')"


def is_finite(*columns: str) -> Column:
    """Check that no column is NaN or infinite. The result is null or false if any column is null."""
    return F.expr(" AND ".join(f"abs({column}) < double('inf')" for column in columns))


def sample_stddev(column: str) -> Column:
    """Return the sample standard deviation, exactly zero for a constant column regardless of partition merge order."""
    return F.expr(f"stddev({column}) * int(min({column}) < max({column}))")


def quantile_rank(quantile: float, row_count: int) -> int:
    """Return the 1-based rank ceil(quantile * row_count), treating the quantile as an exact decimal."""
    return max(1, math.ceil(Fraction(str(quantile)) * row_count))


def bin_index(column: str, edges: Sequence[float]) -> Column:
    """Return the value's bin index: the number of edges strictly below it."""
    return F.expr(
        " + ".join(f"int({column} > {to_sql_literal(edge)})" for edge in edges) or "0"
    )
