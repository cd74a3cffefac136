"""Error metrics over an `error` column (prediction minus fare).

All metrics are derived from five additive sums, so a job can aggregate the trips once at the
finest grain and roll that small result up into coarser groups or sliding windows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_EXPRESSIONS = {
    "n_rows": "count(error)",
    "error_sum": "sum(error)",
    "absolute_sum": "sum(abs(error))",
    "square_sum": "sum(error * error)",
    "smooth_l1_sum": "sum(IF(abs(error) < 1, error * error / 2, abs(error) - 0.5))",
}
_METRIC_EXPRESSIONS = {
    "n_rows": "{n_rows}",
    "bias": "try_divide({error_sum}, {n_rows})",
    "mae": "try_divide({absolute_sum}, {n_rows})",
    "rmse": "sqrt(try_divide({square_sum}, {n_rows}))",
    "smooth_l1": "try_divide({smooth_l1_sum}, {n_rows})",
}


def error_metrics(*names: str) -> list[Column]:
    """Return aggregate expressions for the named metrics: n_rows, bias, mae, rmse or smooth_l1."""
    return [
        F.expr(f"{_METRIC_EXPRESSIONS[name].format(**_SUM_EXPRESSIONS)} AS {name}")
        for name in names
    ]


def error_sums() -> list[Column]:
    """Return aggregate expressions for the partial sums used by `pooled_error_metrics`."""
    return [
        F.expr(f"{agg_expr} AS {name}") for name, agg_expr in _SUM_EXPRESSIONS.items()
    ]


def pooled_error_metrics(*names: str) -> list[Column]:
    """Return aggregate expressions that roll up `error_sums` rows into the named metrics."""
    pooled_sums = {name: f"sum({name})" for name in _SUM_EXPRESSIONS}
    return [
        F.expr(f"{_METRIC_EXPRESSIONS[name].format(**pooled_sums)} AS {name}")
        for name in names
    ]
