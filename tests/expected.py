"""Reference results computed without Spark, and helpers for comparing them with job output."""

import math

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from faremill.result_sql import result_sql, with_shared_ctes
from faremill.sources.tables import SCHEMAS
from faremill.spec import CATEGORICAL, CONTINUOUS


def query_arrow_table(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def get_expected_result(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    return query_arrow_table(data_dir, result_sql()[job_name])


def query_pandas_df(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a query that may reference the shared CTEs, such as plausible_trips."""
    return query_arrow_table(data_dir, with_shared_ctes(sql)).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if _is_exact_type(field.type)
    ]
    actual, expected = (
        table.sort_by(sort_keys) if sort_keys else table for table in (actual, expected)
    )
    for field in actual.schema:
        tolerance = 1e-6 if "float" in str(field.type) else 1e-9
        for i, (actual_value, expected_value) in enumerate(
            zip(actual[field.name].to_pylist(), expected[field.name].to_pylist())
        ):
            assert _is_close(actual_value, expected_value, tolerance), [
                table.slice(i, 1).to_pylist() for table in (actual, expected)
            ]


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    """Return column names and types, ignoring the field name and nullability of list elements."""
    types = (
        pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, types))


def _is_exact_type(dtype: pa.DataType) -> bool:
    return not pa.types.is_floating(dtype) and not pa.types.is_list(dtype)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def get_latest_model_record(data_dir: str) -> dict:
    return query_arrow_table(
        data_dir,
        "SELECT * FROM fare_models ORDER BY saved_at DESC, model_id DESC LIMIT 1",
    ).to_pylist()[0]


def reference_forward_pass(
    model: dict, trips: pd.DataFrame, dropout=lambda x: x
) -> tuple[np.ndarray, list, np.ndarray]:
    """Return a model record's predicted fares, each batch norm layer's inputs and the last hidden layer's outputs."""
    norm_inputs = []

    def batch_norm(x: np.ndarray, params: dict) -> np.ndarray:
        norm_inputs.append(x)
        scale = np.array(params["gamma"]) / np.sqrt(
            np.array(params["running_var"]) + 1e-5
        )
        return (x - params["running_mean"]) * scale + params["beta"]

    embeddings = np.hstack(
        [np.array(model[f"{name}_embedding"])[trips[name]] for name in CATEGORICAL]
    )
    centred = trips[list(CONTINUOUS)].to_numpy(float) - model["feature_mean"]
    scaled = centred / np.maximum(model["feature_stddev"], 1e-5)
    activations = np.hstack(
        [dropout(embeddings), batch_norm(scaled, model["input_norm"])]
    )
    for layer in model["hidden_layers"]:
        activations = dropout(
            batch_norm(
                np.maximum(
                    activations @ np.array(layer["weight"]).T + layer["bias"], 0
                ),
                layer,
            )
        )
    return (
        activations @ model["out_weight"] + model["out_bias"],
        norm_inputs,
        activations,
    )


def mean_smooth_l1(errors) -> float:
    return float(
        np.where(np.abs(errors) < 1, np.square(errors) / 2, np.abs(errors) - 0.5).mean()
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.square(errors).mean()))


def assert_within_rank_error(
    value: float, values, quantile: float, rank_error: float
) -> None:
    """Assert that `value` occurs in `values` at a relative rank within `rank_error` of `quantile`."""
    min_rank = np.sum(values < value) + 1
    max_rank = np.sum(values <= value)
    assert min_rank <= max_rank
    assert min_rank <= math.ceil((quantile + rank_error) * len(values))
    assert max_rank >= math.floor((quantile - rank_error) * len(values))
