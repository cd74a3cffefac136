"""Load CSV files with differing headers and no declared schema into one typed table.

The table `<name>` has two companion tables: `<name>_columns` holds each column's type and the number of files
that contain it, and `<name>_broken` holds the malformed lines.
"""

from collections.abc import Container

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.csv_fields import (
    column_names,
    infer_common_type,
    get_field_by_name,
    infer_value_type,
    try_cast_text,
    unquote_field,
)
from faremill.sources.tables import create_small_df
from faremill.sources.text_lines import ORIGIN_COLUMNS, TextFiles, text_files
from faremill.sources.trip_csv import validate_headers, parse_data_lines
from faremill.sources.warehouse import Warehouse

# Limit schema growth from headerless files, whose first-row values would be treated as column names.
MAX_COLUMNS = 2_000
_COLUMN_METADATA_SCHEMA = "column_name string, inferred_type string, n_files bigint"


def ingest_untyped(path: str, warehouse: Warehouse, name: str) -> None:
    """Parse each file under a path using its own header, and publish the data lines as one table.

    The schema is `file_name` and `line_no` (prefixed with underscores on a name collision), followed by the union
    of all header names in lowercase. Each column gets the narrowest type that fits its values across all files, so
    casting loses no values. Empty fields and columns missing from a file are null. Lines that repeat the header,
    have the wrong field count or are badly quoted are quarantined with their raw text, file name and line number.
    """
    with text_files(warehouse.spark, path) as files:
        validate_headers(files)
        file_counts = _count_files_per_column(files)
        lines = parse_data_lines(
            files.lines(header=F.col("header"), names=column_names(F.col("header")))
        )
        dtypes = dict.fromkeys(file_counts, "string") | _infer_types(lines.filter("ok"))

        # Use positional aliases until the final select, since column names may contain special characters.
        temp_names = {column: f"text_{index}" for index, column in enumerate(dtypes)}
        fields = F.when(F.col("ok"), F.col("fields"))
        lines = lines.withColumns(
            {
                alias: get_field_by_name(fields, F.col("names"), column)
                for column, alias in temp_names.items()
            }
        )
        lines = lines.withColumns(
            {alias: unquote_field(F.col(alias)) for alias in temp_names.values()}
        )
        *origin, line_text, target = (
            _unique_name(column, dtypes)
            for column in (*ORIGIN_COLUMNS, "line_text", "target")
        )
        routed_df = lines.select(
            *(
                F.col(column).alias(alias)
                for column, alias in zip(ORIGIN_COLUMNS, origin)
            ),
            *(
                _cast_to_type(temp_names[column], dtype).alias(column)
                for column, dtype in dtypes.items()
            ),
            F.when(~F.col("ok"), F.col("line_text")).alias(line_text),
            F.when(F.col("ok"), name).otherwise(f"{name}_broken").alias(target),
        )
        warehouse.route(
            routed_df,
            target,
            {name: [*origin, *dtypes], f"{name}_broken": [*origin, line_text]},
        )
    metadata = [
        (column, dtype, file_counts[column]) for column, dtype in dtypes.items()
    ]
    warehouse.publish(
        f"{name}_columns",
        create_small_df(warehouse.spark, metadata, _COLUMN_METADATA_SCHEMA).coalesce(1),
    )


def column_summaries(warehouse: Warehouse, name: str) -> DataFrame:
    """Profile each inferred column of a stored table.

    Each row has the column's type, file count, non-null and null counts and mean, plus the total malformed line count.
    """
    metadata = sorted(warehouse.table(f"{name}_columns").collect())
    agg_exprs = [F.count("*")]
    for column, dtype, _ in metadata:
        value = F.col("`{}`".format(column.replace("`", "``")))
        numeric_value = value if dtype in ("bigint", "double") else F.lit(None)
        agg_exprs.append(F.struct(F.count(value), F.avg(numeric_value.cast("double"))))
    n_rows, *stats = warehouse.table(name).agg(*agg_exprs).first()
    n_malformed = warehouse.table(f"{name}_broken").count()
    summaries = [
        (*column, n_non_null, n_rows - n_non_null, mean, n_malformed)
        for column, (n_non_null, mean) in zip(metadata, stats)
    ]
    schema = f"{_COLUMN_METADATA_SCHEMA}, filled_values bigint, null_values bigint, mean_value double, broken_lines bigint"
    return create_small_df(warehouse.spark, summaries, schema)


def _count_files_per_column(files: TextFiles) -> dict[str, int]:
    names = files.headers().select(
        F.explode(column_names(F.col("header"))).alias("name")
    )
    counts = names.groupBy("name").count().orderBy("name").take(MAX_COLUMNS + 1)
    if len(counts) > MAX_COLUMNS:
        raise ValueError(
            f"The headers name more than {MAX_COLUMNS} columns. Do all files have one?"
        )
    return dict(counts)


def _infer_types(lines: DataFrame) -> dict[str, str]:
    values = lines.selectExpr("inline(arrays_zip(names, fields)) AS (name, field)")
    value_types = values.withColumn("text", unquote_field(F.col("field"))).withColumn(
        "kind", infer_value_type("text")
    )
    return dict(value_types.groupBy("name").agg(infer_common_type("kind")).collect())


def _cast_to_type(column: str, dtype: str) -> Column:
    return (
        try_cast_text(column, "timestamp_ntz")
        if dtype == "timestamp"
        else F.col(column).cast(dtype)
    )


def _unique_name(name: str, existing_names: Container[str]) -> str:
    return _unique_name(f"_{name}", existing_names) if name in existing_names else name
