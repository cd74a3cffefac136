"""Trip CSV files: strict ingestion of trip exports, permissive parsing of other layouts, and type inference."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faremill.functions.csv_fields import (
    column_names,
    infer_common_type,
    line_matches_types,
    get_field_by_name,
    infer_value_type,
    split_fields,
    try_cast_text,
    unquote_field,
)
from faremill.sources.text_lines import ORIGIN_COLUMNS, TextFiles, text_files
from faremill.sources.warehouse import Warehouse
from faremill.spec import PICKUP_TIME, TRIP_VALUES

# The declared schema of a trip export, in file order.
EXPORT_SCHEMA = {
    "trip_id": "bigint",
    "fare_amount": "double",
    "pickup_datetime": "timestamp_ntz",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "passenger_count": "int",
    "remark": "string",
}
EXPORT_HEADER = ",".join(EXPORT_SCHEMA)


def validate_headers(files: TextFiles, required: Sequence[str] = ()) -> None:
    """Raise ValueError naming the first file with an unparsable header, duplicate columns or missing required ones."""
    names = F.col("names")
    headers = files.headers().select(
        "file_name", "header", column_names(F.col("header")).alias("names")
    )
    required_checks = (F.array_contains(names, name) for name in required)
    is_valid = reduce(
        and_, required_checks, F.size(F.array_distinct(names)) == F.size(names)
    )
    if (
        invalid_row := headers.filter(names.isNull() | ~is_valid)
        .orderBy("file_name")
        .first()
    ):
        missing = [
            name for name in required if name not in (invalid_row.names or required)
        ]
        reason = (
            f"lacks the columns {', '.join(missing)}"
            if missing
            else "does not name distinct columns"
        )
        raise ValueError(
            f"The header of {invalid_row.file_name} {reason}: {invalid_row.header[:200]}"
        )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse trip export lines into typed columns, with an `ok` flag for whether each line matches the schema.

    Headers (line 1) and empty lines are skipped. Parsed values are undefined for malformed lines.
    """
    *value_columns, text_column = EXPORT_SCHEMA
    line = F.col("line_text")
    # In a valid line, only the last field can contain an embedded comma or quote.
    head = F.when(
        line_matches_types(line, list(EXPORT_SCHEMA.values())),
        F.substring_index(line, ",", len(value_columns)),
    )
    fields = F.split(F.replace("head", F.lit('"')), ",")
    casts = {
        name: try_cast_text(f"fields[{index}]", EXPORT_SCHEMA[name])
        for index, name in enumerate(value_columns)
    }
    cast_checks = (
        f"({name} IS NOT NULL OR fields[{index}] = '')"
        for index, name in enumerate(value_columns)
    )
    return (
        lines.filter("line_no > 1 AND line_text != ''")
        .withColumn("head", head)
        .withColumns(
            {
                "fields": fields,
                "last_field": F.expr("substr(line_text, octet_length(head) + 2)"),
            }
        )
        .withColumns({**casts, text_column: unquote_field(F.col("last_field"))})
        .withColumn("ok", F.expr(" AND ".join(["fields IS NOT NULL", *cast_checks])))
    )


def parse_named_lines(lines: DataFrame) -> DataFrame:
    """Parse lines like `parse_export_lines`, but in any layout, using their `header` and `names` columns.

    A line is malformed if it repeats the header or its fields do not match it. Unparsable values become
    null, so cleaning drops the trip. Timestamps without a time zone are treated as UTC.
    """
    fields = {
        name: get_field_by_name(F.col("fields"), F.col("names"), name)
        for name in EXPORT_SCHEMA
    }
    raw_df = (
        parse_data_lines(lines)
        .withColumns(fields)
        .withColumns({name: unquote_field(F.col(name)) for name in fields})
    )
    return _cast_leniently(raw_df)


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Split non-empty data lines into `fields`, setting `ok` if they match `names` and do not repeat the `header`."""
    is_valid = (
        "line_text != header AND fields IS NOT NULL AND size(fields) = size(names)"
    )
    data_lines = lines.filter("line_no > 1 AND line_text != ''")
    return data_lines.withColumn("fields", split_fields(F.col("line_text"))).withColumn(
        "ok", F.expr(is_valid)
    )


def ingest_lines(
    files: TextFiles, warehouse: Warehouse, batch_id: int | None = None
) -> None:
    """Write valid lines to `typed_trips` and quarantine the rest, with their raw text, in `malformed_lines`.

    Each file is parsed using its own header, which must include `TRIP_VALUES`. Trip exports are validated strictly.
    """
    validate_headers(files, TRIP_VALUES)
    names = column_names(F.col("header"))
    is_export = names == F.lit(list(EXPORT_SCHEMA))
    export_flags = {
        row[0] for row in files.headers().select(is_export).distinct().collect()
    } or {True}

    def parse_layout(export_flag: bool) -> DataFrame:
        header_exprs = (
            {} if export_flag else {"header": F.col("header"), "names": names}
        )
        if len(export_flags) > 1:
            lines = files.lines(
                **header_exprs, other_layout=is_export != export_flag
            ).filter("other_layout IS NOT TRUE")
        else:
            lines = files.lines(**header_exprs)
        return (parse_export_lines if export_flag else parse_named_lines)(
            lines
        ).selectExpr(
            *ORIGIN_COLUMNS,
            *(f"IF(ok, {name}, NULL) AS {name}" for name in EXPORT_SCHEMA),
            "IF(ok, NULL, line_text) AS line_text",
            "IF(ok, 'typed_trips', 'malformed_lines') AS target",
        )

    tables = {
        "typed_trips": (*ORIGIN_COLUMNS, *EXPORT_SCHEMA),
        "malformed_lines": (*ORIGIN_COLUMNS, "line_text"),
    }
    warehouse.route(
        reduce(DataFrame.union, map(parse_layout, export_flags)),
        "target",
        tables,
        batch_id,
    )


def ingest_trip_files(path: str, warehouse: Warehouse) -> None:
    """Run `ingest_lines` on a CSV file or on all files under a directory."""
    with text_files(warehouse.spark, path) as files:
        ingest_lines(files, warehouse)


def read_ingested_lines(warehouse: Warehouse) -> DataFrame:
    """Return all lines written by `ingest_lines`, with a `status` column."""
    valid_df = warehouse.table("typed_trips").selectExpr(
        *ORIGIN_COLUMNS, "'ok' AS status", *EXPORT_SCHEMA
    )
    malformed_df = warehouse.table("malformed_lines").selectExpr(
        *ORIGIN_COLUMNS, "'malformed' AS status"
    )
    return valid_df.unionByName(malformed_df, allowMissingColumns=True)


def read_by_header(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = TRIP_VALUES,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV files that share a header containing the `required` columns, using Spark's built-in CSV reader.

    If a file's header differs from the first, the read fails with an error naming that file.
    Columns in `EXPORT_SCHEMA` are cast to their declared types; others remain strings. Unparsable values become
    null, so cleaning drops the trip. Timestamps without a time zone are treated as UTC. `infer_types`
    lets Spark infer numeric types for all columns, at the cost of a second pass over the files.
    """
    # This format never matches, so timestamps remain strings and are unaffected by the session time zone.
    options = {
        "timestampFormat": "'never'yyyy",
        "preferDate": False,
        "enforceSchema": False,
        "escape": '"',
    }
    df = spark.read.options(**options).csv(
        path, header=True, inferSchema=infer_types, recursiveFileLookup=True
    )
    if missing := [name for name in required if name not in df.columns]:
        raise ValueError(
            f"The CSV header at {path} lacks the columns {', '.join(missing)}."
        )
    return _cast_leniently(df)


def _cast_leniently(df: DataFrame) -> DataFrame:
    casts = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in EXPORT_SCHEMA.items()
        if name in df.columns
    }
    return df.withColumns(
        {**casts, PICKUP_TIME: _parse_utc_timestamp(F.col(PICKUP_TIME).cast("string"))}
    )


def _parse_utc_timestamp(text: Column) -> Column:
    has_timezone = text.rlike(r":[\d.]+ ?[A-Za-z+-]")
    instant = (
        F.when(has_timezone, text)
        .otherwise(F.concat(text, F.lit("Z")))
        .try_cast("timestamp")
    )
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.unix_micros(instant) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double, timestamp or string) that fits all values, per file and column.

    Only lines with the same field count as their header contribute. Lines are aggregated by field count
    before the join with the headers, so the raw lines are never joined.
    """
    values = (
        lines.withColumn("fields", split_fields(F.col("line_text")))
        .selectExpr(
            "file_name",
            "line_no",
            "size(fields) AS width",
            "posexplode(fields) AS (place, field)",
        )
        .withColumn("text", unquote_field(F.col("field")))
    )
    join_keys = ["file_name", "width", "place"]
    column_stats = (
        values.filter("line_no > 1")
        .withColumn("kind", infer_value_type("text"))
        .groupBy(*join_keys)
        .agg(
            F.expr("count(text) AS filled_values"),
            F.expr("count_if(text IS NULL) AS empty_values"),
            infer_common_type("kind").alias("inferred_type"),
        )
    )
    headers = values.filter("line_no = 1")
    return headers.join(column_stats, join_keys, "left").selectExpr(
        "file_name",
        "place + 1 AS position",
        "coalesce(text, '') AS column_name",
        "coalesce(inferred_type, 'string') AS inferred_type",
        "coalesce(filled_values, 0) AS filled_values",
        "coalesce(empty_values, 0) AS empty_values",
    )
