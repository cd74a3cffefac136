"""Input table schemas and readers. Each table is a Parquet file or directory at `<data_dir>/<name>.parquet`.

Timestamps are UTC and stored without a time zone. Records may be delivered more than once; rows with
the same key are duplicates. The key is the first column (the first two columns in the line tables).
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_RIDE_FIELDS = """
    pickup_datetime timestamp_ntz, pickup_longitude double, pickup_latitude double,
    dropoff_longitude double, dropoff_latitude double, passenger_count int
"""
_NORM_FIELDS = "gamma: array<double>, beta: array<double>, running_mean: array<double>, running_var: array<double>"

SCHEMAS = {
    "trips": f"trip_id bigint, fare_amount double, {_RIDE_FIELDS}, fleet_id bigint, received_at timestamp_ntz, remark string",
    "trip_lines": "file_name string, line_no bigint, line_text string",
    "ride_lines": "file_name string, line_no bigint, line_text string",
    "trip_corrections": f"""
        correction_id bigint, trip_id bigint, corrected_at timestamp_ntz, voided boolean, fare_amount double, {_RIDE_FIELDS}
    """,
    "fare_requests": f"request_id bigint, requested_at timestamp_ntz, model_id bigint, trip_id bigint, {_RIDE_FIELDS}",
    "tuning_runs": """
        run_id bigint, started_at timestamp_ntz, train_fraction double, chronological_split boolean, max_evals int,
        parallelism int, number_of_epochs int, utilisation double, available_memory bigint, train_rows bigint
    """,
    "tuning_trials": """
        trial_id bigint, run_id bigint, lr double, wd double, dp double, n_layers int,
        layer_1 double, layer_2 double, layer_3 double, status string, loss double, finished_at timestamp_ntz
    """,
    "fare_models": f"""
        model_id bigint, model_name string, saved_at timestamp_ntz, dp double,
        feature_mean array<double>, feature_stddev array<double>, hour_embedding array<array<double>>,
        am_pm_embedding array<array<double>>, weekday_embedding array<array<double>>, input_norm struct<{_NORM_FIELDS}>,
        hidden_layers array<struct<weight: array<array<double>>, bias: array<double>, {_NORM_FIELDS}>>,
        out_weight array<double>, out_bias double
    """,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the existing and newly arriving files in an input table's directory."""
    return (
        file_stream(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader.

    Moved files keep their modification time, so `maxFileAge` is set high enough that none are skipped.
    """
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values via Arrow, so reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)
