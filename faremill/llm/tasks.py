"""Helpers for running NumPy code inside Spark tasks on size-bounded batches of documents."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faremill.llm.arrays import lengths_to_offsets

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 2**19

Columns = Sequence[np.ndarray | pa.Array | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields column arrays in schema order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = _build_arrow_schema(df.sparkSession, spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run `applyInArrow` with a function that returns column arrays. Each group must be bounded in size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = _build_arrow_schema(groups.session, spark_schema)
    return groups.applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)),
        spark_schema,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batch slices that each contain about `slice_bytes` of `text`."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches, slice_bytes)), schema
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose `text` size exceeds `slice_bytes` by at most one document."""
    for batch in batches:
        yield from slice_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        )


def slice_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose total size exceeds `target_size` by at most one row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(row_sizes)[:-1] // target_size, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def release_freed_memory() -> None:
    """Release unused Arrow and NumPy allocator memory, which would accumulate in workers reused across jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _build_arrow_schema(spark: SparkSession, spark_schema: StructType) -> pa.Schema:
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(spark_schema, prefers_large_types=use_large_types)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    return pa.RecordBatch.from_arrays(
        list(map(to_arrow_array, columns, arrow_schema.types)), schema=arrow_schema
    )


class CachedBroadcast:
    """A broadcast value of bounded size, deserialised once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, value: Any):
        # Unlike the default broadcast pickler, cloudpickle also serialises the object's class definition.
        self._holder = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> Any:
        """Return this worker's copy of the value, deserialising it on first access."""
        cache = self._holder.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]
