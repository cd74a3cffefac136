"""Arrow-to-NumPy conversion and distributed vector aggregation."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.sources.storage import materialize, partition_count, create_scratch_folder

# Maximum number of tasks whose partial sums are collected directly; above this, Spark aggregates them with a shuffle.
DIRECT_TASKS = 32


def to_matrix(
    columns: Iterable[pa.Array | pa.ChunkedArray], dtype: type = np.float64
) -> np.ndarray:
    """Stack Arrow columns as the rows of a matrix, converting nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype
    )


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialize a matrix to a single binary value that is opaque to Spark."""
    return pa.array([matrix.tobytes()], pa.binary())


def unpack_matrix(value: pa.BinaryScalar, height: int, dtype: type) -> np.ndarray:
    """Deserialize a matrix serialized by `pack_matrix`."""
    return np.frombuffer(value.as_buffer(), dtype).reshape(height, -1)


def store_blocks(packed: DataFrame, by: str, file_per_task: bool = False) -> DataFrame:
    """Stage packed matrices as scratch Parquet files, one per row or task, to allow partition pruning on `by`."""
    path = f"{create_scratch_folder(packed.sparkSession, 'blocks')}/blocks"
    packed.write.option("maxRecordsPerFile", 0 if file_per_task else 1).parquet(
        path, partitionBy=by
    )
    return packed.sparkSession.read.schema(packed.schema).parquet(path)


def sum_vectors(
    rows: DataFrame,
    vector_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    tasks: int | None = None,
) -> np.ndarray | None:
    """Sum the equal-length vectors that `vector_fn` yields across all Arrow batches. Return None if there are none."""
    return sum_task_vectors(
        rows, lambda batches: chain.from_iterable(map(vector_fn, batches)), tasks
    )


def sum_task_vectors(
    rows: DataFrame,
    vector_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    tasks: int | None = None,
) -> np.ndarray | None:
    """Like `sum_vectors`, but `vector_fn` receives an iterator over all Arrow batches in a task.

    Each task computes a partial sum, which Spark then aggregates element-wise. Pass `tasks` when
    the task count is known: the shuffle is skipped if it is at most `DIRECT_TASKS`.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(vector.astype(np.float64) for vector in vector_fn(batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"place": np.arange(len(total), dtype=np.int32), "total": total}
            )

    sums = rows.mapInArrow(sum_partition, "place int, total double")
    if tasks is None or tasks > DIRECT_TASKS:
        sums = sums.groupBy("place").agg(F.sum("total").alias("total"))
    table = sums.toArrow()
    return (
        np.bincount(table["place"].to_numpy(), table["total"].to_numpy())
        if table.num_rows
        else None
    )


class StoredMatrices:
    """Serialized, checkpointed matrices (one per Arrow batch) for reuse by iterative algorithms."""

    def __init__(
        self, rows: DataFrame, matrix_fn: Callable[[pa.RecordBatch], np.ndarray]
    ):
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for matrix in map(matrix_fn, batches):
                yield pa.record_batch(
                    {"height": [len(matrix)], "matrix": pack_matrix(matrix)}
                )

        self._rows = materialize(
            rows.mapInArrow(pack_batches, "height bigint, matrix binary")
        )
        self._tasks = partition_count(self._rows)

    def sum(
        self, vector_fn: Callable[[np.ndarray], Iterable[np.ndarray]]
    ) -> np.ndarray | None:
        """Sum the vectors that `vector_fn` yields across all matrices in one pass. Return None if there are none."""

        def iter_batch_vectors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for height, matrix in zip(batch["height"].to_pylist(), batch["matrix"]):
                yield from vector_fn(unpack_matrix(matrix, height, np.float64))

        return sum_vectors(self._rows, iter_batch_vectors, self._tasks)
