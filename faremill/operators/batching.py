"""Memory budgeting and assignment of rows to the loads and batches that a training loop consumes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from faremill.functions.numeric import is_finite, to_sql_literal
from faremill.operators.ordering import (
    with_dense_id,
    with_random_position,
    with_row_key,
)
from faremill.sources.storage import materialize
from faremill.spec import (
    MAX_TUNING_ROWS,
    MODEL_COLUMNS,
    ROW_BYTES,
    SEED,
    TUNING_UTILISATION,
    UTILISATION,
    WORKER_MEMORY,
)


def row_bytes(trips: DataFrame) -> int:
    """Return the size in bytes of one trip's fare, features and row id in a worker's Arrow or NumPy arrays."""
    projected = trips.select(*MODEL_COLUMNS, F.monotonically_increasing_id())
    return sum(
        arrow_type.byte_width for arrow_type in to_arrow_schema(projected.schema).types
    )


def max_rows_in_memory(
    trips: DataFrame, memory: int = WORKER_MEMORY, utilisation: float = UTILISATION
) -> float:
    """Return how many rows with this schema fit in the given fraction of a worker's memory."""
    return utilisation * memory / row_bytes(trips)


def tuning_sample_size(trips: DataFrame, memory: int = WORKER_MEMORY) -> float:
    """Return the target row count for a tuning sample of these trips."""
    return min(MAX_TUNING_ROWS, max_rows_in_memory(trips, memory, TUNING_UTILISATION))


def estimate_memory_usage(
    trips: DataFrame, memory: int = WORKER_MEMORY, utilisation: float = UTILISATION
) -> DataFrame:
    """Return one row with the trips' memory footprint on the workers and how many trips fit the budget."""
    return trips.selectExpr(
        "count(*) AS n_rows", f"count(*) * {row_bytes(trips)} AS total_bytes"
    ).selectExpr(
        "*",
        "try_divide(total_bytes, n_rows) AS bytes_per_row",
        f"{to_sql_literal(float(utilisation * memory))} AS budget_bytes",
        "floor(budget_bytes / bytes_per_row) AS max_rows",
        "ceil(try_divide(n_rows, max_rows)) AS n_loads",
    )


def plan_loads(runs: DataFrame, n_rows: int) -> DataFrame:
    """Compute each run's load count and tuning sample size for `n_rows` rows; null if its memory budget is invalid."""
    has_valid_budget = is_finite("share") & F.expr("share > 0 AND available_memory > 0")
    sample_size_sql = f"least({MAX_TUNING_ROWS}, {to_sql_literal(TUNING_UTILISATION)} * memory / {ROW_BYTES})"
    return (
        runs.withColumn("share", F.coalesce("utilisation", F.lit(UTILISATION)))
        .withColumn("memory", F.when(has_valid_budget, F.col("available_memory")))
        .selectExpr(
            "run_id",
            f"{to_sql_literal(n_rows)} AS n_rows",
            f"share * memory / {ROW_BYTES} AS max_rows",
            "ceil(try_divide(n_rows, max_rows)) AS n_loads",
            f"IF(memory IS NULL, NULL, {sample_size_sql}) AS tuning_rows",
            "tuning_rows / greatest(tuning_rows, n_rows) AS sample_fraction",
        )
    )


def assign_batches(df: DataFrame, load_rows: int, batch_size: int) -> DataFrame:
    """Add row_id, load_no, batch_no and batch_rows, for loads of at most `load_rows` rows.

    Rows are assigned to loads round-robin by id. Ids are contiguous, so load sizes differ by at most one row
    and a row's batch is computed directly from its id, without a sort or shuffle.
    """
    assigned = with_dense_id(df, "row_id").selectExpr(
        "*",
        f"(n_rows + {load_rows - 1}) div {load_rows} AS loads",
        "int(row_id % loads) AS load_no",
        "(n_rows - load_no + loads - 1) div loads AS load_size",
        f"int(row_id div loads div {batch_size}) AS batch_no",
        f"int(least(load_size - batch_no * {to_sql_literal(batch_size)}, {batch_size})) AS batch_rows",
    )
    return assigned.select(*df.columns, "row_id", "load_no", "batch_no", "batch_rows")


def shuffle_epochs(
    df: DataFrame, epochs: int, batch_size: int, seed: int = SEED
) -> DataFrame:
    """Return every row once per epoch, with its position and batch_no in that epoch's random permutation."""
    if epochs < 1:
        raise ValueError("There must be at least one epoch.")
    keyed = materialize(with_row_key(df))

    def shuffle_epoch(epoch: int) -> DataFrame:
        shuffled = with_random_position(keyed, f"{seed}:epoch {epoch}").withColumn(
            "epoch", F.lit(epoch)
        )
        return shuffled.selectExpr(
            "epoch", "position", f"position div {batch_size} AS batch_no", *df.columns
        )

    return reduce(DataFrame.union, map(shuffle_epoch, range(1, epochs + 1)))
