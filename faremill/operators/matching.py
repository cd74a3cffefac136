"""Incrementally match quotes to their trips when both arrive in batches and possibly out of order.

Quotes and trips are stored in a single ledger table, partitioned by month and tagged with their
batch id. A match is emitted only by the first batch in which both sides are available, so
redelivered rows and batch reruns do not create duplicate matches.
Each batch reads only the ledger rows relevant to it, which avoids rejoining already matched quotes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.functions.clock import epoch_micros, year_month
from faremill.operators.joins import join_sized_lookup, filter_by_keys
from faremill.sources.storage import materialize
from faremill.spec import PICKUP_TIME, TARGET

MAX_WAIT_SECONDS = 3600
_MICROS = 1_000_000
_MAX_WAIT = MAX_WAIT_SECONDS * _MICROS
_TRIP_BYTES = 80


def build_ledger_entries(
    quotes: DataFrame, trips: DataFrame, batch_id: int
) -> DataFrame:
    """Convert a batch's quotes and paid trips to ledger rows. Trip rows have a null request_id.

    A trip goes to its pickup month's partition, and a quote to every month in which its trip could start.
    Each month's files are sorted by row type and then by time, so that scans can skip other days.
    """
    latest_pickup = f"requested_at + INTERVAL {MAX_WAIT_SECONDS} SECONDS"
    quote_entries = quotes.select(
        "request_id",
        "trip_id",
        epoch_micros("requested_at").alias("time"),
        F.col("predicted_fare").alias("fare"),
        F.explode(
            F.array_distinct(
                F.array(year_month("requested_at"), year_month(latest_pickup))
            )
        ).alias("month"),
    )
    trip_entries = trips.select(
        "trip_id",
        epoch_micros(PICKUP_TIME).alias("time"),
        F.col(TARGET).alias("fare"),
        year_month(PICKUP_TIME).alias("month"),
    )
    entries = quote_entries.unionByName(
        trip_entries, allowMissingColumns=True
    ).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    return entries.hint("rebalance", "month").sortWithinPartitions(
        "month", F.isnull("request_id"), "time"
    )


def find_completed_matches(ledger: DataFrame, batch_id: int) -> DataFrame:
    """Return the matches completed by this batch: request_id, trip_id, quoted_fare, fare_amount and wait_seconds."""
    current_batch = ledger.filter(F.col("batch_id") == batch_id)
    is_trip = F.isnull("request_id")
    scan_bounds = (
        F.collect_set("month"),
        F.min("time") - _MAX_WAIT,
        F.max("time") + _MAX_WAIT,
    )
    ((months, min_time, max_time),) = current_batch.agg(*scan_bounds).collect()
    in_match_window = F.col("month").isin(months) & F.col("time").between(
        min_time, max_time
    )
    history = ledger.filter(in_match_window & (F.col("batch_id") < batch_id))

    trip_entries = current_batch.filter(is_trip).unionByName(
        filter_by_keys(history.filter(is_trip), current_batch, "trip_id")
    )
    trips = materialize(
        trip_entries.groupBy("trip_id").agg(
            F.min("time").alias("pickup_time"),
            F.min("fare").alias(TARGET),
            F.min("batch_id").alias("trip_batch_id"),
        )
    )
    pending_quotes = filter_by_keys(
        history.filter(~is_trip),
        trips.filter(F.col("trip_batch_id") == batch_id),
        "trip_id",
    )
    duplicate_quotes = filter_by_keys(
        history.filter(~is_trip), current_batch, "request_id"
    )
    quotes = (
        current_batch.filter(~is_trip)
        .unionByName(pending_quotes)
        .unionByName(duplicate_quotes)
    )
    return (
        join_sized_lookup(
            quotes,
            trips,
            trips.count() * _TRIP_BYTES,
            ["trip_id"],
            F.monotonically_increasing_id(),
        )
        .filter(f"pickup_time - time BETWEEN 0 AND {_MAX_WAIT}")
        .groupBy("request_id", "trip_id")
        .agg(
            F.expr("min_by(fare, batch_id) AS quoted_fare"),
            F.expr(f"min({TARGET}) AS {TARGET}"),
            F.expr(f"min(pickup_time - time) div {_MICROS} AS wait_seconds"),
            F.expr("min(greatest(batch_id, trip_batch_id)) AS completed_in"),
        )
        .filter(F.col("completed_in") == batch_id)
        .drop("completed_in")
    )
