"""Test quantiles, running totals, row expansion and joins against brute-force results on skewed keys."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faremill.functions.numeric import quantile_rank
from faremill.operators import joins, ordering, quantiles, vectors
from faremill.sources.tables import create_small_df
from tests.expected import to_pandas

PROBABILITIES = [0.01, 0.5, 0.99, 1.0]


def max_partition_fraction(df) -> float:
    partition_sizes = to_pandas(df.groupBy(F.spark_partition_id()).count())["count"]
    return partition_sizes.max() / partition_sizes.sum()


def reference_quantiles(values) -> list[quantiles.Quantile]:
    ordered = np.sort(values)
    cutoffs = [
        ordered[quantile_rank(probability, len(ordered)) - 1]
        for probability in PROBABILITIES
    ]
    return [
        quantiles.Quantile(
            value, len(ordered), sum(ordered < value), sum(ordered == value)
        )
        for value in cutoffs
    ]


@pytest.fixture
def skewed():
    rng = np.random.default_rng(1)
    key = np.where(rng.random(3000) < 0.6, 0, rng.integers(1, 40, 3000))
    value = np.where(rng.random(3000) < 0.3, 2.0, rng.lognormal(0, 3, 3000))
    return pd.DataFrame(
        {
            "id": np.arange(3000),
            "key": key,
            "value": value,
            "weight": rng.integers(1, 4, 3000),
        }
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.none()
        | st.sampled_from([math.nan, math.inf, 1.0])
        | st.floats(-1e300, 1e300),
        max_size=60,
    )
)
def test_exact_quantiles_match_reference_for_arbitrary_values(spark, values):
    finite = [value for value in values if value is not None and math.isfinite(value)]
    actual = quantiles.exact_quantiles(
        create_small_df(spark, [(v,) for v in values], "x double"),
        {"x": (0, 1)},
        PROBABILITIES,
    )
    assert actual == ({"x": reference_quantiles(finite)} if finite else {})


def test_exact_quantiles_converge_from_wrong_initial_bounds(spark, skewed, monkeypatch):
    monkeypatch.setattr(quantiles, "CELLS", 16)
    df = spark.createDataFrame(skewed).selectExpr("value", "-value AS negated")
    actual = quantiles.exact_quantiles(
        df, {"value": (-9, -8), "negated": (-1, 0)}, PROBABILITIES
    )
    assert actual == {
        "value": reference_quantiles(skewed.value),
        "negated": reference_quantiles(-skewed.value),
    }


def test_exact_quantiles_preserve_large_integer_precision(spark):
    actual = quantiles.exact_quantiles(
        spark.range(2**60, 2**60 + 100), {"id": (0, 1)}, PROBABILITIES
    )
    assert [quantile.value - 2**60 for quantile in actual["id"]] == [0, 49, 98, 99]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_grouped_quantiles_apply_row_weights(
    spark, skewed, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(quantiles, "SETTLE_VALUES", 200)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    actual = quantiles.grouped_quantiles(
        spark.createDataFrame(skewed), ["key"], "value", {"a": 0.1, "b": 0.5}, "weight"
    )
    repeated = {
        key: np.sort(np.repeat(group.value, group.weight))
        for key, group in skewed.groupby("key")
    }
    expected = [
        (key, *(values[quantile_rank(prob, len(values)) - 1] for prob in (0.1, 0.5)))
        for key, values in repeated.items()
    ]
    assert sorted(actual.collect()) == expected


def test_running_totals_accumulate_across_range_partitions(
    spark, skewed, unmerged_shuffles
):
    ranges = ordering.Ranges.of(spark.createDataFrame(skewed), ["key"], ["id"])
    sum_columns = {"total": F.col("weight")}
    min_columns = {"least": F.col("value")}
    totals_df = ranges.with_running_totals(sum_columns, min_columns).rows
    actual = to_pandas(totals_df).sort_values("id", ignore_index=True)
    groups = skewed.groupby("key")
    assert actual[actual.key == 0].range_no.nunique() >= 4
    assert actual.total.tolist() == groups.weight.cumsum().tolist()
    assert actual.least.tolist() == groups.value.cummin().tolist()
    assert actual.total_overall.tolist() == groups.weight.transform("sum").tolist()


def test_with_rank_supports_descending_order(spark, skewed, unmerged_shuffles):
    actual = to_pandas(
        ordering.with_rank(
            spark.createDataFrame(skewed), ["key"], [F.desc("value"), "id"], "place"
        )
    )
    assert (
        actual.sort_values("id").place.tolist()
        == skewed.groupby("key").value.rank("first", ascending=False).tolist()
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "EXPANSION_CHUNK", 10)
    counts = [None, -1, 0, 1, 10, 11, 1005]
    repeated_df = ordering.repeat_rows(
        create_small_df(spark, [(count,) for count in counts], "n int"), "n", "i"
    )
    assert sorted(repeated_df.collect()) == [
        (count, i) for count in counts[1:] for i in range(count)
    ]
    assert max_partition_fraction(repeated_df) < 0.3


def test_random_positions_spread_duplicates_and_ignore_partitioning(spark, monkeypatch):
    monkeypatch.setattr(ordering, "EXPANSION_CHUNK", 100)
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, NULL, id) AS x")

    def assign_positions(input_df):
        positioned_df = ordering.with_random_position(
            ordering.with_row_key(input_df), seed=1
        )
        return to_pandas(positioned_df).sort_values("position", ignore_index=True)

    actual = assign_positions(df)
    assert actual.position.tolist() == list(range(3000))
    assert actual.row_key.is_unique
    assert 400 < actual.x[:1500].isna().sum() < 600
    assert actual.equals(assign_positions(df.repartition(5)))


def test_dense_ids_have_no_gaps_when_partitions_are_uneven_or_empty(spark):
    df = spark.range(0, 1000, numPartitions=10).where(
        "id < 150 OR id % 7 = 0 AND id > 600"
    )
    actual = to_pandas(ordering.with_dense_id(df, "dense"))
    assert sorted(actual.dense) == list(range(df.count()))
    assert set(actual.n_rows) == {df.count()}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_salts_keys_above_broadcast_threshold(
    spark, skewed, monkeypatch, unmerged_shuffles, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 40)
    lookup = pd.DataFrame({"key": np.arange(30), "label": np.arange(30) * 2.0})
    joined_df = joins.join_lookup(
        spark.createDataFrame(skewed),
        spark.createDataFrame(lookup),
        ["key"],
        "id",
        16,
        how,
    )
    expected = skewed.merge(lookup, how=how).sort_values("id", ignore_index=True)
    assert (
        to_pandas(joined_df)
        .sort_values("id", ignore_index=True)[expected.columns]
        .equals(expected)
    )
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("tasks", [None, 5])
def test_sum_vectors_with_and_without_shuffle(spark, tasks):
    def partial_sums(batch: pa.RecordBatch):
        yield np.array([batch.num_rows, batch["id"].to_numpy().sum()])

    df = spark.range(0, 100, numPartitions=5)
    assert vectors.sum_vectors(df.where("id < 50"), partial_sums, tasks).tolist() == [
        50,
        1225,
    ]
    assert vectors.sum_vectors(df.where("id < 0"), partial_sums, tasks) is None
