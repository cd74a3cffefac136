"""Test splitting, sampling, shuffling and estimation jobs, whose results are specified by invariants."""

import math

import numpy as np
import pandas as pd
import pytest

from faremill.operators.batching import assign_batches
from faremill.operators.splitting import with_split
from faremill.plans import (
    evaluation,
    exploration,
    feeding,
    preparation,
    quality,
    scoring,
    stages,
)
from faremill.plans.inputs import read_plausible_trips
from faremill.sources.tables import read_table
from faremill.sources.warehouse import Warehouse
from faremill.spec import MODEL_COLUMNS, ROW_BYTES
from tests import made_up
from tests.expected import assert_within_rank_error, to_pandas, query_pandas_df


def assert_binomial(count: int, n_trials: int, probability: float) -> None:
    assert abs(count - n_trials * probability) <= 4 * math.sqrt(
        n_trials * probability * (1 - probability)
    )


def assert_uncorrelated(left: pd.Series, right: pd.Series) -> None:
    assert abs(left.rank().corr(right.rank())) < 5 / math.sqrt(len(left))


@pytest.fixture(scope="module")
def exported_trips(medium_dir, data_dir_of):
    """Build a trips table from the export lines with status 'ok', using each line's row index as its trip_id."""
    lines = query_pandas_df(
        medium_dir, "SELECT * FROM parsed_lines WHERE status = 'ok'"
    )
    trips = (
        lines.assign(trip_id=lines.index)
        .astype({"passenger_count": "Int32"})
        .astype(object)
    )
    data_dir = data_dir_of(trips=trips.where(trips.notna(), None).to_dict("records"))
    return query_pandas_df(data_dir, "SELECT * FROM raw_trips").join(
        lines[["file_name", "line_no"]], on="trip_id"
    )


def assert_prepared(actual: pd.DataFrame, raw: pd.DataFrame) -> None:
    actual = actual.sort_values(["file_name", "line_no"], ignore_index=True)
    limit_km = actual.distance_km.max() * (1 + 1e-12)
    assert 0.98 <= (raw.distance_km.dropna() <= limit_km).mean() < 1
    expected = raw[raw.sound_route & raw.sound_fare & (raw.distance_km <= limit_km)]
    columns = ["file_name", "line_no", *MODEL_COLUMNS]
    expected = expected[columns].sort_values(columns[:2], ignore_index=True)
    pd.testing.assert_frame_equal(actual[columns], expected, check_dtype=False)
    is_train = actual.split == "train"
    assert (
        actual.monotonic_id[is_train].is_unique
        and (actual.monotonic_id[is_train] >= 0).all()
    )
    assert actual.monotonic_id[~is_train].isna().all()


def test_random_split_of_csv_exports(spark, medium_dir, exported_trips, tmp_path):
    actual = to_pandas(
        preparation.prepare_csv_random_split(spark, medium_dir, str(tmp_path))
    )
    assert_prepared(actual, exported_trips)
    assert_binomial((actual.split == "train").sum(), len(actual), 0.95)
    for column in ("fare_amount", "line_no", "pickup_latitude"):
        assert_uncorrelated(actual.split == "train", actual[column])
    assert (
        Warehouse(spark, str(tmp_path)).table("valid").count()
        == (actual.split == "valid").sum()
    )


def test_chronological_split_of_csv_exports(spark, medium_dir, exported_trips):
    actual = to_pandas(preparation.prepare_chronological_split(spark, medium_dir))
    assert_prepared(actual, exported_trips)
    pickup_times = actual.groupby("split").pickup_datetime
    assert pickup_times.max()["train"] < pickup_times.min()["valid"]
    assert_within_rank_error(
        pickup_times.min()["valid"], actual.pickup_datetime, 0.95, 0.001
    )


@pytest.mark.parametrize("kind", ["random", "chronological", "keyed"])
def test_split_is_independent_of_input_partitioning(spark, awkward_dir, kind):
    trips_df = read_table(spark, awkward_dir, "trips")
    input_dfs = trips_df, trips_df.repartition(5)
    original_df, repartitioned_df = (
        stages.split_trips(df, kind, 0.7).select("trip_id", "split") for df in input_dfs
    )
    assert sorted(original_df.collect()) == sorted(repartitioned_df.collect())


def test_only_random_split_leaks_duplicate_trips(spark, awkward_dir):
    actual = {
        row.split_method: row
        for row in exploration.split_leakage(spark, awkward_dir).collect()
    }
    trips = query_pandas_df(awkward_dir, "FROM plausible_trips")
    cutoff = trips.pickup_datetime.sort_values().iloc[(95 * len(trips) + 99) // 100 - 1]
    for method, is_validation in {
        "keyed": trips.split == "valid",
        "chronological": trips.pickup_datetime >= cutoff,
    }.items():
        assert actual[method][1:] == (sum(~is_validation), sum(is_validation), 0, 0, 0)

    random_split = to_pandas(
        with_split(
            read_plausible_trips(spark, awkward_dir).select(
                "trip_id", "pickup_datetime"
            ),
            "random",
        )
    )
    train_ids, valid_ids = (
        random_split.trip_id[random_split.split == split]
        for split in ("train", "valid")
    )
    leaked = valid_ids[valid_ids.isin(train_ids)]
    assert actual["random"][1:] == (
        len(train_ids),
        len(valid_ids),
        leaked.nunique(),
        len(leaked),
        len(leaked) / len(valid_ids),
    )
    assert 7 in set(leaked)


def test_tuning_sample_keeps_all_rows_of_small_train_table(spark, awkward_dir):
    train = query_pandas_df(
        awkward_dir, "SELECT trip_id FROM clean_trips WHERE split = 'train'"
    )
    assert sorted(
        to_pandas(preparation.tuning_sample(spark, awkward_dir)).trip_id
    ) == sorted(train.trip_id)


def test_tuning_sample_fits_memory_budget_and_samples_duplicates_independently(
    spark, awkward_dir
):
    def sample_trip_ids(df) -> list[int]:
        warehouse = Warehouse(spark)
        stages.prepare(warehouse, df)
        return sorted(
            to_pandas(
                stages.publish_tuning_sample(
                    warehouse, worker_memory=400 * ROW_BYTES * 10
                )
            ).trip_id
        )

    trips_df = read_table(spark, awkward_dir, "trips")
    train_ids = query_pandas_df(
        awkward_dir, "SELECT trip_id FROM clean_trips WHERE split = 'train'"
    ).trip_id
    sampled_ids = sample_trip_ids(trips_df)
    assert sampled_ids == sample_trip_ids(trips_df.repartition(3))
    assert set(sampled_ids) <= set(train_ids)
    assert_binomial(len(sampled_ids), len(train_ids), 400 / len(train_ids))
    assert_binomial(sampled_ids.count(7), (train_ids == 7).sum(), 400 / len(train_ids))


def test_measured_row_size_matches_budgeted_row_bytes(spark, small_dir):
    measured = feeding.measure_row_memory(spark, small_dir).first()
    assert measured.n_rows == len(
        query_pandas_df(small_dir, "SELECT 1 FROM clean_trips WHERE split = 'train'")
    )
    assert (measured.bytes_per_row, measured.max_rows, measured.n_loads) == (
        ROW_BYTES,
        11930464,
        1,
    )


def test_loads_are_balanced_and_split_into_full_batches(spark):
    actual = to_pandas(
        assign_batches(
            spark.range(0, 2000, numPartitions=6).where("id % 2 = 0 OR id < 6"), 300, 64
        )
    )
    assert actual.row_id.is_unique and actual.id.is_unique and len(actual) == 1003
    assert (actual.load_no == actual.row_id % 4).all()
    for _, load in actual.sort_values("row_id").groupby("load_no"):
        assert len(load) in (250, 251)
        assert load.batch_no.tolist() == [index // 64 for index in range(len(load))]
        assert (load.batch_rows == load.groupby("batch_no").id.transform("size")).all()


def test_minibatch_feed_contains_each_plausible_row_once(spark, awkward_dir):
    actual = to_pandas(feeding.minibatch_feed(spark, awkward_dir, load_rows=500))
    assert sorted(actual.trip_id) == sorted(
        query_pandas_df(awkward_dir, "FROM plausible_trips").trip_id
    )
    assert actual.row_id.is_unique and actual.load_no.value_counts().max() <= 500


def test_epochs_are_shuffled_independently(spark, medium_dir):
    actual = to_pandas(feeding.epoch_shuffle(spark, medium_dir))
    trips = query_pandas_df(medium_dir, "FROM plausible_trips")
    assert (actual.batch_no == actual.position // 4096).all()
    for epoch in (1, 2, 3):
        assert sorted(actual.position[actual.epoch == epoch]) == list(range(len(trips)))
        assert sorted(actual.trip_id[actual.epoch == epoch]) == sorted(trips.trip_id)
    positions = actual.groupby(["trip_id", "epoch"]).position.min().unstack()
    assert_uncorrelated(positions[1], positions[2])
    assert_uncorrelated(positions[2], positions[3])
    assert_uncorrelated(positions[3], trips.groupby("trip_id").pickup_datetime.min())


def test_holdout_split_is_exact_and_random_with_duplicates(spark, awkward_dir):
    actual = to_pandas(feeding.tuning_holdout_split(spark, awkward_dir)).sort_values(
        "position", ignore_index=True
    )
    trips = query_pandas_df(awkward_dir, "FROM plausible_trips")
    assert sorted(zip(actual.trip_id, actual.fare_amount)) == sorted(
        zip(trips.trip_id, trips.fare_amount)
    )
    assert actual.position.tolist() == list(range(len(trips)))
    assert (
        actual.split
        == np.where(actual.position < len(trips) * 4 // 5, "fit", "holdout")
    ).all()
    assert_uncorrelated(actual.position, actual.fare_amount)


def test_distance_limits_are_within_rank_error(spark, medium_dir):
    distances = to_pandas(
        preparation.trip_distances(spark, medium_dir)
    ).distance_km.dropna()
    limits = {
        row.accuracy: row
        for row in quality.distance_limit_approx(spark, medium_dir).collect()
    }
    for accuracy, rank_error in {"default": 0.01, "tight": 0.0001, "exact": 0}.items():
        row = limits[accuracy]
        assert_within_rank_error(row.limit_km, distances, 0.99, rank_error)
        assert (row.n_rows, row.rows_above) == (
            len(distances),
            sum(distances > row.limit_km),
        )
    exact_limit = query_pandas_df(medium_dir, "FROM distance_limit").limit_km[0]
    assert limits["exact"].limit_km == pytest.approx(exact_limit, rel=1e-12)


def test_monthly_quantiles_are_within_rank_error(spark, large_dir):
    trips = query_pandas_df(
        large_dir, "SELECT pickup_month, fare_amount, distance_km FROM raw_trips"
    )
    trips = trips.dropna(subset="pickup_month")
    trips_by_month = {"all": trips, **dict(iter(trips.groupby("pickup_month")))}
    actual = quality.monthly_quantiles_approx(spark, large_dir).collect()
    assert len(actual) == 2 * len(trips_by_month)
    for row in actual:
        values = trips_by_month[row.pickup_month][row.measure].dropna().round(9)
        assert row.n_values == len(values)
        for name, probability in quality.MONTHLY_QUANTILES.items():
            assert_within_rank_error(np.round(row[name], 9), values, probability, 0.001)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_fleet_error_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    errors = (
        query_pandas_df(data_dir, "SELECT fleet_id, miss FROM scored_trips")
        .groupby("fleet_id")
        .miss
    )
    actual = evaluation.fleet_error_quantiles_approx(spark, data_dir).collect()
    assert {row.fleet_id: row.n_rows for row in actual} == errors.size().to_dict()
    for row in actual:
        for name, probability in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert_within_rank_error(
                np.round(row[name], 8),
                errors.get_group(row.fleet_id).round(8),
                probability,
                0.01,
            )


def test_single_train_row_is_scaled_by_minimum_divisor(spark, data_dir_of):
    data_dir = data_dir_of(trips=[made_up.trip(1)])
    assert preparation.standardized_features(spark, data_dir).first().conts == [0.0] * 6
    stats = preparation.train_feature_stats(spark, data_dir).first()
    assert (stats.train_rows, stats.distance_km_stddev) == (1, None)


@pytest.mark.parametrize(
    "job",
    [
        preparation.prepare_csv_random_split,
        preparation.prepare_chronological_split,
        preparation.tuning_sample,
        exploration.split_leakage,
        scoring.score_trip_csv,
        feeding.minibatch_feed,
        feeding.epoch_shuffle,
        feeding.tuning_holdout_split,
        quality.monthly_quantiles_approx,
        evaluation.fleet_error_quantiles_approx,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model_only_dir, job):
    assert (
        job(
            spark, model_only_dir if job is scoring.score_trip_csv else empty_dir
        ).collect()
        == []
    )


def test_empty_input_returns_null_distance_limit_and_row_size(spark, empty_dir):
    assert {
        tuple(row)[1:]
        for row in quality.distance_limit_approx(spark, empty_dir).collect()
    } == {(0, None, 0)}
    assert feeding.measure_row_memory(spark, empty_dir).select(
        "n_rows", "bytes_per_row"
    ).first() == (0, None)
