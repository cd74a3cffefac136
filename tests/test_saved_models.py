"""Tests for model inspection and fine-tuning jobs, checked against a reference forward pass."""

import copy

import numpy as np
import pytest

from faremill.operators import inspection as probes
from faremill.operators.scoring import quote_requests, score_models
from faremill.plans import inspection, scoring, training
from faremill.plans.inputs import load_latest_model, read_plausible_trips
from faremill.sources.models import ModelStore, model_batches
from faremill.sources.tables import read_table
from faremill.spec import FEATURES
from tests import made_up
from tests.expected import (
    assert_same_rows,
    to_pandas,
    reference_forward_pass,
    mean_smooth_l1,
    get_latest_model_record,
    rmse,
    query_pandas_df,
)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def case(request):
    """Return a data directory, its latest model record and the trips that model can score."""
    data_dir = request.getfixturevalue(request.param)
    return (
        data_dir,
        get_latest_model_record(data_dir),
        query_pandas_df(data_dir, "FROM scored_trips"),
    )


def test_loss_gradient_matches_finite_differences(spark, case):
    data_dir, model, trips = case

    def compute_perturbed_loss(row, delta: float) -> float:
        perturbed_model = copy.deepcopy(model)
        params = (
            perturbed_model["hidden_layers"][row.layer_no - 1]
            if row.layer_no
            else perturbed_model
        )
        params = params if row.tensor in params else perturbed_model["input_norm"]
        tensor = np.array(params[row.tensor])
        tensor[(row.i, row.j)[: tensor.ndim]] += delta
        params[row.tensor] = tensor
        return mean_smooth_l1(
            reference_forward_pass(perturbed_model, trips)[0] - trips.fare_amount
        )

    actual = to_pandas(inspection.loss_gradient(spark, data_dir)).sort_values(
        ["tensor", "layer_no", "i", "j"]
    )
    assert (
        len(actual) == load_latest_model(spark, data_dir).network.layout.trainable_size
    )
    for row in (
        actual.groupby(["tensor", "layer_no"])
        .sample(4, replace=True, random_state=1)
        .itertuples()
    ):
        assert row.gradient == pytest.approx(
            (compute_perturbed_loss(row, 1e-7) - compute_perturbed_loss(row, -1e-7))
            / 2e-7,
            abs=1e-6,
        )


def test_batch_norm_recalibration_updates_layers_sequentially(spark, case, warehouse):
    data_dir, model, trips = case
    expected = []
    for layer, params in enumerate([model["input_norm"], *model["hidden_layers"]]):
        norm_inputs = reference_forward_pass(model, trips)[1][layer]
        params["running_mean"], params["running_var"] = norm_inputs.mean(
            axis=0
        ), norm_inputs.var(axis=0, ddof=1)
        unit_stats = zip(params["running_mean"], params["running_var"])
        expected += [
            (layer, unit, mean, variance)
            for unit, (mean, variance) in enumerate(unit_stats)
        ]

    actual = np.array(
        sorted(
            training.recalibrate_batch_norm(spark, data_dir, warehouse.root).collect()
        )
    )
    assert actual == pytest.approx(np.array(expected), rel=1e-9, abs=0)
    store = ModelStore(warehouse)
    assert store.load(model["model_name"]).to_record() == get_latest_model_record(
        data_dir
    )
    saved = store.load(f"{model['model_name']}_recalibrated").to_record()
    assert reference_forward_pass(saved, trips)[0] == pytest.approx(
        reference_forward_pass(model, trips)[0]
    )


def test_finetuning_updates_only_output_layer(spark, case, warehouse):
    data_dir, model, trips = case
    activations = reference_forward_pass(model, trips)[2]
    weight = np.array(model["out_weight"])
    bias = model["out_bias"]
    actual = sorted(
        training.finetune_output_layer(spark, data_dir, warehouse.root).collect()
    )
    assert [row.step for row in actual] == list(range(11))
    for row in actual:
        errors = activations @ weight + bias - trips.fare_amount.to_numpy()
        expected = [*weight, bias, mean_smooth_l1(errors), rmse(errors)]
        assert [*row.out_weight, *row[2:]] == pytest.approx(expected, rel=1e-9)
        output_grads = np.clip(errors, -1, 1) / len(errors)
        weight = 0.9995 * weight - 0.05 * output_grads @ activations
        bias = bias - 0.05 * output_grads.sum()
    saved = ModelStore(warehouse).load(f"{model['model_name']}_finetuned").to_record()
    assert (saved["out_weight"], saved["hidden_layers"]) == (
        actual[-1].out_weight,
        model["hidden_layers"],
    )


def test_permuted_rmse_approximates_mean_over_global_permutations(spark, medium_dir):
    model = get_latest_model_record(medium_dir)
    trips = query_pandas_df(medium_dir, "FROM scored_trips")
    actual = {
        row.feature: row
        for row in inspection.permutation_importance(spark, medium_dir).collect()
    }
    rng = np.random.default_rng(1)
    for feature in FEATURES:
        permuted_dfs = (
            trips.assign(**{feature: rng.permutation(trips[feature])}) for _ in range(5)
        )
        expected = np.mean(
            [
                rmse(reference_forward_pass(model, df)[0] - trips.fare_amount)
                for df in permuted_dfs
            ]
        )
        row = actual[feature]
        assert row.permuted_rmse == pytest.approx(expected, rel=0.03)
        assert (row.n_rows, row.base_rmse) == pytest.approx(
            (len(trips), rmse(trips.miss))
        )
        assert row.importance == row.permuted_rmse - row.base_rmse


def test_dropout_uncertainty_matches_monte_carlo_reference(spark, case):
    data_dir, model, trips = case
    trips = trips.drop_duplicates("trip_id").sort_values("trip_id", ignore_index=True)
    rng = np.random.default_rng(1)

    def apply_dropout(values: np.ndarray) -> np.ndarray:
        return values * (rng.random(values.shape) >= model["dp"]) / (1 - model["dp"])

    samples = np.array(
        [reference_forward_pass(model, trips, apply_dropout)[0] for _ in range(300)]
    )
    actual = to_pandas(inspection.dropout_fare_spread(spark, data_dir)).sort_values(
        "trip_id", ignore_index=True
    )
    assert actual.trip_id.equals(trips.trip_id)
    assert actual.predicted_fare.to_numpy() == pytest.approx(
        trips.predicted_fare.to_numpy()
    )
    assert (
        (actual.mean_fare - samples.mean(axis=0)) / samples.std(axis=0)
    ).std() == pytest.approx(20**-0.5, rel=0.15)
    assert (actual.stddev_fare**2 / samples.var(axis=0)).mean() == pytest.approx(
        1, rel=0.1
    )


def test_randomized_inspections_are_independent_of_partitioning(spark, awkward_dir):
    trips = read_plausible_trips(spark, awkward_dir)
    network = load_latest_model(spark, awkward_dir).network
    for inspect_fn in (
        probes.feature_importance,
        lambda *args: probes.estimate_dropout_uncertainty(*args, passes=3),
    ):
        assert_same_rows(
            inspect_fn(trips, network).toArrow(),
            inspect_fn(trips.repartition(5), network).toArrow(),
        )


def test_csv_scoring_matches_table_scoring(spark, data_dir_of):
    # Synthetic lines: three valid rows, a non-numeric passenger count, a truncated row and a repeated header.
    texts = [
        *map(made_up.line, (1, 2, 3)),
        made_up.line(4, passenger_count="two"),
        "5,9.5",
        made_up.HEADER,
    ]
    numbered_lines = enumerate([made_up.HEADER, *texts], 1)
    lines = [
        {"file_name": "trips.csv", "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]
    trips = [made_up.trip(trip_id) for trip_id in (1, 2, 3)]
    models = [made_up.make_model_record(1, "net", 1, [8])]
    data_dir = data_dir_of(trip_lines=lines, trips=trips, fare_models=models)

    actual = to_pandas(scoring.score_trip_csv(spark, data_dir)).sort_values("trip_id")
    expected = query_pandas_df(
        data_dir, "FROM scored_trips ORDER BY trip_id"
    ).predicted_fare
    assert actual.trip_id.dropna().tolist() == [1, 2, 3, 4, 5]
    assert actual.predicted_fare.tolist()[:3] == pytest.approx(expected.tolist())
    assert actual.predicted_fare.iloc[3:].isna().all()


def test_results_are_independent_of_model_batch_size(spark, awkward_dir):
    models, requests = (
        read_table(spark, awkward_dir, name)
        for name in ("fare_models", "fare_requests")
    )
    sizes = 12_000, 2**20
    quotes = (
        quote_requests(requests, models, size).select(
            "request_id", "status", "predicted_fare"
        )
        for size in sizes
    )
    assert_same_rows(*(df.toArrow() for df in quotes))
    scores = (
        score_models(
            read_plausible_trips(spark, awkward_dir), model_batches(models, size)
        )
        for size in sizes
    )
    assert_same_rows(*(df.toArrow() for df in scores))


@pytest.mark.parametrize(
    "tables",
    [
        {"fare_models": [made_up.make_model_record(1, "net", 1, [8])]},
        {"trips": [made_up.trip(1)] * 3},
    ],
)
@pytest.mark.parametrize(
    "job",
    [
        inspection.loss_gradient,
        inspection.permutation_importance,
        inspection.dropout_fare_spread,
        training.recalibrate_batch_norm,
        training.finetune_output_layer,
        training.warm_start_retrain,
    ],
)
def test_returns_no_rows_when_trips_or_models_are_missing(
    spark, data_dir_of, job, tables
):
    assert job(spark, data_dir_of(**tables)).collect() == []


def test_partial_dependence_scores_every_trip_at_each_hour(spark, case):
    data_dir, model, trips = case
    hourly_fares = [
        reference_forward_pass(model, trips.assign(hour=hour, am_pm=hour // 12))[0]
        for hour in range(24)
    ]
    expected = [
        (hour, len(fares), fares.mean(), fares.min(), fares.max())
        for hour, fares in enumerate(hourly_fares)
    ]
    actual = sorted(inspection.fare_dependence_on_hour(spark, data_dir).collect())
    assert np.array(actual) == pytest.approx(np.array(expected))


def test_hour_without_embedding_has_no_predictions(spark, data_dir_of):
    model = made_up.make_model_record(1, "mornings", 1, [8], am_pm_embedding=[[0.5]])
    data_dir = data_dir_of(fare_models=[model], trips=[made_up.trip(1)])
    actual = sorted(inspection.fare_dependence_on_hour(spark, data_dir).collect())
    assert [row.n_rows for row in actual] == [1] * 12 + [0] * 12
    assert actual[-1] == (23, 0, None, None, None)
