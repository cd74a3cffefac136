"""Test the CLI using the shared test SparkSession."""

import math
import shutil
from pathlib import Path

import pandas as pd
import pytest

from faremill import cli
from faremill.catalog import get_job_summary
from faremill.operators.corrections import corrected_trips
from faremill.plans.stages import prepared_rows
from faremill.sources.models import ModelStore
from faremill.sources.tables import read_table
from faremill.spec import COORDINATES
from tests import made_up
from tests.expected import (
    assert_same_rows,
    to_pandas,
    query_pandas_df,
    get_expected_result,
)


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_train_accepts_different_csv_schema_and_resumes_by_run_id(
    warehouse, tmp_path, capsys
):
    # Synthetic trips with a string key instead of trip_id and no remark column.
    header = made_up.HEADER.replace("trip_id", "key").removesuffix(",remark")
    lines = (f"k{made_up.line(trip_id)[:-1]}" for trip_id in range(2000))
    (tmp_path / "trips.csv").write_text("\n".join([header, *lines]))
    command = [
        "train",
        str(tmp_path / "trips.csv"),
        warehouse.root,
        "--run-id",
        "first",
        "--model-name",
        "cabs/2024",
    ]
    command += [
        "--train-fraction",
        "0.8",
        "--max-evals",
        "4",
        "--parallelism",
        "2",
        "--epochs",
        "4",
    ]

    outputs = []
    for _ in range(2):
        cli.main(command)
        outputs.append(capsys.readouterr().out)
    assert outputs[0] == outputs[1]
    assert (
        float(outputs[0].split()[-1])
        < 0.6 * warehouse.table("valid").selectExpr("stddev(fare_amount)").first()[0]
    )
    assert [
        warehouse.next_version(name)
        for name in ("train", "runs/first/trials", "runs/first/epochs")
    ] == [1, 2, 4]
    assert ModelStore(warehouse).load("cabs/2024").network.layout.embeddings == (
        (24, 12),
        (2, 1),
        (7, 4),
    )

    with pytest.raises(ValueError, match="began with train_fraction=0.8, epochs=4"):
        cli.main(
            [*command, "--train-fraction", "0.9", "--epochs", "5", "--parallelism", "1"]
        )


def test_predict_scores_unlabelled_rides_and_preserves_input_columns(
    spark, awkward_dir, warehouse, tmp_path
):
    ModelStore(warehouse).save_table(read_table(spark, awkward_dir, "fare_models"))
    trips = query_pandas_df(
        awkward_dir,
        "FROM scored_trips WHERE trip_id BETWEEN 20 AND 40 ORDER BY trip_id",
    )
    rides = trips[[*COORDINATES, "passenger_count", "pickup_datetime"]].assign(
        key=trips.index
    )
    rides.loc[0, "passenger_count"] = 0
    rides.to_csv(tmp_path / "rides.csv", index=False)

    cli.main(
        [
            "predict",
            str(tmp_path / "rides.csv"),
            warehouse.root,
            str(tmp_path / "fares"),
            "--model-name",
            "net",
        ]
    )
    actual = pd.read_parquet(tmp_path / "fares").astype({"key": int}).sort_values("key")
    assert list(actual.columns) == [*rides.columns, "predicted_fare"]
    assert actual.predicted_fare.tolist() == pytest.approx(
        [math.nan, *trips.predicted_fare[1:]], nan_ok=True
    )


def test_release_is_idempotent_and_released_model_scores_trips(
    spark, awkward_dir, warehouse, tmp_path
):
    ModelStore(warehouse).save_table(read_table(spark, awkward_dir, "fare_models"))
    for name in ("Net", "net", "Net"):
        cli.main(["release", warehouse.root, str(tmp_path), "--model-name", name])
    assert sorted(pd.read_parquet(tmp_path / "fare_models.parquet").model_name) == [
        "Net",
        "net",
    ]

    shutil.copy(f"{awkward_dir}/trips.parquet", tmp_path)
    assert_same_rows(
        get_job_summary()["score_trips"](spark, str(tmp_path)).toArrow(),
        get_expected_result(awkward_dir, "score_trips"),
    )


def test_update_loads_each_batch_exactly_once(warehouse, data_dir_of):
    def write_batch(month: int) -> str:
        received_at = made_up.START.replace(month=month)
        return data_dir_of(
            trips=[
                made_up.trip(10 * month + i, received_at=received_at) for i in range(3)
            ]
        )

    for data_dir in map(write_batch, (6, 7, 7)):
        for table in ("monthly_trips", "current_stats"):
            cli.main(["update", table, data_dir, warehouse.root])
    assert (
        warehouse.table("monthly_trips").count(),
        warehouse.next_version("monthly_trips"),
    ) == (6, 2)
    assert set(
        warehouse.table("current_stats").select("load_month", "n_rows").collect()
    ) == {("2024-07", 6)}


def test_batches_in_same_month_accumulate_and_survive_compaction(
    warehouse, data_dir_of
):
    for trip_ids in (range(4), range(4, 7)):
        data_dir = data_dir_of(
            trips=[
                made_up.trip(trip_id, received_at=made_up.START) for trip_id in trip_ids
            ]
        )
        for table in ("corrected_trips", "current_stats"):
            cli.main(["update", table, data_dir, warehouse.root])
    cli.main(["compact", "corrected_trips", warehouse.root])
    assert sorted(
        to_pandas(corrected_trips(warehouse, "corrected_trips")).trip_id
    ) == list(range(7))
    assert warehouse.table("current_stats").select("n_rows").collect() == [(7,)] * 6


def test_ingest_infers_csv_schema(warehouse, tmp_path, capsys):
    (tmp_path / "rides.csv").write_text("Key,tolls\nx,1\ny,2.5\n")
    cli.main(
        ["ingest", str(tmp_path / "rides.csv"), warehouse.root, "--table", "tolls"]
    )
    assert sorted(warehouse.table("tolls").collect()) == [
        ("rides.csv", 2, "x", 1.0),
        ("rides.csv", 3, "y", 2.5),
    ]
    assert "1.75" in capsys.readouterr().out


def test_restarted_streams_process_only_new_files(warehouse, tmp_path, data_dir_of):
    for folder in ("exports", "trips.parquet"):
        (tmp_path / folder).mkdir()
    for day, trip_ids in enumerate([(1, 2), (2, 3)]):
        (tmp_path / "exports" / f"{day}.csv").write_text(
            "\n".join([made_up.HEADER, *map(made_up.line, trip_ids)])
        )
        batch_dir = data_dir_of(trips=list(map(made_up.trip, trip_ids)))
        shutil.copy(
            f"{batch_dir}/trips.parquet", tmp_path / "trips.parquet" / f"{day}.parquet"
        )
        for name in ("ingest_exports", "prepare_trips"):
            cli.main(["stream", name, str(tmp_path), warehouse.root])
    assert sorted(to_pandas(warehouse.table("typed_trips")).trip_id) == [1, 2, 2, 3]
    assert sorted(to_pandas(prepared_rows(warehouse)).trip_id) == [1, 2, 3]


def test_job_publishes_to_warehouse_and_saves_result(
    spark, small_dir, warehouse, tmp_path
):
    cli.main(
        [
            "job",
            "score_requests",
            small_dir,
            "--warehouse",
            warehouse.root,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == warehouse.table("quotes").count()
        > 0
    )


def test_report_job_rejects_warehouse_option(small_dir):
    with pytest.raises(SystemExit, match="publishes no tables"):
        cli.main(["job", "trip_distances", small_dir, "--warehouse", "anywhere"])


def test_list_prints_job_descriptions(capsys):
    cli.main(["list"])
    assert (
        "cleaning_funnel               Count, for each month" in capsys.readouterr().out
    )
