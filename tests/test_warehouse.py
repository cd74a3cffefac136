"""Tests for warehouse tables, the model store and shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from faremill.session import overriding
from faremill.sources.models import Model, ModelStore, model_batches, get_latest_models
from faremill.sources.storage import HadoopFiles, get_shared_folder
from faremill.sources.tables import read_table
from faremill.sources.warehouse import Warehouse
from tests.expected import query_arrow_table


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_table_can_be_overwritten_while_being_read(spark, warehouse):
    original_df = warehouse.publish("numbers", spark.range(3))
    warehouse.publish("numbers", original_df.selectExpr("id + 10 AS id"))
    Warehouse(spark, warehouse.root).register("numbers")
    assert ids(spark.sql("SELECT * FROM numbers")) == [10, 11, 12]
    assert ids(original_df) == [0, 1, 2]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    failing_df = spark.range(0, 4, numPartitions=1).filter(
        F.assert_true(F.col("id") < 2).isNull()
    )
    warehouse.publish("old", spark.range(1))
    for name in ("old", "new"):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            warehouse.publish(name, failing_df)
    assert ids(warehouse.table("old")) == [0]
    assert not warehouse.finished("new")
    with pytest.raises(LookupError, match="new"):
        warehouse.table("new")


def test_finished_status_is_scoped_to_run_id(spark, warehouse):
    warehouse.publish("numbers", spark.range(1))
    assert Warehouse(spark, warehouse.root, warehouse.run_id, attempt=2).finished(
        "numbers"
    )
    assert not Warehouse(spark, warehouse.root).finished("numbers")


def test_replayed_batch_is_written_once(spark, warehouse):
    for batch_id in (0, 1, 1):
        batch_df = spark.range(batch_id, batch_id + 1)
        warehouse.append("plain", batch_df, batch_id=batch_id)
        warehouse.route(
            batch_df.withColumn("to", F.lit("a")),
            "to",
            {"a": ["id"], "b": ["id"]},
            batch_id,
        )
    assert [ids(warehouse.table(name)) for name in ("plain", "a", "b")] == [
        [0, 1],
        [0, 1],
        [],
    ]


def test_append_rejects_stale_batch_id_after_checkpoint_loss(spark, warehouse):
    for batch_id in (0, 1):
        warehouse.append("numbers", spark.range(1), batch_id=batch_id)
    with pytest.raises(ValueError, match="holds batch 1"):
        warehouse.append("numbers", spark.range(1), batch_id=0)


def test_before_commit_hook_can_abort_write(spark, warehouse):
    def reject_commit(name, commit):
        raise PermissionError(f"{name} {commit.version}")

    warehouse.publish("numbers", spark.range(1))
    with pytest.raises(PermissionError, match="numbers 1"):
        Warehouse(spark, warehouse.root, before_commit=reject_commit).publish(
            "numbers", spark.range(5)
        )
    assert ids(warehouse.table("numbers")) == [0]


def test_append_to_published_table_is_rejected(spark, warehouse):
    warehouse.publish("numbers", spark.range(1))
    with pytest.raises(ValueError, match="append"):
        warehouse.append("numbers", spark.range(1))


def test_replace_partitions_preserves_other_partitions_and_can_clear_targets(
    spark, warehouse
):
    df = spark.range(6).withColumn("part", F.col("id") % 3)
    warehouse.publish("numbers", df, partition_by=["part"])
    warehouse.replace_partitions("numbers", df.filter("id = 1"), "part", [1, 2])
    assert ids(warehouse.table("numbers")) == [0, 1, 3]
    warehouse.replace_partitions("numbers", df.limit(0), "part", [0, 1])
    assert ids(warehouse.table("numbers")) == []


def test_models_round_trip_and_last_write_wins_per_name(spark, warehouse, awkward_dir):
    newest, slash_named, older, capitalized, oldest = get_latest_models(
        read_table(spark, awkward_dir, "fare_models"), 5
    )
    ModelStore(warehouse).save(newest, slash_named, capitalized, older)
    ModelStore(warehouse).save(oldest)

    store = ModelStore(Warehouse(spark, warehouse.root))
    records = {
        record["model_id"]: record
        for record in query_arrow_table(awkward_dir, "FROM fare_models").to_pylist()
    }
    for model in (oldest, slash_named, capitalized):
        assert store.load(model.name).to_record() == records[model.model_id]
    with pytest.raises(LookupError, match="NET"):
        store.load("NET")


def test_new_model_is_saved_as_latest(spark, warehouse, awkward_dir):
    (existing_model,) = get_latest_models(
        read_table(spark, awkward_dir, "fare_models"), 1
    )
    store = ModelStore(warehouse)
    store.save(existing_model, Model("fresh", existing_model.network))
    assert [model.name for model in get_latest_models(store.current(), 2)] == [
        "fresh",
        existing_model.name,
    ]


def test_model_batches_include_all_models_and_respect_max_bytes(spark, awkward_dir):
    batches = list(
        model_batches(read_table(spark, awkward_dir, "fare_models"), max_bytes=12_000)
    )
    assert sum(map(len, batches)) == 5 > len(batches) > 1
    assert all(
        sum(network.parameters.nbytes for network in batch.values()) <= 12_000
        for batch in batches
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert get_shared_folder(make_fake_session("hdfs://shared/")) == "hdfs://shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(None))


def test_make_scratch_rejects_existing_directory(spark, tmp_path: Path):
    with pytest.raises(FileExistsError):
        HadoopFiles(spark, str(tmp_path)).make_scratch(str(tmp_path))


def test_overridden_config_is_restored_after_error(spark):
    config_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.openCostInBytes"]
    original_values = [spark.conf.get(key) for key in config_keys]
    with pytest.raises(ZeroDivisionError), overriding(
        spark, dict.fromkeys(config_keys, 3)
    ):
        assert [spark.conf.get(key) for key in config_keys] == ["3", "3"]
        raise ZeroDivisionError
    assert [spark.conf.get(key) for key in config_keys] == original_values


def test_compaction_preserves_rows_and_last_batch_id_and_allows_appends(
    spark, warehouse
):
    def append_batch(batch_id: int) -> None:
        warehouse.append(
            "log", spark.range(2).withColumn("batch", F.lit(batch_id)), ["id"], batch_id
        )

    append_batch(0)
    append_batch(1)
    warehouse.compact("log")
    assert {Path(path).parts[-3] for path in warehouse.table("log").inputFiles()} == {
        "version=000000002"
    }
    append_batch(1)
    append_batch(2)
    assert sorted(warehouse.table("log").collect()) == [
        (batch_id, row_id) for batch_id in range(3) for row_id in range(2)
    ]
