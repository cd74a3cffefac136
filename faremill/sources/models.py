"""Model persistence: serialisation using the `fare_models` table schema, and a model store keyed by name."""

import logging
import time
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from faremill.model.network import EMBEDDINGS, ParameterLayout, Network
from faremill.sources.storage import HadoopFiles, materialize
from faremill.sources.tables import SCHEMAS, read_table, table_path
from faremill.sources.warehouse import Warehouse
from faremill.spec import CONTINUOUS

log = logging.getLogger(__name__)

# Maximum total size of the networks sent to the executors in one batch.
MODEL_BATCH_BYTES = 64 * 2**20

_NORM_TENSORS = ("gamma", "beta", "running_mean", "running_var")
_LAYER_TENSORS = ("weight", "bias", *_NORM_TENSORS)
_MATRICES = (*EMBEDDINGS, "weight")


@dataclass(frozen=True)
class Model:
    """A named network. `model_id` and `saved_at` default to the current time."""

    name: str
    network: Network
    model_id: int | None = field(default_factory=time.time_ns)
    saved_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    @classmethod
    def from_row(cls, row: Row) -> "Model":
        """Deserialise a model from a row of a models table."""
        embedding_shapes = [
            (len(row[name]), len(row[name][0]) if row[name] else 0)
            for name in EMBEDDINGS
        ]
        layout = ParameterLayout(
            embedding_shapes, [len(layer.bias) for layer in row.hidden_layers]
        )
        network = Network(
            layout,
            np.zeros(layout.size),
            tuple(row.feature_mean),
            tuple(row.feature_stddev),
            row.dp,
        )
        for (name, layer), tensor in network.tensors().items():
            if layer > 0:
                source_row = row.hidden_layers[layer - 1]
            else:
                source_row = row.input_norm if name in _NORM_TENSORS else row
            tensor[:] = np.reshape(source_row[name], tensor.shape)
        return cls(row.model_name, network, row.model_id, row.saved_at)

    def to_record(self) -> dict:
        """Serialise the model losslessly to a record for a models table."""
        tensors = self.network.tensors()

        def tensor_to_list(name: str, layer: int = 0) -> list:
            return (
                tensors[name, layer]
                if name in _MATRICES
                else tensors[name, layer].ravel()
            ).tolist()

        layers = range(1, len(self.network.layout.widths) + 1)
        return {
            "model_id": self.model_id,
            "model_name": self.name,
            "saved_at": self.saved_at,
            "dp": self.network.dropout,
            "feature_mean": list(self.network.feature_mean),
            "feature_stddev": list(self.network.feature_stddev),
            **{name: tensor_to_list(name) for name in EMBEDDINGS},
            "input_norm": {name: tensor_to_list(name) for name in _NORM_TENSORS},
            "hidden_layers": [
                {name: tensor_to_list(name, layer) for name in _LAYER_TENSORS}
                for layer in layers
            ],
            "out_weight": tensor_to_list("out_weight"),
            "out_bias": tensor_to_list("out_bias")[0],
        }


def models_to_df(spark: SparkSession, *models: Model) -> DataFrame:
    """Convert models to a DataFrame with the `fare_models` schema."""
    records = pa.Table.from_pylist([model.to_record() for model in models])
    return spark.createDataFrame(records, SCHEMAS["fare_models"]).coalesce(1)


def order_by_latest(models: DataFrame) -> DataFrame:
    """Sort models by `saved_at` descending, breaking ties by highest `model_id`."""
    return models.orderBy(F.desc("saved_at"), F.desc("model_id"))


def get_latest_models(models: DataFrame, count: int) -> list[Model]:
    """Return the `count` most recently saved models, latest first.

    If there are too few, the list is padded with placeholder models that have empty embeddings. These
    cannot score any trip, so reports are empty but keep their schema.
    """
    latest_models = [Model.from_row(row) for row in order_by_latest(models).take(count)]
    if len(latest_models) < count:
        log.warning(
            "Found %d saved models where %d are needed, so no trip can be scored.",
            len(latest_models),
            count,
        )
    layout = ParameterLayout([(0, 1)] * len(EMBEDDINGS), [1])
    zeros = (0.0,) * len(CONTINUOUS)
    placeholder = Model(
        "none", Network(layout, np.zeros(layout.size), zeros, zeros, 0.0), model_id=None
    )
    return latest_models + [placeholder] * (count - len(latest_models))


def get_latest_model(models: DataFrame) -> Model:
    """Return the latest model, or a placeholder if there is none. See `get_latest_models`."""
    return get_latest_models(models, 1)[0]


def require_latest_model(models: DataFrame) -> Model:
    """Return the latest model or raise, for jobs that must not overwrite predictions with a placeholder's output."""
    row = order_by_latest(models).first()
    if row is None:
        raise LookupError("There is no saved model to predict with.")
    return Model.from_row(row)


def filter_requested_models(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Return the requested models plus the latest model, which is the default for requests without a `model_id`."""
    required_ids = (
        requests.select("model_id")
        .distinct()
        .union(order_by_latest(models).select("model_id").limit(1))
    )
    return materialize(models.join(required_ids, "model_id", "left_semi"))


def model_batches(
    models: DataFrame, max_bytes: int = MODEL_BATCH_BYTES
) -> Iterator[dict[int, Network]]:
    """Yield networks keyed by model id, in batches of at most `max_bytes` to send to the executors.

    Thousands of typical networks fit in one batch. Beyond that, callers make one pass per batch.
    """
    batch, batch_bytes = {}, 0
    for row in models.toLocalIterator():
        network = Model.from_row(row).network
        if batch and batch_bytes + network.parameters.nbytes > max_bytes:
            yield batch
            batch, batch_bytes = {}, 0
        batch[row.model_id] = network
        batch_bytes += network.parameters.nbytes
    if batch:
        yield batch


class ModelStore:
    """Stores models by name in the warehouse table `models`. Each save supersedes earlier saves of the same name.

    Names are column values, not paths, so they may contain any character and are matched exactly.
    Superseded models remain in the table as history.
    """

    TABLE = "models"
    _SAVE_ORDER = ("save_no", "saved_at", "model_id")

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def save(self, *models: Model) -> None:
        """Save each model under its name, including its feature scaling statistics."""
        self.save_table(models_to_df(self._warehouse.spark, *models))

    def save_table(self, models: DataFrame) -> None:
        """Save all rows of a models table, equivalent to saving them one by one in (`saved_at`, `model_id`) order."""
        save_no = F.lit(self._warehouse.next_version(self.TABLE))
        self._warehouse.append(self.TABLE, models.withColumn("save_no", save_no))

    def current(self) -> DataFrame:
        """Return a models table with the latest version for each name."""
        latest_first_window = Window.partitionBy("model_name").orderBy(
            *map(F.desc, self._SAVE_ORDER)
        )
        ranked_versions = self._warehouse.table(self.TABLE).withColumn(
            "age", F.row_number().over(latest_first_window)
        )
        return ranked_versions.filter("age = 1").drop("save_no", "age")

    def load(self, name: str) -> Model:
        """Load the latest version of the named model."""
        versions = self._warehouse.table(self.TABLE).filter(F.col("model_name") == name)
        latest_row = versions.orderBy(*map(F.desc, self._SAVE_ORDER)).first()
        if latest_row is None:
            raise LookupError(f"No model is saved under the name '{name}'.")
        return Model.from_row(latest_row)

    def release(self, name: str, data_dir: str) -> Model:
        """Append the named model to the `fare_models` input table if not already present, and return the model."""
        spark = self._warehouse.spark
        model = self.load(name)
        path = table_path(data_dir, "fare_models")
        released_models = (
            read_table(spark, data_dir, "fare_models")
            if HadoopFiles(spark, path).exists(path)
            else None
        )
        if (
            released_models is None
            or released_models.filter(F.col("model_id") == model.model_id).isEmpty()
        ):
            models_to_df(spark, model).write.parquet(path, mode="append")
        return model
