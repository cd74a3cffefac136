"""Replay a stored table through a streaming file source, for backfills and testing."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from faremill.session import overriding
from faremill.sources.storage import HadoopFiles, create_scratch_folder
from faremill.sources.tables import file_stream
from faremill.sources.text_lines import write_lines
from faremill.sources.trip_csv import EXPORT_HEADER
from faremill.streaming.flows import Flow

NUM_INPUT_BATCHES = 3


class Feed:
    """A file `stream` over the `inbox` directory, with input batches that stay staged until `land` moves them in.

    `write_batches` writes the batches to `delivery=<n>` subdirectories and must produce at least one file overall.
    `read_stream` opens the inbox with a reader that consumes roughly one input batch per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        write_batches: Callable[[str], None],
        read_stream: Callable[[DataStreamReader, str], DataFrame],
    ):
        root = create_scratch_folder(spark, "feed")
        self._files = HadoopFiles(spark, root)
        self._waiting = f"{root}/waiting"
        self.inbox = f"{root}/inbox"
        write_batches(self._waiting)
        self._files.write_text(f"{self.inbox}/_watched", "")
        num_staged_files = (
            spark.read.format("binaryFile")
            .load(self._waiting, recursiveFileLookup=True)
            .count()
        )
        self.files_per_batch = math.ceil(num_staged_files / NUM_INPUT_BATCHES)
        self.stream = read_stream(file_stream(spark, self.files_per_batch), self.inbox)

    @classmethod
    def of_rows(cls, df: DataFrame) -> "Feed":
        """Create a feed that assigns rows to batches randomly, so timestamps and duplicates arrive out of order."""
        spark = df.sparkSession

        def write_batches(path: str) -> None:
            batch_id = F.pmod(
                F.xxhash64(F.monotonically_increasing_id()), F.lit(NUM_INPUT_BATCHES)
            )
            df.withColumn("delivery", batch_id).write.parquet(
                path, partitionBy="delivery"
            )
            if not HadoopFiles(spark, path).names(path):
                df.write.parquet(f"{path}/delivery=0")

        return cls(
            spark,
            write_batches,
            lambda reader, path: reader.schema(df.schema).parquet(path),
        )

    @classmethod
    def of_exports(cls, lines_df: DataFrame) -> "Feed":
        """Create a text feed from stored CSV lines, keeping each export file within a single batch."""

        def write_batches(path: str) -> None:
            batch_id = F.pmod(F.xxhash64("file_name"), F.lit(NUM_INPUT_BATCHES))
            write_lines(
                lines_df.withColumn("delivery", batch_id),
                path,
                EXPORT_HEADER,
                within="delivery",
            )

        return cls(
            lines_df.sparkSession,
            write_batches,
            lambda reader, path: reader.text(path, lineSep="\n"),
        )

    def land(self, batch_ids: Iterable[int]) -> None:
        """Move the given input batches from the staging directory to the inbox."""
        for partition_dir in (f"delivery={batch_id}" for batch_id in batch_ids):
            if self._files.exists(f"{self._waiting}/{partition_dir}"):
                self._files.move(
                    f"{self._waiting}/{partition_dir}", f"{self.inbox}/{partition_dir}"
                )


def replay(flow: Flow, *feeds: Feed) -> None:
    """Run the flow on all but the last input batch, then restart it to process the last one.

    The number of state partitions is fixed when a stream first starts, so it is sized here based on the feeds.
    """
    spark = flow.warehouse.spark
    if HadoopFiles(spark, flow.checkpoint).exists(flow.checkpoint):
        raise FileExistsError(
            f"The stream at {flow.checkpoint} has run before and would count these rows again."
        )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, *(feed.files_per_batch for feed in feeds)
    )
    for batch_ids in (range(NUM_INPUT_BATCHES - 1), [NUM_INPUT_BATCHES - 1]):
        for feed in feeds:
            feed.land(batch_ids)
        with overriding(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            flow.catch_up()
