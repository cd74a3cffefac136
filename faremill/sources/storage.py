"""Shared storage accessible from every cluster node, so that data survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on a single machine may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="faremill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/faremill-{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary folder that is deleted when the application exits."""
    folder = unique_folder_path(spark, prefix)
    HadoopFiles(spark, folder).make_scratch(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a reliable checkpoint of the DataFrame to the shared folder so that later steps do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def partition_count(checkpointed_df: DataFrame) -> int:
    """Return the number of partitions in a checkpointed DataFrame, with a minimum of 1."""
    return max(checkpointed_df.rdd.getNumPartitions(), 1)


class HadoopFiles:
    """Wraps the Hadoop FileSystem for `root` to provide file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def names(self, folder: str) -> list[str]:
        """Return sorted entry names, skipping hidden ones as Spark does, or an empty list if the folder is missing."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, without fetching the other names."""
        sorted_entries = self._system.globStatus(self._path(f"{folder}/{pattern}"))
        return sorted_entries[-1].getPath().getName() if sorted_entries else None

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, including scheme and host, for use by libraries other than Spark."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(path))

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, creating parent folders as needed. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a folder. Fails if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(
                f"Could not move {source} to {target}; is another job writing there?"
            )

    def make_scratch(self, folder: str) -> None:
        """Create a folder that is deleted when the application exits. Fails if it already exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._system.mkdirs(self._path(folder))
        self._system.deleteOnExit(self._path(folder))
