"""Versioned Parquet tables that jobs publish and downstream jobs read by name.

Each write goes to a hidden staging directory, which is renamed to `<root>/<table>/version=<n>` on
commit. Readers therefore never see a partial write, a job can rewrite the table it is reading,
and no files are ever overwritten or deleted. Only one writer per table is supported at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faremill.session import overriding
from faremill.sources.storage import HadoopFiles, unique_folder_path

_COMMIT_FILE = "_commit.json"


@dataclass(frozen=True)
class Commit:
    """Metadata for a committed write.

    An `appended` version adds to the earlier versions starting at `since`. Any other version replaces them,
    except for the partition directories listed in `kept`.
    """

    version: int
    run_id: str
    attempt: int
    schema: dict
    appended: bool = False
    batch_id: int | None = None
    kept: list[str] = field(default_factory=list)
    since: int = 0
    partition_by: list[str] = field(default_factory=list)

    @property
    def folder(self) -> str:
        """The version's directory name within its table, zero-padded to sort in commit order."""
        return f"version={self.version:09d}"


class Warehouse:
    """A directory of named tables. `root` defaults to a new directory in the cluster's shared storage.

    Commits are tagged with `run_id` and `attempt`, so a job restarted with the same `run_id` can
    tell which of its outputs are complete. The `before_commit` hook receives the table name and
    the pending commit, and can raise an exception to abort the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        run_id: str | None = None,
        attempt: int = 1,
        before_commit: Callable[[str, Commit], None] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else unique_folder_path(spark, "tables")
        self.run_id = run_id or uuid.uuid4().hex
        self.attempt = attempt
        self._before_commit = before_commit
        self._files = HadoopFiles(spark, self.root)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the newly committed table."""
        self._replace(name, self._write(name, df, partition_by), df.schema)
        return self.table(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> None:
        """Append `df` to an append-only table.

        Appends are idempotent per streaming `batch_id`. A replayed batch is still computed, because the
        stream only saves its state when the batch is evaluated.
        """
        self._append(
            name, self._write(name, df, partition_by), df.schema, batch_id, partition_by
        )

    def compact(self, name: str, df: DataFrame | None = None) -> None:
        """Compact an append-only table into one version, optionally using an equivalent `df` as its contents.

        Later appends build on this version. Earlier version directories are no longer read, and can be
        removed once their active readers finish.
        """
        current_df = self.table(name)
        last_commit = self.last_commit(name)
        if not last_commit.appended:
            raise ValueError(
                f"The table '{name}' is published by replacement, so there is nothing to compact."
            )
        compacted_df = (
            current_df.hint("rebalance", *last_commit.partition_by)
            if df is None
            else df
        )
        staging_dir = self._write(name, compacted_df, last_commit.partition_by)
        version = last_commit.version + 1
        self._commit(
            name, staging_dir, replace(last_commit, version=version, since=version)
        )

    def route(
        self,
        df: DataFrame,
        route_column: str,
        tables: Mapping[str, Sequence[str]],
        batch_id: int | None = None,
    ) -> None:
        """Write each row to the table named in `route_column`, with that table's columns, in a single pass.

        The tables are appended to if a streaming `batch_id` is given, and replaced otherwise.
        """
        # One concurrent writer per table avoids sorting each task's rows by target table.
        with overriding(
            df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": len(tables) + 1},
        ):
            staging_dir = self._write(next(iter(tables)), df, [route_column])
        for name, columns in tables.items():
            schema = StructType([df.schema[column] for column in columns])
            if batch_id is None:
                self._replace(name, f"{staging_dir}/{route_column}={name}", schema)
            else:
                self._append(
                    name, f"{staging_dir}/{route_column}={name}", schema, batch_id
                )

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Iterable
    ) -> None:
        """Replace the partitions matching `values` with `df`, leaving other partitions untouched."""
        replaced_partitions = {f"{column}={value}" for value in values}
        retained_dirs = [
            path
            for path in self._partition_folders(name)
            if path.split("/")[-1] not in replaced_partitions
        ]
        self._replace(name, self._write(name, df, [column]), df.schema, retained_dirs)

    def table(self, name: str, since: int = 0) -> DataFrame:
        """Read the table as of its latest commit. For append-only tables, read only versions from `since` onward."""
        commit = self.last_commit(name)
        if commit is None:
            raise LookupError(f"No complete table '{name}' in {self.root}.")
        base_path = f"{self.root}/{name}"
        if commit.appended:
            versions = range(max(since, commit.since), commit.version + 1)
            paths = [replace(commit, version=version).folder for version in versions]
        else:
            paths = self._partition_folders(name) if commit.kept else [commit.folder]
        reader = self.spark.read.schema(StructType.fromJson(commit.schema)).option(
            "basePath", base_path
        )
        return reader.parquet(*(f"{base_path}/{path}" for path in paths)).drop(
            "version"
        )

    def register(self, *names: str) -> None:
        """Expose tables to Spark SQL as temporary views of the same names."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)

    def last_commit(self, name: str) -> Commit | None:
        """Return the table's latest commit, or None if it has no commits."""
        version_dir = self._files.last_name(f"{self.root}/{name}", "version=*")
        if version_dir is None:
            return None
        return Commit(
            **json.loads(
                self._files.read_text(
                    f"{self.root}/{name}/{version_dir}/{_COMMIT_FILE}"
                )
            )
        )

    def exists(self, name: str) -> bool:
        """Return whether the table has a commit from any run."""
        return self.last_commit(name) is not None

    def finished(self, *names: str) -> bool:
        """Return whether the latest commit of every given table was made by this run, in any attempt."""
        return all(
            commit and commit.run_id == self.run_id
            for commit in map(self.last_commit, names)
        )

    def next_version(self, name: str) -> int:
        """Return the version number of the table's next commit."""
        commit = self.last_commit(name)
        return commit.version + 1 if commit else 0

    def run_table(self, name: str) -> str:
        """Return a table name scoped to this run, for its logs and checkpoints."""
        return f"runs/{self.run_id}/{name}"

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> str:
        staging_dir = f"{self.root}/{name}/_pending-{uuid.uuid4().hex}"
        df.write.parquet(staging_dir, partitionBy=list(partition_by) or None)
        return staging_dir

    def _replace(
        self,
        name: str,
        staging_dir: str,
        schema: StructType,
        retained_dirs: Sequence[str] = (),
    ) -> None:
        commit = Commit(
            self.next_version(name),
            self.run_id,
            self.attempt,
            schema.jsonValue(),
            kept=list(retained_dirs),
        )
        self._commit(name, staging_dir, commit)

    def _append(
        self,
        name: str,
        staging_dir: str,
        schema: StructType,
        batch_id: int | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        last_commit = self.last_commit(name)
        if last_commit and not last_commit.appended:
            raise ValueError(
                f"The table '{name}' is published by replacement, so nothing can be appended to it."
            )
        if (
            last_commit
            and None not in (batch_id, last_commit.batch_id)
            and batch_id <= last_commit.batch_id
        ):
            # A stream only replays its latest batch, unless it has lost its checkpoint.
            if batch_id < last_commit.batch_id:
                raise ValueError(
                    f"The table '{name}' holds batch {last_commit.batch_id}, but the stream is at {batch_id}."
                )
            return
        version, since = (
            (last_commit.version + 1, last_commit.since) if last_commit else (0, 0)
        )
        commit = Commit(
            version,
            self.run_id,
            self.attempt,
            schema.jsonValue(),
            appended=True,
            batch_id=batch_id,
        )
        self._commit(
            name,
            staging_dir,
            replace(commit, since=since, partition_by=list(partition_by)),
        )

    def _commit(self, name: str, staging_dir: str, commit: Commit) -> None:
        if self._before_commit:
            self._before_commit(name, commit)
        self._files.write_text(
            f"{staging_dir}/{_COMMIT_FILE}", json.dumps(asdict(commit))
        )
        self._files.move(staging_dir, f"{self.root}/{name}/{commit.folder}")

    def _partition_folders(self, name: str) -> list[str]:
        """List a partitioned table's current partition directories, relative to the table root."""
        commit = self.last_commit(name)
        new_partitions = self._files.names(f"{self.root}/{name}/{commit.folder}")
        return commit.kept + [
            f"{commit.folder}/{partition}" for partition in new_partitions
        ]
