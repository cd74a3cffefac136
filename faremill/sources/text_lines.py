"""Read and write text files as rows of (file_name, line_no, line_text).

Spark reads large files in parallel splits and writes them as part files, without tracking line numbers. These
functions preserve each line's source file and line number without passing a whole file through one task.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faremill.operators.joins import join_lookup, join_sized_lookup
from faremill.session import overriding
from faremill.sources.storage import HadoopFiles, materialize

ORIGIN_COLUMNS = ("file_name", "line_no")

# Large files are written in pieces, each in a directory `piece=<preceding data line count>-<encoded name>`.
MIN_PIECE_LINES = 10_000
MAX_PIECE_LINES = 1_000_000
_PIECE_PATH = r"/piece=(\d+)-([^/]*)/[^/]+$"
_LINE_END = "\r\n"

# Parsing text costs far more than opening a file. With Spark's default open cost, many small files
# would occupy most tasks and leave too few for the large files.
SPLIT_BY_BYTES_CONF = {"spark.sql.files.openCostInBytes": "128k"}
# By default, a task that reads more than 128 splits falls back to sort-based aggregation to find their first lines.
_IN_MEMORY_AGG_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 2**16
}


def write_lines(
    lines: DataFrame,
    output_dir: str,
    header: str | None = None,
    within: str | None = None,
) -> None:
    """Write lines to text files with a header on line 1, optionally partitioned by the column `within`.

    Each piece is a standalone file that starts with `header` if given, or otherwise its source file's header.
    Gaps in line numbers are filled with empty lines to preserve numbering. Empty input produces
    a single file containing only the given header.
    """
    # Target at most half of the lines per core in each piece, clamped to keep file sizes reasonable.
    target_lines = lines.count() // (
        2 * lines.sparkSession.sparkContext.defaultParallelism
    )
    piece_lines = min(max(target_lines, MIN_PIECE_LINES), MAX_PIECE_LINES)
    piece_offset = F.expr(f"greatest(line_no - 2, 0) div {piece_lines} * {piece_lines}")
    encoded_name = F.replace(F.url_encode("file_name"), F.lit("+"), F.lit("%20"))
    partition_columns = [within, "piece"] if within else ["piece"]

    if header is None:
        headers = lines.filter("line_no = 1").selectExpr(
            "file_name", "line_text AS header"
        )
        header_bytes = 64 + F.octet_length("file_name") + F.octet_length("header")
        lines = join_lookup(
            lines,
            headers,
            ["file_name"],
            salt_by="line_no",
            row_bytes=header_bytes,
            how="left",
        )
    else:
        lines = lines.withColumn("header", F.lit(header))

    prev_line_no = F.lag("line_no").over(
        Window.partitionBy(*partition_columns).orderBy("line_no")
    )
    header_prefix = F.when(
        prev_line_no.isNull() & (F.col("line_no") > 1),
        F.concat("header", F.lit(_LINE_END)),
    )
    missing_lines = F.col("line_no") - F.coalesce(prev_line_no, piece_offset + 1) - 1
    text = F.concat_ws(
        "",
        header_prefix,
        F.repeat(F.lit(_LINE_END), missing_lines.cast("int")),
        "line_text",
    )
    (
        lines.withColumn(
            "piece", F.concat_ws("-", piece_offset.cast("string"), encoded_name)
        )
        .withColumn("text", text)
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "text")
        .write.partitionBy(*partition_columns)
        .text(output_dir, lineSep=_LINE_END)
    )
    fs = HadoopFiles(lines.sparkSession, output_dir)
    if not fs.names(output_dir):
        fs.write_text(
            (
                f"{output_dir}/{within}=0/empty.csv"
                if within
                else f"{output_dir}/empty.csv"
            ),
            header or "",
        )


def text_with_origin(text: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text scan with its source file path and split offset."""
    return text.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        r"IF(value LIKE '%\r', left(value, length(value) - 1), value) AS line_text",
    )


@dataclass(frozen=True)
class TextFiles:
    """Text files indexed for line numbering. `file_name` is each file's path relative to a root.

    A line number is the line's position in its split plus the line count of the file's earlier splits. An initial
    scan collects those counts and the headers, so only one row per split is shuffled and the text is never copied.
    """

    _text: DataFrame
    _splits: DataFrame

    @classmethod
    def of(cls, text: DataFrame, root: str) -> "TextFiles":
        """Build the split index with an initial scan over the output of `text_with_origin`."""
        id_columns = {
            "serial": F.monotonically_increasing_id(),
            "split_id": F.xxhash64("path", "split_start"),
        }
        text_with_ids = text.withColumns(id_columns)
        # collect_set enables object hash aggregation; without it, min_by on a string would require a sort.
        splits = text_with_ids.groupBy("path", "split_id").agg(
            F.collect_set("split_start")[0].alias("split_start"),
            F.min_by("line_text", "serial").alias("first_text"),
            F.count("*").alias("split_lines"),
            F.min("serial").alias("first_serial"),
        )
        file_name, piece_offset = _parse_piece_path(
            F.col("path"), _path_depth(text.sparkSession, root)
        )
        running_window = Window.partitionBy("path").orderBy("split_start")
        split_line_offset = F.sum("split_lines").over(running_window) - F.col(
            "split_lines"
        )
        offsets = splits.select(
            "split_id",
            "split_lines",
            "first_serial",
            file_name.alias("file_name"),
            F.first("first_text").over(running_window).alias("header"),
            (piece_offset + split_line_offset + 1).alias("first_line_no"),
            ((piece_offset > 0) & (split_line_offset == 0)).alias("repeats_header"),
        )
        with overriding(text.sparkSession, _IN_MEMORY_AGG_CONF):
            return cls(text_with_ids, materialize(offsets))

    def headers(self) -> DataFrame:
        """Return the `file_name` and `header` (line 1) of each non-empty file."""
        return self._splits.filter("first_line_no = 1").select("file_name", "header")

    def lines(self, **header_exprs: Column) -> DataFrame:
        """Return all lines as (file_name, line_no, line_text), plus any given columns derived from `header`."""
        splits = self._splits.withColumn("layout", F.xxhash64("header"))
        ((split_bytes,),) = splits.agg(
            F.sum(64 + F.octet_length("file_name"))
        ).collect()
        joined = join_sized_lookup(
            self._text,
            splits.drop("header"),
            split_bytes or 0,
            ["split_id"],
            "serial",
            "left",
        )
        if header_exprs:
            layouts = (
                splits.select("layout", "header").distinct().withColumns(header_exprs)
            )
            layout_bytes = 64 + 8 * len(header_exprs) * F.octet_length("header")
            joined = join_lookup(
                joined,
                layouts,
                ["layout"],
                salt_by="serial",
                row_bytes=layout_bytes,
                how="left",
            )
        line_no = """
            IF(serial >= first_serial AND serial < first_serial + split_lines, first_line_no + serial - first_serial,
                raise_error('The files changed, or were split differently, between two scans.'))
        """
        source_lines = joined.filter(
            "(repeats_header AND serial = first_serial) IS NOT TRUE"
        )
        return source_lines.selectExpr(
            "file_name", f"{line_no} AS line_no", "line_text", *header_exprs
        )


@contextmanager
def text_files(spark: SparkSession, path: str) -> Iterator[TextFiles]:
    """Yield `TextFiles` for a file or directory tree, for use only inside the `with` block.

    Spark sizes splits by the number of cores currently available. This context pins that number so
    all scans see the same splits even if executors are added or removed.
    """
    parallelism = spark.sparkContext.defaultParallelism
    with overriding(
        spark, {**SPLIT_BY_BYTES_CONF, "spark.sql.files.minPartitionNum": parallelism}
    ):
        yield TextFiles.of(
            text_with_origin(
                spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
            ),
            path,
        )


def _path_depth(spark: SparkSession, root: str) -> int:
    """Count the segments of the root's absolute path that precede the first glob pattern."""
    path = unquote(urlsplit(HadoopFiles(spark, root).uri(root)).path).rstrip("/")
    return re.split(r"[*?\[{]", f"{path}/")[0].count("/") - 1


def _parse_piece_path(uri: Column, root_depth: int) -> tuple[Column, Column]:
    """Extract the source file name and the number of data lines in earlier pieces (0 for a whole file)."""
    path = F.url_decode(
        F.replace(
            F.regexp_replace(uri, "^[^/]*(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")
        )
    )
    piece_offset = F.regexp_extract(path, _PIECE_PATH, 1).try_cast("bigint")
    # Piece names are encoded twice: by `write_lines` and by Spark's partition path escaping.
    piece_name = F.url_decode(F.url_decode(F.regexp_extract(path, _PIECE_PATH, 2)))
    relative_path = F.regexp_replace(path, f"^/([^/]+/){{0,{root_depth}}}", "")
    return F.when(piece_offset.isNull(), relative_path).otherwise(
        piece_name
    ), F.coalesce(piece_offset, F.lit(0))
