"""Text file readers that track each line's position in its file.

Large files are read in parallel blocks. Spark numbers rows within a task but not within a block,
so these readers assign each block to its own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally.session import create_empty_df, clone_session
from cabtally.sources.tables import BATCH_BYTES
from cabtally.workspace import materialize

# `monotonically_increasing_id` stores the row index within each partition in the low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def _create_block_per_task_session(spark: SparkSession) -> SparkSession:
    """Clone the session with the file open cost set to a full block, so blocks never share a task."""
    session = clone_session(spark)
    session.conf.set(
        "spark.sql.files.openCostInBytes",
        session.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _with_block_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def _with_block_line_number(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "block_line", F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    )


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every `line` of a file, folder or glob in a single scan.

    `file_id` is the file's URI, `block_start` is the byte offset of the line's block, and
    `block_line` is the zero-based line number within that block.
    """
    lines = _with_block_line_number(
        _with_block_metadata(_create_block_per_task_session(spark).read.text(path))
    )
    # The union binds the result to the caller's session, while the scan keeps the cloned session's settings.
    return create_empty_df(spark, lines.schema).union(lines)


def read_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of existing and new files in `folder`."""
    reader = _create_block_per_task_session(spark).readStream.option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    return _with_block_metadata(reader.text(folder))


def extract_folder_name() -> Column:
    """The name of the folder that holds a line's file, without any `column=` in front."""
    parent = F.substring_index(F.substring_index("file_id", "/", -2), "/", 1)
    return F.substring_index(parent, "=", -1)


def number_lines(lines: DataFrame, per_folder: bool = False) -> DataFrame:
    """Replace the block columns from `read_lines` with a zero-based `line_no` per file.

    With `per_folder`, lines are numbered across each `folder` in Spark's part-file order. Numbering
    takes one extra scan to count the lines per block, but does not shuffle the lines. Input that
    already has `line_no` is returned unchanged.
    """
    if "line_no" in lines.columns:
        return lines
    block_cols = ["file_id", "block_start"]
    group_col = "folder" if per_folder else "file_id"
    line_counts = (
        lines.groupBy(*block_cols).count().withColumn("folder", extract_folder_name())
    )
    window = Window.partitionBy(group_col).orderBy(F.length("file_id"), *block_cols)
    block_hash = F.xxhash64(*block_cols).alias("block_no")
    offsets = line_counts.select(
        block_hash, (F.sum("count").over(window) - F.col("count")).alias("first_line")
    )
    # Safe to broadcast: two numbers per block after the first is far less than the scan plan already holds.
    broadcast_offsets = F.broadcast(materialize(offsets.where("first_line > 0")))
    line_no = (F.zeroifnull("first_line") + F.col("block_line")).alias("line_no")
    joined_df = lines.select("*", block_hash).join(
        broadcast_offsets, "block_no", "left"
    )
    return joined_df.withColumn("folder", extract_folder_name()).select(
        group_col, line_no, "line"
    )


def is_header(lines: DataFrame) -> Column:
    """Return a predicate matching each file's first line, given numbered lines or `read_lines` output."""
    if "line_no" in lines.columns:
        return F.col("line_no") == 0
    return (F.col("block_start") == 0) & (F.col("block_line") == 0)


def skip_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's first line, regardless of content. Also accepts a micro-batch from `read_lines_stream`."""
    if {"line_no", "block_line"}.isdisjoint(lines.columns):
        lines = _with_block_line_number(lines)
    return lines.where(~is_header(lines))
