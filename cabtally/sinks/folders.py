"""Write text reports and Parquet tables to output folders.

Reports and other replaceable outputs use Spark's overwrite mode, which replaces the whole folder,
including partial output from an interrupted run. The path is first checked to contain no input files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from cabtally.operators.ordering import sort_by_count, sort_by_key
from cabtally.paths import validate_output_paths


def write_tsv(
    rows: DataFrame,
    path: str,
    folders_by: Sequence[str] = (),
    keep_others: bool = False,
) -> None:
    """Overwrite `path` with TSV files, without a header or quoting. Nulls become empty fields.

    Output is partitioned by the `folders_by` columns. `keep_others` enables dynamic partition overwrite,
    which preserves partitions absent from `rows`. Input sorted with the partition columns first stays
    sorted across the part files when they are read in filename order.
    """
    fields = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in rows.columns
        if name not in folders_by
    )
    _build_overwrite_writer(
        rows.select(*folders_by, F.concat_ws("\t", *fields)),
        path,
        folders_by,
        keep_others,
    ).text(path)


def replace_table(
    rows: DataFrame,
    path: str,
    folders_by: Sequence[str] = (),
    keep_others: bool = False,
) -> None:
    """Overwrite `path` with a Parquet table. See `write_tsv` for the partitioning arguments."""
    _build_overwrite_writer(rows, path, folders_by, keep_others).parquet(path)


def create_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to `path`, which must not already exist, and read it back."""
    rows.write.parquet(path, mode="errorifexists")
    return read_back(rows, path)


def read_back(rows: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at `path` with the schema and column order of `rows`."""
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def build_count_report_writers(
    counts: DataFrame,
    key_col: str,
    counts_path: str,
    sorted_path: str,
    order: str = "numeric",
) -> list[Callable[[], None]]:
    """Return callables that write `key<TAB>count` sorted by key and `count<TAB>key` sorted by count.

    Each evaluates `counts` twice, so materialize it first.
    """
    return [
        partial(write_tsv, sort_by_key(counts, key_col), counts_path),
        partial(write_tsv, sort_by_count(counts, key_col, order), sorted_path),
    ]


def _build_overwrite_writer(
    rows: DataFrame, path: str, folders_by: Sequence[str], keep_others: bool
) -> DataFrameWriter:
    validate_output_paths(rows, path)
    writer = rows.write.mode("overwrite").partitionBy(*folders_by)
    return writer.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
