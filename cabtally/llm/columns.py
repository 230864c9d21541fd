"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word delimiters: the same six ASCII whitespace characters that `bytes.split` uses.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key() -> Column:
    """Return a composite document key that handles null or duplicate ids. It sorts by `doc_id`, nulls last."""
    # Cast to the exact type of a stored key so that joins against one can reuse an earlier shuffle.
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    return key.cast("struct<no_id: boolean, id: bigint, hash: bigint>")
