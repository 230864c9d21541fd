"""Error handling for malformed lines: fail the job or quarantine the line."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ParseResult(NamedTuple):
    """The output derived from accepted lines, and the rejected lines in their original form."""

    accepted: DataFrame
    rejected: DataFrame


def unreadable_line_error(requirement: str, context_cols: Sequence[str]) -> Column:
    """Build an expression that fails the job, reporting the unmet `requirement` and the `context_cols` values."""
    return F.raise_error(
        F.concat(
            F.lit(f"Unreadable line (needs {requirement}): "),
            F.to_json(F.struct(*context_cols)),
        )
    )
