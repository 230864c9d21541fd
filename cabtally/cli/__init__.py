"""Command-line interface for trip data jobs."""

from __future__ import annotations

from collections.abc import Sequence

from cabtally.cli import analyses, reports, streams, upkeep
from cabtally.cli.commands import run_command


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    groups = [module.commands for module in (reports, upkeep, analyses, streams)]
    return run_command(
        "cabtally", "Taxi-trip reports and analyses on Spark.", groups, argv
    )
