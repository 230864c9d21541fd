"""Fault injection for interrupting a job immediately before or after a commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from cabtally import paths


@contextmanager
def stopped_at_commit(after: bool = False, table: str = "") -> Iterator[None]:
    """Inject a failure at the first commit to a table whose path ends in `table`, and assert that the block raises."""
    original_publish = paths.publish_text

    def publish_with_failure(spark, path: str, text: str) -> None:
        should_fail = f"{table}/commits/" in path
        if after or not should_fail:
            original_publish(spark, path, text)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(paths, "publish_text", publish_with_failure)
        yield
