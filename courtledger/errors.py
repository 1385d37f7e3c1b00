"""Errors and helpers for failing a job on invalid input."""

from pyspark.sql import DataFrame

_MAX_EXAMPLES = 20


class FeedError(RuntimeError):
    """Raised when data violates a validation rule that the caller chose to enforce."""


def describe_violations(violations: DataFrame, description: str) -> str | None:
    """Return a message with the violation count and first few rows, or None if there are none."""
    count = violations.count()
    if not count:
        return None
    examples = violations.orderBy(*violations.columns).take(_MAX_EXAMPLES)
    examples_text = "; ".join(", ".join(map(repr, row)) for row in examples)
    return f"{description} ({count}): {examples_text}{'; ...' if count > _MAX_EXAMPLES else ''}"


def require_no_violations(violations: DataFrame, description: str) -> None:
    """Raise `FeedError` if `violations` is not empty."""
    if message := describe_violations(violations, description):
        raise FeedError(message)
