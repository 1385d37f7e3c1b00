"""Expressions that evaluate named rules and return the names of those that match."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when


def _rule_name_columns(rules: Mapping[str, Column]) -> list[Column]:
    return [when(condition, name) for name, condition in rules.items()]


def first_matching_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first matching rule's name, or `otherwise`. Null conditions count as false."""
    return coalesce(*_rule_name_columns(rules), lit(otherwise))


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of all matching rule names. Null conditions count as false."""
    return array_compact(array(*_rule_name_columns(rules)))
