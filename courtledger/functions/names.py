"""Player name expressions. Names are compared by code point and never trimmed or normalized."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join first and last name with a space, skipping nulls. Return '' if both are null."""
    return concat_ws(" ", first_name, last_name)


def is_blank(name: Column) -> Column:
    """Return whether a name is null or empty. The result is never null."""
    return name.isNull() | (name == "")
