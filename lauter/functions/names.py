"""Helpers for safely handling identifiers and values that come from the data."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the column with this exact name; dots are not treated as struct field access."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def to_comparable(field: StructField) -> Column:
    """Return a hashable, groupable column, serialized to JSON if it contains maps or variants."""
    value = column(field.name)
    type_name = field.dataType.simpleString()
    needs_json = "map<" in type_name or "variant" in type_name
    return F.to_json(value).alias(field.name) if needs_json else value


def sql_text(value: str) -> str:
    """Format `value` as a SQL string literal, escaping all non-alphanumeric characters."""
    return "'" + "".join(c if c.isalnum() else f"\\U{ord(c):08x}" for c in value) + "'"


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores until `candidate` is not in `existing_names`, ignoring case like Spark."""
    reserved_names = {"", *(name.lower() for name in existing_names)}
    while candidate.lower() in reserved_names:
        candidate += "_"
    return candidate
