"""Validate incoming data against a table's schema, since Parquet does not enforce it on write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lauter.functions.names import quoted


class SchemaMismatchError(ValueError):
    """A load is incompatible with the table schema. `faults` maps field names to error messages."""

    def __init__(self, errors: dict[str, str]):
        self.faults = errors
        super().__init__(
            "; ".join(f"{name!r} {error}" for name, error in errors.items())
        )


def resolve_schema(
    table: StructType, incoming: StructType, evolve: bool = False
) -> StructType:
    """Validate the incoming schema and return it merged with the table schema.

    Missing columns are allowed, type changes are rejected, and new columns require `evolve`.
    """
    table_types = {f.name: f.dataType.simpleString() for f in table}
    new_fields = [f for f in incoming if f.name not in table_types]
    errors = {
        f.name: f"is {f.dataType.simpleString()}, but the table has {table_types[f.name]}"
        for f in incoming
        if f.name in table_types and f.dataType.simpleString() != table_types[f.name]
    }
    if not evolve:
        errors |= {f.name: "is not in the table" for f in new_fields}
    lower_names = {name.lower() for name in table_types}
    errors |= {
        f.name: "is a column in another case"
        for f in new_fields
        if f.name.lower() in lower_names
    }
    if errors:
        raise SchemaMismatchError(errors)
    return StructType([*table, *new_fields])


def align_to_schema(
    df: DataFrame, schema: StructType, *extra_columns: str
) -> DataFrame:
    """Select the schema's columns in order, with nulls for missing ones, then `extra_columns`."""
    existing_columns = set(df.columns)
    return df.select(
        *[
            (
                quoted(f.name)
                if f.name in existing_columns
                else F.lit(None).cast(f.dataType).alias(f.name)
            )
            for f in schema
        ],
        *extra_columns,
    )
