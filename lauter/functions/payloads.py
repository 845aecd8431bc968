"""Strict parsing of the JSON payloads in page responses and raw files."""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lauter.functions.names import column, quoted

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_SENTINEL = uuid.uuid4().hex

# Record schemas: skip all fields, read every field as a string, or keep each field's JSON type.
EMPTY_STRUCT_TYPE = "struct<>"
STRING_MAP_TYPE = "map<string,string>"
VARIANT_MAP_TYPE = "map<string,variant>"

# Maps each kind of JSON value to a regex matching the types `schema_of_variant` returns for it.
# A number written with a decimal point or an exponent is a fraction, even if its value is integral.
KINDS = {
    "string": "STRING",
    "integer": "BIGINT",
    "long_integer": r"DECIMAL\((19|[23]\d),0\)",
    "fraction": r"DOUBLE|DECIMAL\((?!(19|[23]\d),0\))",
    "boolean": "BOOLEAN",
    "array": "ARRAY",
    "object": "OBJECT",
}
NUMBER_KINDS = ("integer", "long_integer", "fraction")

# The kinds of JSON value accepted by each declared column type.
ACCEPTED_KINDS = {
    "double": NUMBER_KINDS,
    "bigint": ("integer",),
    "boolean": ("boolean",),
}
DECLARABLE_TYPES = ("string", *ACCEPTED_KINDS)


def _parse_single_value(text: Column | str, value_type: str, is_valid) -> Column:
    """Parse text as exactly one JSON value, returning null if it is malformed or invalid.

    `from_json` ignores content after the first value and accepts an object where an array is
    expected. Wrapping the text as the first of two map entries rules out both, since the input
    cannot predict the second entry's random sentinel key. The `transform` lambda ensures that the
    text is parsed only once.
    """
    wrapped = F.concat(F.lit('{"":'), column(text), F.lit(f',"{END_SENTINEL}":null}}'))
    parsed = F.from_json(wrapped, f"map<string,{value_type}>", STRICT_JSON_OPTIONS)

    def unwrap_if_valid(wrapper: Column) -> Column:
        return F.when(
            (F.map_keys(wrapper) == F.lit(["", END_SENTINEL])) & is_valid(wrapper[""]),
            wrapper[""],
        )

    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def parse_json_object(text: Column | str, record_type: str) -> Column:
    """Parse exactly one JSON object into a record, returning null for any other input."""
    return _parse_single_value(text, record_type, lambda record: record.isNotNull())


def parse_json_records(
    text: Column | str, record_type: str = EMPTY_STRUCT_TYPE
) -> Column:
    """The text as an array of records, or null unless it is exactly one JSON array of objects."""
    return _parse_single_value(
        text,
        f"array<{record_type}>",
        lambda records: F.forall(records, lambda r: r.isNotNull()),
    )


def with_last_of_each_key(record: Column) -> Column:
    """Deduplicate the keys of a record parsed as a map, keeping the last value for each key."""
    keys = F.map_keys(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    last_entries = F.filter(F.map_entries(record), is_last_occurrence)
    return F.when(has_duplicate_keys, F.map_from_entries(last_entries)).otherwise(
        record
    )


def record_count(text: Column | str) -> Column:
    """The length of a JSON array of objects, or null if the text is anything else."""
    return F.array_size(parse_json_records(text)).cast("bigint")


def build_string_schema(fields: Iterable[str]) -> str:
    """Build a record schema that reads the given fields as strings and skips all others."""
    return build_declared_schema(dict.fromkeys(fields, "string"))


def build_declared_schema(types: Mapping[str, str]) -> str:
    """Build a schema for declared fields, reading non-string ones as variants for `cast_strict`."""
    fields = [
        f"{quoted(n)}:{'string' if t == 'string' else 'variant'}"
        for n, t in types.items()
    ]
    return f"struct<{','.join(fields)}>"


def has_kind(value: Column, *kinds: str) -> Column:
    """Check whether a variant matches any of the given `KINDS`."""
    return variant_schema_has_kind(F.schema_of_variant(value), *kinds)


def variant_schema_has_kind(variant_schema: Column, *kinds: str) -> Column:
    """Check whether a `schema_of_variant` result matches any of the given `KINDS`."""
    return variant_schema.rlike(f"^(?:{'|'.join(KINDS[kind] for kind in kinds)})")


def cast_strict(value: Column, type_name: str) -> Column:
    """Cast a JSON value to the declared type, or null on a mismatch. Any value casts to string."""
    if type_name == "string":
        return value.cast("string")
    return F.when(
        has_kind(value, *ACCEPTED_KINDS[type_name]), value.try_cast(type_name)
    )


def cast_lenient(value: Column, type_name: str) -> Column:
    """Cast like `cast_strict`, but also accept numeric strings in plain decimal notation."""
    strict_value = cast_strict(value, type_name)
    if type_name not in ("double", "bigint"):
        return strict_value
    text = value.cast("string")
    is_decimal = text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    return F.coalesce(strict_value, F.when(is_decimal, text.try_cast(type_name)))


def parse_positive_integer(text: Column) -> Column:
    """Parse a string of digits as a positive integer, returning null for any other input."""
    number = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    return F.when(number > 0, number)
