"""Parse JSON documents into columns.

A document is a row with a `path` and a `content` that should be one JSON array of objects (the
records). `entries` explodes documents into records, and the other functions operate on its output.
If an object has duplicate keys, at any depth, the last value is used.
"""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from lauter.functions.names import column, make_unique_name, quoted
from lauter.functions.payloads import (
    KINDS,
    NUMBER_KINDS,
    STRING_MAP_TYPE,
    VARIANT_MAP_TYPE,
    cast_strict,
    parse_json_records,
    cast_lenient,
    variant_schema_has_kind,
    build_string_schema,
    with_last_of_each_key,
)
from lauter.functions.text import concat_matching_names
from lauter.session import requiring
from lauter.sources.scratch import Materializer, materialize

# Column metadata key for the exact name of the source JSON field.
SOURCE_FIELD = "source_field"
RESCUE_COLUMNS = ("bad_fields", "extra_fields", "original")

# The column type for a field whose values are all of one kind.
COLUMN_TYPES = {
    "string": "string",
    "integer": "bigint",
    "long_integer": "decimal(38,0)",
    "fraction": "double",
    "boolean": "boolean",
    "array": "array<variant>",
    "object": "map<string,variant>",
}

VARIANT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shredding would store the integer 1 as 1.0 in a file that also contains fractional values.
    "spark.sql.variant.writeShredding.enabled": "false",
}

# Translate the tokens of a merged variant type to schema DDL, leaving quoted names unchanged.
NESTED_TYPE_PART = re.compile(r"`[^`]*`|OBJECT<>|OBJECT<|\bVOID\b(?!:)")
NESTED_TYPES = {
    "OBJECT<>": "MAP<STRING,VARIANT>",
    "OBJECT<": "STRUCT<",
    "VOID": "STRING",
}


@dataclass(frozen=True)
class InspectionResult:
    """The result of a single profiling pass over a set of documents.

    `fields` has a row per group and top-level `field_name`; records with no fields produce a row
    with a null name. `broken` has the `path` and `reason` of the documents that aren't an array of
    objects. `sizes` has a row per group, with `n_records` and `n_broken`.
    """

    fields: DataFrame
    broken: DataFrame
    sizes: DataFrame


def variant_parsing_context(spark: SparkSession) -> AbstractContextManager:
    """Return a context that allows duplicate keys. Variant entries must be evaluated inside it."""
    return requiring(spark, VARIANT_SETTINGS)


def entries(documents: DataFrame, record_type: str) -> DataFrame:
    """Explode documents into a row per `record`, with its index `pos` and other document columns.

    A document without records produces one row with null `record` and `pos`. If the document isn't
    an array of objects, that row has the reason in `broken`.
    """
    passthrough_cols = documents.drop("content").columns
    records = parse_json_records("content", record_type)
    if record_type in (STRING_MAP_TYPE, VARIANT_MAP_TYPE):
        records = F.transform(records, with_last_of_each_key)
    reason = F.when(F.col("content") == "", "no bytes").otherwise(
        "not one JSON array of objects"
    )
    return (
        documents.withColumn("records", records)
        .withColumn("broken", F.when(F.col("records").isNull(), reason))
        .select(
            *passthrough_cols,
            "broken",
            F.posexplode_outer("records").alias("pos", "record"),
        )
    )


def find_malformed_documents(entries: DataFrame) -> DataFrame:
    """The `path` and `reason` of the documents that aren't one JSON array of objects."""
    reason = F.col("broken")
    return entries.filter(reason.isNotNull()).select("path", reason.alias("reason"))


def _filter_records(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("record").isNotNull())


def _error_columns() -> list[Column]:
    """Return grouping columns that identify malformed documents and are null for valid ones."""
    return [
        F.when(F.col("broken").isNotNull(), F.col("path")).alias("path"),
        F.col("broken"),
    ]


def _build_inspection_result(
    fields: DataFrame, counts: DataFrame, by: Sequence[str]
) -> InspectionResult:
    sizes = counts.groupBy(*by).agg(
        F.sum("n_records").alias("n_records"), F.count("broken").alias("n_broken")
    )
    return InspectionResult(fields, find_malformed_documents(counts), sizes)


def list_fields(
    entries: DataFrame, by: Sequence[str] = (), materializer: Materializer = materialize
) -> InspectionResult:
    """Find the field names in each group of `STRING_MAP_TYPE` entries, and malformed documents."""
    names = F.map_keys("record").alias("names")
    aggregated = entries.groupBy(*by, *_error_columns(), names).agg(
        F.count("record").alias("n_records")
    )
    counts = materializer(aggregated, "fields")
    fields = counts.dropna(subset="names").withColumn(
        "field_name", F.explode_outer("names")
    )
    return _build_inspection_result(
        fields.select(*by, "field_name").distinct(), counts, by
    )


def inspect(
    entries: DataFrame,
    by: Sequence[str] = (),
    nested: bool = False,
    materializer: Materializer = materialize,
) -> InspectionResult:
    """Profile `VARIANT_MAP_TYPE` entries like `list_fields`, also inspecting every value.

    Each field also gets the `kinds` of its non-null values, `n_present` and `n_null`. With
    `nested`, `nested_type` is the merged type of its arrays or objects.
    """
    values = entries.select(
        *by,
        *_error_columns(),
        F.col("record").isNotNull().alias("is_record"),
        F.posexplode_outer("record").alias("field_no", "field_name", "value"),
    ).withColumn("shape", F.substring_index(F.schema_of_variant("value"), "<", 1))
    nested_value = F.when(F.col("shape").isin("ARRAY", "OBJECT"), F.col("value"))
    nested_type = (
        F.schema_of_variant_agg(nested_value) if nested else F.lit(None).cast("string")
    )
    aggregated = values.groupBy(
        *by, "path", "broken", "is_record", "field_name", "shape"
    ).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("is_record") & (F.zeroifnull("field_no") == 0)).alias(
            "n_records"
        ),
        nested_type.alias("nested_type"),
    )
    with variant_parsing_context(entries.sparkSession):
        counts = materializer(aggregated, "fields")
    kind = F.coalesce(
        *[F.when(variant_schema_has_kind(F.col("shape"), kind), kind) for kind in KINDS]
    )
    fields = (
        counts.filter("is_record")
        .withColumn("kind", kind)
        .groupBy(*by, "field_name")
        .agg(
            F.collect_set("kind").alias("kinds"),
            F.sum("n").alias("n_present"),
            F.sum(F.when(F.col("kind").isNull(), F.col("n")).otherwise(0)).alias(
                "n_null"
            ),
            F.min("nested_type").alias("nested_type"),
        )
    )
    return _build_inspection_result(fields, counts, by)


def infer_column_type(kinds: Collection[str]) -> str:
    """Infer a column type, widening numbers and using string for other mixed or absent values."""
    if len(kinds) == 1 or (kinds and set(kinds) <= set(NUMBER_KINDS)):
        return COLUMN_TYPES[max(kinds, key=list(KINDS).index)]
    return "string"


def infer_lossless_type(kinds: Collection[str], nested_type: str) -> str:
    """Infer a column type that preserves every value's JSON type, using variant for mixed types."""
    if len(kinds) > 1:
        return "variant"
    if set(kinds) & {"array", "object"}:
        return NESTED_TYPE_PART.sub(
            lambda match: NESTED_TYPES.get(match[0], match[0]), nested_type
        )
    return infer_column_type(kinds)


def source_fields(schema: Iterable[StructField]) -> dict[str, str]:
    """Map each source JSON field to its column name."""
    return {
        f.metadata[SOURCE_FIELD]: f.name for f in schema if SOURCE_FIELD in f.metadata
    }


def record_schema(
    field_types: Mapping[str, str], named: Mapping[str, str], reserved: Collection[str]
) -> StructType:
    """Build a schema for JSON fields of the given types, sorted by field name.

    Column names come from `named` and default to the field name. Underscores are added to a default
    name that is `reserved` or differs from another only in case.
    """
    fields = sorted(field_types)
    column_names = dict(named)
    for field in fields:
        column_names.setdefault(
            field, make_unique_name(field, [*reserved, *column_names.values()])
        )
    fields_ddl = ",".join(
        f"{quoted(column_names[field])}:{field_types[field]}" for field in fields
    )
    schema = StructType.fromDDL(f"struct<{fields_ddl}>")
    for field, struct_field in zip(fields, schema):
        struct_field.metadata = {SOURCE_FIELD: field}
    return schema


def record_type(schema: StructType) -> str:
    """Choose the fastest type to parse records as for this schema.

    A struct of strings is preferred. Nested columns require variants, and a map is required for
    field names that a struct can't reliably distinguish.
    """
    if not all(
        isinstance(f.dataType, StringType | NumericType | BooleanType) for f in schema
    ):
        return VARIANT_MAP_TYPE
    fields = source_fields(schema)
    safe_names = {
        name.lower() for name in fields if name.isascii() and name.isidentifier()
    }
    return (
        build_string_schema(fields)
        if len(safe_names) == len(fields)
        else STRING_MAP_TYPE
    )


def project_records(
    entries: DataFrame, schema: StructType, *passthrough_cols: Column | str
) -> DataFrame:
    """Project each record to `passthrough_cols` followed by the columns of a `record_schema`.

    The entries must have been parsed as the schema's `record_type`.
    """

    def extract_field(field: StructField) -> Column:
        raw_value = F.col("record")[field.metadata[SOURCE_FIELD]]
        return raw_value.try_cast(field.dataType).alias(
            field.name, metadata=field.metadata
        )

    return _filter_records(entries).select(
        *passthrough_cols, *map(extract_field, schema)
    )


def project_declared_records(
    entries: DataFrame, field_types: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Project each `build_declared_schema` record to `passthrough_cols` followed by its fields.

    Values whose JSON type differs from the declared type become null.
    """
    values = [
        cast_strict(F.col("record")[name], t).alias(name)
        for name, t in field_types.items()
    ]
    return _filter_records(entries).select(*passthrough_cols, *values)


def project_records_with_rescue(
    entries: DataFrame, field_types: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Cast each `VARIANT_MAP_TYPE` record to the declared types, rescuing nonconforming data.

    Numeric strings are accepted as numbers. `bad_fields` lists the fields that fail to cast,
    `extra_fields` lists the undeclared fields, and `original` holds the record's JSON if it has any
    of either.
    """
    record = F.col("_record")
    extra_fields = F.sort_array(
        F.array_except(F.map_keys(record), F.lit(list(field_types)))
    )
    values = [
        cast_lenient(record[name], type_name).alias(name, metadata={SOURCE_FIELD: name})
        for name, type_name in field_types.items()
    ]
    cast_failures = {
        name: column(name).isNull() & record[name].cast("string").isNotNull()
        for name, type_name in field_types.items()
        if type_name != "string"
    }
    needs_rescue = (F.col("bad_fields") != "") | (F.size("_extra") > 0)
    return (
        _filter_records(entries)
        .withColumnRenamed("record", "_record")
        .select(*passthrough_cols, *values, extra_fields.alias("_extra"), record)
        .withColumn("bad_fields", concat_matching_names(cast_failures))
        .withColumn("extra_fields", F.array_join("_extra", ","))
        .withColumn("original", F.when(needs_rescue, F.to_json(record)))
        .drop("_extra", "_record")
    )
