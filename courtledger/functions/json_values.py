"""Strictly typed access to JSON values parsed as Spark variants.

A regular cast would coerce "12" or true to a number and 5 to a string. Here, a value of the wrong
JSON type becomes null without affecting other fields. Records are read in two steps: the schema
from `to_variant_schema` selects the declared fields, then `cast_variant` type-checks each one.
"""

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, when
from pyspark.sql.types import DataType, StructType, VariantType

from courtledger.schemas import BIGINT, BOOLEAN, DATE, INT, STRING, struct_of

# Reading as ANY_VALUE preserves the full value; reading as ANY_OBJECT yields null for non-objects.
ANY_VALUE = VariantType()
ANY_OBJECT = StructType()

_VARIANT_TYPES = {BIGINT: "BIGINT", INT: "BIGINT", BOOLEAN: "BOOLEAN", STRING: "STRING"}
_ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"


def variant_to_map(value: Column) -> Column:
    """Convert a JSON object to a map of its fields. Return null for any other value."""
    return value.try_cast("map<string, variant>")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object. The result is never null."""
    return value.try_cast(ANY_OBJECT).isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.isNotNull(), "number")
    )


def to_variant_schema(data_type: DataType) -> DataType:
    """Replace every non-struct type in a schema with variant, preserving struct nesting."""
    if isinstance(data_type, StructType):
        return struct_of(
            **{field.name: to_variant_schema(field.dataType) for field in data_type}
        )
    return ANY_VALUE


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a scalar variant to `data_type`, returning null if its JSON type does not match."""
    if data_type == DATE:
        text = cast_variant(value, STRING)
        return when(text.rlike(_ISO_DATE), text.try_cast(DATE))
    type_matches = schema_of_variant(value) == _VARIANT_TYPES[data_type]
    return when(type_matches, value.try_cast(data_type))


def declared_field(record: Column, schema: StructType, path: str) -> Column:
    """Return the typed field at a dotted `path` in a record read as `to_variant_schema(schema)`."""
    value, data_type = record, schema
    for name in path.split("."):
        value = value[name]
        data_type = data_type[name].dataType
    return cast_variant(value, data_type)
