"""Strict parsing of JSON message values.

Spark's JSON readers are lenient: they ignore trailing content after the first value, and they coerce numbers
to strings if the schema asks for it. To reject trailing content, the text is parsed as the first element of a
two-element array. The second is its checksum, which the parser reaches only if the text is exactly one value.
To prevent coercion, leaf fields are read as variants, which preserve their JSON type.

For duplicate object keys the last value is used, provided :func:`allow_duplicate_json_keys` has been called.
"""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects. Spark only exposes this as a session-wide setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def try_decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def _to_variant_schema(data_type: DataType) -> str:
    if not isinstance(data_type, StructType):
        return "variant"
    fields = ", ".join(
        f"`{field.name}`: {_to_variant_schema(field.dataType)}" for field in data_type
    )
    return f"struct<{fields}>"


def _parse_strict(value: Column, extract: Callable[[Column], Column]) -> Column:
    checksum = F.crc32(value)
    pair = F.try_parse_json(
        F.concat(F.lit("["), try_decode_utf8(value), F.lit(","), checksum, F.lit("]"))
    )

    def extract_if_valid(parsed: Column) -> Column:
        return F.when(
            F.try_variant_get(parsed, "$[1]", "bigint") == checksum, extract(parsed)
        )

    # Bind the pair to a lambda variable so the JSON is parsed once, however Catalyst rewrites the plan.
    return F.get(F.transform(F.array(pair), extract_if_valid), 0)


def parse_json_struct(value: Column, schema: StructType) -> Column:
    """Parse bytes into a struct shaped like ``schema``; return null unless they are exactly one UTF-8 JSON object.

    Leaf fields are returned as variants for :func:`strict_cast`. A struct field that is not a JSON object is null.
    """
    return _parse_strict(
        value, lambda pair: F.try_variant_get(pair, "$[0]", _to_variant_schema(schema))
    )


def parse_json_variant(value: Column) -> Column:
    """Parse bytes of unknown schema into a variant; return null unless they are exactly one UTF-8 JSON object."""

    def extract_object(pair: Column) -> Column:
        is_object = F.try_variant_get(pair, "$[0]", "struct<>").isNotNull()
        return F.when(is_object, F.try_variant_get(pair, "$[0]", "variant"))

    return _parse_strict(value, extract_object)


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type: null, boolean, number, string, array or object."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(variant), "<", 1))
    return (
        F.when(type_name.isin("boolean", "string", "array", "object"), type_name)
        .when(type_name == "void", "null")
        .when(variant.isNotNull(), "number")
    )


def strict_cast(variant: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``; return null on a type mismatch, e.g. 7 as a string or "7" as an integer."""
    if isinstance(data_type, IntegralType):
        type_matches = F.schema_of_variant(variant) == "BIGINT"
    elif isinstance(data_type, NumericType):
        type_matches = json_type(variant) == "number"
    elif isinstance(data_type, (StringType, BooleanType)):
        type_matches = F.schema_of_variant(variant) == data_type.simpleString().upper()
    else:
        raise TypeError(f"JSON has no counterpart of {data_type.simpleString()}")
    return F.when(
        type_matches, F.try_variant_get(variant, "$", data_type.simpleString())
    )
