"""Strict JSON parsing against a declared schema.

``from_json`` is too permissive for ingestion: it accepts trailing content, coerces numbers
to strings, and treats missing keys as nulls. These functions use Spark's ``VARIANT`` type,
which preserves those distinctions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    least,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

# The JSON types accepted for each declared column type, as named by ``schema_of_variant``.
_JSON_TYPES = {
    StringType(): ["STRING"],
    BooleanType(): ["BOOLEAN"],
    IntegerType(): ["BIGINT"],
    LongType(): ["BIGINT"],
    DoubleType(): ["BIGINT", "DECIMAL", "DOUBLE"],
}


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression in a generator so Spark won't inline it into each filter that uses it."""
    return explode(array(expr))


def parse_json_with_sentinel(text: Column) -> Column:
    """Parse the text as the first element of an array, with its hash appended as a sentinel.

    The parser stops after the first value and ignores the rest. The sentinel lets
    :func:`extract_validated_json` detect trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    return try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))


def extract_validated_json(parsed: Column, text: Column) -> Column:
    """Return the parsed variant, or null unless the text is exactly one complete JSON value."""
    sentinel_matches = try_variant_get(parsed, "$[1]", "bigint") == xxhash64(text)
    return when(sentinel_matches, try_variant_get(parsed, "$[0]", "variant"))


def extract_object(variant: Column, path: str, schema: StructType) -> Column:
    """Extract the object at ``path`` as a struct of variants; return null for non-objects.

    A missing key yields a SQL null field, while a JSON null yields a variant null.
    """
    return try_variant_get(variant, path, _to_variant_struct_ddl(schema))


def extract_object_array(variant: Column, path: str, schema: StructType) -> Column:
    """Extract the array at ``path``, converting each element as :func:`extract_object` does."""
    return try_variant_get(variant, path, f"array<{_to_variant_struct_ddl(schema)}>")


def has_all_keys(obj: Column, schema: StructType) -> Column:
    """Check that an :func:`extract_object` result has every schema key, allowing JSON nulls."""
    return least(lit(True), *(obj[name].isNotNull() for name in schema.names))


def extract_typed_fields(obj: Column, schema: StructType) -> list[Column]:
    """Return one typed column per schema field from an :func:`extract_object` result."""
    return [
        cast_variant_strict(obj[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def cast_variant_strict(variant: Column, dtype: DataType) -> Column:
    """Cast a variant to ``dtype`` without coercion, returning null on a JSON type mismatch."""
    if isinstance(dtype, StructType):
        obj = extract_object(variant, "$", dtype)
        return when(obj.isNotNull(), struct(*extract_typed_fields(obj, dtype)))
    if isinstance(dtype, ArrayType):
        elements = try_variant_get(variant, "$", "array<variant>")
        return transform(elements, lambda x: cast_variant_strict(x, dtype.elementType))
    json_type = substring_index(schema_of_variant(variant), "(", 1)
    converted = try_variant_get(variant, "$", dtype.simpleString())
    return when(json_type.isin(_JSON_TYPES[dtype]), converted)


def _to_variant_struct_ddl(schema: StructType) -> str:
    return f"struct<{', '.join(f'`{name}`: variant' for name in schema.names)}>"
