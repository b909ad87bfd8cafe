"""Strict JSON parsing built on Spark's variant type.

``from_json`` and ``get_json_object`` accept single quotes and trailing text, and coerce ``12`` to
``"12"``. That leniency is unsafe for change data, so here both malformed JSON and values of the
wrong type are read as null.

An object is represented by its *members*: a ``map<string,variant>``, or a struct of variants when the
field names are known. Values are never rounded or rejected for their size: anything a variant cannot
represent is preserved as text by :mod:`rowtide.functions.verbatim`. For that reason, always serialize
with :func:`to_json_text`, never with ``to_json``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    get,
    is_variant_null,
    lit,
    lower,
    map_keys,
    parse_json,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_to_binary,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from rowtide.functions import verbatim
from rowtide.functions.columns import (
    ColumnOrName,
    Schema,
    as_column,
    as_struct,
    let,
    quoted,
)
from rowtide.functions.instants import parse_rfc3339

VARIANT_MAP_TYPE = "map<string,variant>"

# Returned by `infer_column_type` when no Spark type represents a value exactly. Such values are stored as JSON text.
JSON_TEXT = "json"

# Row images encode non-finite floats as these strings because JSON numbers cannot represent them.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")


def _parse_within_limits(
    text: ColumnOrName, target_type: str, reject_when: Column | None = None
) -> Column:
    # Spark's parser stops after the first value and ignores trailing text. Parsing [text,sentinel]
    # verifies that the text is exactly one value, because only then is the sentinel the second element.
    sentinel = xxhash64(text)
    parsed_array = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_single_value = try_variant_get(parsed_array, "$[1]", "bigint") == sentinel
    is_usable = (
        is_single_value if reject_when is None else is_single_value & ~reject_when
    )
    # Indexing keeps both uses of `parsed_array` outside a conditional, so Spark parses the text only once.
    return get(
        array(try_variant_get(parsed_array, "$[0]", target_type)), when(is_usable, 0)
    )


def _parse(text: ColumnOrName, target_type: str, exact_numbers: bool = True) -> Column:
    fast_path = _parse_within_limits(
        text,
        target_type,
        verbatim.may_have_inexact_number(text) if exact_numbers else None,
    )
    return coalesce(fast_path, try_variant_get(verbatim.parse(text), "$", target_type))


def parse_object(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of variants. Return null for any other input."""
    return _parse(text, VARIANT_MAP_TYPE)


def parse_object_keys(text: ColumnOrName) -> Column:
    """Return the sorted keys of a JSON object, or null for any other input."""
    return sort_array(map_keys(_parse(text, VARIANT_MAP_TYPE, exact_numbers=False)))


def _variant_struct_ddl(schema: Schema) -> str:
    return f"struct<{', '.join(f'{quoted(name)}: variant' for name in as_struct(schema).names)}>"


def parse_object_fields(text: ColumnOrName, schema: Schema) -> Column:
    """Extract the fields in ``schema`` from a JSON object as a struct of variants. Return null for any other input."""
    schema = as_struct(schema)
    return _parse(
        text,
        _variant_struct_ddl(schema),
        any(type_name in schema.simpleString() for type_name in ("decimal", "variant")),
    )


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON value. The result is never null."""
    return (
        _parse_within_limits(text, "variant").isNotNull()
        | verbatim.is_json(text).isNotNull()
    )


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON object. The result is never null."""
    return is_json(text) & as_column(text).rlike(r"\A\s*\{")


def coalesce_to_empty_object(members: Column) -> Column:
    """Replace a null object with an empty map."""
    return coalesce(members, create_map().cast(VARIANT_MAP_TYPE))


def variant_to_object(value: Column, schema: Schema | None = None) -> Column:
    """Cast a variant object to a map, or to a struct of the fields in ``schema``. Return null for non-objects."""
    return value.try_cast(
        VARIANT_MAP_TYPE if schema is None else _variant_struct_ddl(schema)
    )


def to_json_text(value: ColumnOrName) -> Column:
    """Serialize a value, or an object's members, to compact JSON."""
    return verbatim.unwrap(to_json(value))


def canonical(value: ColumnOrName) -> Column:
    """Like :func:`to_json_text`, but with sorted keys and normalized numbers so equal values serialize identically."""
    return verbatim.unwrap(to_json(value), plain_numbers=True)


def expand_scientific_notation(text: ColumnOrName) -> Column:
    """Rewrite JSON numbers such as ``1e2`` in decimal notation so that a numeric type can be inferred."""
    return when(
        verbatim.may_have_inexact_number(text), canonical(verbatim.parse(text))
    ).otherwise(as_column(text))


def scalar_to_variant(scalar: Column) -> Column:
    """Convert a SQL scalar to a variant, mapping SQL null to JSON null."""
    return coalesce(scalar.cast("variant"), parse_json(lit("null")))


def json_type(value: Column) -> Column:
    """Return a value's JSON type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "VOID", "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith(f"OBJECT<{verbatim.MARKER_KEY}"), "number")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.isNotNull(), "number")
    )


def infer_column_type(value: Column) -> Column:
    """Infer a lossless type for a value: ``void`` for null, ``variant`` if nested, ``JSON_TEXT`` as the fallback."""
    spark_type = lower(schema_of_variant(value))
    nested_type = when(
        to_json(value).contains(verbatim.MARKER_KEY), JSON_TEXT
    ).otherwise("variant")
    return when(spark_type.rlike(r"\A(object|array)"), nested_type).otherwise(
        spark_type
    )


def cast_to_column_type(value: Column, data_type: str) -> Column:
    """Cast a value to a compatible type, as named by :func:`infer_column_type`. JSON null becomes SQL null."""
    return when(
        ~is_variant_null(value),
        to_json_text(value) if data_type == JSON_TEXT else value.cast(data_type),
    )


def as_text(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other value."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return a JSON number as a bigint if it is in range and has no fraction or exponent, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _as_number(value: Column, data_type: DataType) -> Column:
    return coalesce(
        value.try_cast(data_type), verbatim.source_text(value).try_cast(data_type)
    )


def as_type(value: Column, data_type: DataType) -> Column:
    """Convert a JSON value to a Spark type. Return null if it does not match that type's row image encoding."""
    match data_type:
        case StringType():
            return as_text(value)
        case IntegralType():
            return as_integer(value).try_cast(data_type)
        case BooleanType():
            return when(
                schema_of_variant(value) == "BOOLEAN", value.try_cast(data_type)
            )
        case DecimalType():
            return when(json_type(value) == "number", _as_number(value, data_type))
        case FractionalType():
            is_number = (json_type(value) == "number") | as_text(value).isin(
                *_NON_FINITE
            )
            return when(is_number, _as_number(value, data_type))
        case TimestampType():
            return let(as_text(value), parse_rfc3339)
        case DateType() | TimestampNTZType():
            return as_text(value).try_cast(data_type)
        case BinaryType():
            return try_to_binary(as_text(value), lit("base64"))
        case ArrayType():
            elements = value.try_cast("array<variant>")
            return transform(
                elements, lambda element: as_type(element, data_type.elementType)
            )
        case MapType(keyType=StringType()):
            return transform_values(
                variant_to_object(value),
                lambda _, item: as_type(item, data_type.valueType),
            )
        case StructType():
            members = variant_to_object(value, data_type)
            return when(members.isNotNull(), struct(*typed_fields(members, data_type)))
        case VariantType():
            return value
    raise TypeError(f"JSON values cannot be read as {data_type.simpleString()}")


def typed_fields(members: Column, schema: Schema) -> list[Column]:
    """Return one typed column per field in ``schema``."""
    return [
        as_type(members[field.name], field.dataType).alias(field.name)
        for field in as_struct(schema)
    ]


def with_fields(
    rows: DataFrame, image: ColumnOrName, schema: Schema, name: str = "fields"
) -> DataFrame:
    """Add the typed fields of a JSON row image as the struct column ``name``, parsing the image only once.

    A field is null if it is missing, is JSON null or has the wrong type, or if the image is malformed.
    """
    parsed_df = rows.withColumn(name, parse_object_fields(image, schema))
    return parsed_df.withColumn(name, struct(*typed_fields(col(name), schema)))
