"""Serialize source rows to JSON images and keys, and derive content-based event IDs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    expr,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from rowtide.functions.columns import ColumnOrName, as_column, quoted, struct_of

# By default, Spark omits null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def _has_named_fields(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _has_named_fields(data_type.elementType)
    return isinstance(data_type, StructType)


def _sorted_fields_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that recursively sorts the struct fields of ``value_sql`` by name."""
    if not _has_named_fields(data_type):
        return value_sql
    if isinstance(data_type, ArrayType):
        return f"transform({value_sql}, _element -> {_sorted_fields_sql('_element', data_type.elementType)})"
    return f"CASE WHEN {value_sql} IS NOT NULL THEN {_sorted_struct_sql(value_sql + '.', data_type)} END"


def _sorted_struct_sql(prefix: str, schema: StructType) -> str:
    field_exprs = (
        f"{_sorted_fields_sql(prefix + quoted(field.name), field.dataType)} AS {quoted(field.name)}"
        for field in sorted(schema, key=lambda field: field.name)
    )
    return f"struct({', '.join(field_exprs)})"


def row_image(schema: StructType, struct_name: str | None = None) -> Column:
    """Serialize the columns in ``schema``, or those fields of column ``struct_name``, to JSON with sorted keys.

    Nulls are preserved at every level, timestamps keep microsecond precision, binary values are
    base64-encoded and NaN is written as the string ``"NaN"``.
    """
    row_sql = (
        _sorted_struct_sql("", schema)
        if struct_name is None
        else _sorted_fields_sql(quoted(struct_name), schema)
    )
    return to_json(expr(row_sql), _LOSSLESS_JSON_OPTIONS)


def build_row_key(key_values: Mapping[str, ColumnOrName]) -> Column:
    """Build a JSON row key, such as ``{"id":7}``, from the given primary key values."""
    return to_json(
        struct(*(as_column(value).alias(name) for name, value in key_values.items())),
        _LOSSLESS_JSON_OPTIONS,
    )


def row_key(key_columns: Sequence[str]) -> Column:
    """Serialize a row's primary key to compact JSON, or return null if the table has no primary key."""
    if not key_columns:
        return lit(None).cast("string")
    return to_json(struct_of(key_columns), _LOSSLESS_JSON_OPTIONS)


def content_id(*columns: ColumnOrName) -> Column:
    """Return the first 128 bits of the values' SHA-256 hash in UUID format. Null and ``''`` hash differently."""
    digest = sha2(
        to_json(array(*(as_column(column).cast("string") for column in columns))), 256
    )
    return regexp_replace(
        digest, r"(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
