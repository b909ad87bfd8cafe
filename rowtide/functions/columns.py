"""Helpers for column references, expressions and schemas."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import StructType

ColumnOrName = Column | str
Schema = StructType | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(quoted(name))


def struct_of(names: Iterable[str]) -> Column:
    """Build a struct from the columns with these literal names."""
    return expr(f"struct({', '.join(map(quoted, names))})")


def as_struct(schema: Schema) -> StructType:
    """Coerce a schema or DDL string to a ``StructType``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``. Raise ``ValueError`` if any are missing."""
    if missing_columns := set(schema.names) - set(rows.columns):
        raise ValueError(f"the rows lack the columns {sorted(missing_columns)}")
    return rows.to(schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``value`` only once per row.

    The optimizer inlines a column's expression into every filter that references it, repeating expensive
    work such as parsing. A generator, here a single-element ``explode``, acts as an optimization barrier.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


def first_matching_label(cases: Iterable[tuple[str, Column]]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(*(when(condition, label) for label, condition in cases))


def to_sorted_csv(names: ColumnOrName) -> Column:
    """Sort an array of names by code point and join it into a comma-separated string."""
    return array_join(sort_array(names), ",")
