"""A typed table of after images with additive schema evolution."""

from datetime import timedelta
from itertools import chain, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_replace, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, LongType, StructField, StructType

from rowtide.functions.columns import (
    Schema,
    as_struct,
    exact_column,
    let,
    with_column_once,
)
from rowtide.functions.strict_json import (
    JSON_TEXT,
    infer_column_type,
    parse_object,
    cast_to_column_type,
)
from rowtide.storage.tables import BATCH_COLUMN, BatchTable
from rowtide.storage.workspace import stage
from rowtide.streaming.runner import for_each_batch


class TypedField(NamedTuple):
    """Maps a source field and data type to the column that stores those values."""

    field_name: str
    data_type: str
    column_name: str

    @property
    def field(self) -> StructField:
        """The ``StructField`` for this column."""
        spark_type = "string" if self.data_type == JSON_TEXT else self.data_type
        return StructField(self.column_name, DataType.fromDDL(spark_type))

    def value_from(self, members: Column) -> Column:
        """Return the field's value if it has this data type, otherwise null."""

        def cast_if_type_matches(value: Column) -> Column:
            return when(
                _get_storage_type(value) == self.data_type,
                cast_to_column_type(value, self.data_type),
            )

        return let(members[self.field_name], cast_if_type_matches).alias(
            self.column_name
        )


def _get_storage_type(value: Column) -> Column:
    """Infer a value's storage type. Decimals share a variant column to avoid one column per precision."""
    return regexp_replace(infer_column_type(value), r"\Adecimal.*", "variant")


class WideningTable:
    """Stores one row per after image of ``table``. Columns are only ever added, so old files stay readable.

    A column is added for a field's first non-null value. If the field later arrives with another type, that
    type gets its own column, so no value is coerced and results do not depend on batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str, table: str):
        self._spark = spark
        self._path = path
        self._table = table
        self._changes = BatchTable(
            spark,
            f"{path}/schema",
            "field_name string, data_type string, column_name string",
        )
        self._added_in: dict[int, list[TypedField]] = {}

    def start(
        self, log: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query over the change log."""
        events = log.where(col("table_name") == self._table).select("id", "after_data")
        return for_each_batch(
            events, self.advance, f"{self._path}/checkpoint", trigger_interval
        )

    def schema_changes(self) -> DataFrame:
        """Return every column with the id of the batch that added it."""
        return self._changes.batches(self._changes.numbers())

    def read(self, fields: Schema | None = None) -> DataFrame:
        """Return ``log_id`` with all columns, or with only ``fields`` if given. Values of a different type read as null."""
        columns = self._columns()
        df = self._rows(columns).read()
        if fields is None:
            return df
        stored_columns = {
            (name, data_type): exact_column(column)
            for name, data_type, column in columns
        }
        projection = [
            stored_columns.get(
                (field.name, field.dataType.simpleString()),
                lit(None).cast(field.dataType),
            ).alias(field.name)
            for field in as_struct(fields)
        ]
        return df.select("log_id", *projection)

    def advance(self, events: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, recording new columns before writing any row that uses them."""
        members = col("members")
        parsed = with_column_once(events, "members", parse_object("after_data"))
        images = stage(parsed.where(members.isNotNull()).drop("after_data"))
        existing_columns = self._columns(before=batch_id)
        fields = images.select(explode(members).alias("name", "value"))
        field_types = fields.select("name", _get_storage_type(col("value"))).distinct()
        new_columns = _assign_new_columns(
            existing_columns, sorted(field_types.collect())
        )
        if new_columns:
            schema_change = pa.Table.from_pylist(
                [column._asdict() for column in new_columns]
            )
            self._changes.append(self._spark.createDataFrame(schema_change), batch_id)
        values = [
            column.value_from(members) for column in existing_columns + new_columns
        ]
        self._rows(existing_columns + new_columns).append(
            images.select(col("id").alias("log_id"), *values), batch_id
        )

    def _columns(self, before: int | None = None) -> list[TypedField]:
        """Return the table's columns. Schema changes are cached, so each is fetched only once."""
        batch_ids = self._changes.numbers(before)
        if uncached_ids := [
            batch_id for batch_id in batch_ids if batch_id not in self._added_in
        ]:
            for *column, batch_id in sorted(
                self._changes.batches(uncached_ids).collect()
            ):
                self._added_in.setdefault(batch_id, []).append(TypedField(*column))
        return [column for batch_id in batch_ids for column in self._added_in[batch_id]]

    def _rows(self, columns: list[TypedField]) -> BatchTable:
        fields = (column.field for column in columns)
        return BatchTable(
            self._spark,
            f"{self._path}/rows",
            StructType([StructField("log_id", LongType()), *fields]),
        )


def _assign_new_columns(
    existing_columns: list[TypedField], field_types: list[tuple[str, str]]
) -> list[TypedField]:
    """Return a column for each new (field, type) pair, named after the field with a numeric suffix on collision."""
    existing_pairs = {
        (column.field_name, column.data_type) for column in existing_columns
    }
    # Spark ignores case in column names by default.
    used_names = {
        "",
        "log_id",
        BATCH_COLUMN,
        *(column.column_name.lower() for column in existing_columns),
    }
    new_columns = []
    for field, data_type in field_types:
        if data_type != "void" and (field, data_type) not in existing_pairs:
            candidates = chain([field], (f"{field}_{suffix}" for suffix in count(2)))
            name = next(name for name in candidates if name.lower() not in used_names)
            used_names.add(name.lower())
            new_columns.append(TypedField(field, data_type, name))
    return new_columns
