"""Source table metadata and reader interfaces for change data capture."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from rowtide.functions.columns import exact_column
from rowtide.functions.instants import Instant, from_timestamp_ntz

# A source connector is any callable that returns the table's current rows.
Reader = Callable[[], DataFrame]


@runtime_checkable
class BalancingReader(Protocol):
    """A reader that can use the poll's checkpoint to balance its partitions."""

    def balanced_after(self, checkpoint: Instant | None) -> DataFrame:
        """Return the table's current rows, partitioned to evenly distribute those changed after ``checkpoint``."""


@dataclass(frozen=True)
class Origin:
    """The source system identifiers recorded in change events."""

    connector: str = "postgres"
    database: str = "source_db"
    schema: str = "public"

    def offset_id(self, name: str) -> str:
        """Return the ID used to store the offset of a table or feed in this source system."""
        return f"{self.connector}:{name}"

    def columns(self) -> dict[str, Column]:
        """Return the event columns that identify this source system."""
        return {
            "connector": lit(self.connector),
            "database_name": lit(self.database),
            "schema_name": lit(self.schema),
        }


@dataclass(frozen=True)
class SourceTable:
    """A table to capture: its name, optional primary key and watermark column."""

    name: str
    keys: tuple[str, ...] = ()
    watermark: str = "updated_at"
    origin: Origin = Origin()

    @property
    def offset_id(self) -> str:
        """The ID used to store this table's offset."""
        return self.origin.offset_id(self.name)


def check_watermark(df: DataFrame, watermark_col: str) -> None:
    """Raise ValueError if the watermark column is missing or not a timestamp, as the offset could never advance."""
    if dict(df.dtypes).get(watermark_col) not in ("timestamp", "timestamp_ntz"):
        raise ValueError(
            f"a polled table needs a timestamp column {watermark_col!r}; it has {df.dtypes}"
        )


def with_utc_watermark(df: DataFrame, watermark_col: str) -> DataFrame:
    """Normalize the watermark column to ``timestamp``, interpreting ``timestamp_ntz`` values as UTC."""
    check_watermark(df, watermark_col)
    if dict(df.dtypes)[watermark_col] == "timestamp":
        return df
    return df.withColumn(watermark_col, from_timestamp_ntz(exact_column(watermark_col)))
