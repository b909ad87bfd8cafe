"""Builders for small test DataFrames, with defaults for the fields a test does not specify."""

import json
from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rowtide.functions.columns import as_struct
from rowtide.functions.instants import MINUTE, utc
from rowtide.model import ENVELOPE_SCHEMA, LOG_SCHEMA, RECORD_SCHEMA
from rowtide.sources.table import SourceTable

ITEMS = SourceTable("items", ("id",))
ITEM_SCHEMA = "id bigint, label string, updated_at timestamp"
SOURCE = {
    "connector": "postgres",
    "database_name": "source_db",
    "schema_name": "public",
    "table_name": "items",
}


def timestamp_at_minute(minute: float) -> datetime:
    return utc("2024-01-01") + minute * MINUTE


def clock() -> datetime:
    return utc("2024-02-01")


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    struct = as_struct(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def items(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, ITEM_SCHEMA, rows)


def make_event(
    log_id: int,
    key: int | None,
    minute: float,
    operation: str = "UPSERT",
    after: object = None,
    **overrides,
) -> dict:
    return {
        "id": log_id,
        "event_id": f"e{log_id}",
        **SOURCE,
        "row_key": None if key is None else f'{{"id":{key}}}',
        "operation": operation,
        "after_data": json.dumps(after) if isinstance(after, dict) else after,
        "schema_version": 1,
        "source_timestamp": timestamp_at_minute(minute),
        "ingest_timestamp": timestamp_at_minute(minute + 1),
        "published": False,
        "created_at": timestamp_at_minute(minute + 1),
        **overrides,
    }


def make_log_df(spark: SparkSession, *events: dict) -> DataFrame:
    return make_df(spark, LOG_SCHEMA, events)


def make_envelope(
    arrival_no: int,
    event_id: str | None,
    operation: str | None = "UPSERT",
    after: str = "{}",
) -> dict:
    return {
        "arrival_no": arrival_no,
        "event_id": event_id,
        "source_meta": {**SOURCE, "ts": timestamp_at_minute(arrival_no)},
        "operation": operation,
        "after_data": after,
        "captured_at": timestamp_at_minute(arrival_no),
    }


def make_envelopes_df(spark: SparkSession, *envelopes: dict) -> DataFrame:
    return make_df(spark, ENVELOPE_SCHEMA, envelopes)


def make_records_df(spark: SparkSession, *records: tuple[int, int, str]) -> DataFrame:
    rows = [
        (
            lsn,
            txid,
            record_type,
            "items",
            f'{{"id":{lsn}}}',
            None,
            None,
            "{}",
            timestamp_at_minute(lsn),
        )
        for lsn, txid, record_type in records
    ]
    return make_df(spark, RECORD_SCHEMA, rows)
