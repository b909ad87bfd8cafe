"""Generates a copy of the shop's tables with hot keys, ties, nulls, duplicates and malformed text.

All corruption and all edge-case names and values are synthetic test data. Only non-null
constraints and id uniqueness are preserved.
"""

import json
from collections.abc import Callable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from rowtide.functions.instants import MINUTE, utc

BOUNDARY_TIMESTAMPS = [utc(f"2024-01-{day:02}") for day in (1, 8, 15, 17, 18, 22, 29)]
EDGE_CASE_VALUES = [
    None,
    "12",
    12,
    12.5,
    True,
    "",
    "null",
    " Gold ",
    'é\n"\\',
    [1],
    {"a": None},
    2**70,
    "-0.05",
]
EDGE_CASE_FIELD_NAMES = [
    "Tier",
    "TIER",
    "a.b",
    "a b",
    "back`tick",
    "it's",
    "log_id",
    "batch_no",
]
EDGE_CASE_TABLE_NAMES = ["", "Orders", "a/b=c", "_hidden", "007"]
EDGE_CASE_OPERATIONS = [
    "upsert",
    "",
    "TRUNCATE",
    "DELETE",
    "DELETE",
    "INSERT",
    "UPDATE",
]
EDGE_CASE_OFFSETS = [
    "2024-01-28T10:00:00.1234567Z",
    "2024-01-28T10:00:00Z\n",
    " 2024-01-28T10:00:00Z",
    "2024-01-28t10:00:00z",
    "2024-01-28T24:00:00Z",
    "2023-02-29T10:00:00Z",
    "2024-01-28T10:00:00-00:30",
    "2024-01-28T10:00:00+23:00",
]


class _DataCorruptor:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def sometimes(self, share: float) -> bool:
        return self.random.random() < share

    def overwrite(self, row: dict, share: float, **choices: list) -> None:
        for name, values in choices.items():
            if self.sometimes(share):
                row[name] = self.random.choice(values)

    def blank(self, row: dict, *non_nullable: str) -> None:
        self.overwrite(
            row, 0.03, **{name: [None] for name in row if name not in non_nullable}
        )

    def fields(self, image: dict) -> dict:
        corrupted = {
            name: value for name, value in image.items() if not self.sometimes(0.15)
        }
        self.overwrite(corrupted, 0.25, **dict.fromkeys(corrupted, EDGE_CASE_VALUES))
        self.overwrite(
            corrupted, 0.1, **dict.fromkeys(EDGE_CASE_FIELD_NAMES, EDGE_CASE_VALUES)
        )
        return corrupted

    def image(self, text: str | None) -> str | None:
        if not text or not text.startswith("{") or not text.endswith("}"):
            return text
        if self.sometimes(0.06):
            malformed = [text[:-3], text + " x", text + "]", text * 2]
            return self.random.choice([None, "", "null", "17", "[1]", "{}", *malformed])
        try:
            image = json.loads(text)
        except ValueError:
            return text
        if self.sometimes(0.15):
            image = self.fields(image)
        for name in ("source", "before", "after"):
            if isinstance(image.get(name), dict) and self.sometimes(0.15):
                image[name] = self.fields(image[name])
        return (
            json.dumps(dict(reversed(image.items())), indent=1)
            if self.sometimes(0.2)
            else json.dumps(image)
        )

    def source_table(self, row: dict, _first_row: dict) -> None:
        self.blank(row, "id", "sku_id", "warehouse_no", "read_at")
        self.overwrite(row, 0.1, updated_at=BOUNDARY_TIMESTAMPS)
        self.overwrite(row, 0.3, updated_at=[utc("2024-01-30")])

    def cdc_events(self, row: dict, _first_row: dict) -> None:
        if self.sometimes(0.25):
            row.update(table_name="accounts", row_key='{"id":1}')
        if self.sometimes(0.2):
            row["source_timestamp"] = self.random.choice(
                BOUNDARY_TIMESTAMPS
            ) + 5 * MINUTE * self.random.choice([0, 0, -1, 1, 3])
        self.overwrite(
            row,
            0.05,
            row_key=[None, "", '{"id": 1}', '{"id":2}'],
            operation=EDGE_CASE_OPERATIONS,
        )
        self.overwrite(
            row,
            0.02,
            table_name=EDGE_CASE_TABLE_NAMES,
            schema_version=[0, 3, 4, 6],
            created_at=BOUNDARY_TIMESTAMPS,
        )
        self.overwrite(
            row,
            0.15,
            published=[True, False],
            published_at=[None, *BOUNDARY_TIMESTAMPS],
        )
        row.update(
            before_data=self.image(row["before_data"]),
            after_data=self.image(row["after_data"]),
        )

    def offset_saves(self, row: dict, _first_row: dict) -> None:
        self.overwrite(
            row, 0.3, connector_id=["postgres:orders"], last_offset=EDGE_CASE_OFFSETS
        )

    def incoming_events(self, row: dict, _first_row: dict) -> None:
        self.blank(row, "arrival_no")
        self.overwrite(
            row,
            0.2,
            event_id=["repeated", "repeated", "", "é" * 36],
            operation=[" update ", "delete"],
        )
        row.update(
            before_data=self.image(row["before_data"]),
            after_data=self.image(row["after_data"]),
        )

    def delivery_attempts(self, row: dict, first_row: dict) -> None:
        self.overwrite(row, 0.25, event_id=[first_row["event_id"]], succeeded=[False])
        self.overwrite(
            row,
            0.05,
            sink=["Kafka", ""],
            error_text=[None],
            attempted_at=BOUNDARY_TIMESTAMPS,
        )

    def topic_messages(self, row: dict, first_row: dict) -> None:
        self.overwrite(
            row,
            0.15,
            msg_value=[first_row["msg_value"]],
            msg_key=[first_row["msg_key"], None],
        )
        self.overwrite(row, 0.15, broker_time=BOUNDARY_TIMESTAMPS)
        row["msg_value"] = self.image(row["msg_value"])

    def wal_records(self, row: dict, first_row: dict) -> None:
        self.blank(row, "lsn", "txid", "record_type", "logged_at")
        self.overwrite(
            row,
            0.2,
            row_key=['{"id":1}', '{"id":1}', '{"id":2}'],
            new_key=['{"id":1}', '{"id":2}'],
        )
        self.overwrite(row, 0.05, record_type=["R", "C", "T", "u", "D"])
        if row["record_type"] in "IUD":
            self.overwrite(row, 0.2, txid=[first_row["txid"]])
        row["new_data"] = self.image(row["new_data"])

    def shipment_audit(self, row: dict, first_row: dict) -> None:
        self.blank(row, "change_id", "op_code", "shipment_id", "changed_at")
        self.overwrite(
            row,
            0.2,
            shipment_id=[first_row["shipment_id"]],
            changed_at=BOUNDARY_TIMESTAMPS,
        )


def write_corrupted_copy(data_dir: str, target_dir: str, seed: int = 1) -> str:
    """Write the corrupted tables to ``target_dir`` and return that path."""
    corruptor = _DataCorruptor(seed)
    # Table name -> (corruption function, key columns). Keys are given only for tables that may contain duplicates.
    tables: dict[str, tuple[Callable[[dict, dict], None], tuple[str, ...]]] = {
        "source_orders": (corruptor.source_table, ()),
        "source_accounts": (corruptor.source_table, ()),
        "source_stock": (corruptor.source_table, ()),
        "earlier_orders": (corruptor.source_table, ()),
        "earlier_accounts": (corruptor.source_table, ()),
        "earlier_stock": (corruptor.source_table, ()),
        "orders_snapshot": (corruptor.source_table, ("id",)),
        "cdc_events": (corruptor.cdc_events, ()),
        "connector_offsets": (lambda _row, _first_row: None, ()),
        "offset_saves": (corruptor.offset_saves, ()),
        "incoming_events": (corruptor.incoming_events, ()),
        "delivery_attempts": (corruptor.delivery_attempts, ("attempt_id",)),
        "topic_messages": (corruptor.topic_messages, ("partition_id", "msg_offset")),
        "wal_records": (corruptor.wal_records, ("lsn",)),
        "shipment_audit": (corruptor.shipment_audit, ("change_id", "op_code")),
    }
    for name, (corrupt_row, key_columns) in tables.items():
        table = pq.read_table(Path(data_dir) / f"{name}.parquet")
        rows = table.to_pylist()
        if key_columns:
            rows = list(
                {
                    tuple(row[column] for column in key_columns): row for row in rows
                }.values()
            )
        first_row = dict(rows[0])
        for row in rows:
            corrupt_row(row, first_row)
        if key_columns:
            rows += corruptor.random.choices(rows, k=len(rows) // 10) + [rows[-1]] * (
                len(rows) // 3
            )
        corruptor.random.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            Path(target_dir) / f"{name}.parquet",
        )
    return target_dir
