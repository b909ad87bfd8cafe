"""The shop CDC dataset: table definitions, sink routes and reference timestamps used by the plans."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtide import model
from rowtide.functions.instants import utc
from rowtide.operators.relations import ForeignKey
from rowtide.sources.dataset import load_table
from rowtide.sources.table import Origin, Reader, SourceTable

ORDERS = SourceTable("orders", ("id",))
ACCOUNTS = SourceTable("accounts", ("id",))
STOCK = SourceTable("stock", ("sku_id", "warehouse_no"))
SHIPMENTS = SourceTable(
    "shipments", ("shipment_id",), "changed_at", Origin(database="shipping_db")
)
POLLED_TABLES = (ORDERS, ACCOUNTS, STOCK)
BILLING = Origin(database="billing_db")

ORDER_ACCOUNT_FK = ForeignKey("orders", "account_id", "accounts")
PAYMENT_ORDER_FK = ForeignKey("payments", "order_id", "orders")

ORDER_COLUMNS = ("account_id", "status", "amount_cents", "channel", "note")

# The log's own publish marks track deliveries to MAIN_SINK. ROUTES maps each sink to its event filters.
MAIN_SINK = "kafka"
ROUTES = {
    MAIN_SINK: [],
    "search": ["table_name = 'accounts'"],
    "audit": ["operation = 'DELETE'"],
}

CAPTURE_START = utc("2024-01-01")
SCHEMAS_REGISTERED_AT = utc("2024-01-08")
ORDERS_EXPORTED_AT = utc("2024-01-15")
TOPIC_RETAINED_FROM = utc("2024-01-18")
LAST_WEEK_START = utc("2024-01-22")
CAPTURE_END = utc("2024-01-29")


def clock() -> datetime:
    """Return the time the live tables were read. Plans use it as the current time so runs are reproducible."""
    return utc("2024-02-01")


@dataclass(frozen=True)
class Shop:
    """Loader for the Parquet tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def source(self, table: SourceTable) -> DataFrame:
        """Load the current rows of a polled table."""
        return load_table(self.spark, self.data_dir, f"source_{table.name}")

    def readers(self, *tables: SourceTable) -> dict[SourceTable, Reader]:
        """Map each polled table to its reader function."""
        return {table: partial(self.source, table) for table in tables}

    def earlier_states(self, table: SourceTable) -> DataFrame:
        """Load full historical snapshots of a polled table, with the snapshot time in the extra ``read_at`` column."""
        return load_table(self.spark, self.data_dir, f"earlier_{table.name}")

    def orders_export(self) -> DataFrame:
        """Load the full export of the orders table, which contains duplicate rows from retried chunks."""
        return load_table(self.spark, self.data_dir, "orders_snapshot")

    def log(self) -> DataFrame:
        """Load the event log."""
        return load_table(self.spark, self.data_dir, "cdc_events", model.LOG_SCHEMA)

    def offsets(self) -> DataFrame:
        """Load the offset each poller resumes from."""
        return load_table(
            self.spark, self.data_dir, "connector_offsets", model.OFFSET_SCHEMA
        )

    def offset_saves(self) -> DataFrame:
        """Load the journal of offset saves that have not been applied yet."""
        return load_table(
            self.spark, self.data_dir, "offset_saves", model.OFFSET_SAVE_SCHEMA
        )

    def envelopes(self) -> DataFrame:
        """Load the unvalidated events received from connectors."""
        return load_table(
            self.spark, self.data_dir, "incoming_events", model.ENVELOPE_SCHEMA
        )

    def attempts(self) -> DataFrame:
        """Load the journal of sink delivery attempts."""
        return load_table(
            self.spark, self.data_dir, "delivery_attempts", model.ATTEMPT_SCHEMA
        )

    def messages(self) -> DataFrame:
        """Load the messages consumed from the topic."""
        return load_table(
            self.spark, self.data_dir, "topic_messages", model.TOPIC_SCHEMA
        )

    def transaction_log(self) -> DataFrame:
        """Load the billing database's decoded write-ahead log (WAL)."""
        return load_table(self.spark, self.data_dir, "wal_records", model.RECORD_SCHEMA)

    def shipment_changes(self) -> DataFrame:
        """Load the change table populated by triggers on the shipments table."""
        return load_table(self.spark, self.data_dir, "shipment_audit")
