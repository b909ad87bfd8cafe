"""Source schema evolution and row image transformations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_keys, when

from rowtide.functions.columns import to_sorted_csv
from rowtide.functions.strict_json import (
    as_integer,
    as_text,
    parse_object,
    typed_fields,
)
from rowtide.model import IMAGE_COLUMNS, ROW_KEY_COLUMNS
from rowtide.operators import compatibility, evolution, rewriting
from rowtide.operators.rewriting import Assign, Drop, Rename
from rowtide.plans.shop import SCHEMAS_REGISTERED_AT, Shop
from rowtide.storage.tables import save_table
from rowtide.storage.workspace import new_temp_path

ACCOUNT_MASKING = [
    Drop(["full_name", "phone", "address"]),
    Rename("tier", "plan"),
    Rename("email", "email_hash", rewriting.hashed_text),
]

PAYMENT_MIGRATIONS = {
    4: [Rename("kind", "method"), Assign("currency", "EUR")],
    5: [
        Drop(["terminal"]),
        Rename("amount", "amount_cents", rewriting.decimal_text_as_cents),
    ],
}


def _with_image_maps(events_df: DataFrame) -> DataFrame:
    return events_df.withColumns(
        {"old": parse_object("before_data"), "new": parse_object("after_data")}
    )


def transform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account events with PII dropped or hashed in the before and after images."""
    accounts_df = Shop(spark, data_dir).log().where(col("table_name") == "accounts")
    return _with_image_maps(
        rewriting.transform_events(accounts_df, ACCOUNT_MASKING)
    ).select(
        "event_id",
        "operation",
        "source_timestamp",
        *IMAGE_COLUMNS,
        to_sorted_csv(map_keys("old")).alias("before_fields"),
        to_sorted_csv(map_keys("new")).alias("after_fields"),
        *typed_fields(col("new"), "plan string, email_hash string"),
        as_text(col("old")["email_hash"]).alias("old_email_hash"),
    )


def migrate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all payment event images to the current schema version and save the result."""
    payments_df = Shop(spark, data_dir).log().where(col("table_name") == "payments")
    migrated_df = save_table(
        rewriting.migrate_events(payments_df, PAYMENT_MIGRATIONS),
        new_temp_path(spark, "migrated"),
    )
    return _with_image_maps(migrated_df).select(
        "id",
        "from_version",
        col("schema_version").alias("to_version"),
        *IMAGE_COLUMNS,
        *typed_fields(
            col("new"), "method string, currency string, amount_cents bigint"
        ),
        as_integer(col("old")["amount_cents"]).alias("old_amount_cents"),
        to_sorted_csv(map_keys("new")).alias("after_fields"),
    )


def schema_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's schema versions from its row images, and save the registry and version-tagged events."""
    log_df = Shop(spark, data_dir).log()
    base_dir = new_temp_path(spark, "schemas")
    registry_df = save_table(
        evolution.infer_schema_versions(log_df), f"{base_dir}/registry"
    )
    save_table(
        evolution.assign_schema_versions(log_df, registry_df), f"{base_dir}/events"
    )
    return registry_df.withColumns(
        {name: to_sorted_csv(name) for name in ("column_names", "added", "dropped")}
    )


def hold_breaking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the first week's schemas, validate later events, and dead-letter those that do not pass."""
    log_df = Shop(spark, data_dir).log()
    base_dir = new_temp_path(spark, "compatibility")
    is_registered = col("created_at") < lit(SCHEMAS_REGISTERED_AT)
    registry_df = save_table(
        compatibility.build_schema_registry(log_df.where(is_registered)),
        f"{base_dir}/registry",
    )
    destination = when(col("outcome") == compatibility.PASSED, "passed").otherwise(
        "dead_letters"
    )
    checked_df = compatibility.check_schema_compatibility(
        log_df.where(~is_registered), registry_df
    ).withColumn("destination", destination)
    saved_df = save_table(
        checked_df, f"{base_dir}/events", partition_by=["destination"]
    )
    return saved_df.select(
        "id",
        *ROW_KEY_COLUMNS,
        *(to_sorted_csv(name).alias(name) for name in compatibility.FINDING_COLUMNS),
        "outcome",
    )


def field_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types observed for each field and flag fields with type drift."""
    return evolution.profile_field_types(Shop(spark, data_dir).log())


def detect_column_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect column renames by comparing each row's values in the dropped and added columns."""
    return evolution.detect_renames(Shop(spark, data_dir).log())
