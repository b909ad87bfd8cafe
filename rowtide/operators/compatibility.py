"""Validate events against registered schemas so that breaking changes do not reach consumers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    inline_outer,
    lit,
    map_entries,
    nullif,
    size,
    sort_array,
    transform_values,
    when,
)

from rowtide.functions.columns import with_column_once
from rowtide.functions.strict_json import json_type, parse_object
from rowtide.model import ROW_KEY_COLUMNS, has_key, is_delete
from rowtide.scaling.joins import lookup_join
from rowtide.storage.workspace import stage

PASSED = "passed"
BREAKING = "breaking"
BLOCKED = "blocked"
FINDING_COLUMNS = ("missing_fields", "new_fields", "retyped_fields")


def _with_schema_signature(log: DataFrame) -> DataFrame:
    """Add the after image's field names and JSON types as ``shape``. Many events share the same signature."""
    types = transform_values(
        parse_object("after_data"), lambda _, value: json_type(value)
    )
    return with_column_once(log, "shape", map_entries(types))


def build_schema_registry(log: DataFrame) -> DataFrame:
    """Infer the non-null ``json_types`` per table and field. ``is_required`` is true if every image has the field."""
    signatures = stage(
        _with_schema_signature(log)
        .where(col("shape").isNotNull())
        .groupBy("table_name", "shape")
        .count()
    )
    fields = (
        signatures.select(
            "table_name", "count", inline("shape").alias("field_name", "json_type")
        )
        .groupBy("table_name", "field_name")
        .agg(
            F.sum("count").alias("n_having"),
            collect_set(nullif("json_type", lit("null"))).alias("json_types"),
        )
    )
    image_counts = signatures.groupBy("table_name").agg(
        F.sum("count").alias("n_images")
    )
    return fields.join(image_counts, "table_name").select(
        "table_name",
        "field_name",
        sort_array("json_types").alias("json_types"),
        (col("n_having") == col("n_images")).alias("is_required"),
    )


def check_schema_compatibility(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the ``FINDING_COLUMNS`` arrays and a compatibility ``outcome`` to each event.

    New fields are compatible. An event is ``breaking`` if it lacks a required field or its entire image, or
    changes a field's type. Later events for the same row are ``blocked`` to preserve ordering.
    """
    events = stage(
        _with_schema_signature(log).select("id", *ROW_KEY_COLUMNS, "operation", "shape")
    )
    findings = stage(
        _find_schema_differences(
            events.select("table_name", "shape").dropna().distinct(), registry
        )
    )
    is_missing_image = col("shape").isNull() & ~is_delete()
    checked = lookup_join(
        events, findings, ["table_name", "shape"], spread_by="id"
    ).withColumns(
        {
            name: coalesce(name, array().cast("array<string>"))
            for name in FINDING_COLUMNS
        }
    )
    is_breaking = is_missing_image | (
        size("missing_fields") + size("retyped_fields") > 0
    )
    checked = stage(
        checked.select(
            "id", *ROW_KEY_COLUMNS, *FINDING_COLUMNS, is_breaking.alias("is_breaking")
        )
    )

    first_breaking_ids = (
        checked.where(col("is_breaking") & has_key())
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.min("id").alias("first_break"))
    )
    outcome = (
        when(col("is_breaking"), BREAKING)
        .when(col("first_break") < col("id"), BLOCKED)
        .otherwise(PASSED)
    )
    outcomes = lookup_join(
        checked, first_breaking_ids, ROW_KEY_COLUMNS, spread_by="id"
    ).select("id", *FINDING_COLUMNS, outcome.alias("outcome"))
    return log.join(outcomes, "id")


def _find_schema_differences(signatures: DataFrame, registry: DataFrame) -> DataFrame:
    def collect_field_names(condition: Column) -> Column:
        return collect_list(when(condition, col("field_name")))

    expected_types = col("json_types")
    actual_type = col("json_type")
    is_retyped = (
        (actual_type != "null")
        & (array_size(expected_types) > 0)
        & ~array_contains(expected_types, actual_type)
    )
    required_fields = registry.groupBy("table_name").agg(
        collect_field_names(col("is_required")).alias("required")
    )
    return (
        signatures.select("*", inline_outer("shape").alias("field_name", "json_type"))
        .join(registry, ["table_name", "field_name"], "left")
        .groupBy("table_name", "shape")
        .agg(
            collect_field_names(expected_types.isNull()).alias("new_fields"),
            collect_field_names(is_retyped).alias("retyped_fields"),
        )
        .join(required_fields, "table_name", "left")
        .withColumn("missing_fields", array_except("required", "shape.key"))
        .drop("required")
    )
