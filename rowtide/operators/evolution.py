"""Schema evolution inferred from row images: column sets, value types and column renames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    is_variant_null,
    json_object_keys,
    map_keys,
    struct,
    when,
)

from rowtide.functions.columns import with_column_once
from rowtide.functions.strict_json import (
    canonical,
    json_type,
    parse_object,
    parse_object_keys,
)
from rowtide.model import CHANGE_ORDER
from rowtide.operators.changes import with_previous_event
from rowtide.scaling.ordered import annotate, position, previous_row
from rowtide.storage.workspace import stage


def _with_column_names(log: DataFrame) -> DataFrame:
    return with_column_once(log, "column_names", parse_object_keys("after_data"))


def _occurrence_aggregates() -> list[Column]:
    return [
        count("*").alias("n_events"),
        F.min("source_timestamp").alias("first_seen"),
        F.max("source_timestamp").alias("last_seen"),
    ]


def infer_schema_versions(log: DataFrame) -> DataFrame:
    """Version each table's distinct column sets by first appearance, listing ``added`` and ``dropped`` columns."""
    column_sets = stage(
        _with_column_names(log)
        .where(col("column_names").isNotNull())
        .groupBy("table_name", "column_names")
        .agg(
            F.min(struct(*CHANGE_ORDER)).alias("first_event"), *_occurrence_aggregates()
        )
    )
    versions = annotate(
        column_sets,
        ["table_name"],
        ["first_event"],
        version_no=position(),
        previous=previous_row("column_names"),
    )
    previous_columns = coalesce("previous.column_names", array().cast("array<string>"))
    return versions.select(
        "table_name",
        col("version_no").cast("int"),
        "column_names",
        array_except("column_names", previous_columns).alias("added"),
        array_except(previous_columns, "column_names").alias("dropped"),
        "first_seen",
        "last_seen",
        "n_events",
    )


def assign_schema_versions(log: DataFrame, versions: DataFrame) -> DataFrame:
    """Set each event's ``schema_version`` from a stored registry. Events without an after image are unchanged."""
    join_keys = ["table_name", "column_names"]
    joined = _with_column_names(log).join(
        versions.select(*join_keys, "version_no"), join_keys, "left"
    )
    return joined.withColumn(
        "schema_version", coalesce("version_no", "schema_version")
    ).select(*log.columns)


def profile_field_types(log: DataFrame) -> DataFrame:
    """Profile each field's observed JSON types. ``is_mixed`` flags fields with multiple non-null types."""
    parsed = with_column_once(log, "members", parse_object("after_data"))
    fields = parsed.select(
        "table_name",
        "source_timestamp",
        explode("members").alias("field_name", "value"),
    )
    types = fields.groupBy(
        "table_name", "field_name", json_type(col("value")).alias("json_type")
    ).agg(*_occurrence_aggregates())
    # Each window partition has at most six rows, one per JSON type.
    n_types = count_if(col("json_type") != "null").over(
        Window.partitionBy("table_name", "field_name")
    )
    return types.withColumn("is_mixed", n_types > 1)


def detect_renames(log: DataFrame, min_match_percent: int = 90) -> DataFrame:
    """Detect renames by comparing the values of columns dropped and added in the same row change.

    A pair is a rename if the new value matches for at least ``min_match_percent`` of the non-null old values.
    """
    old_image = col("old")
    new_image = col("new")
    old_name = col("old_name")
    # Comparing JSON keys is much cheaper than parsing values, and filters out nearly all event pairs.
    has_same_columns = json_object_keys("previous.after_data") == json_object_keys(
        "after_data"
    )
    dropped_columns = (
        with_previous_event(log)
        .where(
            col("previous.after_data").isNotNull() & ~has_same_columns.eqNullSafe(True)
        )
        .withColumns(
            {
                "old": parse_object("previous.after_data"),
                "new": parse_object("after_data"),
            }
        )
        .withColumn(
            "old_name", explode(array_except(map_keys(old_image), map_keys(new_image)))
        )
        .withColumn("appeared", array_except(map_keys(new_image), map_keys(old_image)))
    )
    matching_columns = F.filter(
        "appeared",
        lambda name: canonical(new_image[name]) == canonical(old_image[old_name]),
    )
    # Pre-aggregate rows with the same schema change pattern so that only distinct patterns are exploded.
    patterns = dropped_columns.groupBy(
        "table_name",
        "old_name",
        "appeared",
        matching_columns.alias("heirs"),
        (~is_variant_null(old_image[old_name])).alias("filled"),
    ).agg(count("*").alias("n"))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    candidates = (
        patterns.withColumn("new_name", explode("appeared"))
        .groupBy("table_name", "old_name", "new_name")
        .agg(
            F.sum("n").alias("n_pairs"),
            count_where(col("filled")).alias("n_filled"),
            count_where(col("filled") & array_contains("heirs", col("new_name"))).alias(
                "n_equal"
            ),
        )
    )
    n_equal = col("n_equal")
    return candidates.withColumn(
        "is_rename",
        (n_equal > 0) & (100 * n_equal >= min_match_percent * col("n_filled")),
    )
