"""Typed copies of all tables in the event log, with schemas inferred from the row images."""

from functools import partial
from itertools import batched
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    greatest,
    inline,
    lit,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rowtide.functions.columns import exact_column, with_column_once
from rowtide.functions.strict_json import (
    JSON_TEXT,
    infer_column_type,
    parse_object,
    cast_to_column_type,
    expand_scientific_notation,
)
from rowtide.model import CHANGE_ORDER, ROW_KEY_COLUMNS, is_delete
from rowtide.operators.state import get_latest_events
from rowtide.session import run_concurrently, setting
from rowtide.storage import folders
from rowtide.storage.tables import save_table
from rowtide.storage.workspace import stage, temporary_stages, write_files

REPORT_SCHEMA = "table_name string, field_name string, n_rows bigint, n_filled bigint, column_type string"

_MAX_DECIMAL_DIGITS = 38
_BIGINT_DIGITS = 19
_TABLE_BATCH_SIZE = 16


def lossless_type(value_type: Column) -> Column:
    """Aggregate ``value_type`` into the narrowest column type that holds every observed type without loss."""
    value_type = nullif(value_type, lit("void"))
    precision, scale = (
        regexp_extract(value_type, r"decimal\((\d+),(\d+)\)", group).try_cast("int")
        for group in (1, 2)
    )
    required_precision = greatest(
        F.max(precision - scale), lit(_BIGINT_DIGITS)
    ) + F.max(scale)
    fits_decimal = bool_and(value_type.rlike("bigint|decimal")) & (
        required_precision <= _MAX_DECIMAL_DIGITS
    )
    return (
        when(
            F.min(value_type).eqNullSafe(F.max(value_type)),
            coalesce(F.min(value_type), lit("string")),
        )
        .when(bool_or(value_type == JSON_TEXT), JSON_TEXT)
        .when(
            fits_decimal,
            format_string("decimal(%d,%d)", required_precision, F.max(scale)),
        )
        .otherwise("variant")
    )


def mirror_tables(log: DataFrame, path: str) -> DataFrame:
    """Write each table's live rows under ``<path>/tables`` and return a report of the written columns.

    Nested and mixed-type fields become variant columns. A field containing a number that no Spark
    type can represent becomes a string column of JSON text.
    """
    spark = log.sparkSession
    report = f"{path}/reports/{uuid4().hex}"
    folders.create_folder(spark, report)
    # Field names that differ only in case are different columns.
    with temporary_stages(spark), setting(spark, "spark.sql.caseSensitive", "true"):
        latest_events = get_latest_events(
            log.select(*ROW_KEY_COLUMNS, *CHANGE_ORDER, "operation", "after_data")
        ).where(~is_delete())
        live_rows = (
            latest_events.transform(
                with_column_once, "image", expand_scientific_notation("after_data")
            )
            .transform(with_column_once, "members", parse_object("image"))
            .where(col("members").isNotNull())
        )
        # Partition by table so that each write scans only that table's rows.
        rows = stage(
            live_rows.select(
                "table_name", "members", _partition_key(col("table_name")).alias("part")
            ),
            ["part"],
        )
        for schemas in batched(
            _infer_schemas(rows).toLocalIterator(), _TABLE_BATCH_SIZE
        ):
            writes = [
                partial(_write_table, rows, table, dict(types), path, report)
                for table, types in schemas
            ]
            run_concurrently(spark, writes)
    return (
        spark.read.schema(REPORT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(report)
    )


def _partition_key(table_name: Column) -> Column:
    return xxhash64(table_name)


def _infer_schemas(rows: DataFrame) -> DataFrame:
    """Return one row per table with its field names and inferred types, sorted by field name."""
    return (
        rows.select("table_name", explode("members").alias("field_name", "value"))
        .withColumn("value", infer_column_type(col("value")))
        .distinct()
        .groupBy("table_name", "field_name")
        .agg(lossless_type(col("value")).alias("data_type"))
        .groupBy("table_name")
        .agg(sort_array(collect_list(struct("field_name", "data_type"))))
    )


def _write_table(
    rows: DataFrame, table: str, types: dict[str, str], path: str, report: str
) -> None:
    """Write one table, then write its column statistics to the report."""
    table_rows = rows.where(
        (col("part") == _partition_key(lit(table))) & (col("table_name") == table)
    )
    columns = [
        cast_to_column_type(col("members")[field], data_type).alias(field)
        for field, data_type in types.items()
    ]
    saved_table = save_table(
        table_rows.select(*columns),
        f"{path}/tables/{folders.encode_folder_name(table)}",
    )
    column_stats = [
        struct(
            lit(table).alias("table_name"),
            lit(name).alias("field_name"),
            count("*").alias("n_rows"),
            count(exact_column(name)).alias("n_filled"),
            lit(data_type).alias("column_type"),
        )
        for name, data_type in saved_table.dtypes
    ]
    report_rows = saved_table.agg(array(*column_stats).alias("lines")).select(
        inline("lines")
    )
    write_files(report_rows, f"{report}/{folders.encode_folder_name(table)}")
