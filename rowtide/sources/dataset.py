"""Read tables stored as ``<data_dir>/<table_name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.columns import Schema
from rowtide.session import configure


def load_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: Schema | None = None
) -> DataFrame:
    """Read a table from a dataset directory. If ``schema`` is omitted, it is inferred from the files."""
    reader = configure(spark).read
    return (reader if schema is None else reader.schema(schema)).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
