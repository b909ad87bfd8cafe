"""DataFrame builders for the LLM tests."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = """
    row key count score host path rule label features part span cell rank group digest vertex ids end start length
    n_tokens toxic kept training example_no recurring
""".split()


def make_df_with_extra_columns(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame with extra columns, which must not affect an operator or collide with its internal columns."""
    df = make_df(spark, schema, rows)
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*_CONFLICTING_COLUMN_NAMES, "a.b"]
            if name not in df.columns
        }
    )
