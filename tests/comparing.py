"""Helpers for running SQL on a dataset in DuckDB and comparing results regardless of row order."""

from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run ``query`` in DuckDB, exposing the Parquet tables it references in ``data_dir`` as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(query))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples, with timestamps as UTC instants."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [(value is not None, _to_sortable(value)) for value in row],
    )


def _to_sortable(value: object) -> object:
    return repr(value) if isinstance(value, (dict, list)) else value


def _count_rows(rows: Iterable[dict], columns: Sequence[str]) -> Counter:
    def round_if_float(value: object) -> object:
        return float(f"{value:.12g}") if isinstance(value, float) else value

    return Counter(tuple(round_if_float(row[name]) for name in columns) for row in rows)


def assert_same_rows(
    actual: Iterable[dict], expected: Iterable[dict], columns: Sequence[str]
) -> None:
    """Assert that the rows match on ``columns``, ignoring order but counting duplicates."""
    actual_counts = _count_rows(actual, columns)
    expected_counts = _count_rows(expected, columns)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{list(columns)}: {len(extra)} unexpected, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"
